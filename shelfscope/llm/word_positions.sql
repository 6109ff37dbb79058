-- uses: document_words
SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word
FROM document_words
