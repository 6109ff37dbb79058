"""Lexicon for the toxicity grammar: built-in core words and insults learned from labelled data."""

from collections.abc import Iterator, Mapping
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    sort_array,
    split,
    struct,
    substring,
    when,
)

from shelfscope.functions.distributions import log_likelihood_ratio
from shelfscope.llm import toxicity_grammar as grammar
from shelfscope.llm.corpus import valid_utf8_text
from shelfscope.llm.words import Words, to_list_array, iter_text_slices
from shelfscope.operators.core.skew import salted_join
from shelfscope.storage.scratch import materialize

# All ASCII characters except letters, digits and the apostrophe.
SEPARATORS = bytes(
    byte for byte in range(128) if not (chr(byte).isalnum() or chr(byte) == "'")
)
# Words by class in English, German, French and Spanish, lowercased and without apostrophes.
CORE_WORDS = {
    grammar.INSULT: """
        asshole bastard bitch cretin dumb fool idiot idiots imbecile jerk moron morons stupid
        arschloch dummkopf trottel vollidiot
        abruti connard crétin imbécile salaud
        estúpido gilipollas idiota imbécil pendejo""",
    grammar.VIOLENCE: """
        hurt kill murder punch shoot stab strangle
        erschießen töten umbringen
        étrangler frapper tuer
        apuñalar golpear matar matarte""",
    grammar.INTENT: "going gonna shall will  werden wird",
    grammar.PLEDGE: "ill  werde  allons vais  vamos voy",
    grammar.TARGET: "you your youre  dich dir du euch  te toi tu vous  eres tú usted",
    grammar.REFLEXIVE: "yourself yourselves",
    grammar.URGING: "go just please should",
    grammar.DEEMING: "call calling calls consider find make makes think",
    grammar.CONNECTIVE: "and because now so then  deshalb und weil  alors donc  entonces porque",
    grammar.SPEAKER: "i im my myself our we  ich mein meine wir  jai je ma mon  mi soy yo",
    grammar.NEGATOR: """
        arent cant didnt doesnt dont isnt never no nobody not wasnt wont wouldnt
        kein keine nicht nie  jamais pas  nunca""",
    grammar.REPORTER: """
        called claimed quoted said says shouted told wrote
        nannte sagte schrieb  dit écrit traité  dijo escribió llamó""",
    grammar.CONTRAST: "but however  aber sondern  mais  pero",
}
# A term ending in this wildcard is matched as a prefix.
SUFFIX_WILDCARD = "*"

_STEM_LENGTHS = range(4, 9)
_MIN_PRECISION = 0.6


def classify_words(
    vocabulary: pa.Array, insults: Mapping[str, float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's class and strength, preferring an exact match, then the longest stem."""
    lexicon = {
        word: (word_class, 1.0)
        for word_class, words in CORE_WORDS.items()
        for word in words.split()
    }
    lexicon = {
        term: (grammar.INSULT, strength) for term, strength in insults.items()
    } | lexicon
    entry_indices = np.full(len(vocabulary), len(lexicon))
    stems = [term[:-1] if term.endswith(SUFFIX_WILDCARD) else None for term in lexicon]
    lengths = sorted({len(stem) for stem in stems if stem})
    lookups = [
        (pc.utf8_slice_codeunits(vocabulary, 0, length), stems) for length in lengths
    ]
    for keys, terms in [*lookups, (vocabulary, list(lexicon))]:
        matches = (
            pc.index_in(keys, pa.array(terms, pa.large_string()))
            .fill_null(-1)
            .to_numpy()
        )
        entry_indices = np.where(matches >= 0, matches, entry_indices)
    word_classes, strengths = map(
        np.array, zip(*lexicon.values(), (grammar.OTHER, 0.0))
    )
    return word_classes[entry_indices], strengths[entry_indices]


def learn_insults(labelled_df: DataFrame) -> dict[str, float]:
    """Return the words and stems that predict a true `label`, mapped to their precision.

    A term must occur mostly in toxic documents and pass a likelihood-ratio test corrected for the
    vocabulary size. Each word contributes its highest-ranked qualifying term. Texts are
    deduplicated by label and word set, so harmless words in a heavily duplicated toxic text are
    not learned as insults.
    """
    vocabulary = sort_array(
        arrow_udf(_distinct_words, "array<string>")(valid_utf8_text())
    )
    texts = labelled_df.select(
        "label", array_join(vocabulary, " ").alias("words")
    ).distinct()
    count_exprs = count_if("label").alias("toxic"), count("*").alias("all")
    occurrences = texts.select("label", explode(split("words", " ")).alias("word"))
    word_counts = materialize(occurrences.groupBy("word").agg(*count_exprs), "words")
    n_toxic, n_total, n_words = word_counts.agg(
        F.sum("toxic"), F.sum("all"), count("*")
    ).first()
    if not n_toxic or n_toxic == n_total:
        return {}

    stems = (
        when(
            F.length("word") >= n, concat(substring("word", 1, n), lit(SUFFIX_WILDCARD))
        )
        for n in _STEM_LENGTHS
    )
    terms = explode(array("word", *stems))
    candidate_terms = word_counts.withColumn("term", terms).filter(F.length("term") > 0)
    llr = log_likelihood_ratio(
        col("toxic"), col("all") - col("toxic"), n_toxic / n_total
    )
    significant_terms = (
        candidate_terms.groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("all").alias("all"))
        .withColumn("precision", col("toxic") / (col("all") + 2))
        .filter(col("precision") > max(_MIN_PRECISION, n_toxic / n_total))
        .filter(llr > log(n_words))
        .select("term", struct("precision", _specificity(), "term").alias("rank"))
    )
    best_terms = (
        salted_join(
            candidate_terms.filter("toxic > 0"), significant_terms, "term", ["word"]
        )
        .groupBy("word")
        .agg(F.max("rank").alias("rank"))
    )
    return dict(
        sorted(best_terms.select("rank.term", "rank.precision").distinct().collect())
    )


def _distinct_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in iter_text_slices(batches):
        words = Words(texts, SEPARATORS)
        vocabulary, token_ids = words.spellings()
        pairs = np.sort(words.text_no.astype(np.int64) << 32 | token_ids)
        text_indices, vocab_indices = np.divmod(
            pairs[np.diff(pairs, prepend=-1) != 0], 1 << 32
        )
        offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        yield to_list_array(offsets, vocabulary.take(vocab_indices).cast(pa.string()))


def _specificity() -> Column:
    is_whole_word = ~col("term").endswith(SUFFIX_WILDCARD)
    return struct(is_whole_word.alias("whole"), F.length("term").alias("length")).alias(
        "detail"
    )
