-- Precision, recall and F1 per class, and their averages.
-- uses: sentiment_confusion_matrix
WITH counts AS (
    SELECT
        rating_label AS label,
        [pred_negative, pred_neutral, pred_positive][place] AS correct,
        [sum(pred_negative) OVER (), sum(pred_neutral) OVER (), sum(pred_positive) OVER ()][place]
            AS predicted,
        pred_negative + pred_neutral + pred_positive AS n
    FROM sentiment_confusion_matrix
),
classes AS (
    SELECT
        *,
        coalesce(correct / nullif(predicted, 0), 0) AS p,
        coalesce(correct / nullif(n, 0), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM counts
),
report (label, p, r, f, n) AS (
    SELECT label, p, r, f, n FROM classes
    UNION ALL SELECT 'accuracy', NULL, NULL, sum(correct) / sum(n), sum(n) FROM classes
    UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), sum(n) FROM classes
    UNION ALL
    SELECT 'weighted avg', sum(p * n) / sum(n), sum(r * n) / sum(n), sum(f * n) / sum(n), sum(n)
    FROM classes
)
SELECT label, p AS "precision", r AS recall, f AS f1, n::BIGINT AS support
FROM report
WHERE n IS NOT NULL
