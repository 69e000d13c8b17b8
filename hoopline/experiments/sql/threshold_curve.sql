-- uses: scored_record
-- The area under the curve is taken from the positives' ranks, as in the Mann-Whitney statistic.
WITH used AS (
    SELECT
        run_id,
        label,
        probability AS threshold,
        count(*) FILTER (label = 1) OVER at_or_above AS tp,
        count(*) FILTER (label = 0) OVER at_or_above AS fp,
        rank() OVER (PARTITION BY run_id ORDER BY probability)
            + (count(*) OVER (PARTITION BY run_id, probability) - 1) / 2 AS mid_rank
    FROM scored_record
    WHERE label IN (0, 1) AND isfinite(probability) AND probability BETWEEN 0 AND 1
    WINDOW at_or_above AS (PARTITION BY run_id ORDER BY probability DESC)
)
SELECT DISTINCT
    run_id,
    threshold,
    tp,
    fp,
    tp / (tp + fp) AS "precision",
    tp / nullif(positives, 0) AS recall,
    fp / nullif(negatives, 0) AS false_positive_rate,
    (rank_sum - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM used
JOIN (
    SELECT
        run_id,
        max(tp) AS positives,
        max(fp) AS negatives,
        sum(mid_rank) FILTER (label = 1) AS rank_sum
    FROM used
    GROUP BY run_id
) USING (run_id)
