-- uses: scored_record
SELECT
    run_id,
    tn + fp + fn + tp AS n,
    (tp + tn) / nullif(n, 0) AS accuracy,
    tp / nullif(tp + fp, 0) AS "precision",
    tp / nullif(tp + fn, 0) AS recall,
    2 * "precision" * recall / nullif("precision" + recall, 0) AS f1,
    (
        if(tp = 0, 0, (tp + fn) * 2 * tp / nullif(2 * tp + fp + fn, 0))
        + if(tn = 0, 0, (tn + fp) * 2 * tn / nullif(2 * tn + fp + fn, 0))
    ) / nullif(n, 0) AS weighted_f1
FROM (
    SELECT
        run_id,
        count(*) FILTER (outcome = 'tn') AS tn,
        count(*) FILTER (outcome = 'fp') AS fp,
        count(*) FILTER (outcome = 'fn') AS fn,
        count(*) FILTER (outcome = 'tp') AS tp
    FROM scored_record
    GROUP BY run_id
)
