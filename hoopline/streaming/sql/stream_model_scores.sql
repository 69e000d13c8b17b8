-- uses: scored_record
SELECT
    run_id,
    scored_at::DATE AS day,
    count(*) FILTER (outcome = 'tn') AS tn,
    count(*) FILTER (outcome = 'fp') AS fp,
    count(*) FILTER (outcome = 'fn') AS fn,
    count(*) FILTER (outcome = 'tp') AS tp,
    count(*) FILTER (outcome IS NULL) AS n_skipped,
    (tp + tn) / nullif(count(outcome), 0) AS accuracy
FROM scored_record
GROUP BY run_id, day
