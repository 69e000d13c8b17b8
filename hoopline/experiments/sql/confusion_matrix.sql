-- uses: scored_record
SELECT cell.*, count(log_id) AS n
FROM (
    SELECT DISTINCT run_id, unnest([0, 0, 1, 1]) AS label, unnest([0, 1, 0, 1]) AS prediction
    FROM holdout_log
) cell
LEFT JOIN scored_record USING (run_id, label, prediction)
GROUP BY ALL
