-- uses: scored_record
SELECT
    run_id,
    position,
    count(*) AS n,
    count(*) FILTER (label = prediction) AS n_correct,
    n_correct / n AS accuracy
FROM scored_record
LEFT JOIN (SELECT site, id, min(position) AS position FROM players GROUP BY ALL) USING (site, id)
WHERE outcome IS NOT NULL
GROUP BY run_id, position
