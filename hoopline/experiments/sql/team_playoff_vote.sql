-- uses: scored_record
SELECT
    run_id,
    site,
    team_code,
    count(DISTINCT log_id) AS n_votes,
    count(DISTINCT log_id) FILTER (prediction = 1) AS n_yes,
    (n_yes > n_votes / 2)::INTEGER AS forecast,
    max(playoff) AS playoff
FROM scored_record
JOIN players USING (site, id)
LEFT JOIN teams USING (site, team_code)
WHERE prediction IN (0, 1) AND team_code IS NOT NULL
GROUP BY run_id, site, team_code
