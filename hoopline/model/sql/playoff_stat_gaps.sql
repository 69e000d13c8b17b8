-- uses: stat_value
SELECT
    stat,
    count(*) FILTER (playoff = 1) AS n_playoff,
    count(*) - n_playoff AS n_rest,
    avg(value) FILTER (playoff = 1) AS mean_playoff,
    avg(value) FILTER (playoff IS DISTINCT FROM 1) AS mean_rest,
    (mean_playoff - mean_rest) / nullif(stddev_samp(value), 0) AS gap
FROM stat_value
JOIN player_stage USING (entry_id)
GROUP BY stat
