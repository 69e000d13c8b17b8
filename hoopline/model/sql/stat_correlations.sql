-- uses: stat_value
WITH placed AS (
    SELECT *
    FROM stat_value
    JOIN (SELECT column_name AS stat, row_number() OVER () AS place FROM (DESCRIBE player_stage))
        USING (stat)
)
SELECT a.stat AS stat_a, b.stat AS stat_b, nullif(corr(a.value, b.value), 'NaN') AS correlation
FROM placed a
JOIN placed b ON a.entry_id = b.entry_id AND a.place < b.place
GROUP BY ALL
