-- uses: load_row
SELECT 'players' AS table_name, site, team_code AS key_value, count(*) AS n_rows
FROM players
ANTI JOIN teams USING (site, team_code)
WHERE team_code IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT table_name, site, id, count(*)
FROM load_row
ANTI JOIN players USING (site, id)
WHERE id IS NOT NULL
GROUP BY ALL
