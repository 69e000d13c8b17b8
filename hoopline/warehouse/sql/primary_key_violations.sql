-- uses: load_row
SELECT
    table_name,
    site,
    key_value,
    if(key_value IS NULL, 'null_key', 'repeated_key') AS problem,
    count(*) AS n_rows
FROM (SELECT *, if(table_name = 'teams', team_code, id) AS key_value FROM load_row)
WHERE table_name IN ('teams', 'players')
GROUP BY ALL
HAVING key_value IS NULL OR n_rows > 1
