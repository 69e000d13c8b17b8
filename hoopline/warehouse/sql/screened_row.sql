-- uses: load_row
-- The distinct rows of the four tables with their number of copies and their outcome.
WITH checked AS (
    SELECT
        *,
        CASE
            WHEN table_name NOT IN ('teams', 'players') THEN NULL
            WHEN own_key IS NULL THEN 'null_key'
            WHEN count(*) OVER (PARTITION BY table_name, site, own_key) > 1 THEN 'repeated_key'
            WHEN greatest(wins, loss, birth_year, age, guaranteed) > 2147483647
                OR least(wins, loss, birth_year, age, guaranteed) < -2147483648 THEN 'overflow'
        END AS fault
    FROM (
        SELECT *, if(table_name = 'teams', team_code, id) AS own_key, count(*) AS n_copies
        FROM load_row
        GROUP BY ALL
    )
),
sound_team AS (FROM checked WHERE table_name = 'teams' AND fault IS NULL),
sound_player AS (
    FROM checked
    WHERE table_name = 'players' AND fault IS NULL
        AND (team_code IS NULL OR (site, team_code) IN (SELECT site, team_code FROM sound_team))
)
SELECT
    *,
    coalesce(
        fault,
        if(id IS NULL OR (site, id) IN (SELECT site, id FROM sound_player), 'loaded', 'orphan')
    ) AS outcome
FROM checked
