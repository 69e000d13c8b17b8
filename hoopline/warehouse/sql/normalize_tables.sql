SELECT
    'teams' AS table_name,
    site,
    team AS team_code,
    name AS team_name,
    win AS wins,
    loss,
    in_playoff AS playoff,
    is_eastern
FROM team_stage
JOIN (
    SELECT site, team, last(is_eastern ORDER BY entry_id) AS is_eastern
    FROM player_stage
    GROUP BY ALL
) USING (site, team)
UNION ALL BY NAME
SELECT
    'players' AS table_name, site, link AS id, name, team AS team_code, birth AS birth_year, age,
    number, pos AS position, guaranteed, height, weight, exp
FROM player_stage
UNION ALL BY NAME
SELECT 'current_season_result' AS table_name, site, link AS id, COLUMNS('(.*)_season') AS "\1"
FROM (SELECT * EXCLUDE (in_season) FROM player_stage)
UNION ALL BY NAME
SELECT 'current_career_result' AS table_name, site, link AS id, COLUMNS('(.*)_career') AS "\1"
FROM player_stage
