-- The rows of the four tables, stacked.
SELECT 'teams' AS table_name, * FROM teams
UNION ALL BY NAME
SELECT 'players' AS table_name, * FROM players
UNION ALL BY NAME
SELECT 'current_season_result' AS table_name, * FROM current_season_result
UNION ALL BY NAME
SELECT 'current_career_result' AS table_name, * FROM current_career_result
