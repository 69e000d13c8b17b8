SELECT
    *,
    rank() OVER (PARTITION BY site, is_eastern ORDER BY wins DESC, loss)::INTEGER AS place,
    wins / nullif(wins + loss, 0) AS win_rate,
    place <= count(*) FILTER (playoff = 1) OVER (PARTITION BY site, is_eastern) AS expected,
    expected = (playoff = 1) AS agrees
FROM (
    SELECT DISTINCT site, is_eastern, team_code, wins, loss, playoff
    FROM teams
    WHERE team_code IS NOT NULL AND wins IS NOT NULL AND loss IS NOT NULL AND is_eastern IS NOT NULL
)
