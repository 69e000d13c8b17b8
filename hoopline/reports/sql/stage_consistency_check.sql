SELECT site, team, 'no_players' AS problem, 0::BIGINT AS n_entries
FROM team_stage
ANTI JOIN player_stage USING (site, team)
UNION ALL
SELECT site, team, 'no_team', count(*)
FROM player_stage
ANTI JOIN team_stage USING (site, team)
GROUP BY site, team
UNION ALL
SELECT site, team, 'playoff_differs', count(*)
FROM player_stage
JOIN team_stage USING (site, team)
WHERE playoff IS DISTINCT FROM in_playoff
GROUP BY site, team
UNION ALL
SELECT site, team, 'mixed_conference', count(*)
FROM player_stage
GROUP BY site, team
HAVING count(DISTINCT [is_eastern]) > 1
