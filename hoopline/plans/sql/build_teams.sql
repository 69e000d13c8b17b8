-- uses: extract_standings, extract_playoff_teams
SELECT site, team, name, win, loss, (n_rows IS NOT NULL)::INTEGER AS in_playoff
FROM extract_standings
LEFT JOIN (FROM extract_playoff_teams WHERE season = 2022) USING (site, name)
