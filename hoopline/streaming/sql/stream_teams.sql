-- uses: build_teams, extract_standings
SELECT build_teams.*, as_of
FROM build_teams
JOIN extract_standings USING (site, team)
