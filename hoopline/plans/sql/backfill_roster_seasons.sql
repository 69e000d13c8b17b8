-- uses: build_teams, extract_roster, extract_playoff_teams, current_page
SELECT
    site,
    season,
    team,
    ord,
    link,
    line.name,
    pos,
    season - birth AS age,
    CASE
        WHEN (site, season, build_teams.name)
            IN (SELECT site, season, name FROM extract_playoff_teams) THEN 1
        WHEN (site, season)
            IN (SELECT site, season FROM current_page WHERE kind = 'playoffs') THEN 0
    END AS playoff
FROM extract_roster line
JOIN build_teams USING (site, team)
