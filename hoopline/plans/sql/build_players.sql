-- uses: build_teams, extract_roster, conference_flag, extract_contracts, player_stat_line
SELECT
    site,
    team,
    ord,
    in_playoff AS playoff,
    name,
    link,
    coalesce(number, '0') AS number,
    pos,
    coalesce(height, 0) AS height,
    coalesce(weight, 0) AS weight,
    coalesce(birth, 0) AS birth,
    2022 - coalesce(birth, 0) AS age,
    coalesce(exp, 0) AS exp,
    coalesce(is_eastern, 0) AS is_eastern,
    coalesce(in_season, false) AS in_season,
    coalesce(guaranteed, 0) AS guaranteed,
    coalesce(COLUMNS(player_stat_line.* EXCLUDE (site, link, in_season)), 0)
FROM extract_roster
JOIN (SELECT site, team, in_playoff FROM build_teams) USING (site, team)
JOIN conference_flag USING (site, team, season)
LEFT JOIN (SELECT site, name, guaranteed FROM extract_contracts) USING (site, name)
LEFT JOIN player_stat_line USING (site, link)
WHERE season = 2022
