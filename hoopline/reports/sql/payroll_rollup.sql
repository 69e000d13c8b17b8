SELECT
    ['position', 'conference', 'site', 'all'][bit_count(grouping(site, is_eastern, pos)) + 1]
        AS level,
    site,
    is_eastern,
    pos,
    count(*) AS n_entries,
    count(DISTINCT (site, link)) FILTER (link IS NOT NULL) AS n_players,
    sum(coalesce(guaranteed, 0))::BIGINT AS payroll,
    count(*) FILTER (playoff = 1) / count(*) AS playoff_share
FROM player_stage
GROUP BY ROLLUP (site, is_eastern, pos)
