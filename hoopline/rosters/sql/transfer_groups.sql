WITH RECURSIVE listing AS (SELECT DISTINCT site, team, link FROM roster_lines),
tie AS (
    SELECT DISTINCT site, a.team, b.team AS partner
    FROM listing a
    JOIN listing b USING (site, link)
    WHERE a.team <> b.team
),
reached AS (
    SELECT site, team, team AS other FROM listing
    UNION
    SELECT reached.site, reached.team, partner
    FROM reached
    JOIN tie ON tie.site = reached.site AND tie.team = other
)
SELECT
    site, team, min(other) AS group_team, count(*) AS group_size, coalesce(max(n), 0) AS n_partners
FROM reached
LEFT JOIN (SELECT site, team, count(*) AS n FROM tie GROUP BY ALL) USING (site, team)
GROUP BY site, team
