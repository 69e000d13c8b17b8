WITH need AS (
    SELECT site, team, first(pos ORDER BY n, pos) AS needed_pos
    FROM (
        SELECT site, team, pos, count(entry_id) AS n
        FROM (
            SELECT DISTINCT site, team, unnest(['C', 'PF', 'PG', 'SF', 'SG']) AS pos
            FROM player_stage
        )
        LEFT JOIN player_stage USING (site, team, pos)
        GROUP BY ALL
    )
    GROUP BY ALL
),
young AS (
    SELECT * REPLACE (if(isfinite(pts_career), pts_career, 0) AS pts_career)
    FROM player_stage
    WHERE age <= 25
)
SELECT
    need.site,
    need.team,
    row_number() OVER (
        PARTITION BY need.site, need.team ORDER BY pts_career DESC, entry_id
    )::INTEGER AS place,
    needed_pos,
    entry_id,
    name,
    young.team AS from_team,
    pts_career,
    guaranteed
FROM need
JOIN young ON young.site = need.site AND young.pos = needed_pos AND young.team <> need.team
QUALIFY place <= 3
