-- uses: screened_row
WITH loaded AS (
    SELECT * REPLACE (if(isfinite(pts), pts, NULL) AS pts)
    FROM screened_row
    WHERE outcome = 'loaded'
),
fullest AS (
    FROM loaded
    QUALIFY row_number() OVER (
        PARTITION BY table_name, site, id ORDER BY g DESC NULLS LAST, pts DESC NULLS LAST
    ) = 1
)
SELECT *
FROM (SELECT site, id, name, position, team_code FROM loaded WHERE table_name = 'players')
LEFT JOIN (
    SELECT site, team_code, team_name, playoff, is_eastern FROM loaded WHERE table_name = 'teams'
) USING (site, team_code)
LEFT JOIN (
    SELECT site, id, g AS g_season, pts AS pts_season
    FROM fullest
    WHERE table_name = 'current_season_result'
) USING (site, id)
LEFT JOIN (
    SELECT site, id, g AS g_career, pts AS pts_career
    FROM fullest
    WHERE table_name = 'current_career_result'
) USING (site, id)
