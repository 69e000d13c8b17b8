SELECT
    *,
    pts_season - pts_career AS gain,
    rank() OVER (PARTITION BY site ORDER BY pts_season - pts_career DESC) AS place
FROM (
    SELECT DISTINCT ON (site, id) site, id, g AS g_season, pts AS pts_season
    FROM current_season_result
    WHERE g > 0 AND isfinite(pts)
    ORDER BY g DESC, pts DESC
)
JOIN (
    SELECT DISTINCT ON (site, id) site, id, g AS g_career, pts AS pts_career
    FROM current_career_result
    WHERE g > 0 AND isfinite(pts)
    ORDER BY g DESC, pts DESC
) USING (site, id)
