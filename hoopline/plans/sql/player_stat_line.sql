-- uses: extract_season_stats, extract_career_stats
SELECT *
FROM (
    SELECT site, link, in_season, COLUMNS(* EXCLUDE (site, link, in_season, has_row)) AS "\0_season"
    FROM extract_season_stats
)
JOIN (
    SELECT site, link, COLUMNS(* EXCLUDE (site, link, has_row)) AS "\0_career"
    FROM extract_career_stats
) USING (site, link)
