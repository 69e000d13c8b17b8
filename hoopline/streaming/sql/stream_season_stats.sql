-- uses: extract_season_stats, current_page
SELECT site, link, fetch_id, extract_season_stats.* EXCLUDE (site, link)
FROM extract_season_stats
JOIN (SELECT site, path AS link, fetch_id FROM current_page) USING (site, link)
