-- uses: extract_career_stats, season_history
SELECT
    site,
    link,
    career.g AS career_g,
    career.pts AS career_pts,
    count(seasons.g) AS n_seasons,
    coalesce(sum(seasons.g), 0)::BIGINT AS seasons_g,
    sum(seasons.g * seasons.pts) / nullif(seasons_g, 0) AS seasons_pts,
    career.g = seasons_g AS games_agree
FROM extract_career_stats career
LEFT JOIN season_history seasons USING (site, link)
WHERE has_row
GROUP BY site, link, career.g, career.pts
