-- uses: build_players, accepted_site
SELECT DISTINCT
    site,
    name,
    pos AS position,
    g_career::DOUBLE AS g,
    exp,
    age::INTEGER AS age,
    guaranteed::INTEGER AS guaranteed
FROM build_players
JOIN accepted_site USING (site)
