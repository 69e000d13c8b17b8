-- uses: logged_fetch, current_page, extract_standings, extract_roster
WITH needed AS (
    SELECT site, '/' AS path FROM logged_fetch WHERE site IS NOT NULL
    UNION
    SELECT site, '/playoffs/2022.html' FROM logged_fetch WHERE site IS NOT NULL
    UNION
    SELECT site, '/teams/' || team || '/2022.html' FROM extract_standings
    UNION
    SELECT site, '/contracts/' || team || '.html' FROM extract_standings
    UNION
    SELECT site, link FROM extract_roster SEMI JOIN extract_standings USING (site, team)
    WHERE season = 2022
)
SELECT
    url,
    nullif(regexp_extract(url, '^https://([^/]+)/', 1), '') AS site,
    CASE
        WHEN url SIMILAR TO 'https://[^/]+/' THEN 'standings'
        WHEN url SIMILAR TO 'https://[^/]+/playoffs/[0-9]{4}\.html' THEN 'playoffs'
        WHEN url SIMILAR TO 'https://[^/]+/teams/[A-Z0-9]{3}/[0-9]{4}\.html' THEN 'roster'
        WHEN url SIMILAR TO 'https://[^/]+/contracts/[A-Z0-9]{3}\.html' THEN 'contracts'
        WHEN url SIMILAR TO 'https://[^/]+/players/[a-z0-9]/[a-z0-9]+\.html' THEN 'player'
        ELSE 'other'
    END AS kind,
    count(fetch_id) AS n_failed,
    max(fetched_at) AS last_tried,
    last(status ORDER BY fetched_at, fetch_id) AS last_status
FROM (SELECT 'https://' || site || path AS url FROM needed EXCEPT SELECT url FROM current_page)
LEFT JOIN logged_fetch USING (url)
GROUP BY url
