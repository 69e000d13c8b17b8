-- Each fetch once, with what its URL says and the body of its page.
SELECT DISTINCT
    *,
    coalesce(status = 200 AND html IS NOT NULL, false) AS good,
    nullif(regexp_extract(url, '^https://([^/]+)/', 1), '') AS site,
    substr(url, length('https://' || site) + 1) AS path,
    CASE
        WHEN path = '/' THEN 'standings'
        WHEN path SIMILAR TO '/playoffs/[0-9]{4}\.html' THEN 'playoffs'
        WHEN path SIMILAR TO '/teams/[A-Z0-9]{3}/[0-9]{4}\.html' THEN 'roster'
        WHEN path SIMILAR TO '/contracts/[A-Z0-9]{3}\.html' THEN 'contracts'
        WHEN path SIMILAR TO '/players/[a-z0-9]/[a-z0-9]+\.html' THEN 'player'
        ELSE 'other'
    END AS kind,
    CASE WHEN kind IN ('roster', 'contracts') THEN left(split_part(path, '/', 3), 3) END AS team,
    CASE WHEN kind IN ('roster', 'playoffs') THEN left(right(path, 9), 4)::INTEGER END AS season,
    nullif(regexp_extract(html, '(?s)<body.*?(</body>|$)'), '') AS body
FROM site_pages
