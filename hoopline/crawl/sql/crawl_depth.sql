-- uses: current_page, extract_links
WITH RECURSIVE step AS (
    SELECT link.url AS source, target.url AS target
    FROM extract_links link
    JOIN current_page target ON link.href = target.url
    UNION
    SELECT link.url, target.url
    FROM extract_links link
    JOIN current_page source USING (url)
    JOIN current_page target ON link.href = target.path AND source.site = target.site
),
reached (url, depth) USING KEY (url) AS (
    SELECT url, 0 FROM current_page WHERE kind = 'standings'
    UNION ALL
    SELECT DISTINCT target, depth + 1
    FROM reached
    JOIN step ON source = url
    WHERE target NOT IN (SELECT url FROM recurring.reached)
)
SELECT url, kind, depth
FROM current_page
LEFT JOIN reached USING (url)
