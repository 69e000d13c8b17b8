-- uses: logged_fetch, current_page
SELECT
    url, site, kind, fetch_id, fetched_at, length(html)::INTEGER AS n_chars, n_fetches, n_versions
FROM current_page
JOIN (
    SELECT url, count(*) AS n_fetches, count(DISTINCT html) FILTER (good) AS n_versions
    FROM logged_fetch
    GROUP BY url
) USING (url)
