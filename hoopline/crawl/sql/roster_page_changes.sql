-- uses: logged_fetch, page_cell
WITH listed AS (
    SELECT DISTINCT fetch_id, href AS link
    FROM (FROM page_cell WHERE cell = 'player' AND href IS NOT NULL)
    SEMI JOIN (FROM page_cell WHERE cell = 'pos') USING (fetch_id, row_no)
),
later AS (
    SELECT *, lag(fetch_id) OVER (PARTITION BY url ORDER BY fetched_at, fetch_id) AS earlier_id
    FROM logged_fetch
    WHERE good AND kind = 'roster' AND ends_with(body, '</body>')
    QUALIFY earlier_id IS NOT NULL
),
sides AS (
    SELECT later.fetch_id, link, 'joined' AS change FROM later JOIN listed USING (fetch_id)
    UNION ALL
    SELECT later.fetch_id, link, 'left' FROM later JOIN listed ON listed.fetch_id = earlier_id
)
SELECT fetch_id, link, site, team, season, fetched_at, any_value(change) AS change
FROM sides
JOIN later USING (fetch_id)
GROUP BY ALL
HAVING count(*) = 1
