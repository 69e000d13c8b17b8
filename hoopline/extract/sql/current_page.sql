-- uses: logged_fetch
SELECT *
FROM logged_fetch
WHERE good
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
