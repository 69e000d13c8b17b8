-- uses: logged_fetch
SELECT
    fetched_at::DATE AS day,
    kind,
    CASE
        WHEN NOT good THEN 'failed'
        WHEN kind = 'other' THEN 'unknown_kind'
        WHEN body IS NULL THEN 'no_body'
        ELSE 'archived'
    END AS outcome,
    count(*) AS n_fetches,
    count(DISTINCT url) AS n_urls
FROM logged_fetch
GROUP BY ALL
