-- uses: logged_fetch
SELECT
    site,
    fetched_at::DATE AS day,
    count(*) AS n_fetches,
    count(*) FILTER (good) AS n_good,
    count(*) FILTER (status = 429) AS n_throttled,
    count(*) FILTER (status = 404) AS n_not_found,
    n_fetches - n_good - n_throttled - n_not_found AS n_other
FROM logged_fetch
GROUP BY site, day
