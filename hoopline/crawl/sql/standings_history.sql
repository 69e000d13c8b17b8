-- uses: standings_line
SELECT
    site,
    team,
    version::INTEGER AS version,
    win,
    loss,
    min(fetched_at) AS first_seen,
    max(fetched_at) AS last_seen,
    count(*) AS n_fetches
FROM (
    SELECT *, sum(changed) OVER (PARTITION BY site, team ORDER BY fetched_at, fetch_id) AS version
    FROM (
        SELECT *, ([win, loss] IS DISTINCT FROM lag([win, loss]) OVER earlier)::INTEGER AS changed
        FROM standings_line
        WHERE win IS NOT NULL AND loss IS NOT NULL
        WINDOW earlier AS (PARTITION BY site, team ORDER BY fetched_at, fetch_id)
    )
)
GROUP BY ALL
