-- uses: player_line
SELECT
    site,
    link,
    stint::INTEGER AS stint,
    team,
    min(scraped_at) AS valid_from,
    lead(min(scraped_at)) OVER (PARTITION BY site, link ORDER BY stint) AS valid_to,
    count(*) AS n_lines
FROM (
    SELECT *, sum(moved::INTEGER) OVER (PARTITION BY site, link ORDER BY line_no) AS stint
    FROM (
        SELECT
            *,
            team IS DISTINCT FROM lag(team) OVER (PARTITION BY site, link ORDER BY line_no) AS moved
        FROM player_line
    )
)
GROUP BY site, link, stint, team
