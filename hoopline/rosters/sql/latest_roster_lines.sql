-- uses: player_line
SELECT
    site, link, line_id, scraped_at, team, name, guaranteed, n_lines,
    row_number() OVER (PARTITION BY site ORDER BY first_no) AS first_place
FROM player_line
JOIN (
    SELECT max(line_no) AS line_no, min(line_no) AS first_no, count(*) AS n_lines
    FROM player_line
    GROUP BY site, link
) USING (line_no)
