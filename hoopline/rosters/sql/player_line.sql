-- Each line that names a player, once, numbered in the order of scraping.
SELECT *, row_number() OVER (ORDER BY scraped_at, line_id) AS line_no
FROM (SELECT DISTINCT * FROM roster_lines WHERE link IS NOT NULL)
