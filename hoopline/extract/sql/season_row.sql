-- uses: current_page, page_row
-- For each current player page and season, the first row that links to the player's game log.
SELECT fetch_id, season::INTEGER AS season, min(row_no) AS row_no, count(DISTINCT row_no) AS n_rows
FROM (
    SELECT
        fetch_id,
        row_no,
        unnest(regexp_extract_all(markup, game_log, 1)) || '.html' = path AS is_own,
        unnest(regexp_extract_all(markup, game_log, 2)) AS season
    FROM (
        SELECT
            *,
            '(?s)<a(?:\s[^>]*)?\shref=["'']([^"'']*)/gamelog/([0-9]{4})["''].*?</a' AS game_log
        FROM current_page
        JOIN page_row USING (fetch_id)
        WHERE kind = 'player'
    )
)
WHERE is_own
GROUP BY ALL
