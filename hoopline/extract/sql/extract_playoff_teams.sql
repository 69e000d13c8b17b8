-- uses: current_page, page_cell
SELECT site, season, link_text AS name, count(*) AS n_rows
FROM current_page
JOIN page_cell USING (fetch_id)
WHERE kind = 'playoffs' AND cell = 'team' AND anchor IS NOT NULL
GROUP BY ALL
