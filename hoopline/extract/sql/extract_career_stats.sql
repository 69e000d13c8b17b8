-- uses: current_page, page_row, page_cell, stat_row
SELECT
    site,
    path AS link,
    chosen.row_no IS NOT NULL AS has_row,
    coalesce(COLUMNS(stat_row.* EXCLUDE (fetch_id, row_no)), 0)
FROM current_page
LEFT JOIN (
    SELECT fetch_id, min(row_no) AS row_no
    FROM page_row
    JOIN page_cell USING (fetch_id, row_no)
    WHERE opens_footer AND cell = 'season' AND text = 'Career'
    GROUP BY fetch_id
) chosen USING (fetch_id)
LEFT JOIN stat_row USING (fetch_id, row_no)
WHERE kind = 'player'
