-- uses: current_page, season_row, page_cell, stat_row
SELECT
    site,
    path AS link,
    season_row.season,
    team_cell.text AS team,
    n_rows,
    coalesce(COLUMNS(stat_row.* EXCLUDE (fetch_id, row_no)), 0)
FROM current_page
JOIN season_row USING (fetch_id)
LEFT JOIN (FROM page_cell WHERE cell = 'team_id') team_cell USING (fetch_id, row_no)
LEFT JOIN stat_row USING (fetch_id, row_no)
