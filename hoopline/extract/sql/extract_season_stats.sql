-- uses: current_page, season_row, stat_row
SELECT
    site,
    path AS link,
    coalesce(contains(body, 'gamelog/2022'), false) AS in_season,
    chosen.row_no IS NOT NULL AS has_row,
    coalesce(COLUMNS(stat_row.* EXCLUDE (fetch_id, row_no)), 0)
FROM current_page
LEFT JOIN (FROM season_row WHERE season = 2022) chosen USING (fetch_id)
LEFT JOIN stat_row USING (fetch_id, row_no)
WHERE kind = 'player'
