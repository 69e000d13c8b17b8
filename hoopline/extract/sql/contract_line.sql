-- uses: current_page, page_cell, extract_standings
SELECT
    site,
    player.link_text AS name,
    team,
    player.href AS link,
    coalesce(money.as_money, 0) AS guaranteed,
    team_ord,
    row_no
FROM current_page
JOIN extract_standings USING (site, team)
JOIN (FROM page_cell WHERE cell = 'player') player USING (fetch_id)
LEFT JOIN (FROM page_cell WHERE cell = 'remain_gtd') money USING (fetch_id, row_no)
WHERE kind = 'contracts' AND player.anchor IS NOT NULL AND NOT starts_with(player.content, '<em>')
