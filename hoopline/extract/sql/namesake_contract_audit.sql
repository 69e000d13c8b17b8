-- uses: build_players, contract_line
SELECT site, team, ord, name, link, guaranteed AS by_name, coalesce(amount, 0) AS by_link
FROM build_players
LEFT JOIN (
    SELECT site, link, last(guaranteed ORDER BY team_ord, row_no) AS amount
    FROM contract_line
    GROUP BY site, link
) USING (site, link)
WHERE by_name <> by_link
