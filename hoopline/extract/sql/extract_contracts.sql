-- uses: contract_line
SELECT site, name, team, link, guaranteed, count(*) OVER (PARTITION BY site, name) AS n_lines
FROM contract_line
QUALIFY row_number() OVER (PARTITION BY site, name ORDER BY team_ord DESC, row_no DESC) = 1
