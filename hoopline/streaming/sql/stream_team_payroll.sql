-- uses: latest_roster_lines, parse_roster_lines
SELECT site, team, count(*) AS n_players, sum(guaranteed)::BIGINT AS payroll
FROM parse_roster_lines
SEMI JOIN latest_roster_lines USING (line_id)
GROUP BY site, team
