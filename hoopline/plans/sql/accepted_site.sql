-- uses: build_teams, build_players
-- Extraction leaves no null key and no orphan, so only repeats and large values refuse a site.
SELECT site
FROM build_players
JOIN build_teams USING (site, team)
GROUP BY site
HAVING count(*) = count(DISTINCT link) AND max(greatest(guaranteed, win, loss)) <= 2147483647
