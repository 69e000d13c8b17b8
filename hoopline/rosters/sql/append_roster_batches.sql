SELECT 'stage' AS batch, site, team, playoff, name, link, pos, is_eastern FROM player_stage
UNION ALL BY NAME
SELECT 'scrape' AS batch, scraped_at, site, team, link, name, number, pos FROM roster_lines
