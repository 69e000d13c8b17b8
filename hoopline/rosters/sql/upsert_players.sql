-- uses: latest_roster_lines, parse_roster_lines
WITH scraped AS (
    SELECT
        site,
        link AS id,
        coalesce(name, '0') AS name,
        team AS team_code,
        coalesce(birth, 0) AS birth_year,
        2022 - birth_year AS age,
        coalesce(number, '0') AS number,
        coalesce(pos, '0') AS position,
        guaranteed,
        coalesce(height, 0) AS height,
        coalesce(weight, 0) AS weight,
        coalesce(exp, 0) AS exp
    FROM parse_roster_lines
    SEMI JOIN latest_roster_lines USING (line_id)
)
SELECT *, 'kept' AS action FROM players ANTI JOIN scraped USING (site, id)
UNION ALL
SELECT *, 'updated' FROM scraped SEMI JOIN players USING (site, id)
UNION ALL
SELECT *, 'inserted' FROM scraped ANTI JOIN players USING (site, id)
