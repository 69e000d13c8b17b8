-- uses: current_page, page_cell
SELECT
    site,
    team,
    season,
    row_number() OVER (PARTITION BY fetch_id ORDER BY row_no)::INTEGER AS ord,
    max(href) FILTER (cell = 'player') AS link,
    max(link_text) FILTER (cell = 'player') AS name,
    max(text) FILTER (cell = 'number') AS number,
    max(text) FILTER (cell = 'pos') AS pos,
    max(replace(as_height, '-', '.')::DOUBLE) FILTER (cell = 'height') AS height,
    max(12 * split_part(as_height, '-', 1)::INTEGER + split_part(as_height, '-', 2)::INTEGER)
        FILTER (cell = 'height') AS height_inches,
    max(as_integer) FILTER (cell = 'weight') AS weight,
    max(try_cast(regexp_extract(csk, '^[0-9]{4}') AS BIGINT)) FILTER (cell = 'birth_date') AS birth,
    max(if(text = 'R', 0.5, as_decimal)) FILTER (cell = 'years_experience') AS exp
FROM current_page
JOIN page_cell USING (fetch_id)
WHERE kind = 'roster'
GROUP BY site, team, season, fetch_id, row_no
HAVING link IS NOT NULL AND pos IS NOT NULL
