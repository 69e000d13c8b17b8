-- uses: current_page, page_row, page_cell, season_row
WITH line AS (
    SELECT fetch_id, row_no, kind
    FROM current_page
    JOIN page_cell USING (fetch_id)
    GROUP BY ALL
    HAVING CASE kind
        WHEN 'standings'
            THEN bool_or(cell = 'payroll_text' AND href SIMILAR TO '/contracts/[A-Z0-9]{3}\.html')
        WHEN 'roster' THEN bool_or(cell = 'player' AND href IS NOT NULL) AND bool_or(cell = 'pos')
        WHEN 'contracts'
            THEN bool_or(cell = 'player' AND href IS NOT NULL AND NOT starts_with(content, '<em>'))
    END
    UNION
    SELECT fetch_id, row_no, 'player' FROM season_row WHERE season = 2022
    UNION
    SELECT fetch_id, min(row_no), 'player'
    FROM current_page
    JOIN page_row USING (fetch_id)
    JOIN page_cell USING (fetch_id, row_no)
    WHERE kind = 'player' AND opens_footer AND cell = 'season' AND text = 'Career'
    GROUP BY fetch_id
),
expected AS (
    SELECT fetch_id, row_no, unnest(CASE kind
        WHEN 'standings' THEN ['wins', 'losses']
        WHEN 'roster' THEN ['height', 'weight', 'years_experience']
        WHEN 'contracts' THEN ['remain_gtd']
        ELSE [
            'g', 'gs', 'mp_per_g', 'fg_pct', 'fg3_pct', 'fg2_pct', 'efg_pct', 'ft_pct', 'orb_per_g',
            'drb_per_g', 'ast_per_g', 'stl_per_g', 'blk_per_g', 'tov_per_g', 'pf_per_g', 'pts_per_g'
        ]
    END) AS cell
    FROM line
)
SELECT url, row_no, cell, if(text IS NULL, 'missing', 'malformed') AS problem, text
FROM expected
JOIN current_page USING (fetch_id)
LEFT JOIN page_cell USING (fetch_id, row_no, cell)
WHERE text IS DISTINCT FROM '' AND CASE
    WHEN cell IN ('wins', 'losses', 'weight', 'g', 'gs') THEN as_integer IS NULL
    WHEN cell = 'height' THEN as_height IS NULL
    WHEN cell = 'remain_gtd' THEN as_money IS NULL
    WHEN cell = 'years_experience' AND text = 'R' THEN false
    ELSE as_decimal IS NULL
END
