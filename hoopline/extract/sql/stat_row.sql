-- uses: page_cell
-- The 16 statistics of every row, null where a cell is unreadable.
SELECT
    fetch_id,
    row_no,
    max(as_integer) FILTER (cell = 'g') AS g,
    max(as_integer) FILTER (cell = 'gs') AS gs,
    max(as_decimal) FILTER (cell = 'mp_per_g') AS mp,
    max(as_decimal) FILTER (cell = 'fg_pct') AS fgperc,
    max(as_decimal) FILTER (cell = 'fg3_pct') AS fg3perc,
    max(as_decimal) FILTER (cell = 'fg2_pct') AS fg2perc,
    max(as_decimal) FILTER (cell = 'efg_pct') AS efgperc,
    max(as_decimal) FILTER (cell = 'ft_pct') AS ftperc,
    max(as_decimal) FILTER (cell = 'orb_per_g') AS orb,
    max(as_decimal) FILTER (cell = 'drb_per_g') AS drb,
    max(as_decimal) FILTER (cell = 'ast_per_g') AS ast,
    max(as_decimal) FILTER (cell = 'stl_per_g') AS stl,
    max(as_decimal) FILTER (cell = 'blk_per_g') AS blk,
    max(as_decimal) FILTER (cell = 'tov_per_g') AS tov,
    max(as_decimal) FILTER (cell = 'pf_per_g') AS pf,
    max(as_decimal) FILTER (cell = 'pts_per_g') AS pts
FROM page_cell
GROUP BY fetch_id, row_no
