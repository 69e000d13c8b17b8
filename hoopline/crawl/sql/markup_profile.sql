-- uses: current_page, page_cell
SELECT
    site,
    kind,
    cell,
    count(DISTINCT url) AS n_pages,
    n_pages / any_value(n_of_kind) AS page_share,
    count(*) AS n_cells,
    count(*) FILTER (text = '') AS n_blank,
    count(as_decimal) AS n_decimal
FROM (SELECT *, count(*) OVER (PARTITION BY site, kind) AS n_of_kind FROM current_page)
JOIN page_cell USING (fetch_id)
WHERE kind <> 'other'
GROUP BY site, kind, cell
