-- uses: logged_fetch, page_cell
-- Each team's last line in every version of a standings page.
SELECT
    f.fetch_id,
    f.fetched_at,
    f.site,
    payroll.href[12:14] AS team,
    regexp_replace(payroll.title, ' Team Payroll$', '') AS name,
    wins.as_integer AS win,
    losses.as_integer AS loss,
    min(payroll.line_no) OVER (PARTITION BY f.fetch_id, payroll.href)::INTEGER AS team_ord
FROM (
    SELECT *, row_number() OVER (PARTITION BY fetch_id ORDER BY row_no) AS line_no
    FROM page_cell
    WHERE cell = 'payroll_text' AND href SIMILAR TO '/contracts/[A-Z0-9]{3}\.html'
) payroll
JOIN logged_fetch f USING (fetch_id)
LEFT JOIN (FROM page_cell WHERE cell = 'wins') wins USING (fetch_id, row_no)
LEFT JOIN (FROM page_cell WHERE cell = 'losses') losses USING (fetch_id, row_no)
WHERE f.kind = 'standings'
QUALIFY row_number() OVER (PARTITION BY f.fetch_id, payroll.href ORDER BY row_no DESC) = 1
