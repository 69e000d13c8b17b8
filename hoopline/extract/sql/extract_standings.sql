-- uses: standings_line, current_page
SELECT
    site,
    team,
    coalesce(name, '0') AS name,
    coalesce(win, 0) AS win,
    coalesce(loss, 0) AS loss,
    team_ord,
    fetched_at AS as_of
FROM standings_line
SEMI JOIN current_page USING (fetch_id)
