SELECT
    site,
    team,
    name,
    win,
    in_playoff,
    count(amount) AS n_entries,
    coalesce(sum(amount), 0)::BIGINT AS payroll,
    median(amount::DOUBLE) AS median_guaranteed,
    max(amount) / nullif(payroll, 0) AS top_share,
    payroll / nullif(win, 0) AS cost_per_win
FROM team_stage
LEFT JOIN (
    SELECT site, team, coalesce(guaranteed, 0) AS amount FROM player_stage
) USING (site, team)
GROUP BY site, team, name, win, in_playoff
