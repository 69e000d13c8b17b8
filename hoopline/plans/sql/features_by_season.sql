-- uses: backfill_roster_seasons, season_history
WITH played AS (
    SELECT
        site,
        link,
        season,
        COLUMNS(* EXCLUDE (site, link, season, team, n_rows)) AS "\0_season"
    FROM season_history
),
so_far AS (
    SELECT line.site, line.link, line.season, past.* EXCLUDE (site, link, season, team, n_rows)
    FROM (SELECT DISTINCT site, link, season FROM backfill_roster_seasons) line
    JOIN season_history past
        ON past.site = line.site AND past.link = line.link AND past.season <= line.season
),
career AS (
    SELECT
        site,
        link,
        season,
        count(*) AS n_seasons,
        sum(g)::BIGINT AS g_career,
        sum(gs)::BIGINT AS gs_career,
        sum(g * COLUMNS(* EXCLUDE (site, link, season, g, gs))) / nullif(sum(g), 0) AS "\0_career"
    FROM so_far
    GROUP BY site, link, season
)
SELECT
    line.* EXCLUDE (name),
    coalesce(n_seasons, 0) AS n_seasons,
    coalesce(COLUMNS(played.* EXCLUDE (site, link, season)), 0),
    coalesce(COLUMNS(career.* EXCLUDE (site, link, season, n_seasons)), 0)
FROM backfill_roster_seasons line
LEFT JOIN played USING (site, link, season)
LEFT JOIN career USING (site, link, season)
