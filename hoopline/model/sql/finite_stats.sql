-- Each entry's 32 statistics as doubles, with missing and non-finite values as 0.
SELECT
    entry_id,
    coalesce(pos, '0') AS pos,
    if(isfinite(COLUMNS('_season|_career')::DOUBLE), COLUMNS('_season|_career'), 0)::DOUBLE
FROM (SELECT * EXCLUDE (in_season) FROM player_stage)
