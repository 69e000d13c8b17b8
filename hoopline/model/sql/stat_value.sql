-- uses: finite_stats
-- One row per entry and statistic.
UNPIVOT finite_stats ON COLUMNS('_season|_career') INTO NAME stat VALUE value
