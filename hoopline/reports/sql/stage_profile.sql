WITH cell AS (
    SELECT 'team_stage' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM team_stage)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'player_stage', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM player_stage)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
)
SELECT
    table_name,
    column_name,
    count(*) AS n_rows,
    (count(*) OVER (PARTITION BY table_name))::INTEGER AS n_cols,
    count(*) FILTER (text IS NULL) AS n_null,
    count(*) FILTER (NOT isfinite(value)) AS n_non_finite,
    count(*) FILTER (value = 0) AS n_zero,
    min(value) FILTER (isfinite(value)) AS min_value,
    max(value) FILTER (isfinite(value)) AS max_value
FROM (
    SELECT *, CASE
        WHEN column_name
            NOT IN ('entry_id', 'site', 'team', 'name', 'link', 'number', 'pos', 'in_season')
            THEN text::DOUBLE
    END AS value
    FROM cell
)
GROUP BY table_name, column_name
