-- uses: load_row, primary_key_violations, foreign_key_violations
SELECT site, table_name, problem, sum(n_rows)::BIGINT AS n_rows
FROM (
    SELECT site, table_name, problem, n_rows FROM primary_key_violations
    UNION ALL
    SELECT site, table_name, 'orphan', n_rows FROM foreign_key_violations
    UNION ALL
    SELECT site, table_name, 'overflow', 1
    FROM load_row
    WHERE greatest(wins, loss, birth_year, age, guaranteed) > 2147483647
        OR least(wins, loss, birth_year, age, guaranteed) < -2147483648
)
GROUP BY ALL
