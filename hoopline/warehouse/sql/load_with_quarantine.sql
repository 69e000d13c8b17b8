-- uses: screened_row
SELECT table_name, site, outcome, count(*) AS n_rows FROM screened_row GROUP BY ALL
UNION ALL
SELECT table_name, site, 'duplicate', sum(n_copies - 1)::BIGINT
FROM screened_row
WHERE n_copies > 1
GROUP BY ALL
