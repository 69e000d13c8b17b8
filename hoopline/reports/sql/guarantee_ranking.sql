SELECT
    row_number() OVER richest_first AS place,
    *,
    (sum(coalesce(guaranteed, 0)) OVER richest_first)::BIGINT AS running_total,
    running_total / nullif(sum(guaranteed) OVER (), 0) AS running_share
FROM (
    SELECT DISTINCT site, name, position, g::DOUBLE AS g, exp, age, guaranteed
    FROM players
    JOIN current_career_result USING (site, id)
)
WINDOW richest_first AS (ORDER BY guaranteed DESC NULLS LAST, name, position, g, exp, age, site)
