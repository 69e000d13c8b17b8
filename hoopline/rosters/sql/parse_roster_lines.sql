WITH cell AS (
    SELECT DISTINCT
        line_id, site, team, link,
        trim(
            regexp_replace(
                COLUMNS(* EXCLUDE (line_id, scraped_at, site, team, link)), '<[^>]*>', '', 'g'
            ),
            E' \t\r\n'
        )
    FROM roster_lines
),
typed AS (
    SELECT
        *,
        CASE WHEN height SIMILAR TO '[0-9]{1,2}-[0-9]{1,2}' THEN height END AS feet_inches,
        CASE WHEN weight SIMILAR TO '[0-9]{1,18}' THEN weight::BIGINT END AS pounds,
        try_cast(regexp_extract(birth, '^[0-9]{4}') AS BIGINT) AS born,
        CASE
            WHEN exp = 'R' THEN 0.5
            WHEN exp SIMILAR TO '[0-9]+\.?[0-9]*|\.[0-9]+' THEN exp::DOUBLE
        END AS years,
        try_cast(regexp_extract(translate(guaranteed, '$,', ''), '^[0-9]{1,18}$') AS BIGINT)
            AS dollars
    FROM cell
)
SELECT
    line_id, site, team, link, name, number, pos,
    replace(feet_inches, '-', '.')::DOUBLE AS height,
    12 * split_part(feet_inches, '-', 1)::INTEGER + split_part(feet_inches, '-', 2)::INTEGER
        AS height_inches,
    pounds AS weight,
    born AS birth,
    2022 - born AS age,
    years AS exp,
    coalesce(dollars, 0) AS guaranteed,
    (
        len([
            text FOR text IN [typed.height, typed.weight, typed.birth, typed.exp, typed.guaranteed]
            IF text <> ''
        ])
        - list_count([length(feet_inches), pounds, born, years, dollars])
    )::INTEGER AS n_malformed
FROM typed
