WITH known AS (
    SELECT
        entry_id, site, team, playoff, name, link, number, pos,
        if(isfinite(height), height, NULL) AS height,
        weight, birth, age,
        if(isfinite(exp), exp, NULL) AS exp,
        is_eastern, in_season, guaranteed,
        CASE
            WHEN isfinite(COLUMNS('^[^i].*_(?:season|career)'))
                THEN COLUMNS('^[^i].*_(?:season|career)')
        END
    FROM player_stage
)
SELECT
    entry_id,
    site,
    team,
    coalesce(playoff, 0) AS playoff,
    coalesce(COLUMNS(['name', 'link', 'number', 'pos']), '0'),
    coalesce(COLUMNS(['height', 'weight', 'birth', 'age', 'exp', 'is_eastern']), 0),
    coalesce(in_season, false) AS in_season,
    coalesce(COLUMNS('^guaranteed|^[^i].*_(?:season|career)'), 0),
    (48 - list_count([UNPACK(COLUMNS(*)::VARCHAR)]))::INTEGER AS n_filled
FROM known
