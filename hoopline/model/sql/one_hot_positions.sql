SELECT entry_id, 'is_' || category AS indicator, slot, (category = pos)::INTEGER AS value
FROM (
    SELECT *, unnest(found) AS category, generate_subscripts(found, 1)::INTEGER AS slot
    FROM (
        SELECT
            entry_id,
            coalesce(pos, '0') AS pos,
            (SELECT list_sort(list(DISTINCT coalesce(pos, '0'))) FROM player_stage) AS found
        FROM player_stage
    )
)
