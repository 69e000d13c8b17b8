SELECT
    entry_id,
    name,
    row_number() OVER (ORDER BY name NULLS LAST, entry_id) AS place,
    if(place > count(*) OVER () * 4 // 5, 'test', 'train') AS split
FROM player_stage
