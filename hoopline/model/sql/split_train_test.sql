SELECT
    entry_id,
    if(
        row_number() OVER (ORDER BY md5('42:' || entry_id), entry_id)
            <= (count(*) OVER () + 4) // 5,
        'test',
        'train'
    ) AS split
FROM player_stage
