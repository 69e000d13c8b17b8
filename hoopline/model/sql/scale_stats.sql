-- uses: finite_stats, split_train_test
SELECT
    entry_id,
    split,
    coalesce(
        COLUMNS('_season|_career')
            / nullif(stddev_samp(COLUMNS('_season|_career')) FILTER (split = 'train') OVER (), 0),
        0
    )
FROM finite_stats
JOIN split_train_test USING (entry_id)
