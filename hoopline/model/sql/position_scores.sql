-- uses: finite_stats
SELECT
    entry_id,
    pos,
    count(*) OVER peers AS n_peers,
    coalesce(
        (COLUMNS('(.*)_season') - avg(COLUMNS('(.*)_season')) OVER peers)
            / nullif(stddev_samp(COLUMNS('(.*)_season')) OVER peers, 0),
        0
    ) AS "\1_score"
FROM finite_stats
WINDOW peers AS (PARTITION BY pos)
