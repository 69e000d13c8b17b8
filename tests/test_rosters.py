"""Tests for the roster feed: team history, upserts, archiving and approximate distinct counts."""

import pytest

from hoopline.rosters import archive, jobs, lines
from hoopline.sources.tables import read_input
from tests.builders import SITE, day, make_roster_line
from tests.comparison import assert_rows, connect


def test_returning_to_a_team_starts_a_new_stint(spark, inputs, many_partitions):
    feed = [
        make_roster_line(4, "doe", "AAA", 0),
        make_roster_line(1, "doe", "AAA", 1),
        make_roster_line(2, "doe", "BBB", 2),
    ]
    feed += [
        make_roster_line(3, "doe", "AAA", 2),
        make_roster_line(5, None, "AAA"),
        feed[0],
    ]
    stints = jobs.player_team_history(spark, inputs(roster_lines=feed)).drop(
        "site", "link"
    )
    expected = [(1, "AAA", day(0), day(2), 2), (2, "BBB", day(2), day(2), 1)]
    assert_rows(stints, [*expected, (3, "AAA", day(2), None, 1)])


def test_repeated_upsert_changes_only_action_column(spark, inputs, output):
    existing_players = [
        {"site": SITE, "id": key, "name": "Old"} for key in ("doe", "doe", None, None)
    ]
    feed = [
        make_roster_line(1, "doe", "AAA", name="Early"),
        make_roster_line(2, "doe", "BBB", birth="2000"),
    ]
    data_dir = inputs(
        players=existing_players,
        roster_lines=[*feed, make_roster_line(3, "poe", "AAA", name=" <b>Poe</b>")],
    )
    table = lines.store_players(read_input(spark, data_dir, "players"), output)
    expected_existing = [
        ("doe", "0", 22, "updated"),
        *[(None, "Old", None, "kept")] * 2,
    ]
    for action in ("inserted", "updated"):
        lines.upsert_lines(table, read_input(spark, data_dir, "roster_lines"), 2022)
        merged = table.read().select("id", "name", "age", "action")
        assert_rows(merged, [*expected_existing, ("poe", "Poe", 2022, action)])


def test_append_batch_preserves_existing_files(spark, output):
    archive.append_batch(
        spark.sql("SELECT 'AAA' AS team, 1 AS playoff"), output, "first"
    )
    existing_files = set(archive.read_archive(spark, output).inputFiles())
    for _ in range(2):
        archive.append_batch(
            spark.sql("SELECT '00' AS number, 'BBB' AS team"), output, "second"
        )
    archive_df = archive.read_archive(spark, output)
    assert existing_files < set(archive_df.inputFiles())
    assert_rows(
        archive_df.select("team", "playoff", "number"),
        [("AAA", 1, None), ("BBB", None, "00")],
    )
    with pytest.raises(ValueError, match="college"):
        archive.append_batch(spark.sql("SELECT 'x' AS college"), output, "third")


def test_distinct_players_estimate_is_within_tolerance(spark, inputs):
    feed = [
        make_roster_line(n, f"p{n % 9001}", "AAA", n % 17, site=f"s{n % 2}")
        for n in range(40_000)
    ]
    edge_cases = [
        *feed[:500],
        make_roster_line(-1, None, "AAA", -9),
        make_roster_line(-2, "", "AAA", 40),
    ]
    data_dir = inputs(roster_lines=feed + edge_cases)
    exact_counts = connect(data_dir).execute("""
        SELECT grain, coalesce(period, min(day)), count(*), count(DISTINCT (site, link))
        FROM (
            SELECT *, unnest(['day', 'week', 'all']) AS grain,
                unnest([day, date_trunc('week', day)::DATE, NULL]) AS period
            FROM (SELECT *, scraped_at::DATE AS day FROM roster_lines WHERE link IS NOT NULL)
        )
        GROUP BY grain, period
        """)
    estimates = sorted(jobs.distinct_players_estimate(spark, data_dir).collect())
    for estimate, expected in zip(
        estimates, sorted(exact_counts.fetchall()), strict=True
    ):
        assert estimate[:3] == expected[:3]
        assert estimate.n_players == pytest.approx(expected[3], rel=0.03)
