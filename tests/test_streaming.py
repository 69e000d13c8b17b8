"""Tests for streaming jobs: checkpoint restarts, mid-batch failures, late data and duplicates."""

import itertools
import math
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from hoopline.schemas import INPUT_TABLES
from hoopline.sources import keyed_table
from hoopline.sources.keyed_table import KeyedTable
from hoopline.sources.scratch import get_shared_folder
from hoopline.streaming import jobs, pages, payroll, scoring
from hoopline.streaming.feeds import read_folder_stream
from tests.builders import (
    SITE,
    day,
    make_fetch,
    make_roster_line,
    player_path,
    playoff_row,
    season_row,
    standings_row,
    write_parquet_file,
)
from tests.comparison import assert_rows


@pytest.fixture
def deliver(spark, tmp_path, output):
    """Return a helper that writes an input file, catches up from the checkpoint and reads the sink."""
    file_ids = itertools.count()

    def run(start_stream, table, rows, *args):
        write_parquet_file(
            tmp_path / "landing" / f"{next(file_ids)}.parquet", table, rows
        )
        stream = read_folder_stream(
            spark, str(tmp_path / "landing"), INPUT_TABLES[table]
        )
        return start_stream(stream, output, *args).finished()

    return run


def test_newer_standings_page_replaces_teams_for_site(deliver):
    def process_fetches(*fetches):
        table = deliver(pages.follow_teams, "site_pages", list(fetches), 2022)
        return table.select("team", "in_playoff", "as_of")

    ants_row = standings_row("AAA", "Ants")
    bees_row = standings_row("BBB", "Bees")
    assert_rows(
        process_fetches(make_fetch(1, "/playoffs/2022.html", playoff_row("Bees"))), []
    )
    full_standings = make_fetch(2, "/", ants_row + bees_row, 2)
    assert_rows(
        process_fetches(full_standings), [("AAA", 0, day(2)), ("BBB", 1, day(2))]
    )
    late_standings = make_fetch(3, "/", ants_row, 1)
    newer_playoffs = make_fetch(4, "/playoffs/2022.html", playoff_row("Ants"))
    assert_rows(
        process_fetches(late_standings, newer_playoffs),
        [("AAA", 1, day(2)), ("BBB", 0, day(2))],
    )
    assert_rows(process_fetches(make_fetch(5, "/", "the league has closed", 3)), [])


def test_only_newer_successful_fetch_replaces_season_stats(deliver):
    def process_fetches(*fetches):
        table = deliver(pages.follow_season_stats, "site_pages", list(fetches), 2022)
        return table.select("fetch_id", "has_row", "g")

    doe_path = player_path("doe")
    poe_path = player_path("poe")
    process_fetches(
        make_fetch(1, doe_path, season_row("doe", g=9), 1),
        make_fetch(2, poe_path, season_row("poe"), 1),
    )
    second_batch = [
        make_fetch(3, doe_path, "old", 0),
        make_fetch(4, doe_path, "", 2, status=500),
        make_fetch(5, poe_path, "blank", 1),
    ]
    assert_rows(process_fetches(*second_batch), [(1, True, 9), (5, False, 0)])


def test_fetch_health_drops_late_duplicates(deliver):
    first_batch = [make_fetch(1, "/", ""), make_fetch(2, "/", None, 50, status=429)]
    deliver(pages.follow_fetch_health, "site_pages", first_batch)
    late_batch = [
        first_batch[0],
        make_fetch(3, "/", None, status=None),
        make_fetch(4, "", "", url="odd", status=404),
    ]
    expected = [
        (SITE, day(0).date(), 2, 1, 0, 0, 1),
        (SITE, day(50).date(), 1, 0, 1, 0, 0),
        (None, day(0).date(), 1, 0, 0, 1, 0),
    ]
    assert_rows(deliver(pages.follow_fetch_health, "site_pages", late_batch), expected)


def test_daily_scores_deduplicate_and_skip_invalid_records(deliver):
    def make_record(log_id, label, prediction):
        keys = {"log_id": log_id, "run_id": 1, "scored_at": day(0), "site": SITE}
        return keys | {"label": label, "prediction": prediction}

    invalid_records = [make_record(1, 1, math.nan), make_record(2, -1, 1.0)]
    table = deliver(scoring.follow_daily_scores, "holdout_log", invalid_records)
    assert_rows(table.drop("run_id", "day"), [(0, 0, 0, 0, 2, None)])
    second_batch = [*invalid_records, make_record(3, 1, 1.0), make_record(4, 0, 1.0)]
    table = deliver(scoring.follow_daily_scores, "holdout_log", second_batch)
    assert_rows(table.drop("run_id", "day"), [(0, 1, 0, 1, 2, 0.5)])


@pytest.mark.parametrize("writes_before_the_stop", [1, 2])
def test_payrolls_recover_from_mid_batch_failure(
    deliver, monkeypatch, writes_before_the_stop
):
    def process_lines(*lines):
        return deliver(payroll.follow_payrolls, "roster_lines", list(lines)).drop(
            "site"
        )

    process_lines(
        make_roster_line(1, "doe", "AAA", guaranteed="$5"),
        make_roster_line(2, "poe", "BBB", guaranteed="TBD"),
    )
    original_merge = KeyedTable.merge
    write_counter = itertools.count(1)

    def merge_then_fail(self, *args, **kwargs):
        original_merge(self, *args, **kwargs)
        if next(write_counter) == writes_before_the_stop:
            raise InterruptedError

    transfer_line = make_roster_line(3, "doe", "BBB", 2, guaranteed="$7")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "merge", merge_then_fail)
        process_lines(transfer_line)
    late_line = make_roster_line(4, "doe", "CCC", 1)
    null_key_line = make_roster_line(5, None, "DDD", guaranteed="$1")
    assert_rows(process_lines(transfer_line, late_line, null_key_line), [("BBB", 2, 7)])


def test_multi_file_table_is_streamed_in_place(spark, tmp_path, output):
    for file_id in range(4):
        path = tmp_path / "roster_lines.parquet" / f"{file_id}.parquet"
        write_parquet_file(
            path,
            "roster_lines",
            [make_roster_line(file_id, "doe", f"T{file_id}", guaranteed="1")],
        )
    assert_rows(
        jobs.stream_team_payroll(spark, str(tmp_path), output, 2), [(SITE, "T3", 1, 1)]
    )
    assert not list(tmp_path.rglob("landing"))


def test_single_file_stream_rejects_modified_file_but_accepts_new_files(
    spark, tmp_path, output
):
    table_path = tmp_path / "in put" / "roster_lines.parquet"
    lines = [make_roster_line(1, "doe", "AAA")]
    write_parquet_file(table_path, "roster_lines", lines)
    jobs.stream_team_payroll(spark, str(table_path.parent), output)
    write_parquet_file(
        table_path, "roster_lines", [*lines, make_roster_line(2, "poe", "AAA")]
    )
    with pytest.raises(ValueError, match="has changed"):
        jobs.stream_team_payroll(spark, str(table_path.parent), output)
    table_path.unlink()
    write_parquet_file(
        table_path / "later.parquet",
        "roster_lines",
        [make_roster_line(2, "poe", "AAA")],
    )
    assert_rows(
        jobs.stream_team_payroll(spark, str(table_path.parent), output),
        [(SITE, "AAA", 2, 0)],
    )


def test_micro_batches_clean_up_scratch_files_and_use_rocksdb_state_store(
    spark, tmp_path, output, monkeypatch
):
    listings = []
    list_folders = keyed_table.marked_folders
    monkeypatch.setattr(
        keyed_table,
        "marked_folders",
        lambda *args: listings.append(list_folders(*args)) or listings[-1],
    )
    for file_id in range(20):
        write_parquet_file(
            tmp_path / "log" / f"{file_id}.parquet",
            "site_pages",
            [make_fetch(file_id, "/", "")],
        )
    scratch_dir = Path(urlparse(get_shared_folder(spark)).path)
    initial_paths = set(scratch_dir.iterdir())
    fetches = read_folder_stream(
        spark, str(tmp_path / "log"), INPUT_TABLES["site_pages"], 1
    )
    streaming_table = pages.follow_fetch_health(fetches, output)
    assert_rows(streaming_table.finished().select("n_good"), [(20,)])
    assert streaming_table.query.lastProgress.batchId == 19 and not any(listings)
    assert set(scratch_dir.iterdir()) == initial_paths
    assert (
        "RocksDBStateStoreProvider"
        in Path(output, "checkpoint", "offsets", "19").read_text()
    )
