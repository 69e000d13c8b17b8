"""Test crawl maintenance jobs on handwritten fetch logs."""

import re
from pathlib import Path

from hoopline.crawl import jobs
from hoopline.extract.jobs import extract_roster
from hoopline.sources import page_files
from hoopline.sources.tables import read_input
from tests.builders import (
    SITE,
    day,
    make_fetch,
    player_path,
    roster_row,
    small_league,
    standings_row,
)
from tests.comparison import assert_rows, final_plan


def test_failed_fetch_never_replaces_successful_fetch(spark, inputs):
    successful_fetch = make_fetch(2, "/", "", at=1, html="né")
    log = [
        make_fetch(1, "/", "a"),
        successful_fetch,
        successful_fetch,
        make_fetch(3, "/", "b", at=2, status=None),
    ]
    log += [
        make_fetch(4, "/gone", "", status=404),
        make_fetch(5, "", "", url="odd", html=""),
    ]
    expected = [
        (f"https://{SITE}/", SITE, "standings", 2, day(1), 2, 3, 2),
        ("odd", None, "other", 5, day(0), 0, 1, 1),
    ]
    assert_rows(jobs.current_pages(spark, inputs(site_pages=log)), expected)


def test_missing_pages_report_last_attempt_status(spark, inputs):
    log = [
        make_fetch(1, "/", standings_row("AAA", "Ants")),
        make_fetch(2, "/teams/AAA/2022.html", roster_row("doe") * 2),
        make_fetch(3, player_path("doe"), "", at=1, status=429),
        make_fetch(4, player_path("doe"), None, at=1, status=None),
    ]
    never_attempted = [("playoffs", 0, None, None), ("contracts", 0, None, None)]
    expected = [*never_attempted, ("player", 2, day(1), None)]
    assert_rows(
        jobs.missing_pages(spark, inputs(site_pages=log)).drop("url", "site"), expected
    )


def test_crawl_depth_follows_relative_links_within_site_and_absolute_links_across_sites(
    spark, inputs
):
    def make_links(*targets):
        return "".join(f'<a href="{target}">x</a>' for target in targets)

    log = [
        make_fetch(1, "/", make_links("/a", "/a", "/unsaved")),
        make_fetch(2, "/a", f"<!-- {make_links('/', 'https://far.example/b')} -->"),
        make_fetch(3, "", make_links("/c"), url="https://far.example/b"),
        make_fetch(4, "/c", make_links("/")),
    ]
    depths = dict(
        jobs.crawl_depth(spark, inputs(site_pages=log)).drop("kind").collect()
    )
    assert [depths[page["url"]] for page in log] == [0, 1, 2, None]


def test_reverted_standings_record_starts_new_version(spark, inputs, many_partitions):
    win_counts = ["1", "1", "n/a", "1", "2", "1"]
    log = [
        make_fetch(9 - n, "/", standings_row("AAA", "Ants", wins), n)
        for n, wins in enumerate(win_counts)
    ]
    history = jobs.standings_history(spark, inputs(site_pages=log + log[:1]))
    expected = [
        (1, 1, day(0), day(3), 3),
        (2, 2, day(4), day(4), 1),
        (3, 1, day(5), day(5), 1),
    ]
    assert_rows(history.drop("site", "team", "loss"), expected)


def test_change_detection_ignores_truncated_and_reordered_rosters(
    spark, inputs, many_partitions
):
    path = "/teams/AAA/2022.html"
    doe = roster_row("doe")
    poe = roster_row("poe")
    log = [
        make_fetch(1, path, "", at=0),
        make_fetch(2, path, doe + poe, at=1),
        make_fetch(3, path, "", at=2, html=f"<body>{doe}"),
        make_fetch(4, path, poe + doe + doe, at=3),
        make_fetch(5, path, poe, at=4),
    ]
    changes = jobs.roster_page_changes(spark, inputs(site_pages=log))
    expected = [(2, "doe", "joined"), (2, "poe", "joined"), (5, "doe", "left")]
    assert_rows(
        changes.select("fetch_id", "link", "change"),
        [(fetch_id, player_path(slug), change) for fetch_id, slug, change in expected],
    )


def test_ingestion_is_idempotent(spark, inputs, output):
    valid_fetch = make_fetch(1, "/", "ü\r\n")
    log = [
        valid_fetch,
        valid_fetch,
        make_fetch(2, "/", None),
        make_fetch(3, "/x", ""),
        make_fetch(4, "/", "", html="<p>"),
    ]
    data_dir = inputs(site_pages=log + log[-1:] * 500)
    jobs.ingest_saved_pages(spark, data_dir, output)
    counts = jobs.ingest_saved_pages(spark, data_dir, output).select(
        "outcome", "n_fetches"
    )
    assert_rows(
        counts,
        [(outcome, 1) for outcome in ("archived", "failed", "unknown_kind", "no_body")],
    )
    archived = read_input(spark, f"{output}/archive", "site_pages")
    assert_rows(archived.select("html"), [(valid_fetch["html"],)])
    assert "/day=2022-03-01/kind=standings/" in archived.inputFiles()[0]


def test_extraction_prunes_archive_partitions_by_page_kind(spark, inputs, output):
    data_dir = inputs(site_pages=small_league())
    jobs.ingest_saved_pages(spark, data_dir, output)
    from_archive = extract_roster(spark, f"{output}/archive")
    assert re.search(
        r"PartitionFilters: \[[^\]]*kind#\d+ = roster", final_plan(from_archive)
    )
    assert_rows(from_archive, extract_roster(spark, data_dir))


def test_page_files_round_trip_html_unchanged(spark, inputs, tmp_path):
    output_dir = str(tmp_path / "saved pages")
    expected = [
        (-1, None, "\ufeff a\r\nb\n\n"),
        (2, "https://s/?q=" + "x" * 5000, "同じ\x00"),
        (3000, "https://s/", "同じ\x00"),
    ]
    expected += [(4, "https://s/", "")]
    rows = [*expected, (5, "https://s/", None)]
    data_dir = inputs(
        pages=[dict(zip(("page_id", "url", "html"), row)) for row in rows]
    )
    page_files.write_page_files(read_input(spark, data_dir, "pages"), output_dir)
    assert_rows(jobs.read_page_files(spark, output_dir), expected)
    on_disk = {
        int(path.stem): path.read_bytes() for path in Path(output_dir).rglob("*.html")
    }
    assert on_disk == {page_id: html.encode() for page_id, _, html in expected}
