"""Test extraction from handwritten pages. The malformed markup is synthetic."""

import pytest

from hoopline.extract import jobs
from tests.builders import (
    SITE,
    career_footer,
    conference_line,
    contract_row,
    make_fetch,
    player_link,
    player_path,
    roster_row,
    html_row,
    season_row,
    standings_row,
)
from tests.comparison import assert_rows

DOE, POE, ROE = map(player_path, ["doe", "poe", "roe"])


def test_invalid_roster_cell_does_not_shift_other_columns(spark, inputs):
    page = (
        html_row(player="PLAYER", pos="POS")
        + roster_row("doe", height=None, weight="210 lb", born="TBD")
        + html_row(player=player_link("hurt"), note="injured")
        + roster_row("doe", number=None, pos="", height="6-10", years_experience="12")
    )
    roster = jobs.extract_roster(
        spark, inputs(site_pages=[make_fetch(1, "/teams/AAA/2020.html", page)])
    )
    expected = [
        (SITE, "AAA", 2020, 1, DOE, "Doe", "00", "PG", None, None, None, None, 0.5),
        (SITE, "AAA", 2020, 2, DOE, "Doe", None, "", 6.1, 82, 210, 2000, 12.0),
    ]
    assert_rows(roster, expected)


def test_conference_is_parsed_only_from_line_after_trailing_league_link(spark, inputs):
    mid_line_link = (
        '<a href="/leagues/1.html">League</a> | <a href="/">Home</a>\nEastern\n'
    )
    pages = {
        "AAA": mid_line_link + conference_line("Western") + "Eastern",
        "BBB": "<a href='/leagues/1.html'>League</a>\r\nEastern",
        "CCC": conference_line("eastern"),
        "DDD": mid_line_link,
    }
    fetches = [
        make_fetch(n, f"/teams/{team}/2022.html", pages[team])
        for n, team in enumerate(pages)
    ]
    flags = jobs.conference_flag(spark, inputs(site_pages=fetches)).select(
        "team", "is_eastern"
    )
    assert_rows(flags, [("AAA", 0), ("BBB", 1), ("CCC", 0), ("DDD", None)])


@pytest.fixture
def player_pages(inputs):
    doe_page = (
        season_row("doe", 2021, g="10", pts_per_g="4", team_id="AAA")
        + season_row(
            "doe", g="30", gs="", fg_pct=".456", pts_per_g="<strong>8</strong>"
        )
        + season_row("doe", g="12")
        + html_row(season="Career", g="1")
        + career_footer("1 season", g="2")
        + career_footer(g="40", gs="4.5", fg_pct=None)
        + career_footer(g="3")
    )
    fetches = [
        make_fetch(1, DOE, doe_page),
        make_fetch(2, POE, season_row("doe")),
        make_fetch(3, ROE, "", html=""),
    ]
    return inputs(site_pages=fetches)


def test_season_stats_use_first_row_matching_player(spark, player_pages):
    stats = jobs.extract_season_stats(spark, player_pages)
    expected = [
        (DOE, True, True, 30, 0, 0.456, 8.0),
        (POE, True, False, 0, 0, 0.0, 0.0),
        (ROE, False, False, 0, 0, 0.0, 0.0),
    ]
    assert_rows(
        stats.select("link", "in_season", "has_row", "g", "gs", "fgperc", "pts"),
        expected,
    )


def test_career_stats_use_first_footer_starting_with_career_row(spark, player_pages):
    stats = jobs.extract_career_stats(spark, player_pages).select(
        "link", "has_row", "g", "gs"
    )
    assert_rows(stats, [(DOE, True, 40, 0), (POE, False, 0, 0), (ROE, False, 0, 0)])


def test_season_totals_reconcile_with_career_stats(spark, player_pages):
    seasons = jobs.season_history(spark, player_pages).select(
        "season", "team", "n_rows", "g"
    )
    assert_rows(seasons, [(2021, "AAA", 1, 10), (2022, None, 2, 30)])
    reconciliation = jobs.career_games_check(spark, player_pages)
    assert_rows(reconciliation, [(SITE, DOE, 40, 2.0, 2, 40, 7.0, True)])


def test_invalid_cells_are_reported_with_row_number(spark, player_pages):
    report = jobs.malformed_cell_report(spark, player_pages).drop("url")
    assert_rows(report, [(6, "gs", "malformed", "4.5"), (6, "fg_pct", "missing", None)])


def test_contract_deduplication_keeps_last_row_in_standings_order(spark, inputs):
    waived = html_row(player=f"<em>{player_link('roe')}</em>", remain_gtd="$9")
    standings = [standings_row(team, team) for team in ("BBB", "AAA", "BBB")]
    data_dir = inputs(
        site_pages=[
            make_fetch(1, "/", "".join(standings)),
            make_fetch(
                2, "/contracts/AAA.html", contract_row("doe2", "", "Doe") + waived
            ),
            make_fetch(
                3,
                "/contracts/BBB.html",
                contract_row("doe", "$7") + html_row(player="Totals"),
            ),
            make_fetch(4, "/contracts/CCC.html", contract_row("doe", "$8")),
            make_fetch(
                5, "/teams/BBB/2022.html", roster_row("doe") + roster_row("roe")
            ),
        ]
    )
    last_contract = (SITE, "Doe", "AAA", player_path("doe2"), 0, 2)
    assert_rows(jobs.extract_contracts(spark, data_dir), [last_contract])
    assert_rows(
        jobs.namesake_contract_audit(spark, data_dir),
        [(SITE, "BBB", 1, "Doe", DOE, 0, 7)],
    )
