"""Test jobs against hand-computed results on synthetic data with ties, nulls and duplicates."""

import math

import pytest

from hoopline.crawl.jobs import markup_profile
from hoopline.experiments import jobs as experiments
from hoopline.model import jobs as model
from hoopline.reports import jobs as reports
from hoopline.rosters.jobs import latest_roster_lines
from tests.builders import (
    day,
    make_fetch,
    make_roster_line,
    player_path,
    html_row,
    write_inputs,
)
from tests.comparison import assert_rows

NAN, INF = math.nan, math.inf


def make_rows(columns: str, *rows: tuple) -> list[dict]:
    return [
        {"site": "s"} | dict(zip(columns.split(), row, strict=True)) for row in rows
    ]


TABLES = {
    "teams": make_rows(
        "team_code team_name wins loss playoff is_eastern",
        *[("A", "Ants", 6, 2, 0, 1)] * 2,
        ("B", "Bees", 6, 2, 1, 1),
        ("C", "Cats", 6, 4, None, 1),
        ("D", "Dogs", 0, 0, 1, 0),
        ("E", "Eels", None, 1, 1, 1),
    ),
    "players": make_rows(
        "id name team_code position exp guaranteed",
        *[("a", "Ann", "A", "C", NAN, 40)] * 2,
        ("b", "Ann", "A", "C", 2.0, 40),
        ("c", None, "B", "c", 1.0, 40),
        ("d", "Dee", None, None, 1.0, None),
        ("e", "Eve", "B", "C", 1.0, 99),
        (None, "Nil", "A", "C", 1.0, 99),
    ),
    "current_career_result": make_rows(
        "id g pts",
        *[("a", 5, 1.0)] * 2,
        ("b", 5, 2.0),
        ("c", 7, 3.0),
        ("c", 8, INF),
        ("d", 0, 1.0),
        (None, 1, 1.0),
    ),
    "current_season_result": make_rows(
        "id g pts",
        ("a", 2, 3.0),
        ("a", 2, 2.5),
        ("b", 1, 4.0),
        ("c", 1, 2.0),
        ("d", 1, 9.0),
    ),
    "team_stage": make_rows(
        "team name win in_playoff",
        ("A", "Ants", 4, 1),
        ("B", None, 0, None),
        ("C", "Cats", 2, 0),
    ),
    "player_stage": make_rows(
        "entry_id team link name pos playoff is_eastern age guaranteed pts_career g_season",
        (1, "A", "a", "bo", "C", 1, 1, 25, 10, NAN, 2),
        (2, "A", "a", "Zoe", "C", None, None, 26, 30, 9.0, 4),
        (3, "B", None, None, None, None, 0, 20, None, 1.0, 6),
        (4, "X", "x", "Zoe", "C", 1, 0, 21, 2, 0.0, None),
    ),
    "holdout_log": make_rows(
        "log_id run_id id label prediction probability",
        *[(1, 1, "a", 1, 1.0, 0.8)] * 2,
        (2, 1, "b", 0, 0.0, 0.8),
        (3, 1, "c", 0, 1.0, 0.2),
        (4, 1, None, 0, 0.0, NAN),
        (5, 2, "c", -1, 1.0, 0.5),
        (6, 2, "a", 1, NAN, 0.5),
    ),
    "roster_lines": [
        *[make_roster_line(3, "doe", "BBB", 1)] * 2,
        make_roster_line(2, "doe", "AAA", 1, name="Doe", guaranteed="$1"),
        make_roster_line(9, "poe", "AAA", 0, name=" Poe"),
        make_roster_line(1, None, "AAA"),
    ],
    "site_pages": [
        make_fetch(
            1, player_path("a"), html_row(g=".5", x="<b> </b>") + html_row(g="1,0")
        ),
        make_fetch(2, player_path("b"), html_row(outdated="1")),
        make_fetch(3, player_path("b"), None, html="no body"),
        make_fetch(4, "/about.html", html_row(g="1")),
    ],
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = write_inputs(tmp_path_factory.mktemp("worked"), TABLES)
    return (
        lambda job, *columns: job(spark, data_dir).select(*columns or "*").drop("site")
    )


def test_top_guaranteed(run):
    expected = [
        (1, "Ann", 5.0, 2.0, 40),
        (2, "Ann", 5.0, NAN, 40),
        (3, None, 7.0, 1.0, 40),
    ]
    expected += [(4, None, 8.0, 1.0, 40), (5, "Dee", 0.0, 1.0, None)]
    assert_rows(
        run(reports.top_guaranteed, "place", "name", "g", "exp", "guaranteed"), expected
    )


def test_top_guaranteed_by_position(run):
    expected = [
        ("C", 1, 5.0, 2.0),
        ("C", 2, 5.0, NAN),
        ("c", 1, 7.0, 1.0),
        ("c", 2, 8.0, 1.0),
    ]
    actual_df = run(reports.top_guaranteed_by_position, "position", "place", "g", "exp")
    assert_rows(actual_df, [*expected, (None, 1, 0.0, 1.0)])


def test_guarantee_ranking(run):
    expected = [
        (1, 5.0, 40, 0.25),
        (2, 5.0, 80, 0.5),
        (3, 7.0, 120, 0.75),
        (4, 8.0, 160, 1.0),
    ]
    actual_df = run(
        reports.guarantee_ranking, "place", "g", "running_total", "running_share"
    )
    assert_rows(actual_df, [*expected, (5, 0.0, 160, 1.0)])


def test_team_payroll(run):
    expected = [
        ("A", "Ants", 4, 1, 2, 40, 20.0, 0.75, 10.0),
        ("B", None, 0, None, 1, 0, 0.0, None, None),
        ("C", "Cats", 2, 0, 0, 0, None, None, 0.0),
    ]
    assert_rows(run(reports.team_payroll), expected)


def test_payroll_rollup(run):
    expected = [
        ("position", 1, "C", 1, 1, 10, 1.0),
        ("position", None, "C", 1, 1, 30, 0.0),
        ("position", 0, None, 1, 0, 0, 0.0),
        ("position", 0, "C", 1, 1, 2, 1.0),
        ("conference", 1, None, 1, 1, 10, 1.0),
        ("conference", None, None, 1, 1, 30, 0.0),
        ("conference", 0, None, 2, 1, 2, 0.5),
        ("site", None, None, 4, 2, 42, 0.5),
        ("all", None, None, 4, 2, 42, 0.5),
    ]
    assert_rows(run(reports.payroll_rollup), expected)


def test_scouting_targets(run):
    expected = [
        ("B", 1, "C", 1, "bo", "A", 0.0, 10),
        ("B", 2, "C", 4, "Zoe", "X", 0.0, 2),
    ]
    assert_rows(run(reports.scouting_targets), expected)


def test_conference_table(run):
    expected = [
        (1, "A", 6, 2, 0, 1, 0.75, True, False),
        (1, "B", 6, 2, 1, 1, 0.75, True, True),
        (1, "C", 6, 4, None, 3, 0.6, False, None),
        (0, "D", 0, 0, 1, 1, None, True, True),
    ]
    assert_rows(run(reports.conference_table), expected)


def test_season_vs_career(run):
    expected = [("a", 2, 3.0, 5, 1.0, 2.0, 1), ("b", 1, 4.0, 5, 2.0, 2.0, 1)]
    assert_rows(
        run(reports.season_vs_career), [*expected, ("c", 1, 2.0, 7, 3.0, -1.0, 3)]
    )


def test_stage_profile(run):
    expected = [
        ("team_stage", "name", 3, 6, 1, 0, 0, None, None),
        ("team_stage", "loss", 3, 6, 3, 0, 0, None, None),
        ("player_stage", "name", 4, 48, 1, 0, 0, None, None),
        ("player_stage", "entry_id", 4, 48, 0, 0, 0, None, None),
        ("player_stage", "pts_career", 4, 48, 0, 1, 1, 0.0, 9.0),
    ]
    profile = run(reports.stage_profile)
    assert_rows(
        profile.filter(profile.column_name.isin([row[1] for row in expected])), expected
    )


def test_stage_consistency_check(run):
    expected = [("A", "playoff_differs", 1), ("A", "mixed_conference", 2)]
    expected += [("C", "no_players", 0), ("X", "no_team", 1)]
    assert_rows(run(reports.stage_consistency_check), expected)


def test_confusion_matrix(run):
    expected = [(1, 0, 0, 2), (1, 0, 1, 1), (1, 1, 0, 0), (1, 1, 1, 1)]
    expected += [(2, 0, 0, 0), (2, 0, 1, 0), (2, 1, 0, 0), (2, 1, 1, 0)]
    assert_rows(run(experiments.confusion_matrix), expected)


def test_threshold_curve(run):
    expected = [
        (1, 0.8, 1, 1, 0.5, 1.0, 0.5, 0.75),
        (1, 0.2, 1, 2, 1 / 3, 1.0, 1.0, 0.75),
    ]
    assert_rows(
        run(experiments.threshold_curve),
        [*expected, (2, 0.5, 1, 0, 1.0, 1.0, None, None)],
    )


def test_scores_by_position(run):
    expected = [(1, "C", 2, 2, 1.0), (1, "c", 1, 0, 0.0), (1, None, 1, 1, 1.0)]
    assert_rows(run(experiments.scores_by_position), expected)


def test_team_playoff_vote(run):
    expected = [(1, "A", 2, 1, 0, 0), (1, "B", 1, 1, 1, 1), (2, "B", 1, 1, 1, 1)]
    assert_rows(run(experiments.team_playoff_vote), expected)


def test_markup_profile(run):
    expected = [("player", "g", 1, 0.5, 2, 0, 1), ("player", "x", 1, 0.5, 1, 1, 0)]
    assert_rows(run(markup_profile), expected)


def test_position_scores(run):
    expected = [(1, "C", 3, 0.0), (2, "C", 3, 1.0), (3, "0", 1, 0.0), (4, "C", 3, -1.0)]
    assert_rows(
        run(model.position_scores, "entry_id", "pos", "n_peers", "g_score"), expected
    )


def test_playoff_stat_gaps(run):
    expected = [("g_season", 2, 2, 1.0, 5.0, -4 / math.sqrt(20 / 3))]
    expected += [("g_career", 2, 2, 0.0, 0.0, None)]
    assert_rows(
        run(model.playoff_stat_gaps).filter("stat IN ('g_season', 'g_career')"),
        expected,
    )


def test_one_hot_positions(run):
    expected = [
        (3, "is_0", 1, 1),
        (3, "is_C", 2, 0),
        (4, "is_0", 1, 0),
        (4, "is_C", 2, 1),
    ]
    assert_rows(run(model.one_hot_positions).filter("entry_id >= 3"), expected)


def test_split_by_name(run):
    expected = [(2, "Zoe", 1, "train"), (4, "Zoe", 2, "train"), (1, "bo", 3, "train")]
    assert_rows(run(model.split_by_name), [*expected, (3, None, 4, "test")])


def test_latest_roster_lines(run):
    expected = [("doe", 3, day(1), "BBB", None, None, 2, 2)]
    expected += [("poe", 9, day(0), "AAA", " Poe", None, 1, 1)]
    assert_rows(run(latest_roster_lines), expected)
