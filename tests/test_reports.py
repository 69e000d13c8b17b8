"""Tests for reports and experiment scores against reference SQL, with ties, nulls and hot keys."""

import math
import random

import pytest

from hoopline.experiments import jobs as experiments
from hoopline.reports import jobs as reports
from tests.builders import day, write_inputs
from tests.comparison import assert_matches_sql

# Sample each column from a small value pool so that duplicate keys and ties are common.
SITES = ["hot", "hot", "hot", "a", "A"]
IDS = ["hot", "hot", "hot", None, "", *"abcdefghijklmnop"]
TEAMS = ["UNS", "UNS", "UNS", "AAA", "aaa", "BBB", "CCC"]
FLAGS = [0, 1, 1, None]
COUNTS = [None, 0, 1, 2, 25, 26]
AMOUNTS = [None, 0, 0, 5, 5, -3, 2**40, *range(10, 20)]
RATES = [None, math.nan, math.inf, -math.inf, 0.0, 0.25, 0.5, 1.0]
TEXTS = [None, "", "C", "C ", "PG", "pg", "PF", "SF", "SG", "é", "\U0001d49c", "\uff21"]


@pytest.fixture(scope="module")
def odd_tables(tmp_path_factory) -> str:
    rng = random.Random(7)

    def generate_rows(n, id_column=None, **choices):
        rows = [
            {name: rng.choice(pool) for name, pool in choices.items()} for _ in range(n)
        ]
        return (
            [row | {id_column: row_id} for row_id, row in enumerate(rows)]
            if id_column
            else rows
        )

    player_pools = {
        "site": SITES,
        "name": TEXTS,
        "age": COUNTS,
        "guaranteed": AMOUNTS,
        "exp": RATES,
    }
    flag_pools = {"playoff": FLAGS, "is_eastern": FLAGS}
    score_pools = {
        "label": [*FLAGS, -1],
        "prediction": [*RATES, 0.0, 1.0],
        "probability": RATES,
    }
    log = generate_rows(
        400, "log_id", run_id=[0, 1, 1, 2, 9], site=SITES, id=IDS, **score_pools
    )
    log.append({"log_id": -1, "run_id": 3, "site": "a"})
    team_keys = [
        {"site": site, "team": team}
        for site in ("hot", "a")
        for team in ("UNS", "AAA", "X")
    ]
    tables = {
        "teams": generate_rows(
            90,
            site=SITES,
            team_code=[*TEAMS, None],
            wins=COUNTS,
            loss=COUNTS,
            **flag_pools,
        ),
        "players": generate_rows(
            150, id=IDS, position=TEXTS, team_code=[*TEAMS, None], **player_pools
        ),
        "current_season_result": generate_rows(
            300, site=SITES, id=IDS, g=COUNTS, pts=RATES
        ),
        "current_career_result": generate_rows(
            200, site=SITES, id=IDS, g=COUNTS, pts=RATES
        ),
        "team_stage": [
            key | generate_rows(1, win=COUNTS, in_playoff=FLAGS)[0] for key in team_keys
        ],
        "player_stage": generate_rows(
            400,
            "entry_id",
            team=TEAMS,
            link=IDS,
            pos=TEXTS,
            pts_career=RATES,
            **player_pools,
            **flag_pools,
        ),
        "holdout_log": log + log[:50],
        "experiment_runs": generate_rows(5, "run_id", started_at=[day(0), day(1)]),
    }
    return write_inputs(tmp_path_factory.mktemp("odd"), tables)


@pytest.mark.parametrize(
    "job",
    [
        reports.top_guaranteed,
        reports.top_guaranteed_by_position,
        reports.guarantee_ranking,
        reports.team_payroll,
        reports.payroll_rollup,
        reports.scouting_targets,
        reports.conference_table,
        reports.season_vs_career,
        reports.stage_profile,
        reports.stage_consistency_check,
        experiments.confusion_matrix,
        experiments.binary_scores,
        experiments.experiment_leaderboard,
        experiments.threshold_curve,
        experiments.scores_by_position,
        experiments.team_playoff_vote,
    ],
)
def test_job_matches_reference_sql_on_edge_cases(
    spark, odd_tables, many_partitions, job
):
    assert_matches_sql(job(spark, odd_tables), job.__name__, odd_tables)


@pytest.mark.parametrize(
    "job", [reports.top_guaranteed, reports.top_guaranteed_by_position]
)
def test_top_guaranteed_handles_player_with_more_career_rows_than_limit(
    spark, inputs, job
):
    key = {"site": "s", "id": "doe"}
    careers = [key | {"g": games} for games in [None, *range(30, 0, -1), 1, 1]]
    data_dir = inputs(
        players=[key | {"age": age} for age in (20, 21)], current_career_result=careers
    )
    assert_matches_sql(job(spark, data_dir), job.__name__, data_dir)


@pytest.mark.parametrize("amount_of_the_rest", [5, 9])
def test_top_guaranteed_handles_many_duplicates_of_highest_paid_player(
    spark, inputs, amount_of_the_rest
):
    keys = [{"site": "s", "id": f"p{n}", "name": f"n{n}"} for n in range(30)]
    players = [keys[-1] | {"guaranteed": 9}] * 500
    players += [key | {"guaranteed": amount_of_the_rest} for key in keys]
    data_dir = inputs(players=players, current_career_result=keys)
    assert_matches_sql(
        reports.top_guaranteed(spark, data_dir), "top_guaranteed", data_dir
    )
