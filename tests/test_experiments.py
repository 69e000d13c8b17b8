"""Test that newly logged experiment runs are evaluated the same way as existing runs."""

import pytest

from hoopline.experiments import jobs
from hoopline.model.jobs import playoff_model
from hoopline.model.settings import ModelSettings
from hoopline.sources.tables import read_input


def test_logged_runs_appear_on_leaderboard_with_model_metrics(
    spark, small_data, output
):
    settings = ModelSettings(test_share=0.3, shuffle=False, n_components=3)
    jobs.log_experiment(spark, small_data, output)
    leaderboard = jobs.log_experiment(
        spark, small_data, output, "few components", settings
    )
    *existing, first, second = runs = sorted(leaderboard.collect())
    original = sorted(jobs.experiment_leaderboard(spark, small_data).collect())
    assert len(existing) == 10 and [run[:7] for run in existing] == [
        run[:7] for run in original
    ]
    assert first[:5] == (11, "run-11", 0.2, True, 10)
    assert second[:5] == (12, "few components", 0.3, False, 3)
    for new_run in (first, second):
        assert new_run.place == 1 + sum(
            (run.accuracy or 0) > new_run.accuracy for run in runs
        )

    expected = playoff_model(spark, small_data, settings=settings).first()
    assert (second.n, second.accuracy, second.f1) == (
        expected.n_test,
        expected.accuracy,
        expected.f1,
    )
    assert second.gain - first.gain == pytest.approx(second.accuracy - first.accuracy)
    log = read_input(spark, f"{output}/experiments", "holdout_log")
    assert log.select("log_id").distinct().count() == first.n + second.n
    assert log.join(read_input(spark, small_data, "holdout_log"), "log_id").isEmpty()
