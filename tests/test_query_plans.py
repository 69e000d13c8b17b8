"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from hoopline.model.jobs import scale_stats, split_train_test
from hoopline.reports import jobs as reports
from hoopline.sources.tables import read_input
from tests.builders import changed_settings
from tests.comparison import final_plan


@pytest.fixture(autouse=True)
def as_if_large(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with changed_settings(spark, settings):
        yield


@pytest.fixture
def fetches(spark, small_data):
    return read_input(spark, small_data, "site_pages")


@pytest.mark.parametrize(
    "job", [reports.top_guaranteed_by_position, reports.scouting_targets]
)
def test_window_group_limit_is_applied_before_shuffle(spark, small_data, job):
    assert re.search(r"WindowGroupLimit .*Partial", final_plan(job(spark, small_data)))


@pytest.mark.parametrize("job", [split_train_test, scale_stats])
def test_splitting_and_scaling_avoid_shuffle(spark, small_data, job):
    assert "Exchange" not in final_plan(job(spark, small_data))
