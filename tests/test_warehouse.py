"""Tests for key validation and loading into the catalog and a database."""

import math
import os
from dataclasses import replace

import duckdb
import pytest
from hoopline.sources.jdbc import get_configured_database
from tests.builders import changed_settings

LONG_NAME = "Ω長" * 400


def make_team_row(site, team_code, **overrides):
    return {"site": site, "team_code": team_code, "wins": 1} | overrides


def make_player_row(site, player_id, team_code="AAA", **overrides):
    return {
        "site": site,
        "id": player_id,
        "team_code": team_code,
        "guaranteed": 2**31 - 1,
    } | overrides


def make_result_row(site, player_id, games=1, **overrides):
    return {"site": site, "id": player_id, "g": games} | overrides


@pytest.fixture
def leagues(inputs):
    """Create one site with valid edge cases and one for each key or type constraint violation."""
    sites = ["sound", "null key", "copies", "orphan", "overflow"]
    careers = [
        make_result_row("sound", "a"),
        make_result_row("sound", "a"),
        make_result_row("sound", "a ", 2, pts=math.inf),
    ]
    careers += [
        make_result_row("sound", "b"),
        make_result_row("sound", "c"),
        make_result_row("sound", None),
    ]
    return inputs(
        teams=[make_team_row(site, "AAA") for site in [*sites, "clash"]]
        + [make_team_row("clash", "AAA", wins=2)],
        players=[
            make_player_row("sound", "a", name=LONG_NAME, position="C", exp=math.nan),
            make_player_row("sound", "a ", None),
            make_player_row("sound", "b", name=LONG_NAME, position="C "),
            make_player_row("sound", "c", name=LONG_NAME, position="C"),
            make_player_row("null key", None),
            *[make_player_row("copies", "a")] * 3,
            make_player_row("orphan", "a", "aaa"),
            make_player_row("overflow", "a", guaranteed=2**31),
            make_player_row("clash", "a"),
        ],
        current_season_result=[make_result_row("clash", "a")],
        current_career_result=careers,
    )


def test_database_repr_hides_password(spark):
    # The URL and password are dummy test values.
    settings = {
        "spark.hoopline.jdbc.url": "jdbc:x://db",
        "spark.hoopline.jdbc.password": "made-up",
    }
    with changed_settings(spark, settings):
        database = get_configured_database(spark)
    assert database.properties == {"password": "made-up"} and "made-up" not in repr(
        database
    )
    assert get_configured_database(spark) is None
