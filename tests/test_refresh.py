"""Tests for failure recovery when incrementally updating the players table from new fetches."""

import json
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hoopline.plans import incremental
from hoopline.sources.keyed_table import KeyedTable
from hoopline.sources.page_files import write_page_files
from hoopline.sources.tables import read_input
from tests.builders import contract_row, make_fetch, small_league, standings_row
from tests.comparison import assert_rows, connect


def test_league_pages_update_players_when_interrupted_merge_is_retried(
    spark, inputs, output, monkeypatch
):
    def create_fetches_df(fetches):
        return read_input(spark, inputs(site_pages=fetches), "site_pages")

    new_fetches = [
        make_fetch(20, "/", standings_row("AAA", "Ants"), at=1),
        make_fetch(21, "/contracts/AAA.html", contract_row("poe", "$9"), at=1),
        make_fetch(22, "/teams/AAA/2022.html", "an old version, delivered late", at=-1),
    ]
    incremental.create_players_table(create_fetches_df(small_league()), output, 2022)
    original_merge = KeyedTable.merge

    def merge_then_fail(self, *args, **kwargs):
        original_merge(self, *args, **kwargs)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "merge", merge_then_fail)
        incremental.merge_fetches(create_fetches_df(new_fetches), output, 2022)
    incremental.merge_fetches(create_fetches_df(new_fetches), output, 2022)
    players_df = incremental.open_players_table(spark, output).read()
    assert_rows(players_df.select("name", "guaranteed"), [("Doe", 0), ("Poe", 9)])
