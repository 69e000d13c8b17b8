"""Tests for graph traversal and transfer groups against brute-force results."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from hoopline.operators import graph
from hoopline.operators.graph import breadth_first_depths, connected_components
from hoopline.rosters import transfers
from hoopline.rosters.jobs import transfer_groups
from hoopline.schemas import LONG, schema_of
from hoopline.sources.scratch import materialize
from hoopline.sources.tables import create_local_df
from tests.builders import changed_settings, make_roster_line
from tests.comparison import assert_matches_sql, assert_rows

NODE_SCHEMA = schema_of(node=LONG, targets=ArrayType(LONG))


@pytest.mark.parametrize("block_edges", [5, 1000])
def test_bfs_depths_on_chain_with_shortcut_and_cycle(spark, block_edges):
    chain = {node: [node + 1] for node in range(11)}
    adjacency = chain | {
        0: [1, 1, 3],
        1: [2, 99],
        5: [5, 6],
        9: [1, 10],
        11: None,
        20: [0],
    }
    nodes = create_local_df(spark, adjacency.items(), NODE_SCHEMA)
    depths = breadth_first_depths(
        nodes, "node", F.col("targets"), F.col("node") == 0, block_edges
    )
    expected = [(0, 0), (1, 1), (2, 2), (20, None)] + [
        (node, node - 2) for node in range(3, 12)
    ]
    assert_rows(depths.drop("targets"), expected)


def test_bfs_on_long_chain_propagates_shortcut_in_few_iterations(spark, monkeypatch):
    materialized = []
    monkeypatch.setattr(
        graph, "materialize", lambda df: materialized.append(df) or materialize(df)
    )
    adjacency = {node: [node + 1] for node in range(500)} | {0: [1, 999], 999: [100]}
    nodes = create_local_df(spark, adjacency.items(), NODE_SCHEMA)
    depths = breadth_first_depths(
        nodes, "node", F.col("targets"), F.col("node") == 0, 400
    )
    expected = [(node, node if node < 100 else node - 98) for node in range(500)]
    assert_rows(depths.drop("targets"), [*expected, (999, 1)])
    assert len(materialized) <= 6


@pytest.mark.parametrize("batch_size", ["1", "200"])
def test_connected_components_on_long_chains_with_random_node_ids(spark, batch_size):
    nodes = random.Random(3).sample(range(-500, 500), 400)
    chains = [nodes[:300], nodes[300:398], nodes[398:]]
    pairs = [pair for chain in chains for pair in zip(chain, chain[1:])] + [(777, 777)]
    edges = create_local_df(spark, pairs * 2, schema_of(a=LONG, b=LONG))
    members = defaultdict(list)
    with changed_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size}
    ):
        for node, component in connected_components(edges).collect():
            members[component].append(node)
    assert sorted(map(sorted, members.values())) == sorted(
        map(sorted, [*chains, [777]])
    )


def test_transfer_groups_match_sql_with_hub_players(spark, inputs, many_partitions):
    rng = random.Random(5)
    listings = [("everywhere", team) for team in range(150)]
    listings += [("elsewhere", team) for team in range(100, 190, 2)]
    listings += [
        (f"wide{n}", team) for n in range(3) for team in range(40 * n, 40 * n + 120)
    ]
    listings += [(f"mover{n % 40}", rng.randrange(260)) for n in range(90)]
    listings += [(None, 300), (None, 301)]
    lines = [
        make_roster_line(n, link, f"T{team}") for n, (link, team) in enumerate(listings)
    ]
    lines.append(make_roster_line(999, "everywhere", "T1", site="other.example"))
    data_dir = inputs(roster_lines=lines + lines[:5])
    assert_matches_sql(transfer_groups(spark, data_dir), "transfer_groups", data_dir)


def test_hub_players_sharing_teams_do_not_cause_row_explosion(spark):
    n_teams = 50_000
    players = [(f"'wide{n}'", n_teams) for n in range(4)] + [
        ("concat('pair', id div 2)", 2)
    ]
    structs_sql = ", ".join(
        f"named_struct('link', {link}, 'n_teams', {n})" for link, n in players
    )
    listings = spark.range(n_teams).selectExpr(
        "'s' site", "id node", f"inline(array({structs_sql}))"
    )
    hub_groups = transfers._group_teams_by_hub_players(listings)
    bitmaps = transfers._build_team_bitmaps(listings)
    assert (
        transfers._remaining_player_bitmaps(listings, hub_groups, bitmaps).count()
        < 1.1 * n_teams
    )
