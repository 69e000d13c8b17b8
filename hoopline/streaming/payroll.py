"""Team payrolls maintained incrementally from the roster feed as players change teams."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopline.functions import markup
from hoopline.functions.values import parse_money
from hoopline.operators.joins import skew_safe_join
from hoopline.operators.selection import last_per_key
from hoopline.rosters.lines import LINE_ORDER, PLAYER_KEY, filter_player_lines
from hoopline.schemas import LONG, TEXT, schema_of
from hoopline.sources.keyed_table import KeyedTable
from hoopline.streaming.feeds import LiveTable, cached, start_update_query

_N_BUCKETS = 4096
_TEAM_KEY = ("site", "team")
_PLAYERS_SCHEMA = schema_of(
    site=TEXT, link=TEXT, team=TEXT, guaranteed=LONG, bucket=LONG
)
_PAYROLLS_SCHEMA = schema_of(site=TEXT, team=TEXT, n_players=LONG, payroll=LONG)


def _payroll_deltas(players: DataFrame, sign: int) -> DataFrame:
    amount = F.coalesce("guaranteed", F.lit(0))
    return players.select(*_TEAM_KEY, F.lit(sign), sign * amount).toDF(
        *_PAYROLLS_SCHEMA.names
    )


def _sum_by_team(df: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("n_players", "payroll")]
    return df.groupBy(*_TEAM_KEY).agg(*sums)


def _bucket_filter(players: DataFrame) -> Column:
    """Build a bucket filter for Parquet predicate pushdown, with at most ``_N_BUCKETS`` values."""
    buckets = players.agg(F.collect_set("bucket")).first()[0]
    return F.expr(f"bucket IN ({', '.join(map(str, buckets)) or 'NULL'})")


def follow_payrolls(
    lines: DataFrame, folder: str, every: str | None = None
) -> LiveTable:
    """Maintain each team's player count and payroll from every player's latest roster line.

    Each micro-batch retracts its players' previous contributions and adds their new ones, so no
    team is fully recomputed. It reads both tables as of the previous batch, which makes replays
    idempotent. Players are stored sorted by hash bucket, and only the batch's buckets are read.
    """
    spark = lines.sparkSession
    amount = parse_money(markup.text(F.col("guaranteed"))).alias("guaranteed")
    player_lines = filter_player_lines(lines).select(
        *PLAYER_KEY, *LINE_ORDER, "team", amount
    )
    latest_lines = last_per_key(player_lines, PLAYER_KEY, LINE_ORDER).drop(*LINE_ORDER)
    players = KeyedTable(
        spark, f"{folder}/players", _PLAYERS_SCHEMA, PLAYER_KEY, sorted_by="bucket"
    )
    payrolls = KeyedTable(spark, f"{folder}/table", _PAYROLLS_SCHEMA, _TEAM_KEY)

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        updates = updates.withColumn(
            "bucket", F.pmod(F.xxhash64(*PLAYER_KEY), F.lit(_N_BUCKETS))
        )
        candidates = players.read(batch_id - 1).filter(_bucket_filter(updates))
        old_players = skew_safe_join(candidates, updates, PLAYER_KEY, "left_semi")
        deltas = _sum_by_team(
            _payroll_deltas(updates, 1).union(_payroll_deltas(old_players, -1))
        )
        with cached(deltas):
            old_totals = skew_safe_join(
                payrolls.read(batch_id - 1), deltas, _TEAM_KEY, "left_semi"
            )
            new_totals = _sum_by_team(old_totals.unionByName(deltas)).filter(
                F.col("n_players") > 0
            )
            payrolls.merge(new_totals, removed=deltas, version=batch_id)
        players.merge(updates, version=batch_id)

    return LiveTable(
        start_update_query(latest_lines, process_batch, folder, every), payrolls.read
    )
