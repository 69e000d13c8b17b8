"""Change detection across page versions. Versions may be heavily skewed towards a single URL."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.extract.pages import (
    FETCH_ORDER,
    explode_lines,
    filter_valid_fetches,
    with_url_columns,
)
from hoopline.extract.rosters import roster_links
from hoopline.extract.standings import parse_standings_lines
from hoopline.functions import markup, urls
from hoopline.operators.ordered import collapse_consecutive_runs, with_lag
from hoopline.operators.selection import last_per_key


def win_loss_history(fetches: DataFrame) -> DataFrame:
    """Return one row per team and run of consecutive fetches with the same win-loss record."""
    versions = with_url_columns(filter_valid_fetches(fetches, urls.STANDINGS))
    standings_rows = explode_lines(
        versions,
        parse_standings_lines(markup.body(F.col("html"))),
        "site",
        *FETCH_ORDER
    ).drop("name")
    records = last_per_key(standings_rows, ["fetch_id", "team"], ["ord"]).dropna(
        subset=["win", "loss"]
    )
    return collapse_consecutive_runs(
        records, ["win", "loss"], FETCH_ORDER, ["site", "team"]
    ).select(
        "site",
        "team",
        F.col("run").cast("int").alias("version"),
        "win",
        "loss",
        F.col("first.fetched_at").alias("first_seen"),
        F.col("last.fetched_at").alias("last_seen"),
        F.col("n_rows").alias("n_fetches"),
    )


def roster_changes(fetches: DataFrame) -> DataFrame:
    """Return the players who joined or left between consecutive versions of a roster page.

    Truncated pages are skipped so that their missing players are not reported as departures.
    """
    versions = (
        filter_valid_fetches(fetches, urls.ROSTER)
        .withColumn("body", markup.body(F.col("html")))
        .filter(markup.is_complete(F.col("body")))
        .select("url", *FETCH_ORDER, roster_links(F.col("body")).alias("now"))
        .dropDuplicates(["fetch_id"])
    )
    changes = F.create_map(
        F.lit("joined"),
        F.array_except("now", "before"),
        F.lit("left"),
        F.array_except("before", "now"),
    )
    with_previous = with_url_columns(
        with_lag(versions, "now", "before", FETCH_ORDER, ["url"])
    )
    return with_previous.select(
        "*", F.explode(changes).alias("change", "links")
    ).select(
        "fetch_id",
        F.explode("links").alias("link"),
        "site",
        "team",
        "season",
        "fetched_at",
        "change",
    )
