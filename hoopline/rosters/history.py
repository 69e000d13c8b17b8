"""Latest roster record and team history for each player."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.operators.ordered import collapse_consecutive_runs, with_row_number
from hoopline.operators.selection import last_per_key
from hoopline.rosters.lines import LINE_ORDER, PLAYER_KEY, filter_player_lines


def latest_lines(lines: DataFrame) -> DataFrame:
    """Return each player's latest raw line, ranked within the site by first appearance."""
    columns = [*PLAYER_KEY, "line_id", "scraped_at", "team", "name", "guaranteed"]
    latest = last_per_key(
        filter_player_lines(lines).select(*columns).distinct(),
        PLAYER_KEY,
        LINE_ORDER,
        n_lines=F.count("*"),
        first_line=F.min(F.struct(*LINE_ORDER)),
    )
    return with_row_number(latest, "first_place", ["first_line"], ["site"]).drop(
        "first_line"
    )


def team_stints(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 team history per player. The current stint has a null ``valid_to``."""
    observations = (
        filter_player_lines(lines).select(*PLAYER_KEY, *LINE_ORDER, "team").distinct()
    )
    runs = collapse_consecutive_runs(observations, ["team"], LINE_ORDER, PLAYER_KEY)
    # Explode each run into two rows: one opens its own stint, the other closes the previous one.
    run = F.col("run").cast("int")
    run_start = F.col("first.scraped_at")
    opens_stint = F.col("stint") == run
    return (
        runs.withColumn("stint", F.explode(F.array_remove(F.array(run - 1, run), 0)))
        .groupBy(*PLAYER_KEY, "stint")
        .agg(
            F.max(F.when(opens_stint, F.col("team"))).alias("team"),
            F.max(F.when(opens_stint, run_start)).alias("valid_from"),
            F.max(F.when(~opens_stint, run_start)).alias("valid_to"),
            F.max(F.when(opens_stint, F.col("n_rows"))).alias("n_lines"),
        )
    )
