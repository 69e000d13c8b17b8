"""Parse scraped roster lines and upsert them into the player table.

Lines may be duplicated or arrive days late, so they are always ordered by ``LINE_ORDER``, never by
arrival. Players are keyed by site and link; a line with a null link does not identify a player.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hoopline.functions import markup, values
from hoopline.operators.joins import flag_membership
from hoopline.operators.reshape import fill_with_zero
from hoopline.operators.selection import last_per_key
from hoopline.schemas import PLAYERS_SCHEMA, TEXT, schema_of
from hoopline.sources.keyed_table import KeyedTable
from hoopline.warehouse.normalize import as_players

PLAYER_KEY = ("site", "link")
LINE_ORDER = ("scraped_at", "line_id")

_TEXT_CELLS = ("name", "number", "pos")
_PARSERS = {
    "height": values.parse_height,
    "weight": values.parse_integer,
    "birth": values.parse_birth_year,
    "exp": values.parse_experience,
    "guaranteed": values.parse_money,
}
_MERGED_PLAYERS_SCHEMA = StructType(
    PLAYERS_SCHEMA.fields + schema_of(action=TEXT).fields
)


def filter_player_lines(lines: DataFrame) -> DataFrame:
    """Return the lines with a non-null player link."""
    return lines.filter(F.col("link").isNotNull())


def parse_lines(lines: DataFrame, season: int) -> DataFrame:
    """Parse raw cells. Missing or malformed values become null, or 0 for ``guaranteed``."""
    raw_cells = (*_TEXT_CELLS, *_PARSERS)
    cleaned = lines.withColumns({cell: markup.text(F.col(cell)) for cell in raw_cells})
    parsed = {cell: parse(F.col(cell)) for cell, parse in _PARSERS.items()}
    malformed_flags = [
        values.is_malformed(F.col(cell), value) for cell, value in parsed.items()
    ]
    return cleaned.select(
        "line_id",
        "site",
        "team",
        "link",
        *_TEXT_CELLS,
        parsed["height"].alias("height"),
        values.parse_height_inches(F.col("height")).alias("height_inches"),
        parsed["weight"].alias("weight"),
        parsed["birth"].alias("birth"),
        values.age_in_season(parsed["birth"], season).alias("age"),
        parsed["exp"].alias("exp"),
        F.coalesce(parsed["guaranteed"], F.lit(0)).alias("guaranteed"),
        sum(flag.cast("int") for flag in malformed_flags).alias("n_malformed"),
    )


def store_players(players: DataFrame, root: str) -> KeyedTable:
    """Initialize the merge target from ``players``, with ``action`` set to ``kept``."""
    table = KeyedTable(
        players.sparkSession, root, _MERGED_PLAYERS_SCHEMA, ["site", "id"]
    )
    table.replace(players.withColumn("action", F.lit("kept")))
    return table


def upsert_lines(players: KeyedTable, lines: DataFrame, season: int) -> None:
    """Upsert each player's latest line into ``players``.

    Only upserted rows are written, with ``action`` set to ``updated`` or ``inserted``.
    """
    latest = parse_lines(
        last_per_key(filter_player_lines(lines), PLAYER_KEY, LINE_ORDER), season
    )
    filled = fill_with_zero(latest).withColumn(
        "age", values.age_in_season(F.col("birth"), season)
    )
    upserts = flag_membership(as_players(filled), players.read(), players.keys, "known")
    action = F.when(F.col("known") == 1, "updated").otherwise("inserted")
    players.merge(upserts.withColumn("action", action))
