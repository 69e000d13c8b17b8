"""Names and explicit schemas of all input tables.

Each league has its own statistics site. Team codes, player links and names are scoped to a
``site``, so that column comes first in every key.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DEFAULT_SEASON = 2022

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampNTZType()

# Maps each of the 16 statistic columns to the name of its source HTML cell.
STAT_CELLS = {
    "g": "g",
    "gs": "gs",
    "mp": "mp_per_g",
    "fgperc": "fg_pct",
    "fg3perc": "fg3_pct",
    "fg2perc": "fg2_pct",
    "efgperc": "efg_pct",
    "ftperc": "ft_pct",
    "orb": "orb_per_g",
    "drb": "drb_per_g",
    "ast": "ast_per_g",
    "stl": "stl_per_g",
    "blk": "blk_per_g",
    "tov": "tov_per_g",
    "pf": "pf_per_g",
    "pts": "pts_per_g",
}
STATS = tuple(STAT_CELLS)
GAME_COUNTS = ("g", "gs")
SEASON_STATS = tuple(f"{stat}_season" for stat in STATS)
CAREER_STATS = tuple(f"{stat}_career" for stat in STATS)
WIDE_STATS = SEASON_STATS + CAREER_STATS


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _stat_types(suffix: str = "") -> dict[str, DataType]:
    return {stat + suffix: LONG if stat in GAME_COUNTS else DOUBLE for stat in STATS}


_PLAYER_ENTRY_TYPES = {
    "playoff": INT,
    "name": TEXT,
    "link": TEXT,
    "number": TEXT,
    "pos": TEXT,
    "height": DOUBLE,
    "weight": LONG,
    "birth": LONG,
    "age": LONG,
    "exp": DOUBLE,
    "is_eastern": INT,
    "in_season": BOOLEAN,
    "guaranteed": LONG,
    **_stat_types("_season"),
    **_stat_types("_career"),
}

# Raw pages: the crawl log, and pages stored without fetch metadata.
SITE_PAGES_SCHEMA = schema_of(
    fetch_id=LONG, url=TEXT, fetched_at=TIMESTAMP, status=INT, html=TEXT
)
PAGES_SCHEMA = schema_of(page_id=LONG, url=TEXT, html=TEXT)

# Staging tables: written by extraction, read by the model and the normalization job.
TEAM_STAGE_SCHEMA = schema_of(
    site=TEXT, team=TEXT, name=TEXT, win=LONG, loss=LONG, in_playoff=INT
)
WIDE_PLAYERS_SCHEMA = schema_of(site=TEXT, team=TEXT, ord=INT, **_PLAYER_ENTRY_TYPES)
PLAYER_STAGE_SCHEMA = schema_of(
    entry_id=LONG, site=TEXT, team=TEXT, **_PLAYER_ENTRY_TYPES
)

# Load tables: the four normalized tables before key validation.
TEAMS_SCHEMA = schema_of(
    site=TEXT,
    team_code=TEXT,
    team_name=TEXT,
    wins=LONG,
    loss=LONG,
    playoff=INT,
    is_eastern=INT,
)
PLAYERS_SCHEMA = schema_of(
    site=TEXT,
    id=TEXT,
    name=TEXT,
    team_code=TEXT,
    birth_year=LONG,
    age=LONG,
    number=TEXT,
    position=TEXT,
    guaranteed=LONG,
    height=DOUBLE,
    weight=LONG,
    exp=DOUBLE,
)
RESULTS_SCHEMA = schema_of(site=TEXT, id=TEXT, **_stat_types())

# Feeds: unparsed incremental roster scrapes, and logs of past experiments.
ROSTER_LINES = schema_of(
    line_id=LONG,
    scraped_at=TIMESTAMP,
    site=TEXT,
    team=TEXT,
    link=TEXT,
    name=TEXT,
    number=TEXT,
    pos=TEXT,
    height=TEXT,
    weight=TEXT,
    birth=TEXT,
    exp=TEXT,
    guaranteed=TEXT,
)
HOLDOUT_LOG_SCHEMA = schema_of(
    log_id=LONG,
    run_id=LONG,
    scored_at=TIMESTAMP,
    site=TEXT,
    id=TEXT,
    label=INT,
    prediction=DOUBLE,
    probability=DOUBLE,
)
EXPERIMENT_RUNS_SCHEMA = schema_of(
    run_id=LONG,
    run_name=TEXT,
    started_at=TIMESTAMP,
    test_share=DOUBLE,
    random_state=INT,
    shuffle=BOOLEAN,
    n_components=INT,
)

INPUT_TABLES = {
    "site_pages": SITE_PAGES_SCHEMA,
    "pages": PAGES_SCHEMA,
    "team_stage": TEAM_STAGE_SCHEMA,
    "player_stage": PLAYER_STAGE_SCHEMA,
    "teams": TEAMS_SCHEMA,
    "players": PLAYERS_SCHEMA,
    "current_season_result": RESULTS_SCHEMA,
    "current_career_result": RESULTS_SCHEMA,
    "roster_lines": ROSTER_LINES,
    "holdout_log": HOLDOUT_LOG_SCHEMA,
    "experiment_runs": EXPERIMENT_RUNS_SCHEMA,
}
