"""Extract team standings from league home pages, and the playoff teams for each season."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopline.extract.pages import Extractor, explode_lines, filter_pages_by_kind
from hoopline.functions import markup, urls
from hoopline.functions.arrays import let
from hoopline.functions.missing import UNKNOWN_TEXT
from hoopline.functions.values import parse_integer
from hoopline.operators.joins import flag_membership
from hoopline.operators.selection import last_per_key

# The team name is the title of the link in this cell, with the suffix stripped.
_PAYROLL_CELL = "payroll_text"
_TITLE_SUFFIX = " Team Payroll"

RECORD_CELLS = {"win": "wins", "loss": "losses"}


def is_standings_line(cells: Column) -> Column:
    """Check whether the row's payroll cell links to a team's contracts page."""
    return urls.is_contracts_path(
        markup.attribute(markup.cell_link(cells, _PAYROLL_CELL), "href")
    )


def _parse_standings_line(cells: Column) -> Column:
    def build_team_record(link: Column, href: Column) -> Column:
        title = markup.attribute(link, "title")
        record = F.struct(
            markup.link_code(href).alias("team"),
            F.regexp_replace(title, rf"{_TITLE_SUFFIX}\z", "").alias("name"),
            *[
                let(markup.cell_text(cells, cell), parse_integer).alias(column)
                for column, cell in RECORD_CELLS.items()
            ],
        )
        return F.when(urls.is_contracts_path(href), record)

    return let(
        markup.cell_link(cells, _PAYROLL_CELL),
        lambda link: let(
            markup.attribute(link, "href"), lambda href: build_team_record(link, href)
        ),
    )


def parse_standings_lines(body: Column) -> Column:
    """Parse rows into (``team``, ``name``, ``win``, ``loss``) structs; unparsed values are null."""
    return markup.read_rows(body, _parse_standings_line)


def _parse_playoff_names(body: Column) -> Column:
    return markup.read_rows(
        body, lambda cells: markup.link_text(markup.cell_link(cells, "team"))
    )


STANDINGS_LINES = Extractor(
    "standings", (urls.STANDINGS,), lambda body, url: parse_standings_lines(body)
)
PLAYOFF_NAMES = Extractor(
    "playoff_names", (urls.PLAYOFFS,), lambda body, url: _parse_playoff_names(body)
)
TEAM_EXTRACTORS = (STANDINGS_LINES, PLAYOFF_NAMES)


def standings(pages: DataFrame) -> DataFrame:
    """Return the last standings row per site and team. Requires the ``STANDINGS_LINES`` extractor.

    ``team_ord`` is the position of the team's first row, and ``as_of`` is the fetch timestamp.
    """
    standings_rows = explode_lines(
        filter_pages_by_kind(pages, urls.STANDINGS),
        STANDINGS_LINES.column,
        "site",
        F.col("fetched_at").alias("as_of"),
    )
    return (
        last_per_key(standings_rows, ["site", "team"], ["ord"], team_ord=F.min("ord"))
        .fillna({"name": UNKNOWN_TEXT, "win": 0, "loss": 0})
        .select("site", "team", "name", "win", "loss", "team_ord", "as_of")
    )


def playoff_teams(pages: DataFrame) -> DataFrame:
    """Return one row per site, season and playoff team name. Requires ``PLAYOFF_NAMES``."""
    return (
        filter_pages_by_kind(pages, urls.PLAYOFFS)
        .select("site", "season", F.explode(PLAYOFF_NAMES.column).alias("name"))
        .groupBy("site", "season", "name")
        .agg(F.count("*").alias("n_rows"))
    )


def teams_with_playoff_flag(pages: DataFrame, season: int) -> DataFrame:
    """Add ``in_playoff`` to the standings by exact name match. Requires ``TEAM_EXTRACTORS``."""
    season_playoff_teams = playoff_teams(pages).filter(F.col("season") == season)
    return flag_membership(
        standings(pages), season_playoff_teams, ["site", "name"], "in_playoff"
    )
