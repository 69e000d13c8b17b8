"""Builders for small test tables and HTML pages. All leagues, teams and players are fictional."""

from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from hoopline.schemas import INPUT_TABLES, STAT_CELLS

SITE = "league.example"


@contextmanager
def changed_settings(spark, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def write_parquet_file(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows of an input table as one Parquet file; columns that a row omits are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(INPUT_TABLES[table_name])), path
    )


def write_inputs(folder: Path, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        write_parquet_file(folder / f"{name}.parquet", name, rows)
    return str(folder)


def day(offset: float) -> datetime:
    return datetime(2022, 3, 1) + timedelta(days=offset)


def make_fetch(
    fetch_id: int, path: str, body: str | None, at: float = 0, **overrides
) -> dict:
    html = None if body is None else f"<html><head></head><body>{body}</body></html>"
    url = f"https://{SITE}{path}"
    row = {
        "fetch_id": fetch_id,
        "url": url,
        "fetched_at": day(at),
        "status": 200,
        "html": html,
    }
    return row | overrides


def make_roster_line(
    line_id: int, link: str | None, team: str, at: float = 0, **cells
) -> dict:
    row = {
        "line_id": line_id,
        "scraped_at": day(at),
        "site": SITE,
        "team": team,
        "link": link,
    }
    return row | cells


def html_row(**cells) -> str:
    non_null_cells = {
        name: content for name, content in cells.items() if content is not None
    }
    markup = "".join(
        f'<td data-stat="{name}">{content}</td>'
        for name, content in non_null_cells.items()
    )
    return f"<tr>{markup}</tr>\n"


def player_path(slug: str) -> str:
    return f"/players/{slug[0]}/{slug}.html"


def player_link(slug: str, name: str | None = None) -> str:
    return f'<a href="{player_path(slug)}">{name or slug.title()}</a>'


def standings_row(team: str, name: str, wins="50", losses="32") -> str:
    link = f'<a href="/contracts/{team}.html" title="{name} Team Payroll">$</a>'
    return html_row(payroll_text=link, wins=wins, losses=losses)


def playoff_row(name: str) -> str:
    return f"<!-- <tr ><td data-stat=\"team\" ><a href='/teams/x.html'>{name}</a></td></tr> -->"


def conference_line(conference: str) -> str:
    return f'<p><a href="/leagues/2022.html">League</a> \n{conference} Conference\n</p>'


def roster_row(
    slug: str, name: str | None = None, born: str = "20000314", **cells
) -> str:
    defaults = {
        "number": "00",
        "pos": "PG",
        "height": "6-7",
        "weight": "210",
        "years_experience": "R",
    }
    birth_date_cell = f'<td csk="{born}" data-stat="birth_date">some day</td></tr>'
    return html_row(player=player_link(slug, name), **defaults | cells).replace(
        "</tr>", birth_date_cell
    )


def contract_row(slug: str, amount: str | None, name: str | None = None) -> str:
    return html_row(player=player_link(slug, name), remain_gtd=amount)


def season_row(slug: str, season: int = 2022, **cells) -> str:
    link = f'<a href="/players/{slug[0]}/{slug}/gamelog/{season}">{season}</a>'
    return html_row(season=link, **dict.fromkeys(STAT_CELLS.values(), "1") | cells)


def career_footer(label: str = "Career", **cells) -> str:
    stats = dict.fromkeys(STAT_CELLS.values(), "2") | cells
    return f"<tfoot>\n{html_row(season=label, **stats)}</tfoot>"


def small_league() -> list[dict]:
    """Build a complete, well-formed crawl of two teams and three players."""
    pages = {
        "/": standings_row("AAA", "Ants") + standings_row("BBB", "Bees", "20", "62"),
        "/playoffs/2022.html": playoff_row("Ants"),
        "/teams/AAA/2022.html": conference_line("Eastern")
        + roster_row("doe")
        + roster_row("poe"),
        "/teams/BBB/2022.html": conference_line("Western") + roster_row("roe", pos="C"),
        "/contracts/AAA.html": contract_row("doe", "$1,234,567")
        + contract_row("poe", ""),
        "/contracts/BBB.html": contract_row("roe", "$5,000"),
    }
    for games, slug in enumerate(["doe", "poe", "roe"], start=70):
        pages[player_path(slug)] = season_row(slug, g=games) + career_footer(
            g=2 * games
        )
    return [
        make_fetch(fetch_id, *page)
        for fetch_id, page in enumerate(pages.items(), start=1)
    ]
