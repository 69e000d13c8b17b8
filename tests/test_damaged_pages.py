"""Test page jobs against their reference SQL on a crawl with random, synthetic corruption."""

import random
import re

import pyarrow.parquet as pq
import pytest

from hoopline.crawl import jobs as crawl
from hoopline.extract import jobs as extract
from tests.builders import write_inputs
from tests.comparison import assert_matches_sql

CELL_PATTERN = re.compile(r"(<t[dh] [^>]*>)(.*?)(</t[dh]>)", re.S)
EDGE_CASE_CONTENTS = [
    "",
    " ",
    "\r\n7\t",
    "7.",
    "1e3",
    "-1",
    "٣",
    "9" * 19,
    "<b></b>",
    "&nbsp;",
    "😀",
]


def corrupt_cell(cell: re.Match, rng: random.Random) -> str:
    if rng.random() > 0.08:
        return cell[0]
    open_tag, content, close_tag = cell.groups()
    corrupted = open_tag + rng.choice(EDGE_CASE_CONTENTS) + close_tag
    wrapped = [
        f"{open_tag}<em>{content}</em>{close_tag}",
        f"{open_tag}\n {content} \n{close_tag}",
    ]
    return rng.choice(
        [
            "",
            corrupted,
            corrupted + cell[0],
            cell[0] + corrupted,
            f"<td>{content}</td>",
            *wrapped,
        ]
    )


def corrupt_fetch(fetch: dict, rng: random.Random) -> dict:
    url, html = fetch["url"], fetch["html"]
    if rng.random() < 0.05:
        url = rng.choice([url.upper(), url + " ", url.removeprefix("https:/"), ""])
    if html:
        html = CELL_PATTERN.sub(lambda cell: corrupt_cell(cell, rng), html)
        offset = rng.randrange(len(html))
        html = rng.choice([html] * 8 + [html[:offset], html[offset:], html + html])
    return fetch | {"url": url, "html": html}


@pytest.fixture(scope="module")
def damaged_crawl(medium_data, tmp_path_factory) -> str:
    log = pq.read_table(f"{medium_data}/site_pages.parquet").to_pylist()
    fetches = [corrupt_fetch(fetch, random.Random(fetch["fetch_id"])) for fetch in log]
    return write_inputs(tmp_path_factory.mktemp("damaged"), {"site_pages": fetches})


@pytest.mark.parametrize(
    "job",
    [
        extract.extract_links,
        extract.season_history,
        extract.malformed_cell_report,
        crawl.markup_profile,
        crawl.missing_pages,
        crawl.standings_history,
        crawl.roster_page_changes,
    ],
)
def test_job_matches_reference_sql_on_corrupted_pages(spark, damaged_crawl, job):
    assert_matches_sql(job(spark, damaged_crawl), job.__name__, damaged_crawl)
