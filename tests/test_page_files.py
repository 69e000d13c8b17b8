"""Tests for exporting crawled pages as HTML files and reading them back."""

from pathlib import Path

import pytest

from hoopline.crawl.jobs import export_current_pages, read_page_files
from hoopline.sources.page_files import read_index
from tests.builders import SITE, make_fetch
from tests.comparison import assert_rows, final_plan


def test_export_round_trips_current_pages(spark, inputs, output):
    html_by_path = {
        "/a": "né\r\n長\n",
        "/A": "upper",
        "/a?page=2": "query",
        "/empty": "",
    }
    fetches = [
        make_fetch(n, path, "", at=1, html=html)
        for n, (path, html) in enumerate(html_by_path.items())
    ]
    fetches += [
        fetches[0],
        make_fetch(7, "/a", "older"),
        make_fetch(8, "/a", "", at=2, status=500),
    ]
    fetches += [make_fetch(9, "/never", None)]
    index = export_current_pages(spark, inputs(site_pages=fetches), output)
    assert index.columns == ["page_id", "url"]
    file_contents = sorted(path.read_bytes() for path in Path(output).rglob("*.html"))
    assert file_contents == sorted(html.encode() for html in html_by_path.values())

    pages = read_page_files(spark, output)
    expected = [(f"https://{SITE}{path}", html) for path, html in html_by_path.items()]
    assert_rows(pages.select("url", "html"), expected)
    plan = final_plan(pages)
    assert "Exchange" not in plan[: plan.index("MapInArrow")]


@pytest.mark.parametrize("job", [read_page_files])
def test_reading_empty_export_returns_no_rows(spark, inputs, output, job):
    export_current_pages(spark, inputs(site_pages=[]), output)
    assert job(spark, output).isEmpty()
