"""Crawl coverage: current page versions, missing pages and link depth."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopline.extract.pages import (
    FETCH_ORDER,
    Extractor,
    is_valid_fetch,
    extract_current_versions,
    with_url_columns,
)
from hoopline.extract.rosters import ROSTER_LINES
from hoopline.extract.standings import STANDINGS_LINES, standings
from hoopline.extract.validation import needed_urls
from hoopline.functions import markup, urls
from hoopline.functions.arrays import drop_nulls
from hoopline.operators.graph import breadth_first_depths
from hoopline.operators.selection import last_per_key
from hoopline.sources.scratch import materialize

_LINK_TARGETS = Extractor(
    "hrefs", (), lambda body, url: F.array_distinct(markup.link_targets(body))
)


def current_versions(fetches: DataFrame) -> DataFrame:
    """Return the latest valid fetch per URL, with fetch and distinct version counts.

    Versions are compared by SHA-256 digest to avoid shuffling the HTML.
    """
    is_valid = is_valid_fetch()
    fetch_metadata = fetches.select(
        "url",
        is_valid.alias("good"),
        *FETCH_ORDER,
        F.length("html").alias("n_chars"),
        F.when(is_valid, F.unhex(F.sha2("html", 256))).alias("digest"),
    )
    latest = last_per_key(
        fetch_metadata,
        ["url"],
        ["good", *FETCH_ORDER],
        n_fetches=F.count_distinct("fetch_id"),
        n_versions=F.count_distinct("digest"),
    )
    return with_url_columns(latest.filter("good")).select(
        "url",
        "site",
        "kind",
        "fetch_id",
        "fetched_at",
        "n_chars",
        "n_fetches",
        "n_versions",
    )


def find_missing_pages(fetches: DataFrame, season: int) -> DataFrame:
    """Return pages required by the season's team and player tables that have no valid fetch."""
    attempts = materialize(
        last_per_key(
            fetches.select(
                "url", is_valid_fetch().alias("good"), *FETCH_ORDER, "status"
            ),
            ["url"],
            ["good", *FETCH_ORDER],
            n_fetches=F.count_distinct("fetch_id"),
        )
    )
    site = F.col("site")
    league_urls = F.array(urls.standings_url(site), urls.playoffs_url(site, season))
    sites = with_url_columns(attempts).select(site).dropna().distinct()
    pages = materialize(
        extract_current_versions(fetches, STANDINGS_LINES, ROSTER_LINES)
    )
    required = sites.select(F.explode(league_urls).alias("url"))
    required = required.union(needed_urls(pages, standings(pages), season))
    missing = (
        required.distinct()
        .join(attempts, "url", "left")
        .filter(~F.col("good").eqNullSafe(True))
    )
    return with_url_columns(missing).select(
        "url",
        "site",
        "kind",
        F.coalesce("n_fetches", F.lit(0)).alias("n_failed"),
        F.col("fetched_at").alias("last_tried"),
        F.col("status").alias("last_status"),
    )


def _candidate_urls(site: Column, href: Column) -> Column:
    """Return ``href`` itself and, if it is root-relative, its absolute URL on ``site``."""
    return drop_nulls(
        F.array(href, F.when(href.startswith("/"), urls.page_url(site, href)))
    )


def page_depths(fetches: DataFrame) -> DataFrame:
    """Return each current page's BFS depth from a league home page, or null if unreachable."""
    pages = with_url_columns(extract_current_versions(fetches, _LINK_TARGETS))
    pages = materialize(pages.select("url", "kind", "site", "hrefs"))
    targets = F.flatten(
        F.transform("hrefs", lambda href: _candidate_urls(F.col("site"), href))
    )
    is_home_page = F.col("kind") == urls.STANDINGS
    return breadth_first_depths(pages, "url", targets, is_home_page).select(
        "url", "kind", "depth"
    )
