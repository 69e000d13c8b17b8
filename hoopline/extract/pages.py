"""Extract values from the current version of each page in the crawl log.

A fetch is *valid* if it has status 200 and non-null HTML. A URL's *current page* is its latest
valid fetch. The log is much larger than any derived table, so all extractors share a single scan,
and pages are reduced to their extracted values before versions are compared.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopline.functions import markup, urls
from hoopline.operators.selection import last_per_key

FETCH_ORDER = ("fetched_at", "fetch_id")


@dataclass(frozen=True)
class Extractor:
    """A column to extract from pages of the given ``kinds``, or all pages if ``kinds`` is empty.

    ``read`` builds the expression from the ``body`` and ``url`` columns. ``column`` is its alias.
    """

    column: str
    kinds: tuple[str, ...]
    read: Callable[[Column, Column], Column]

    @cached_property
    def value(self) -> Column:
        """The column expression, cached because building it takes thousands of JVM calls."""
        return self.read(F.col("_body"), F.col("url"))

    def covers(self, kind: str) -> bool:
        """Return whether this extractor applies to the given page kind."""
        return not self.kinds or kind in self.kinds


BODY = Extractor("body", (), lambda body, url: body)
LINKS = Extractor(
    "links", (), lambda body, url: F.transform(markup.links(body), markup.link_parts)
)


def is_valid_fetch() -> Column:
    """Return a null-safe predicate matching fetches with status 200 and non-null HTML."""
    return F.col("status").eqNullSafe(200) & F.col("html").isNotNull()


def filter_valid_fetches(fetches: DataFrame, *kinds: str) -> DataFrame:
    """Return valid fetches, optionally restricted to the given page kinds.

    Uses partition pruning when the log is partitioned by ``kind``, as the archive is.
    """
    valid_fetches = fetches.filter((F.col("status") == 200) & F.col("html").isNotNull())
    if not kinds:
        return valid_fetches
    if "kind" in fetches.columns:
        return valid_fetches.filter(F.col("kind").isin(*kinds))
    return valid_fetches.filter(urls.is_kind(F.col("url"), *kinds))


def filter_by_seasons(fetches: DataFrame, *seasons: int) -> DataFrame:
    """Filter out roster and playoff pages from other seasons to avoid parsing them."""
    return fetches.filter(
        F.coalesce(urls.season_of(F.col("url")).isin(*seasons), F.lit(True))
    )


@cache
def _url_columns() -> dict[str, Column]:
    url = F.col("url")
    return {
        "site": urls.site_of(url),
        "path": urls.path_of(url),
        "kind": urls.kind_of(url),
        "team": urls.team_of(url),
        "season": urls.season_of(url),
    }


def with_url_columns(df: DataFrame) -> DataFrame:
    """Add ``site``, ``path``, ``kind``, ``team`` and ``season`` columns parsed from ``url``."""
    return df.withColumns(_url_columns())


def _required_page_kinds(extractors: Sequence[Extractor]) -> list[str]:
    """Return the page kinds the extractors require, or an empty list if they require all kinds."""
    all_restricted = all(extractor.kinds for extractor in extractors)
    return (
        sorted({kind for extractor in extractors for kind in extractor.kinds})
        if all_restricted
        else []
    )


def extract_all_versions(fetches: DataFrame, *extractors: Extractor) -> DataFrame:
    """Like ``extract_current_versions``, but return one row per valid fetch."""
    pages = with_url_columns(
        filter_valid_fetches(fetches, *_required_page_kinds(extractors))
    )
    extracted_columns = [
        (F.when(F.col("kind").isin(*e.kinds), e.value) if e.kinds else e.value).alias(
            e.column
        )
        for e in extractors
    ]
    pages = pages.withColumn("_body", markup.body(F.col("html")))
    return pages.select("url", "kind", *FETCH_ORDER, *extracted_columns)


def extract_current_versions(fetches: DataFrame, *extractors: Extractor) -> DataFrame:
    """Return ``url``, ``kind``, ``fetched_at``, ``fetch_id`` and extracted values per current page.

    An extracted column is null for page kinds it does not cover. Most URLs have only one or two
    versions, so they are parsed during the scan to avoid shuffling HTML. Standings pages are polled
    and can have any number of versions, so each task keeps only its latest version, and only the
    latest overall is parsed, after the shuffle.
    """
    kind, html = F.col("kind"), F.col("html")
    is_polled = kind == urls.STANDINGS
    body = markup.body(html)

    pre_shuffle_columns, post_shuffle_columns = {}, {}
    for extractor in extractors:
        if extractor.kinds != (urls.STANDINGS,):
            should_extract = (
                kind.isin(*extractor.kinds) & ~is_polled
                if extractor.kinds
                else ~is_polled
            )
            pre_shuffle_columns[extractor.column] = F.when(
                should_extract, extractor.value
            )
        if extractor.covers(urls.STANDINGS):
            pre_shuffle_value = (
                F.col(extractor.column)
                if extractor.column in pre_shuffle_columns
                else None
            )
            post_shuffle_columns[extractor.column] = F.when(
                is_polled, extractor.value
            ).otherwise(pre_shuffle_value)
    if post_shuffle_columns:
        pre_shuffle_columns["html"] = F.when(is_polled, html)

    versions = (
        with_url_columns(
            filter_valid_fetches(fetches, *_required_page_kinds(extractors))
        )
        .withColumn("_body", F.when(~is_polled, body))
        .withColumns(pre_shuffle_columns)
        .select("url", "kind", *FETCH_ORDER, *pre_shuffle_columns)
    )
    current_pages = last_per_key(versions, ["url", "kind"], FETCH_ORDER)
    if post_shuffle_columns:
        current_pages = current_pages.withColumn("_body", body).withColumns(
            post_shuffle_columns
        )
    return current_pages.select(
        "url", "kind", *FETCH_ORDER, *[extractor.column for extractor in extractors]
    )


def filter_pages_by_kind(pages: DataFrame, kind: str) -> DataFrame:
    """Filter the output of ``extract_current_versions`` to one page kind and add URL columns."""
    return with_url_columns(pages.filter(F.col("kind") == kind))


def explode_lines(
    pages: DataFrame, lines: Column | str, *keep_columns: Column | str
) -> DataFrame:
    """Explode the struct array ``lines`` into rows, with the 1-based position in ``ord``."""
    exploded = pages.select(*keep_columns, F.posexplode(lines).alias("ord", "_line"))
    return (
        exploded.withColumn("ord", F.col("ord") + 1)
        .select("*", "_line.*")
        .drop("_line")
    )


def page_bodies(pages: DataFrame) -> DataFrame:
    """Return each page's body with a completeness flag. Requires the ``BODY`` extractor."""
    return pages.select(
        "url", "body", markup.is_complete(F.col("body")).alias("complete")
    )


def page_links(pages: DataFrame) -> DataFrame:
    """Return each page's links in document order. Requires the ``LINKS`` extractor."""
    href = F.col("href")
    return explode_lines(pages, LINKS.column, "url").withColumns(
        {"stem": markup.link_stem(href), "code": markup.link_code(href)}
    )
