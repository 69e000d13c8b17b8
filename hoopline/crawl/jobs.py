"""Monitoring and maintenance jobs for the ``site_pages`` crawl log and saved HTML files."""

from pyspark.sql import DataFrame, SparkSession

from hoopline.crawl import archive, coverage, history, profile
from hoopline.schemas import DEFAULT_SEASON
from hoopline.sources import page_files
from hoopline.sources.scratch import resolve_output_folder
from hoopline.sources.tables import input_path, read_fetches, read_input


def current_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid fetch per URL, with fetch and version counts."""
    return coverage.current_versions(read_input(spark, data_dir, "site_pages"))


def missing_pages(
    spark: SparkSession, data_dir: str, season: int = DEFAULT_SEASON
) -> DataFrame:
    """List the pages that must still be fetched to complete the season's tables."""
    return coverage.find_missing_pages(read_fetches(spark, data_dir), season)


def crawl_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved page's link depth from a home page, or null if unreachable."""
    return coverage.page_depths(read_fetches(spark, data_dir))


def markup_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the table cells on each site's pages, including blank and numeric counts."""
    return profile.cell_profile(read_fetches(spark, data_dir))


def standings_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's win-loss history across all saved versions of the standings."""
    return history.win_loss_history(read_fetches(spark, data_dir))


def roster_page_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect signings and departures by diffing consecutive versions of each roster page."""
    return history.roster_changes(read_fetches(spark, data_dir))


def ingest_saved_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive usable fetches, quarantine the rest, and return counts by day, kind and outcome.

    The ``archive`` subdirectory of ``output`` can be used as ``data_dir`` for extraction jobs.
    """
    output = resolve_output_folder(spark, output)
    fetches = read_input(spark, data_dir, "site_pages")
    archive_path = input_path(f"{output}/archive", "site_pages")
    return archive.archive_fetches(fetches, archive_path, f"{output}/page_quarantine")


def export_current_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each current page to an HTML file in ``output`` and return the file ids and URLs.

    The directory is a crawl snapshot that ``build_from_page_files`` can read without the log.
    """
    pages = archive.build_snapshot(read_input(spark, data_dir, "site_pages"))
    return page_files.write_page_files(pages, resolve_output_folder(spark, output))


def read_page_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved HTML files in ``data_dir`` into a DataFrame with one row per file."""
    return page_files.open_pages(page_files.read_index(spark, data_dir), data_dir)
