"""Profile each site's table cells to detect markup drift before it breaks extraction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopline.extract.pages import Extractor, extract_current_versions, with_url_columns
from hoopline.functions import markup, urls
from hoopline.functions.arrays import let, occurrences, drop_nulls
from hoopline.functions.values import is_decimal
from hoopline.operators.joins import skew_safe_join
from hoopline.sources.scratch import materialize

_COUNT_COLUMNS = ("n_cells", "n_blank", "n_decimal")


def _row_cell_indicators(cells: Column) -> Column:
    """Return one struct per cell, with the cell name set in each metric field it counts towards."""

    def build_indicators(name: Column, text: Column) -> Column:
        return F.struct(
            name.alias("n_cells"),
            F.when(text == "", name).alias("n_blank"),
            F.when(is_decimal(text), name).alias("n_decimal"),
        )

    return F.zip_with(
        F.map_keys(cells["contents"]),
        F.transform(F.map_values(cells["contents"]), markup.text),
        build_indicators,
    )


def _page_cell_counts(body: Column, url: Column) -> Column:
    """Pre-aggregate a page into one struct of counts per cell name to reduce shuffle size."""

    def group_names_by_metric(cells: Column) -> Column:
        return F.struct(
            *[drop_nulls(cells[metric]).alias(metric) for metric in _COUNT_COLUMNS]
        )

    def count_by_name(names: Column) -> Column:
        return F.transform(
            F.array_distinct(names["n_cells"]),
            lambda name: F.struct(
                name.alias("cell"),
                *[
                    occurrences(names[metric], name).alias(metric)
                    for metric in _COUNT_COLUMNS
                ],
            ),
        )

    return let(
        let(
            F.flatten(markup.read_rows(body, _row_cell_indicators)),
            group_names_by_metric,
        ),
        count_by_name,
    )


_CELL_COUNTS = Extractor("cells", urls.KNOWN_KINDS, _page_cell_counts)


def cell_profile(fetches: DataFrame) -> DataFrame:
    """Compute page coverage and total, blank and decimal counts per site, kind and cell name."""
    pages = with_url_columns(
        materialize(extract_current_versions(fetches, _CELL_COUNTS))
    )
    page_counts = pages.groupBy("site", "kind").agg(F.count("*").alias("n_of_kind"))
    cell_counts = (
        pages.select("site", "kind", F.inline("cells"))
        .groupBy("site", "kind", "cell")
        .agg(
            F.count("*").alias("n_pages"),
            *[F.sum(metric).alias(metric) for metric in _COUNT_COLUMNS],
        )
    )
    page_share = (F.col("n_pages") / F.col("n_of_kind")).alias("page_share")
    return skew_safe_join(cell_counts, page_counts, ["site", "kind"]).select(
        "site", "kind", "cell", "n_pages", page_share, *_COUNT_COLUMNS
    )
