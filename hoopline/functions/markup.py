"""Parse saved HTML pages into bodies, rows, cells and links with built-in string functions.

The sites embed whole tables in HTML comments, so comments are parsed like any other markup.
Attributes may appear in any order, with single or double quotes. An element ends at the next
closing tag with the same name and is ignored if there is none, so a truncated page yields only its
complete elements. HTML entities are not decoded.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from hoopline.functions.arrays import (
    first_or_default,
    let,
    map_from_arrays_keep_first,
    drop_nulls,
)

FOOTER_START = "<tfoot"

_BODY_START = "<body"
_BODY_END = "</body>"
_ROW_START = r"<tr(?:\s[^>]*)?>"
_ROW_END = r"</tr\s*>"

# Capture groups of `_element_pattern`; groups 1 and 2 are the tag name and the quote character.
_WHOLE, _VALUE, _CONTENT = 0, 3, 4


def _start_tag_pattern(tag: str, attribute: str, value: str = "[^>]*?") -> str:
    """Build a regex for a start tag that has the attribute in any position."""
    return rf"""<({tag})(?=\s)[^>]*?\s{attribute}\s*=\s*(["'])({value})\2[^>]*+>"""


def _element_pattern(tag: str, attribute: str, value: str = "[^>]*?") -> str:
    """Build a regex for a start tag with the attribute, its content and the next matching end tag."""
    return rf"(?s){_start_tag_pattern(tag, attribute, value)}(.*?)</\1\s*>"


_LINK = _element_pattern("a", "href")
# Like `_element_pattern`, but group 2 runs from the name's opening quote to the end of the content.
_CELL = r"""(?s)<(t[dh])(?=\s)[^>]*?\sdata-stat\s*=\s*((?:"[^">]*+"|'[^'>]*+')[^>]*+>.*?)</\1\s*>"""


def matches(markup: Column, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from every non-overlapping match, in document order."""
    return F.regexp_extract_all(markup, F.lit(pattern), group)


def first_match(markup: Column, pattern: str, group: int = 1) -> Column:
    """Extract a group from the first match, or null if none, to distinguish missing from empty."""
    return first_or_default(matches(markup, pattern, group))


def _truncate_after_last_link(markup: Column) -> Column:
    """Drop everything after the last ``</a>``, which each unclosed link would otherwise rescan."""
    return F.regexp_extract(markup, r"(?s)\A.*</a\s*>", 0)


def has_body(html: Column) -> Column:
    """Check whether the HTML contains the start of a body tag."""
    return html.contains(_BODY_START)


def body(html: Column) -> Column:
    """Extract the body with its tags, or up to the end of a truncated page; null if absent."""
    start = F.instr(html, _BODY_START)
    body_html = let(
        F.split(F.substr(html, start), _BODY_END, 2),
        lambda parts: F.concat(
            parts[0], F.when(F.size(parts) > 1, _BODY_END).otherwise("")
        ),
    )
    return F.when(start > 0, body_html)


def is_complete(page_body: Column) -> Column:
    """Check whether the body ends with its closing tag."""
    return F.coalesce(page_body.endswith(_BODY_END), F.lit(False))


def text(markup: Column) -> Column:
    """Strip tags and surrounding whitespace from the markup."""
    return F.btrim(F.regexp_replace(markup, "<[^>]*+>", ""), F.lit(" \t\r\n"))


def rows(markup: Column, marker: Column | str | None = None) -> Column:
    """Extract every table row as a struct of its ``content`` and an ``opens_footer`` flag.

    The markup is first split on the closing tags, which is cheap. If ``marker`` is given, only rows
    that contain that text, or are the first to follow it, are then parsed.
    """

    def build_row(fragment: Column, prefix: Column) -> Column:
        row_struct = F.struct(
            F.substr(fragment, F.length(prefix) + 1).alias("content"),
            prefix.rlike(rf"{FOOTER_START}(?:\s[^>]*)?>\s*{_ROW_START}").alias(
                "opens_footer"
            ),
        )
        return F.when(prefix != "", row_struct)

    def extract_row(fragment: Column) -> Column:
        row_prefix = F.regexp_extract(fragment, rf"(?s)\A.*?{_ROW_START}", 0)
        return let(row_prefix, lambda prefix: build_row(fragment, prefix))

    fragments = let(
        F.split(markup, _ROW_END), lambda parts: F.slice(parts, 1, F.size(parts) - 1)
    )
    if marker is not None:
        fragments = F.filter(fragments, lambda fragment: fragment.contains(marker))
    return drop_nulls(F.transform(fragments, extract_row))


def read_rows(markup: Column, parser: Callable[[Column], Column]) -> Column:
    """Apply ``parser`` to the ``cells`` of every row and drop null results."""
    return drop_nulls(
        F.transform(rows(markup), lambda row: let(cells(row["content"]), parser))
    )


def cells(row: Column) -> Column:
    """Return a struct of the ``row`` and a ``contents`` map from each name to its first cell."""

    def get_name(match: Column) -> Column:
        quote = F.left(match, F.lit(1))
        return F.call_function(
            "substring_index", F.substr(match, F.lit(2)), quote, F.lit(1)
        )

    def get_content(match: Column) -> Column:
        return F.substr(match, F.instr(match, ">") + 1)

    contents = let(
        matches(row, _CELL, 2),
        lambda captures: map_from_arrays_keep_first(
            F.transform(captures, get_name), F.transform(captures, get_content)
        ),
    )
    return F.struct(row.alias("row"), contents.alias("contents"))


def cell(row_cells: Column, name: Column | str) -> Column:
    """Look up the content of the named cell in ``cells(row)``; null if absent."""
    return row_cells["contents"][name]


def find_cell(row: Column, name: str) -> Column:
    """Extract one cell's content without parsing the rest of the row; empty string if absent."""
    return F.regexp_extract(row, _element_pattern("t[dh]", "data-stat", name), _CONTENT)


def cell_text(row_cells: Column, name: Column | str) -> Column:
    """Return the text of the named cell, or null if absent."""
    return text(cell(row_cells, name))


def cell_texts(row_cells: Column, names: Sequence[str]) -> Column:
    """Return a map from each of ``names`` to its ``cell_text``."""
    keys = F.lit(list(names))
    return F.map_from_arrays(
        keys, F.transform(keys, lambda name: cell_text(row_cells, name))
    )


def cell_attribute(row_cells: Column, name: str, attribute_name: str) -> Column:
    """Return an attribute of the first cell called ``name``."""
    element = first_match(
        row_cells["row"], _element_pattern("t[dh]", "data-stat", name), _WHOLE
    )
    return attribute(element, attribute_name)


def cell_link(row_cells: Column, name: str) -> Column:
    """Return the first link element in the named cell, or null if absent."""
    return first_or_default(links(cell(row_cells, name)))


def attribute(element: Column, name: str) -> Column:
    """Return the named attribute of the element's start tag, or null if absent."""
    return first_match(element, r"\A" + _start_tag_pattern(r"\w+", name), _VALUE)


def links(markup: Column) -> Column:
    """Extract every closed ``a`` element that has an ``href``."""
    return matches(_truncate_after_last_link(markup), _LINK, _WHOLE)


def link_targets(markup: Column) -> Column:
    """Extract the ``href`` of every link."""
    return matches(_truncate_after_last_link(markup), _LINK, _VALUE)


def link_text(link: Column) -> Column:
    """Return the anchor text of a link element."""
    return text(first_match(link, _LINK, _CONTENT))


def link_parts(link: Column) -> Column:
    """Parse a link element into a struct of ``href`` and ``text``."""
    return F.struct(
        attribute(link, "href").alias("href"), link_text(link).alias("text")
    )


def link_stem(href: Column) -> Column:
    """Strip one leading slash and one trailing ``.html`` from ``href``."""
    return F.regexp_replace(href, r"\A/|\.html\z", "")


def link_code(href: Column) -> Column:
    """Return the first three characters of the file name: the team code in a payroll link."""
    return F.substring(F.substring_index(href, "/", -1), 1, 3)


def line_after_link(markup: Column, href_prefix: str) -> Column:
    """Return the line after the first link that ends a line and whose ``href`` has the prefix."""
    start_tag = _start_tag_pattern("a", "href", rf"\Q{href_prefix}\E[^>]*?")
    return first_match(
        markup, rf"(?s){start_tag}(?>.*?</a\s*>) *\r?\n([^\n]*)", _CONTENT
    )
