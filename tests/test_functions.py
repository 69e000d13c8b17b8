"""Test column expressions on individual values. The malformed values are synthetic."""

import math
import time

import pytest
from pyspark.sql import functions as F

from hoopline.functions import markup, urls, values
from hoopline.functions.arrays import first_or_default
from hoopline.functions.missing import finite_or_zero
from hoopline.functions.scores import scores
from hoopline.schemas import DOUBLE, LONG, TEXT, schema_of
from hoopline.sources.tables import create_local_df


@pytest.fixture
def check(spark):
    """Assert that a function maps each ``expected`` key to its value (null to null by default)."""

    def assert_mapping(function, expected: dict, data_type=TEXT):
        expected = {None: None} | expected
        input_df = create_local_df(
            spark, [[value] for value in expected], schema_of(value=data_type)
        )
        results = [
            result for (result,) in input_df.select(function(F.col("value"))).collect()
        ]
        assert results == list(expected.values())

    return assert_mapping


def test_parse_integer_accepts_up_to_18_ascii_digits(check):
    invalid_cases = dict.fromkeys(
        ["", "-1", "1.0", "1,000", "7\n", " 7", "٣", "9" * 19]
    )
    check(values.parse_integer, {"007": 7, "9" * 18: int("9" * 18)} | invalid_cases)


def test_parse_decimal_accepts_at_most_one_decimal_point(check):
    invalid_cases = dict.fromkeys(
        ["", ".", "1.2.3", "1e3", "NaN", "Infinity", "45%", "1d"]
    )
    check(
        values.parse_decimal,
        {".456": 0.456, "7": 7.0, "7.": 7.0, "25.5": 25.5} | invalid_cases,
    )


def test_parse_money(check):
    check(
        values.parse_money, {"$1,234,567": 1234567, "12": 12, "$": None, "$1.5M": None}
    )


def test_height_is_ambiguous_as_decimal_but_distinct_in_inches(check):
    heights = ["6-1", "6-10", "6-11", "7-0", "6'7\"", "201 cm", "6-100", "-"]
    check(values.parse_height, dict(zip(heights, [6.1, 6.1, 6.11, 7.0] + [None] * 4)))
    check(values.parse_height_inches, dict(zip(heights, [73, 82, 83, 84] + [None] * 4)))


def test_birth_year_and_age(check):
    check(values.parse_birth_year, {"19991231": 1999, "1999-12-31": 1999, "199": None})
    check(lambda year: values.age_in_season(year, 2022), {1999: 23}, LONG)


def test_parse_experience_treats_only_uppercase_r_as_rookie(check):
    check(values.parse_experience, {"R": 0.5, "12": 12.0, "r": None, "10+": None})


def test_non_finite_values_are_replaced_with_zero(check):
    missing = dict.fromkeys([None, math.nan, math.inf, -math.inf], 0.0)
    check(finite_or_zero, missing | {-1.5: -1.5}, DOUBLE)


def test_first_or_default(check):
    def extract_first_digit(text):
        return first_or_default(markup.matches(text, "([0-9])"), F.lit("none"))

    check(extract_first_digit, {None: "none", "a12": "1", "abc": "none"})


def test_page_kind_requires_full_case_sensitive_path_match(check):
    unmatched_urls = [
        "http://s/",
        "https:///",
        "https://s",
        "https://s/?x",
        "https://s/\n",
    ]
    unmatched_urls += [
        "https://s/teams/aaa/2022.html",
        "https://s/players/d/Doe.html",
        None,
    ]
    kinds = {
        "https://s/": "standings",
        "https://s/playoffs/2021.html": "playoffs",
        "https://s/teams/A0A/2022.html": "roster",
        "https://s/contracts/A0A.html": "contracts",
        "https://s/players/d/doe01.html": "player",
    }
    check(urls.kind_of, dict.fromkeys(unmatched_urls, "other") | kinds)


def test_extracts_url_components(check):
    roster = "https://s:80/teams/AAA/2021.html"
    contracts = "https://s/contracts/B2B.html"
    check(urls.site_of, {roster: "s:80", "https:///x": None, "/x": None})
    check(urls.path_of, {roster: "/teams/AAA/2021.html", "/x": None})
    check(urls.team_of, {roster: "AAA", contracts: "B2B", "https://s/": None})
    check(urls.season_of, {roster: 2021, contracts: None})


def test_body_spans_first_opening_tag_through_next_closing_tag(check):
    bodies = {
        "é</body><body a>ü\r\n</body><body>y</body>": "<body a>ü\r\n</body>",
        "<html><body>cut off": "<body>cut off",
        "<BODY>x</BODY>": None,
        "": None,
    }
    check(markup.body, bodies)
    check(lambda html: markup.body(markup.body(html)), bodies)


def test_text_strips_only_tags_and_surrounding_whitespace(check):
    texts = {
        " <b>a</b>  &amp; b\t\r\n": "a  &amp; b",
        "\xa0x": "\xa0x",
        "1 < 2": "1 < 2",
    }
    check(markup.text, texts)


def test_rows_require_closing_tag(check):
    pages = {
        "<track><tr >a\nb</tr><!-- <tr>c</tr > --></tr><tr>cut": ["a\nb", "c"],
        "none": [],
    }
    check(lambda page: markup.rows(page)["content"], pages)


def test_cell_lookup_matches_exact_name_with_either_quote_style(check):
    rows = {
        '<td data-stat="gs">1</td><th class="x" data-stat=\'g\' >2</th>': "2",
        '<td data-stat="g"></td><td data-stat="g">3</td>': "",
        '<td x-data-stat="g">1</td><td data-stat="g">cut': None,
    }
    check(lambda row: markup.cell(markup.cells(row), "g"), rows)


def test_links_require_href_and_closing_tag(check):
    link = """<a title="O'B" href='/x'><b>y</b></a>"""
    page = f'<a id="top"></a><abbr href="no"></abbr>{link}<a href="cut">'
    check(markup.link_targets, {page: ["/x"]})
    check(
        lambda text: F.transform(markup.links(text), markup.link_parts),
        {page: [("/x", "y")]},
    )
    check(markup.link_stem, {"//a.html.html": "/a.html", "a": "a"})
    check(markup.link_code, {"/contracts/AAA.html": "AAA", "/": "", "ab": "ab"})


def test_unclosed_links_are_parsed_in_linear_time(check):
    page = '<a href="/x">y</a>' + '<a href="/cut">' * 27_000
    start_time = time.perf_counter()
    check(markup.link_targets, {page: ["/x"]})
    assert time.perf_counter() - start_time < 10


def test_long_elements_are_not_truncated(check):
    filler = "<i>word</i> " * 100_000
    page = f'<body><tr><td data-stat="note">{filler}</td><td data-stat="g">7</td></tr></body>'

    def extract_games(html):
        return markup.read_rows(
            markup.body(html), lambda cells: markup.cell(cells, "g")
        )

    check(extract_games, {page: ["7"]})


@pytest.mark.parametrize(
    ("counts", "expected"),
    [
        ((3, 1, 2, 4), [0.7, 0.8, 2 / 3, 8 / 11, 0.6 * 8 / 11 + 0.4 * 2 / 3]),
        ((3, 0, 1, 0), [0.75, None, 0.0, None, 0.75 * 6 / 7]),
        ((0, 1, 1, 0), [0.0, 0.0, 0.0, None, 0.0]),
        ((0, 0, 0, 2), [1.0] * 5),
        ((0, 0, 0, 0), [None] * 5),
    ],
)
def test_scores(spark, counts, expected):
    confusion_df = create_local_df(
        spark, [counts], schema_of(tn=LONG, fp=LONG, fn=LONG, tp=LONG)
    )
    assert list(confusion_df.select(*scores().values()).first()) == pytest.approx(
        expected
    )
