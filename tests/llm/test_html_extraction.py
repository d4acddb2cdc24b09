"""Tests for HTML boilerplate removal by diffing sibling pages. All sites and pages are synthetic."""

import html
import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlewick.llm import queries
from candlewick.llm.alignment import compute_lcs_mask
from candlewick.llm.html_extraction import extract_main_text, remove_boilerplate
from candlewick.llm.html_lines import extract_visible_lines
from candlewick.settings import overridden
from tests.llm.corpus import LONG_TEXT, make_df, read_rows, with_conflicting_columns
from tests.support import LARGE_TABLE_STRATEGIES, assert_same_rows, get_executed_plan

PAGES_SCHEMA = "page_id long, url string, html string"
LINES = st.lists(st.integers(0, 4), max_size=14)


@settings(deadline=None)
@given(LINES, LINES)
def test_lcs_mask_selects_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i, j):
        if i == len(left) or j == len(right):
            return 0
        matched = lcs_length(i + 1, j + 1) + (left[i] == right[j])
        return max(matched, lcs_length(i + 1, j), lcs_length(i, j + 1))

    aligned = [
        value for value, in_lcs in zip(left, compute_lcs_mask(left, right)) if in_lcs
    ]
    remaining = iter(right)
    assert all(value in remaining for value in aligned)
    assert len(aligned) == lcs_length(0, 0)


@pytest.mark.parametrize(
    "page, expected",
    [
        ("<p>a<b>b</b>\n c<br>d<p>e &amp;lt; &#x1F600;&nbsp;f", "ab c d e &lt; 😀 f"),
        (
            '<title>t</title><SCRIPT>"</p>"</SCRIPT ><style>p{}</style><!-- <p>x -->y',
            "y",
        ),
        ('<p title="a > b" class=lead>1 < 2 <3</i></div></p>', "1 < 2 <3"),
        (
            "<nav><ul><li>a<li>b</nav>c<form>d</form><div class='top-ad'><div>e</div>f</div>g",
            "c g",
        ),
        (
            "<p>a <button>b</button>c<span hidden>d</span><svg><text>e</text></svg>",
            "a c",
        ),
        (
            "x<header>a</header><article><header>b</header>c<footer>d</footer></article>",
            "b c",
        ),
        ("<main>a<section id=comments><article>b</article></section></main>c", "a"),
        (
            '<body class="nav-open"><div class="has-sidebar">a<aside>b</aside></div>',
            "a",
        ),
        ("<a class=ad href=/x/>a</a>b<script>never closed", "b"),
        ("<form><nav>a</nav><main>b</main></form>", "b"),
        ("<div>" * 20_000 + "deep" + "<a x='" * 20_000, "deep"),
    ],
    ids=range(11),
)
def test_removes_boilerplate_based_on_markup(page, expected):
    assert (
        remove_boilerplate(extract_visible_lines(page), shared=[], host_wide=[])
        == expected
    )


def make_div_only_page(section, *body):
    lines = [
        "Welcome to the site",
        f"All about {section}",
        *body,
        "Write to us",
        "Goodbye",
    ]
    return "".join(f"<div>{line}</div>" for line in lines)


def test_diffing_removes_section_templates_without_markup_hints(spark):
    """One host spans many slices, and its markup does not distinguish boilerplate from content."""
    cases = [
        (f"http://big.example/{section}/{n}", make_div_only_page(section, text), text)
        for section in ("news", "shop")
        for n in range(12)
        for text in [f"Story {n} from the {section}."]
    ]
    quote_page = make_div_only_page("news", "Goodbye", "she said.")
    quote_text = "Goodbye she said."
    single_page_text = "Welcome to the site All about x Alone. Write to us Goodbye"
    template = "<p>Menu</p><article><p>Both say this.</p><p>{}</p></article>"
    normalized_text = " ".join(LONG_TEXT.split())
    cases += [
        ("http://big.example/news/5b", quote_page, quote_text),
        (
            "https://BIG.example/news/7?print",
            cases[7][1] + "<!-- again -->",
            cases[7][2],
        ),
        (
            "http://big.example/shop/long",
            make_div_only_page("shop", LONG_TEXT),
            normalized_text,
        ),
        (
            "http://small.example/news/1",
            make_div_only_page("x", "Alone."),
            single_page_text,
        ),
        (None, make_div_only_page("x", "Alone."), single_page_text),
        ("http://blog.example/1", template.format("One."), "Both say this. One."),
        ("http://blog.example/2", template.format("Two."), "Both say this. Two."),
        *(
            (f"http://mag.example/{n}", template.format(f"Is {n}."), f"Is {n}.")
            for n in range(5)
        ),
        ("http://big.example/news/3a", None, ""),
        ("http://big.example/news/3b", "", ""),
    ]
    indexed_cases = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    pages = make_df(
        spark, [(n, url, page) for n, (url, page, _) in indexed_cases], PAGES_SCHEMA
    ).coalesce(2)
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        actual = extract_main_text(
            with_conflicting_columns(pages, "text", "host", "slice", "shared")
        )
        expected = [(n, url, text) for n, (url, _, text) in indexed_cases]
        assert_same_rows(actual.drop("n_shared_lines"), expected)


def test_consecutive_duplicate_pages_are_each_diffed_against_a_sibling(spark):
    story = " ".join(["A story that is told again and again."] * 9)
    duplicate_page = make_div_only_page("x", story)
    other_page = make_div_only_page("x", "Another story.")
    footer = " Write to us Goodbye"
    extra_text = "And here is what happened in the years after."
    full_text = f"Welcome to the site All about x {story}{footer}"
    template = "<article><p>Both say this.</p><p>{}</p></article>"
    cases = [
        ("http://paths.example/a", other_page, "Another story."),
        ("http://versions.example/z", other_page, "Another story."),
        ("http://near.example/a", other_page, "Another story."),
        ("http://near.example/z", other_page, "Another story."),
        (
            "http://bare.example/a",
            make_div_only_page("x"),
            "Welcome to the site All about x" + footer,
        ),
        ("http://longer.example/a", other_page, "Another story."),
        (
            "http://longer.example/aa",
            make_div_only_page("x", story, extra_text),
            f"{story} {extra_text}",
        ),
        ("http://blog.example/a", template.format("One."), "Both say this. One."),
    ]
    for n in range(40):
        cases += [
            (f"http://paths.example/b/{n}", duplicate_page, story),
            ("http://versions.example/b", f"{duplicate_page}<!-- {n} -->", story),
            (
                "http://versions.example/b",
                f"{duplicate_page}<script>{n}</script>",
                story,
            ),
            (
                f"http://near.example/b/{n}",
                make_div_only_page("x", story, n),
                f"{story} {n}",
            ),
            (f"http://bare.example/b/{n}", duplicate_page, story),
            (f"http://longer.example/b/{n}", duplicate_page, story),
            (f"http://only.example/{n}", duplicate_page, full_text),
            (
                f"http://blog.example/b/{n}",
                template.format("Two."),
                "Both say this. Two.",
            ),
        ]
    pages = make_df(
        spark, [(n, url, page) for n, (url, page, _) in enumerate(cases)], PAGES_SCHEMA
    )
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        actual = extract_main_text(pages.coalesce(2)).drop("n_shared_lines")
        assert_same_rows(
            actual, [(n, url, text) for n, (url, _, text) in enumerate(cases)]
        )


def test_heavily_duplicated_page_uses_salted_join(spark):
    page_numbers = [*range(20), *[3] * 300]
    rows = [
        (page_id, f"http://a.example/{n}", make_div_only_page("x", n * "la "))
        for page_id, n in enumerate(page_numbers)
    ]
    pages = make_df(
        spark, [*rows, *((n, None, None) for n in range(400, 600))], PAGES_SCHEMA
    ).coalesce(2)
    unsalted = extract_main_text(pages).collect()
    with overridden(
        spark, LARGE_TABLE_STRATEGIES | {"spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        salted = extract_main_text(pages)
        assert re.search(r"SortMergeJoin .*page#.*_salt", get_executed_plan(salted))
        assert_same_rows(salted, unsalted)
    assert sum(row.text == "la la la" for row in unsalted) == 301


def test_extracts_article_text_from_sample_pages(spark, sample_corpus):
    def extract_article(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = {
        row["page_id"]: extract_article(row["html"])
        for row in read_rows(sample_corpus, "pages")
    }
    actual = queries.page_texts(spark, sample_corpus).collect()
    assert {row.page_id: row.text for row in actual} == expected
    assert all(row.n_chars == len(row.text) for row in actual)
    assert any(row.n_shared_lines for row in actual)


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_df(spark, [], PAGES_SCHEMA)).collect() == []
