"""Tests for main text extraction. All pages and hosts are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from faunaflow.llm import queries
from faunaflow.llm.corpus import SCHEMAS
from faunaflow.llm.dom import Node
from faunaflow.llm.wrappers import (
    Slot,
    extract_main_text,
    extract_host_texts,
    match_trees,
)
from tests.llm.samples import CLASHING_COLUMNS, generate_text
from tests.support import sort_rows, collect_sorted_rows

LAYOUTS = {
    "no telling markup": """<div>The Daily Example</div><div><div>Today: {short}</div>
        <div><h1>{title}</h1>{body}<p>Please support our work.</p></div></div><div>Imprint</div>""",
    "table": """<table><tr><td><a href=/a>Home</a><br><a href=/b>{short}</a>
        <td><h1>{title}</h1>{body}<tr><td>All rights reserved</table>""",
    "long comments": """<header><h1>Example</h1></header><main><article><header><h1>{title}</h1>
        </header>{body}<div class="share-bar">Share {short}</div><form><p>{short}</form></article>
        <section id=comments><article><p>{long}</article></section></main><aside>{long}</aside>""",
    "headline apart": """<form><div class="wrap has-sidebar"><div class=top><h1>{title}</h1></div>
        <div class=story>{body}<ul><li><a href=/x>{short}</a></ul></div>
        <div class=sideBar><p>{short}</div></div></form><div class=cookie-note>{short}</div>""",
}


def line(seed: int, num_words: int) -> str:
    return " ".join(generate_text(seed, num_words).split())


def page(layout: str, page_id: int) -> tuple[str, str]:
    """Return the HTML of a synthetic page and its expected main text."""
    title = f"Story {page_id}"
    blocks = [line(9 * page_id + n, 30) for n in range(1 + page_id % 4)]
    body = "".join(f"<p>{block}</p>" for block in blocks)
    filler = {"short": line(-page_id, 4), "long": line(1_000 + page_id, 400)}
    return LAYOUTS[layout].format(title=title, body=body, **filler), "\n\n".join(
        [title, *blocks]
    )


def alone(markup: str) -> str:
    return extract_host_texts([markup])[markup]


def to_slot(node: Node) -> Slot:
    return Slot(node.label, [to_slot(child) for child in node.children])


def reference_tree_matching(left: list, right: list) -> int:
    if not (left and right):
        return 0
    labels_match = left[0].label == right[0].label
    match_score = labels_match and 1 + reference_tree_matching(
        left[0].children, right[0].children
    )
    skip_scores = reference_tree_matching(left[1:], right), reference_tree_matching(
        left, right[1:]
    )
    return max(*skip_scores, match_score + reference_tree_matching(left[1:], right[1:]))


TREES = st.recursive(
    st.builds(Node, st.sampled_from("ab")),
    lambda trees: st.builds(
        Node, st.sampled_from("ab"), children=st.lists(trees, max_size=3)
    ),
    max_leaves=8,
)


@settings(deadline=None)
@given(TREES, TREES)
def test_tree_matching_finds_maximum_ordered_mapping(left, right):
    assert match_trees(to_slot(left), right)[0] == 1 + reference_tree_matching(
        left.children, right.children
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_wrapper_extracts_only_article_text(layout):
    pages = dict(page(layout, page_id) for page_id in range(6))
    assert extract_host_texts(list(pages)) == pages


def test_single_page_extraction_keeps_unmarked_boilerplate():
    markup, text = page("no telling markup", 2)
    assert alone(markup) == f"{text}\n\nPlease support our work."


def test_duplicate_articles_are_not_treated_as_template():
    article = f"<article><h1>Title</h1><p>{line(1, 50)}</article>"
    texts = extract_host_texts([f"<div>Visitor {i}</div>{article}" for i in range(5)])
    assert set(texts.values()) == {f"Title\n\n{line(1, 50)}"}


@pytest.mark.parametrize(
    "markup, text",
    [
        (
            "<p> a&amp;b \n&#233;<i>c</i>&nbsp;d<br>e<p><b>f<p>g</b> h",
            "a&b éc d e\n\nf\n\ng h",
        ),
        (
            "<p>a<script>'</p>'</script><!-- b --> c<span hidden>d</span><svg><text>e</svg>",
            "a c",
        ),
        ("<title>t</title>a<ul><li>b<li>c</ul>d<hr>e", "a\n\nb\n\nc\n\nd\n\ne"),
        ("<div>" * 5_000 + "deep", "deep"),
        ("<p>x" * 5_000, "\n\n".join("x" * 5_000)),
    ],
    ids=["inline", "invisible", "loose text", "deep", "wide"],
)
def test_extracts_text_blocks_from_malformed_and_extreme_markup(markup, text):
    assert alone(markup) == text


FRAGMENTS = "<p> </p> <div> </div> <li> <article> <h1> <nav> <b> <svg> <![ <!x < & &#0; a".split()


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=5))
def test_extraction_is_independent_of_page_order(pages):
    assert extract_host_texts(pages) == extract_host_texts(pages[::-1])


def test_extracts_complete_articles_from_sample_data(spark, sample_root):
    pages = spark.read.parquet(f"{sample_root}/sf0.01/pages.parquet").collect()
    expected = []
    for page_id, url, markup in pages:
        blocks = re.search("(?s)<article>(.*)</article>", markup)[1].split("<p>")
        texts = [
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        ]
        text = "\n\n".join(filter(None, texts))
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(
        queries.page_texts(spark, f"{sample_root}/sf0.01")
    ) == sort_rows(expected)


def test_splits_large_host_and_handles_edge_case_rows(spark, as_at_scale):
    rows = [
        (id, f"http://Big.example:80/{id}", *page("no telling markup", id))
        for id in range(90)
    ]
    rows += [rows[0]] * 3 + [(None, None, None, ""), (1, "no url", "", "")]
    rows += [(id, None, f"<p>same<p>own {id}", f"same\n\nown {id}") for id in range(4)]
    extra_columns = dict.fromkeys([*CLASHING_COLUMNS, "text"], F.lit("extra"))
    pages_df = spark.createDataFrame(
        [row[:3] for row in rows], SCHEMAS["pages"]
    ).withColumns(extra_columns)
    expected = sort_rows((id, url, text) for id, url, _, text in rows)
    assert collect_sorted_rows(extract_main_text(pages_df, cohort_pages=20)) == expected
    assert extract_main_text(pages_df.filter("page_id = 404")).collect() == []


def assert_extracts(spark, pages: list[tuple[str, str]], cohort_pages: int) -> None:
    rows = [
        (id, f"http://big.example/{id}", markup) for id, (markup, _) in enumerate(pages)
    ]
    result_df = extract_main_text(
        spark.createDataFrame(rows, SCHEMAS["pages"]), cohort_pages
    )
    assert [row.text for row in sorted(result_df.collect())] == [
        text for _, text in pages
    ]


def test_rare_layout_template_is_learned_across_cohorts(spark):
    pages = [page("table" if id % 20 else "no telling markup", id) for id in range(120)]
    assert_extracts(spark, pages, cohort_pages=6)


def test_text_on_half_of_host_pages_is_kept_in_every_cohort(spark):
    pages = [page("no telling markup", id) for id in range(120)]
    for id, (markup, text) in list(enumerate(pages))[::2]:
        markup_with_heading = markup.replace("</h1>", "</h1><h2>Background</h2>")
        pages[id] = markup_with_heading, text.replace("\n\n", "\n\nBackground\n\n", 1)
    assert_extracts(spark, pages, cohort_pages=3)


@pytest.mark.parametrize("cohort_pages", [4, 48])
def test_keeps_list_items_found_only_in_near_duplicate_pages(spark, cohort_pages):
    pages = [page("no telling markup", id) for id in range(20)]
    markup, text = pages.pop()
    markup = markup.replace("<p>Please", "<ul><li>Flour<li>Salt</ul><p>Please")
    for advert in "ABC":
        pages.append(
            (markup.replace("Today:", f"Buy {advert}:"), f"{text}\n\nFlour\n\nSalt")
        )
    assert_extracts(spark, pages, cohort_pages)
    assert extract_host_texts([markup for markup, _ in pages]) == dict(pages)
