"""Tests for job card and posting extraction and HTML pretty-printing. All pages are synthetic."""

import random
import time
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from jobloom.functions.cards import extract_job_cards, read_result_lists
from jobloom.functions.elements import Elements, by_attribute, by_class, by_tag
from jobloom.functions.markup import VOID_TAGS
from jobloom.functions.postings import parse_posting, normalize_skills, annualize_pay
from jobloom.functions.prettify import prettify, pretty_html
from tests.support import (
    card,
    create_dataframe,
    make_listing,
    make_result_page,
    collect_sorted_rows,
)


def parse_pages(*html: str | None) -> Elements:
    return Elements.of_pages(pa.array(html, pa.string()))


@dataclass
class Node:
    tag: str
    attributes: dict
    content: list = field(default_factory=list)

    def children(self) -> list["Node"]:
        return [part for part in self.content if isinstance(part, Node)]

    def descendants(self) -> list["Node"]:
        return [
            node for child in self.children() for node in (child, *child.descendants())
        ]

    def text(self) -> str:
        return "".join(
            part if isinstance(part, str) else part.text() for part in self.content
        )


class ReferenceTree(HTMLParser):
    """Minimal DOM tree built with the standard library parser, used as a test oracle."""

    def __init__(self, html: str):
        super().__init__()
        self.root = Node("", {})
        self._open = [self.root]
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        node = Node(tag, dict(attrs))
        self._open[-1].content.append(node)
        if tag not in VOID_TAGS:
            self._open.append(node)

    def handle_endtag(self, tag):
        if tag not in VOID_TAGS:
            self._open.pop()

    def handle_data(self, data):
        self._open[-1].content.append(data)


LEAF_NODES = (
    "text",
    " é 🙂\n",
    "a &amp; b",
    "&amp;lt;",
    "&eacute;&#233;&#x41;&nbsp;",
    "1 < 2 > 0",
    "<br>",
    '<img src="/a.png" alt="<li>">',
    "<BR/>",
    '<!-- <li class="x">no</li> -->',
    "<path d='M0'/>",
    '<script>if (a<b && c) w("<li class=x>&amp;</li>")</script>',
    "<style>li > a {}</style>",
)
ATTRIBUTES = (
    "",
    "",
    ' class="x"',
    " class='y x'",
    " CLASS=x",
    ' class = "x\ty"',
    ' class="xx"',
    " hidden",
    ' data-class="x"',
    ' title="a > b" class="x"',
    " title=' class=\"x\"'",
    ' title="</div><li>"',
    ' data-href="#" href="/v?a=1&amp;b=2"',
    " href=/v?a=1 class=x",
    " href=''",
    ' id="k"',
    ' id="kk"',
)


def generate_random_html(rng: random.Random, depth: int = 0) -> str:
    parts = []
    for _ in range(rng.randint(0, 4)):
        if depth > 3 or rng.random() < 0.4:
            parts.append(rng.choice(LEAF_NODES))
        else:
            tag = rng.choice(["div", "li", "LI", "ul", "a", "abbr", "link-box"])
            inner_html = generate_random_html(rng, depth + 1)
            parts.append(f"<{tag}{rng.choice(ATTRIBUTES)}>{inner_html}</{tag}>")
    return "".join(parts)


@pytest.fixture(scope="module")
def random_pages() -> list[str]:
    rng = random.Random(2)
    return [generate_random_html(rng) for _ in range(1500)]


@pytest.mark.parametrize(
    ("selector", "matches"),
    [
        (by_tag("a"), lambda node: node.tag == "a"),
        (by_attribute("id", "k"), lambda node: node.attributes.get("id") == "k"),
        (
            by_class("li", "x"),
            lambda node: node.tag == "li"
            and "x" in node.attributes.get("class", "").split(),
        ),
    ],
)
def test_selectors_match_reference_tree(random_pages, selector, matches):
    pages = parse_pages(*random_pages)
    roots = [ReferenceTree(html).root for html in random_pages]
    expected_nodes = [list(filter(matches, root.descendants())) for root in roots]
    first_nodes = [nodes[0] if nodes else None for nodes in expected_nodes]
    assert pages.first(selector).text().to_pylist() == [
        node and node.text() for node in first_nodes
    ]
    assert pages.first(selector).attribute("href").to_pylist() == [
        node and node.attributes.get("href") for node in first_nodes
    ]

    all_matches, page_indices = pages.every(selector)
    assert pages.lists(all_matches.text(), page_indices).to_pylist() == [
        [node.text() for node in nodes] for nodes in expected_nodes
    ]
    items, page_indices = pages.first(selector).children(by_tag("li"))
    assert pages.lists(items.text(), page_indices).to_pylist() == [
        [child.text() for child in node.children() if child.tag == "li"] if node else []
        for node in first_nodes
    ]


TAG_SOUP_STRATEGY = st.lists(
    st.sampled_from(
        [
            "<",
            ">",
            "/",
            '"',
            "'",
            "=",
            " ",
            "\n",
            "a",
            "li",
            "&",
            "amp;",
            "<!--",
            "-->",
            "<!",
            "é",
        ]
        + [
            "<li>",
            "</li>",
            "<ul>",
            "</ul>",
            "<pre>",
            "</pre>",
            "<script>",
            "</script>",
            "<a href=",
        ]
    ),
    max_size=25,
).map("".join)


@settings(max_examples=150, deadline=None)
@given(st.lists(TAG_SOUP_STRATEGY, min_size=2, max_size=4))
def test_malformed_html_does_not_raise_or_affect_other_pages(malformed_pages):
    def extract_items_and_href(pages: Elements) -> list:
        items, page_indices = pages.children(by_tag("li"))
        texts = pages.lists(items.text(), page_indices).to_pylist()
        return list(zip(texts, pages.first(by_tag("a")).attribute("href").to_pylist()))

    assert extract_items_and_href(parse_pages(*malformed_pages)) == [
        extract_items_and_href(parse_pages(html))[0] for html in malformed_pages
    ]


def test_result_lists_report_total_skipped_and_extracted_items():
    incomplete_card = card("Clerk").replace("companyLocation", "place")
    nested_card = f"<li><ul>{card('Nested')}<li>more</li></ul></li>"
    pages = parse_pages(
        None,
        "<p>Are you a robot?</p>",
        make_result_page(card("After the container")).replace("<ul", "</div><div><ul"),
        make_result_page(),
        make_result_page("<li>banner</li>", card("Cook"), incomplete_card, nested_card)
        + card("Outside"),
    )
    *without_list, empty, mixed = read_result_lists(pages).to_pylist()
    assert without_list == [None, None, None]
    assert empty == {"items": 0, "skipped": 0, "cards": []}
    assert (mixed["items"], mixed["skipped"]) == (4, 1)
    assert [(c["item_no"], c["heading"]) for c in mixed["cards"]] == [
        (2, "Cook"),
        (4, "Nested"),
    ]


def test_unclosed_list_items_end_at_next_item():
    page = make_result_page("<li><p>banner", card("Cook"), card("Clerk")).replace(
        "</li>", ""
    )
    (result,) = read_result_lists(parse_pages(page)).to_pylist()
    assert [(c["item_no"], c["heading"]) for c in result["cards"]] == [
        (2, "Cook"),
        (3, "Clerk"),
    ]


def test_extract_job_cards_returns_listings(spark):
    titles = {
        "<span>new</span>Cook": "Cook",
        "newnewsboy": "newsboy",
        "New hire": "New hire",
    }
    page = make_result_page(
        *(card(title, "A &amp; B", "", "/v?a=1&b=2") for title in titles)
    )
    pages_df = create_dataframe(spark, [(page,), (None,)], "html string")
    assert collect_sorted_rows(
        pages_df.select(F.inline(extract_job_cards("html", "https://board.example")))
    ) == [
        (item_no, *make_listing(title, "A & B", "", "https://board.example/v?a=1&b=2"))
        for item_no, title in enumerate(titles.values(), start=1)
    ]


def test_large_pages_are_not_truncated(spark):
    page = make_result_page(*(card(f"Job {number}") for number in range(40_000)))
    pages_df = create_dataframe(
        spark, zip([page, make_result_page(card("Cook")), page]), "html string"
    ).coalesce(1)
    assert collect_sorted_rows(pages_df.select(F.size(extract_job_cards("html")))) == [
        (1,),
        (40_000,),
        (40_000,),
    ]


def test_parse_posting_extracts_pay_and_skills(spark):
    posting = (
        '<span class="payNote">no</span><span class="big pay"> $20 <b>an hour</b>\n</span>'
        '<span class="pay">later</span><ul><li class="skill">SQL</li><li class="skill"> sql</li>'
        '<li class="skill">École&nbsp;</li><li class="skill"> </li><li>other</li></ul>'
    )
    postings_df = create_dataframe(spark, [(posting,), ("",), (None,)], "html string")
    parsed_df = postings_df.select(parse_posting("html").alias("facts")).select(
        "facts.*"
    )
    assert collect_sorted_rows(
        parsed_df.withColumn("skills", normalize_skills("skills"))
    ) == [
        (None, None, None),
        (None, None, ()),
        (None, "$20 an hour", ("sql", "école\xa0")),
    ]


def test_annualize_pay(spark):
    expected = {
        "$24.50 an hour": 50_960,
        "$52,000 - $61,000 a year": 56_500,
        "$4000 a month": 48_000,
        "$20 a day": None,
        "From $20 an hour": None,
        "$20 an hour\n": None,
        "$1,23 an hour": None,
        "": None,
        None: None,
    }
    pay_df = create_dataframe(spark, [(text,) for text in expected], "pay string")
    assert (
        dict(collect_sorted_rows(pay_df.select("pay", annualize_pay("pay"))))
        == expected
    )


def test_prettify_normalizes_and_indents_html():
    page = "<!doctype html><DIV id=a class=' x  y'>A &amp;\n B<br><pre> k\n<b>e</b></pre><p>open</div>"
    assert prettify(page).splitlines() == [
        "<!DOCTYPE html>",
        '<div class="x y" id="a">',
        " A &amp; B",
        " <br/>",
        " <pre> k",
        "<b>e</b></pre>",
        " <p>",
        "  open",
        " </p>",
        "</div>",
    ]


def test_pretty_html_ignores_formatting_but_not_content_changes(spark):
    pages = [
        '<p class="a" id="b">Pay: 20 &euro;<br></p>',
        "<P  id='b'\r\n class=a>\n  Pay:  20 €\n  <br />\n</P>\n",
        '<p class="a" id="b">Pay: 21 &euro;<br></p>',
        None,
    ]
    df = create_dataframe(spark, enumerate(pages), "number int, html string")
    prettified = [
        html
        for _, html in collect_sorted_rows(df.select("number", pretty_html("html")))
    ]
    assert prettified[0] == prettified[1] != prettified[2]
    assert prettified[3] is None


def test_prettify_normalizes_optional_end_tags():
    assert prettify("<ul><li>a<li>b</ul>") == prettify("<ul><li>a</li><li>b</li></ul>")
    assert prettify("<ul><li><p>a<li>b</ul>") == prettify(
        "<ul><li><p>a</p></li><li>b</li></ul>"
    )
    assert prettify("<tr><th>a<td>b<tr>") == prettify(
        "<tr><th>a</th><td>b</td></tr><tr></tr>"
    )


def test_unmatched_end_tags_do_not_cause_quadratic_runtime():
    start_time = time.process_time()
    assert "</i>" not in prettify("<b>" * 40_000 + "</i>" * 40_000)
    assert time.process_time() - start_time < 5


def test_prettify_preserves_deep_nesting_and_caps_indentation():
    prettified = prettify("<b>x" * 20_000)
    assert prettified.count("x") == prettified.count("</b>") == 20_000
    assert max(map(len, prettified.splitlines())) < 110


def test_prettify_preserves_content_and_is_idempotent(random_pages):
    def extract_tags_and_text(html: str) -> tuple:
        root = ReferenceTree(html).root
        return [node.tag for node in root.descendants()], "".join(root.text().split())

    for html in random_pages:
        prettified = prettify(html)
        assert extract_tags_and_text(prettified) == extract_tags_and_text(html)
        assert prettify(prettified) == prettified


@settings(max_examples=500, deadline=None)
@given(TAG_SOUP_STRATEGY)
def test_prettify_is_idempotent_on_malformed_html(malformed_html):
    assert prettify(prettify(malformed_html)) == prettify(malformed_html)
