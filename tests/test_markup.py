"""Test the HTML parser in isolation. The malformed pages are synthetic."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rentroll.functions.markup import class_reader, page_reader
from rentroll.layout import DEFAULT_LAYOUT, SiteLayout
from tests.support import plain_pages as plain
from tests.support.build import card, page

read_page = page_reader(DEFAULT_LAYOUT)
read_classes = class_reader(DEFAULT_LAYOUT)

FRAGMENTS = [
    '<section class="list items-container">',
    "<article class=items-container data-element-id=7>",
    '<ARTICLE Data-Element-Id="a&amp;b">',
    "<article data-element-id>",
    "<article data-element-id='3'/>",
    '<article class="advert">',
    '<a class="item-link" title=" x > y ">',
    "<a href=/a/ class=item-link title=b/>",
    '<a class="item-link" data-title="no" title="first" title="last">',
    "<a class='item-link'>",
    '<span class=" item-price\n h2-simulated">',
    '<span class="h2-simulated item-price">',
    '<div class="item-detail-char">',
    '<div class="listing-tags-container item-detail-char">',
    '<span class="small&nbsp;item-detail">',
    '<span class = "listing-tags">',
    '<span class="Item-Detail">',
    '<b class="breadcrumb-navigation-element-info">',
    '<img class="items-container">',
    *(
        "</section>",
        "</article>",
        "</a>",
        "</SPAN >",
        "</span>",
        "</div>",
        "</b>",
        "</em>",
        "<br>",
        "</br>",
    ),
    '<!-- <span class="item-detail"> -->',
    "<script class=code>x = '<article data-element-id=0></div>'</script>",
    '<script src=/js/>x="<article data-element-id=9></article>"</script>',
    '<style media=all/><span class="item-detail">hidden</style>',
    *("<script/>", '<style media="all"/>', "<script src=/js/ />"),
    "<STYLE>a > b {}</style >",
    *("75", " m&#178; ", "&nbsp;", "1 < 2 ", "é\n"),
]
hypothesis_settings = settings(
    max_examples=400, deadline=None, derandomize=True, database=None
)
texts = st.text(st.characters(exclude_categories=["Cs", "Cc"]), max_size=12)


@hypothesis_settings
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join), st.booleans())
def test_malformed_html_parsing_matches_reference_tree_parser(markup, inside_card):
    html = FRAGMENTS[0] + FRAGMENTS[2] + markup if inside_card else markup
    assert read_page(html) == plain.facts(plain.parse_html_tree(html))
    assert read_classes(html) == plain.classes(plain.parse_html_tree(html))


@hypothesis_settings
@given(
    st.lists(
        st.tuples(
            texts,
            texts.map(str.strip),
            texts,
            *[st.lists(texts.map(str.strip), max_size=3)] * 2,
        )
    )
)
def test_rendered_cards_round_trip(cards):
    parsed_cards = read_page(page(*[card(*fields) for fields in cards]))["cards"]
    assert [tuple(fields.values()) for fields in parsed_cards] == cards


@hypothesis_settings
@given(st.text("<>/=!-'\" &#;ax1", max_size=40))
def test_parser_tolerates_malformed_trailing_markup(suffix):
    assert read_page(page(card()) + suffix)["cards"][0]["id"] == "1"


def test_text_nodes_are_trimmed_and_concatenated_without_separator():
    html = page(card(detail=["X"])).replace(">X<", "> 75 <b>m²</b><!-- note --> net <")
    assert read_page(html)["cards"][0]["detail"] == ["75m²net"]


def test_oversized_numeric_character_reference_is_replaced():
    html = page(card(price="X")).replace(">X<", f">&#{'9' * 5000};<")
    assert read_page(html)["cards"][0]["price"] == "\N{REPLACEMENT CHARACTER}"


@pytest.mark.parametrize(
    "unit",
    ["<div>", "<a b='", "<!--", "<script>", "<a ", "<", "<b></i>", "<a b =", " "],
)
def test_pathological_pages_parse_in_linear_time(unit):
    start_time = time.perf_counter()
    read_page("<p " + unit * 100_000 + ">" + unit * 100_000)
    assert time.perf_counter() - start_time < 5


def test_custom_layout_uses_configured_selectors():
    html = (
        page(card("5"))
        .replace("items-container", "results")
        .replace("data-element-id", "data-ad")
    )
    assert read_page(html)["cards"] == []
    assert (
        page_reader(SiteLayout(container_class="results", card_attribute="data-ad"))(
            html
        )["cards"][0]["id"]
        == "5"
    )
