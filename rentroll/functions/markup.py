"""Extracts raw fields from a single HTML page. All validation and business logic is left to Spark.

Spark's XPath functions require well-formed XML, which captured pages are not. Each page is tokenized
into tags and text, and an element is represented by the index range from its start tag to where it
closes, so containment checks are index comparisons and no DOM tree is built. Most tags repeat on
every page, so parsed tags are cached per task.
"""

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import lru_cache
from html import unescape

from rentroll.layout import SiteLayout

# Elements with no children: HTML void elements, plus the raw text elements script and style.
_LEAF_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr script style".split()
)

# Unterminated constructs match to the end of the page, which avoids regex backtracking.
# Attributes end before the slash of a self-closing tag, but a trailing slash in an unquoted value is part of the value.
_ATTRIBUTES = r"""(?:[^>=/]++|/(?!>)|=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))*+"""
_RAW_TEXT_ELEMENT_TEMPLATE = (
    r"(?i:{0})(?=[\s/>])" + _ATTRIBUTES + r">.*?(?:</(?i:{0})(?=[\s/>])[^>]*+>?|\Z)"
)
_TOKEN = re.compile(
    rf"(<(?:/[^>]*+>?|{_RAW_TEXT_ELEMENT_TEMPLATE.format('script')}|{_RAW_TEXT_ELEMENT_TEMPLATE.format('style')}"
    rf"|[a-zA-Z]{_ATTRIBUTES}/?>?|!--.*?(?:-->|\Z)|[!?][^>]*+>?))",
    re.DOTALL,
)
_TAG = re.compile(rf"<(/?)([a-zA-Z][^\s/>]*+)({_ATTRIBUTES})(/?)>")
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")

_OPENS, _CLOSES, _STANDS_ALONE = range(3)
_Tag = tuple[str, int, Sequence[str], dict[str, str]]


def _unescape_html(text: str) -> str:
    """Decode HTML character references, replacing overlong numeric references with U+FFFD."""
    return (
        unescape(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )


def _make_tag_parser(layout: SiteLayout) -> Callable[[str], _Tag]:
    """Return a cached function that parses a tag into its name, type, matching selectors and attributes."""

    @lru_cache(maxsize=4096)
    def match_selectors(
        name: str, class_names: str, has_card_attribute: bool
    ) -> list[str]:
        classes = tuple(class_names.split())
        selector_matches = {
            "total": layout.total_class in classes,
            "container": layout.container_class in classes,
            "card": name == "article" and has_card_attribute,
            "link": name == "a" and layout.link_class in classes,
            "price": name == "span" and classes == layout.price_classes,
            "detail_box": name == "div" and layout.detail_box_class in classes,
            "detail": name == "span" and layout.detail_class in classes,
            "tag_box": name == "div" and layout.tag_box_class in classes,
            "tag": name == "span" and layout.tag_class in classes,
        }
        return [selector for selector, is_match in selector_matches.items() if is_match]

    @lru_cache(maxsize=4096)
    def parse_tag(token: str) -> _Tag:
        match = _TAG.match(token)
        if not match:
            return "", _STANDS_ALONE, (), {}
        closing, name, raw_attributes, self_closing = match.groups()
        name = name.lower()
        if closing:
            return name, _CLOSES, (), {}
        attributes = {}
        for key, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(
            raw_attributes
        ):
            attributes[key.lower()] = _unescape_html(
                double_quoted or single_quoted or unquoted
            )
        tag_type = _STANDS_ALONE if self_closing or name in _LEAF_ELEMENTS else _OPENS
        selectors = match_selectors(
            name, attributes.get("class", ""), layout.card_attribute in attributes
        )
        return name, tag_type, selectors, attributes

    return parse_tag


class _PageIndex:
    """Index of the start and end tag positions of a page's elements, searchable by selector."""

    def __init__(self, html: str, parse_tag: Callable[[str], _Tag]):
        tokens = _TOKEN.split(html)
        self.texts = tokens[2::2]
        self.tags = list(map(parse_tag, tokens[1::2]))
        self.starts = starts = defaultdict(list)
        self.ends = ends = [len(self.tags)] * len(self.tags)
        stack, open_count = [], defaultdict(int)
        for tag_idx, (name, tag_type, selectors, _) in enumerate(self.tags):
            if tag_type == _CLOSES:
                closed_name = None
                while closed_name != name and open_count[name]:
                    closed_name, start_idx = stack.pop()
                    open_count[closed_name] -= 1
                    ends[start_idx] = tag_idx
                continue
            if tag_type == _OPENS:
                stack.append((name, tag_idx))
                open_count[name] += 1
            else:
                ends[tag_idx] = tag_idx
            for selector in selectors:
                starts[selector].append(tag_idx)

    def inside(self, element: int, selector: str) -> list[int]:
        starts = self.starts[selector]
        return starts[
            bisect_right(starts, element) : bisect_left(starts, self.ends[element])
        ]

    def attribute(self, element: int, name: str) -> str | None:
        return self.tags[element][-1].get(name)

    def whole_text(self, element: int) -> str:
        return "".join(map(_unescape_html, self.texts[element : self.ends[element]]))

    def trimmed_text(self, element: int) -> str:
        return "".join(
            [
                _unescape_html(text).strip()
                for text in self.texts[element : self.ends[element]]
            ]
        )

    def boxed_texts(self, card: int, parent_selector: str, selector: str) -> list[str]:
        parents = self.inside(card, parent_selector)
        return (
            [
                self.trimmed_text(element)
                for element in self.inside(parents[0], selector)
            ]
            if parents
            else []
        )


def page_reader(layout: SiteLayout, with_lists: bool = True) -> Callable[[str], dict]:
    """Return a function that parses a page's result totals, element presence flags and first container's cards.

    If ``with_lists`` is false, card details and tags are not parsed.
    """
    parse_tag = _make_tag_parser(layout)

    def parse_card(page: _PageIndex, card: int) -> dict:
        prices = page.inside(card, "price")
        links = page.inside(card, "link")
        return {
            "id": page.attribute(card, layout.card_attribute),
            "price": page.trimmed_text(prices[0]) if prices else None,
            "title": page.attribute(links[0], "title") if links else None,
            "detail": (
                page.boxed_texts(card, "detail_box", "detail") if with_lists else None
            ),
            "tags": page.boxed_texts(card, "tag_box", "tag") if with_lists else None,
        }

    def parse_page(html: str) -> dict:
        page = _PageIndex(html, parse_tag)
        containers = page.starts["container"]
        return {
            "totals": [page.whole_text(total) for total in page.starts["total"]],
            "has_card": bool(page.starts["card"]),
            "has_detail": bool(page.starts["detail"]),
            "has_container": bool(containers),
            "cards": (
                [parse_card(page, card) for card in page.inside(containers[0], "card")]
                if containers
                else []
            ),
        }

    return parse_page


def class_reader(layout: SiteLayout) -> Callable[[str], list[str]]:
    """Return a function that extracts the sorted, distinct CSS class names from a page."""
    parse_tag = _make_tag_parser(layout)

    def extract_classes(html: str) -> list[str]:
        tags = map(parse_tag, set(_TOKEN.findall(html)))
        return sorted(
            {
                name
                for *_, attributes in tags
                for name in attributes.get("class", "").split()
            }
        )

    return extract_classes
