"""Pure-Python reference implementation of page parsing and ingestion, written for clarity over speed."""

import re
from collections import defaultdict
from dataclasses import dataclass
from datetime import date, datetime
from functools import cache
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, SubElement

from tests.support.compare import fetch_sql_rows

_VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "param",
    "source",
    "track",
    "wbr",
}


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Element("#document")]

    def handle_startendtag(self, tag, attrs):
        return SubElement(
            self.path[-1], tag, {name: value or "" for name, value in attrs}
        )

    def handle_starttag(self, tag, attrs):
        element = self.handle_startendtag(tag, attrs)
        if tag not in _VOID_TAGS:
            self.path.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.path) if element.tag == tag
        ]
        if depths:
            del self.path[depths[-1] :]
        self.handle_comment("")

    def handle_comment(self, data):
        SubElement(self.path[-1], "#break")

    def handle_data(self, data):
        parent = self.path[-1]
        if parent.tag in ("script", "style"):
            return
        if len(parent) and parent[-1].tag == "#text":
            parent[-1].text += data
        else:
            SubElement(parent, "#text").text = data


def _find_descendants(root, tag=None, having=None):
    descendants = [element for element in root.iter(tag) if element is not root]
    return [
        element
        for element in descendants
        if having is None or having in element.get("class", "").split()
    ]


def _get_stripped_text(element):
    return "".join(text.strip() for text in element.itertext())


def _find_cards(root):
    return [
        article
        for article in _find_descendants(root, "article")
        if "data-element-id" in article.attrib
    ]


def _extract_card_fields(card):
    def get_item_texts(container_class, item_class):
        return [
            _get_stripped_text(span)
            for div in _find_descendants(card, "div", container_class)[:1]
            for span in _find_descendants(div, "span", item_class)
        ]

    prices = [
        span
        for span in _find_descendants(card, "span")
        if span.get("class", "").split() == ["item-price", "h2-simulated"]
    ]
    return {
        "id": card.get("data-element-id"),
        "price": next(map(_get_stripped_text, prices), None),
        "title": next(
            (link.get("title") for link in _find_descendants(card, "a", "item-link")),
            None,
        ),
        "detail": get_item_texts("item-detail-char", "item-detail"),
        "tags": get_item_texts("listing-tags-container", "listing-tags"),
    }


def parse_html_tree(html: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.path[0]


def classes(root: Element) -> list[str]:
    return sorted(
        {name for element in root.iter() for name in element.get("class", "").split()}
    )


def facts(root: Element) -> dict:
    containers = _find_descendants(root, having="items-container")
    return {
        "totals": [
            "".join(total.itertext())
            for total in _find_descendants(
                root, having="breadcrumb-navigation-element-info"
            )
        ],
        "has_card": bool(_find_cards(root)),
        "has_detail": bool(_find_descendants(root, "span", "item-detail")),
        "has_container": bool(containers),
        "cards": [
            _extract_card_fields(card)
            for container in containers[:1]
            for card in _find_cards(container)
        ],
    }


def piece(url: str, index: int) -> str | None:
    return dict(enumerate(url.split("/"))).get(index)


class Fetch:
    """A page snapshot row and the fields derived from its HTML."""

    def __init__(self, url: str, attempt: int, html: str | None, fetched_at: datetime):
        self.key = self.url, self.attempt, self.fetched_at = url, attempt, fetched_at
        self.month = fetched_at.date().replace(day=1)
        self.host = piece(url, 2) or ""
        root = parse_html_tree(html or "")
        parsed = facts(root)
        totals = [total.replace(".", "").strip() for total in parsed["totals"]]
        has_valid_totals = totals and all(
            re.fullmatch("[0-9]{1,9}", total) for total in totals
        )
        self.listing_count = min(map(int, totals)) if has_valid_totals else None
        self.page_count = (self.listing_count + 29) // 30 if has_valid_totals else None
        self.classes = classes(root)
        self.has_container = parsed["has_container"]
        self.cards = [(*card.values(), piece(url, 5)) for card in parsed["cards"]]
        self.broken = any(None in card.values() for card in parsed["cards"])
        failure_checks = {
            "timeout": html is None,
            "no_count": not has_valid_totals,
            "no_card": not parsed["has_card"],
            "no_detail": not parsed["has_detail"],
        }
        self.outcome = next(
            (reason for reason, failed in failure_checks.items() if failed), "valid"
        )


@dataclass
class UrlResult:
    """The ingest outcome for one URL in one month."""

    chosen: Fetch | None = None

    def __post_init__(self):
        page = self.chosen
        failure_checks = {
            "no_valid_attempt": not page,
            "no_container": page and not page.has_container,
            "broken_card": page and page.broken,
        }
        self.reason = next(
            (reason for reason, failed in failure_checks.items() if failed), None
        )
        self.status = "failure" if self.reason else "success"
        self.cards = [] if self.reason else page.cards
        self.page_count = page and page.page_count


def table(data_dir: str, name: str) -> list[tuple]:
    return fetch_sql_rows(f"FROM {name}", data_dir)


@cache
def fetches(data_dir: str) -> list[Fetch]:
    return [Fetch(*row) for row in table(data_dir, "page_snapshots")]


def read_distinct_fetches(data_dir: str) -> list[Fetch]:
    return list({fetch.key: fetch for fetch in fetches(data_dir)}.values())


def results(all_fetches: list[Fetch]) -> dict[tuple[date, str], UrlResult]:
    valid_fetches = defaultdict(list)
    for fetch in all_fetches:
        valid_fetches[fetch.month, fetch.url] += (
            [fetch] if fetch.outcome == "valid" and fetch.attempt <= 3 else []
        )
    return {
        key: UrlResult(min(candidates, key=lambda fetch: fetch.key, default=None))
        for key, candidates in valid_fetches.items()
    }


def simulate_ingest_run(
    data_dir: str, all_fetches: list[Fetch], ledger: list[tuple], month: date
) -> dict[tuple[str, str], UrlResult]:
    """Return the result for each (parent URL, URL) pair that an ingest run in ``month`` would process."""
    successes = [
        row
        for row in ledger
        if row[2] == "success" and row[4].date().replace(day=1) == month
    ]
    successes.sort(key=lambda row: (row[4], row[3] is not None, row[3]))
    completed = {url: page_count for _, url, _, page_count, _ in successes}
    month_results = {
        url: result
        for (fetch_month, url), result in results(all_fetches).items()
        if fetch_month == month
    }
    page_counts = {
        url: result.page_count for url, result in month_results.items()
    } | completed
    parents = {"/".join(area) + "/" for area in table(data_dir, "areas")}
    frontier = {(parent, parent) for parent in parents}
    frontier |= {
        (parent, f"{parent}pagina-{n + 1}")
        for parent in parents
        for n in range(1, page_counts.get(parent) or 0)
    }
    return {
        (parent, url): month_results.get(url, UrlResult())
        for parent, url in frontier
        if url not in completed
    }


def ledger_rows(run: dict[tuple[str, str], UrlResult], run_at: datetime) -> list[tuple]:
    return [
        (
            parent,
            url,
            result.status,
            result.page_count if url == parent else None,
            run_at,
        )
        for (parent, url), result in run.items()
    ]


def streamed_listings(data_dir: str) -> list[tuple]:
    """Simulate one run per month against the dataset's ledger and return the listings with their fetch timestamps."""
    all_fetches = fetches(data_dir)
    ledger = table(data_dir, "scrape_jobs")
    runs = [
        simulate_ingest_run(data_dir, all_fetches, ledger, month)
        for month in {fetch.month for fetch in all_fetches}
    ]
    return [
        (*card, result.chosen.fetched_at)
        for run in runs
        for result in run.values()
        for card in result.cards
    ]
