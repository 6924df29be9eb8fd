"""Test the HTML-parsing queries against a pure-Python reference tree parser and ingest implementation."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from fractions import Fraction

from rentroll.queries import crawl, ingest
from rentroll.queries.ingest import MID_MONTH_RUN, MONTH_END_RUN
from rentroll.queries.reports import AREA_REPORT_SQL
from tests.support import build
from tests.support import plain_pages as plain
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
)

JANUARY = date(2024, 1, 1)


def expected_january_results(data_dir):
    return plain.simulate_ingest_run(
        data_dir, plain.fetches(data_dir), plain.table(data_dir, "scrape_jobs"), JANUARY
    )


def expected_january_listings(data_dir):
    return [
        (*card, MONTH_END_RUN)
        for result in expected_january_results(data_dir).values()
        for card in result.cards
    ]


def backfill(data_dir):
    fetches = plain.fetches(data_dir)
    return {
        month: plain.simulate_ingest_run(data_dir, fetches, [], month)
        for month in {fetch.month for fetch in fetches}
    }


def test_page_checks(spark, data_dir):
    expected = [
        (
            *fetch.key,
            fetch.outcome,
            fetch.listing_count,
            fetch.page_count,
            fetch.has_container,
            len(fetch.cards),
        )
        for fetch in plain.fetches(data_dir)
    ]
    assert_same_rows(ingest.page_checks(spark, data_dir), expected)


def test_extract_cards(spark, data_dir):
    valid_fetches = [
        fetch
        for fetch in plain.fetches(data_dir)
        if fetch.outcome == "valid" and not fetch.broken
    ]
    expected = [
        (*fetch.key, position, *card)
        for fetch in valid_fetches
        for position, card in enumerate(fetch.cards, 1)
    ]
    assert_same_rows(ingest.extract_cards(spark, data_dir), expected)


def test_broken_pages(spark, data_dir):
    expected = [
        fetch.key
        for fetch in plain.read_distinct_fetches(data_dir)
        if fetch.outcome == "valid" and fetch.broken
    ]
    assert_same_rows(
        collect_sorted_rows(
            ingest.broken_pages(spark, data_dir), "url", "attempt", "fetched_at"
        ),
        expected,
    )


def test_first_valid_attempt(spark, data_dir):
    expected = []
    for (month, url), result in plain.results(plain.fetches(data_dir)).items():
        selected_attempt = result.chosen.key[1:] if result.chosen else (None, None)
        expected.append(
            (
                url,
                month,
                result.status,
                result.reason,
                *selected_attempt,
                result.page_count,
                len(result.cards),
            )
        )
    assert_same_rows(ingest.first_valid_attempt(spark, data_dir), expected)


def test_ingest_run(spark, data_dir):
    assert expected_january_listings(data_dir)
    assert_same_rows(
        ingest.ingest_run(spark, data_dir), expected_january_listings(data_dir)
    )


def test_ingest_resume(spark, data_dir):
    fetches = plain.fetches(data_dir)
    ledger = plain.table(data_dir, "scrape_jobs")
    early_fetches = [fetch for fetch in fetches if fetch.fetched_at < MID_MONTH_RUN]
    first_run_rows = plain.ledger_rows(
        plain.simulate_ingest_run(data_dir, early_fetches, ledger, JANUARY),
        MID_MONTH_RUN,
    )
    second_run_rows = plain.ledger_rows(
        plain.simulate_ingest_run(data_dir, fetches, ledger + first_run_rows, JANUARY),
        MONTH_END_RUN,
    )
    assert_same_rows(
        ingest.ingest_resume(spark, data_dir), first_run_rows + second_run_rows
    )


def test_ingest_restart(spark, data_dir):
    listings = plain.table(data_dir, "raw_listings") + expected_january_listings(
        data_dir
    )
    ledger = plain.table(data_dir, "scrape_jobs") + plain.ledger_rows(
        expected_january_results(data_dir), MONTH_END_RUN
    )
    counts = Counter((row[5] or "", "listing") for row in listings)
    counts.update((plain.piece(row[1], 5) or "", row[2] == "success") for row in ledger)
    expected = {
        (slug, counts[slug, "listing"], counts[slug, True], counts[slug, False])
        for slug, _ in counts
    }
    assert_same_rows(ingest.ingest_restart(spark, data_dir), expected)


def test_ingest_backfill(spark, data_dir):
    expected = [
        (
            month,
            parent_url,
            url,
            result.status,
            result.page_count if url == parent_url else None,
            len(result.cards),
        )
        for month, run in backfill(data_dir).items()
        for (parent_url, url), result in run.items()
    ]
    assert_same_rows(ingest.ingest_backfill(spark, data_dir), expected)


def test_pages_to_report(spark, data_dir, tmp_path):
    listings = plain.table(data_dir, "raw_listings") + expected_january_listings(
        data_dir
    )
    build.write_table(tmp_path / "raw_listings.parquet", "raw_listings", listings)
    build.write_table(
        tmp_path / "freguesia_map.parquet",
        "freguesia_map",
        plain.table(data_dir, "freguesia_map"),
    )
    assert_matches_sql(
        ingest.pages_to_report(spark, data_dir), AREA_REPORT_SQL, tmp_path
    )


def test_fetch_outcome_summary(spark, data_dir):
    counts_by_group = defaultdict(Counter)
    for fetch in plain.read_distinct_fetches(data_dir):
        counts_by_group[fetch.host, fetch.month, fetch.attempt][fetch.outcome] += 1
    outcomes = ("timeout", "no_count", "no_card", "no_detail", "valid")
    expected = [
        (
            *group,
            counts.total(),
            *(counts[outcome] for outcome in outcomes),
            counts["valid"] / counts.total(),
        )
        for group, counts in counts_by_group.items()
    ]
    assert_same_rows(crawl.fetch_outcome_summary(spark, data_dir), expected)


def test_advertised_vs_captured(spark, data_dir):
    expected = []
    for month, run in backfill(data_dir).items():
        for search_url in {
            parent_url for parent_url, _ in run if run[parent_url, parent_url].chosen
        }:
            advertised_count = run[search_url, search_url].chosen.listing_count
            successes = [
                result
                for (parent_url, _), result in run.items()
                if parent_url == search_url and result.status == "success"
            ]
            ids = [card[0] for result in successes for card in result.cards]
            distinct_count = len(set(ids) - {""})
            capture_rate = (
                distinct_count / advertised_count if advertised_count else None
            )
            expected.append(
                (
                    search_url,
                    month,
                    advertised_count,
                    len(successes),
                    len(ids),
                    distinct_count,
                    capture_rate,
                )
            )
    assert_same_rows(crawl.advertised_vs_captured(spark, data_dir), expected)


def test_repeated_pages(spark, data_dir):
    groups = defaultdict(list)
    for (month, url), result in plain.results(plain.fetches(data_dir)).items():
        if result.cards:
            groups[month, tuple(card[0] for card in result.cards)].append(url)
    expected = [
        (month, url, min(urls), len(ids))
        for (month, ids), urls in groups.items()
        for url in sorted(urls)[1:]
    ]
    assert expected
    assert_same_rows(crawl.repeated_pages(spark, data_dir), expected)


def test_markup_drift(spark, data_dir):
    classes_by_host_month = defaultdict(list)
    for fetch in plain.read_distinct_fetches(data_dir):
        if fetch.outcome != "timeout":
            classes_by_host_month[fetch.host, fetch.month].append(fetch.classes)
    expected = []
    for (host, month), current_pages in classes_by_host_month.items():
        if previous_pages := classes_by_host_month.get(
            (host, (month - timedelta(days=1)).replace(day=1))
        ):
            for class_name in set().union(*previous_pages, *current_pages):
                old_share, new_share = (
                    Fraction(sum(class_name in page for page in pages), len(pages))
                    for pages in (previous_pages, current_pages)
                )
                if abs(old_share - new_share) >= Fraction(1, 2):
                    expected.append(
                        (host, month, class_name, float(old_share), float(new_share))
                    )
    assert expected
    assert_same_rows(crawl.markup_drift(spark, data_dir), expected)
