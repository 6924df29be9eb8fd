"""Tests for fuzzy matching, using known near-duplicates and a brute-force reference. All listings are synthetic."""

import math
from collections import Counter, defaultdict
from functools import cache
from itertools import product
from random import Random

import pytest

from rentroll.operators import fuzzy_matching, observations
from rentroll.queries.homes import fuzzy_home_matching
from rentroll.queries.listings import read_current_listings
from tests.support.build import create_df, listing
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.writes import recorded_writes

ORIGINAL_TITLE = "Apartamento T2 na Avenida da Conceição, 12, Centro"
NEAR_DUPLICATE_CASES = [
    (
        {
            "title": "APARTAMENTO  T2 NA AVENIDA DA CONCEICAO, 12, CENTRO",
            "sqm": 54,
            "price": 1120,
        },
        "address",
    ),
    (
        {"title": "Lindo T2, Av. Conceic\N{COMBINING CEDILLA}ão n.º 12", "price": 900},
        "address",
    ),
    (
        {
            "title": "Apartamento T2 na Avenida da Concieção, 12, Centro, com varanda",
            "sqm": 49,
        },
        "address",
    ),
    (
        {
            "title": "Apartamento T2 na Avenida da Conceição, Centro",
            "sqm": 52,
            "price": 1050,
        },
        "street",
    ),
    ({"title": "Apartamento T2 na Avenida da Conceição, Centro", "sqm": 53}, None),
    ({"title": "Apartamento T2 na Avenida da Conceição, 14, Centro"}, None),
    ({"title": "Apartamento T2 na Rua da Conceição, 12, Centro"}, None),
    ({"title": ORIGINAL_TITLE, "price": 1121}, None),
    ({"title": ORIGINAL_TITLE, "rooms": 3}, None),
    ({"title": None}, None),
]


def create_current_listings(spark, rows):
    return observations.current_listings(
        observations.get_usable_observations(create_df(spark, "raw_listings", rows))
    )


@cache
def slips(place):
    return {place[:i] + place[i + 1 :] for i in range(len(place) + 1)}


def patch(row):
    return row.sqm // 16, math.floor(math.log(row.price) / 0.4)


def chance(left, right, diffs, block_rows, bin_counts):
    """Estimate the expected number of coincidental matches for a pair.

    This is the number of other listings with the same address as either side, multiplied by the
    share expected to be at least as close in size and rent.
    """
    match_any_door = right.door and not left.door
    right_count = sum(
        bool(row.door) if match_any_door else row.door == right.door
        for row in block_rows
        if row.place == right.place
    )
    candidate_count = max(
        right_count,
        sum((row.place, row.door) == (left.place, left.door) for row in block_rows),
    )
    bin_share = (max(bin_counts[patch(left)] - 2, 0) + 0.75) / (
        max(bin_counts.total() - 2, 0) + 10
    )
    return (
        (max(candidate_count - 2, 0) + 0.25)
        * bin_share
        * (2 * diffs[0] + 1)
        / 16
        * (2 * diffs[1] + 0.02)
        / 0.4
    )


def grade(left, right, block_rows, bin_counts, max_chance):
    if left.listing_id == right.listing_id or not slips(left.place) & slips(
        right.place
    ):
        return None
    if left.door and right.door and left.door != right.door:
        return None
    evidence = (
        "address"
        if left.door and right.door
        else "street" if left.is_street else "title"
    )
    tolerance = fuzzy_matching.TOLERANCES[evidence]
    diffs = abs(left.sqm - right.sqm), abs(left.price - right.price) / min(
        left.price, right.price
    )
    if diffs[0] > tolerance.sqm or diffs[1] > tolerance.rent:
        return None
    expected_false_matches = chance(left, right, diffs, block_rows, bin_counts)
    return (
        (evidence, left.place != right.place, *diffs, expected_false_matches)
        if expected_false_matches <= max_chance
        else None
    )


def assert_best_of_all_pairs(matches_df, listings_df, max_chance=0.01):
    blocks = defaultdict(list)
    bin_counts = defaultdict(Counter)
    scores = defaultdict(dict)
    for row in fuzzy_matching.with_address_columns(listings_df).collect():
        bin_counts[row.freguesia, row.rooms][patch(row)] += 1
        if row.place:
            blocks[
                row.freguesia, row.rooms, row.has_garage, row.is_cave, row.has_lift
            ].append(row)
    for blocking_key, block_rows in blocks.items():
        for left, right in product(block_rows, block_rows):
            if result := grade(
                left, right, block_rows, bin_counts[blocking_key[:2]], max_chance
            ):
                scores[left.listing_id][right.listing_id] = result
    result = collect_sorted_rows(matches_df)
    assert scores
    best_scores = [
        (id, *min(candidate_scores.values())[:-1])
        for id, candidate_scores in scores.items()
    ]
    assert_same_rows([(id, *rest[:-1]) for id, _, _, *rest in result], best_scores)
    assert_same_rows(
        [(id, *rest) for id, _, _, *rest in result],
        [(id, *scores[id][match_id]) for id, match_id, *_ in result],
    )


def test_matches_near_duplicates_and_rejects_near_misses(spark):
    rows, expected = [], []
    for n, (overrides, evidence) in enumerate(NEAR_DUPLICATE_CASES):
        rows += [
            listing(f"a{n}", area=str(n), title=ORIGINAL_TITLE),
            listing(f"b{n}", area=str(n), **overrides),
        ]
        expected += (
            [(f"a{n}", f"b{n}", evidence), (f"b{n}", f"a{n}", evidence)]
            if evidence
            else []
        )
    matches_df = fuzzy_matching.best_matches(create_current_listings(spark, rows))
    assert_same_rows(matches_df.select("listing_id", "match_id", "evidence"), expected)


@pytest.mark.parametrize("max_chance", [0.1, math.inf])
def test_best_matches_equal_brute_force_on_dense_block(spark, max_chance):
    rng = Random(3)
    streets = ("Rua Nova", "R. Noova", "Rua Velha")
    titles = [
        f"T2 na {street}{door}" for street in streets for door in ("", ", 1", ", 2")
    ]
    titles += ["T2 em Centro", "Centro: em T2", "", None]
    rows = [
        listing(
            n,
            rng.randrange(800, 1300, 25),
            rng.randrange(40, 70),
            title=rng.choice(titles),
        )
        for n in range(400)
    ]
    listings_df = create_current_listings(
        spark, [*rows, listing("huge", 2_147_483_647, 2_147_483_647, title=titles[0])]
    )
    assert_best_of_all_pairs(
        fuzzy_matching.best_matches(listings_df, max_chance=max_chance),
        listings_df,
        max_chance,
    )


def test_best_matches_equal_brute_force_on_small_dataset(spark, small_dir):
    assert_best_of_all_pairs(
        fuzzy_home_matching(spark, small_dir),
        read_current_listings(spark, small_dir, "title"),
    )


def generate_unrelated_listings(area, title, count):
    rng = Random(area)
    for n in range(count):
        sqm = round(rng.lognormvariate(4.3, 0.25))
        price = 25 * round(sqm * rng.lognormvariate(2.6, 0.2) / 25)
        yield listing(f"{area}-{n}", price, sqm, area=area, title=title)


def test_large_blocks_have_few_false_positives_and_still_match_duplicates(spark):
    titles = ("Apartamento T2 em Centro", "T2 na Avenida da Conceição")
    block_sizes = {
        (f"{title} {count}", title): count
        for title in titles
        for count in (200, 2000, 20_000)
    }
    rows = [
        row
        for key, count in block_sizes.items()
        for row in generate_unrelated_listings(*key, count)
    ]
    for area, _ in block_sizes:
        rows += [
            listing(
                f"twin {n} {area}",
                1000 + 50 * n,
                72 + n,
                area=area,
                title=ORIGINAL_TITLE,
            )
            for n in (0, 2)
        ]
    matches = collect_sorted_rows(
        fuzzy_matching.best_matches(create_current_listings(spark, rows)),
        "listing_id",
        "match_id",
        "freguesia",
    )
    false_positives = Counter(
        area for id, _, area in matches if not id.startswith("twin")
    )
    assert all(
        false_positives[area] < 0.05 * count for (area, _), count in block_sizes.items()
    )
    assert sum(
        id.startswith("twin") and match_id.startswith("twin")
        for id, match_id, _ in matches
    ) == 2 * len(block_sizes)


def test_prunes_listings_whose_only_candidate_is_a_self_match(spark):
    rows = [listing(door, title=f"T2 na Rua Nova, {door}") for door in range(1, 301)]
    raw_df = create_df(
        spark, "raw_listings", [*rows, listing("twin", title="T2 na Rua Nova, 1")]
    )
    with recorded_writes() as writes:
        matches_df = fuzzy_matching.best_matches(
            observations.current_listings(observations.get_usable_observations(raw_df))
        )
    assert collect_sorted_rows(matches_df, "listing_id", "match_id") == [
        ("1", "twin"),
        ("twin", "1"),
    ]
    # Expect two large writes: the listings, and the candidate sizes for 300 door numbers plus the any-door key.
    assert [write.rows for write in writes if write.rows > 10] == [301, 301]
