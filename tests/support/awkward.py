"""Generate a small, low-cardinality dataset in which ties, duplicates and boundary values are common.

All data is synthetic, including the corrupted pages and GeoJSON features.
"""

from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from tests.support import build

SLUGS = [
    "centro",
    "belém",
    "alto",
    "baixa",
    "porto",
    "ilha",
    "ponte",
    "Centro",
    "￮",
    "\U0001f3e0",
    "",
]

_PRICES = [
    "800€",
    "1.000€/mês",
    "950 €",
    "1.250€",
    "500",
    "2.000€",
    "0001000",
    "5.100€",
    "1\xa0600\xa0€",
]
_EDGE_CASE_PRICES = [
    None,
    "",
    "Sob consulta",
    "0€",
    "1.200,50€",
    "2147483647",
    "2147483648",
    "٣٠٠",
    "12.34€",
    "99€ 7",
]
_EDGE_CASE_DETAILS = [
    None,
    [],
    [None],
    ["", ""],
    ["T2", None, "72,5 m²", "Sub-cave"],
    ["T10", "1.200 m²", "com", "elevador"],
    ["T1", "75\xa0m²"],
    ["t2", "75m²"],
    ["T99999999999", "99999999999 m²"],
    ["T2+1", "0 m²"],
    ["T3", "T3", "2147483647 m²"],
    ["T1", "1.2345 m²", "Pátio de 9 m²"],
]
_TITLES = [
    None,
    "",
    " \t",
    "Flat na Rua Um, 3, Centro",
    " FLAT  NA\tRUA UM,\n3, CENTRO ",
    "Casa no Largo Dois",
    "Casa no , na Rua Três",
    "Estúdio em Centro",
    "Estúdio na Calçada Água , 1",
    "ESTÚDIO NA CALÇADA ÁGUA",
]
_TAGS = ["Mobilado", "MOBILADO", "Varanda", "Água, luz", " luxo", "", None]
_MONTHS = [
    (2022, 12),
    (2023, 1),
    (2023, 3),
    (2023, 4),
    (2023, 5),
    *((2023, n) for n in range(8, 13)),
    (2024, 1),
]
_OFFSETS = [
    timedelta(0),
    timedelta(microseconds=-1),
    timedelta(seconds=1),
    timedelta(seconds=2, microseconds=1),
    timedelta(minutes=5),
    timedelta(minutes=35),
    timedelta(minutes=65, microseconds=1),
    timedelta(days=4),
    timedelta(days=25, minutes=30),
    timedelta(days=28, minutes=30),
]
_BASE_URLS = [build.BASE_URL, "https://other.example/a/b", "local"]


def write_dataset(output_dir: Path, seed: int = 7) -> str:
    """Write all six input tables to ``output_dir``."""
    rng = Random(seed)
    areas = [
        (base_url, rng.choice(["town", "Vila"]), slug)
        for base_url in _BASE_URLS
        for slug in SLUGS[:4]
    ]
    parent_urls = ["/".join(area) + "/" for area in areas] + [
        f"{build.BASE_URL}/town/gone/",
        "short",
    ]
    tables = {
        "areas": [*areas, *areas[:3], (build.BASE_URL, "town", "never")],
        "freguesia_map": _area_names(),
        "area_boundaries": list(enumerate(_features())),
        "raw_listings": _add_duplicates(
            rng, [_random_listing(rng) for _ in range(2500)] + _chained_listings()
        ),
        "scrape_jobs": _add_duplicates(
            rng, [_random_ledger_row(rng, parent_urls) for _ in range(1200)]
        ),
        "page_snapshots": _add_duplicates(rng, _random_snapshots(rng, parent_urls)),
    }
    for name, rows in tables.items():
        build.write_table(output_dir / f"{name}.parquet", name, rows)
    return str(output_dir)


def _add_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _maybe_edge_case(
    rng: Random, default: object, edge_cases: list, share: float = 0.1
) -> object:
    return rng.choice(edge_cases) if rng.random() < share else default


def _random_timestamp(rng: Random, month_offset: int | None = None) -> datetime:
    year, month = rng.choice(
        _MONTHS if month_offset is None else _MONTHS[month_offset % len(_MONTHS) :][:3]
    )
    return datetime(year, month, 1) + rng.choice(_OFFSETS)


def _random_listing(rng: Random) -> tuple:
    listing_id = _maybe_edge_case(rng, rng.randrange(600), [None], share=0.3)
    extras = [
        text
        for text in ("Garagem incluída", "Cave", "1º andar com elevador")
        if rng.random() < 0.3
    ]
    details = [
        f"T{rng.choice([0, 2, 2, 2, 5])}",
        f"{rng.choice([40, 50, 50, 50, 60, 64, 80])} m²",
        *extras,
    ]
    return (
        _maybe_edge_case(
            rng,
            "hot" if listing_id is None else str(listing_id),
            ["", "￮", "\U0001f3e0"],
            share=0.02,
        ),
        _maybe_edge_case(rng, rng.choice(_PRICES), _EDGE_CASE_PRICES),
        rng.choice(_TITLES),
        _maybe_edge_case(rng, details, _EDGE_CASE_DETAILS),
        _maybe_edge_case(
            rng,
            rng.choices(_TAGS, k=rng.randrange(3)),
            [None, [f"rare {listing_id}"]],
            share=0.03,
        ),
        _maybe_edge_case(rng, SLUGS[(listing_id or 0) % 3], [*SLUGS, None], share=0.2),
        _random_timestamp(rng, listing_id),
    )


def _chained_listings() -> list[tuple]:
    """Return listings for a chain of 40 IDs, each sharing one advert with the next."""
    return [
        build.listing(
            f"chain {n * 7 % 40}",
            700 + n + step,
            area="ponte",
            seen=f"2023-0{4 + step}-02",
            title="Chain",
        )
        for n in range(40)
        for step in (0, 1)
    ]


def _random_ledger_row(rng: Random, parent_urls: list[str]) -> tuple:
    parent_url = _maybe_edge_case(
        rng, rng.choice(parent_urls), parent_urls[:1], share=0.3
    )
    edge_case_suffixes = ["pagina-02", "pagina-1", "pagina-9", "?q"]
    suffix = _maybe_edge_case(
        rng, rng.choice(["", "", "pagina-2", "pagina-3"]), edge_case_suffixes
    )
    status = _maybe_edge_case(rng, rng.choice(["success", "failure"]), ["SUCCESS", ""])
    return (
        parent_url,
        parent_url + suffix,
        status,
        rng.choice([None, -1, 0, 1, 2, 3, 4]),
        _random_timestamp(rng),
    )


def _random_snapshots(rng: Random, parent_urls: list[str]) -> list[tuple]:
    timestamps = [
        datetime(2024, 1, 21),
        datetime(2024, 1, 22),
        datetime(2024, 1, 31, 23, 59, 59, 999999),
    ]
    timestamps += [datetime(2024, 2, 1), datetime(2024, 2, 9), datetime(2024, 4, 2)]
    snapshots = {}
    for _ in range(450):
        url = rng.choice(parent_urls) + rng.choice(
            ["", "", "pagina-2", "pagina-3", "pagina-4", "pagina-1"]
        )
        fetched_at = rng.choice(timestamps)
        snapshots[url, rng.choice([1, 1, 2, 3, 4]), fetched_at] = _random_page(
            rng, fetched_at.month
        )
    return [
        (url, attempt, html, fetched_at)
        for (url, attempt, fetched_at), html in snapshots.items()
    ]


def _random_page(rng: Random, month: int) -> str | None:
    cards = [
        build.card(
            rng.choice(["1", "2", ""]),
            _maybe_edge_case(rng, rng.choice(_PRICES), [None, ""], share=0.08),
            _maybe_edge_case(rng, 'Flat "A" & <b>\r\n', [None, ""], share=0.08),
            _maybe_edge_case(rng, ["T2", " 50 m²\xa0"], [[], [""]]),
            rng.choice([[], ["Água, luz", "Varanda"]]),
        )
        for _ in range(rng.choice([0, 1, 1, 2, 2, 3]))
    ]
    total = _maybe_edge_case(
        rng,
        rng.choice(["0", "30", "31", "61", "\xa091 "]),
        ["", "61 casas", "1234567890"],
    )
    html = build.page(
        *cards,
        total=total,
        container=_maybe_edge_case(rng, "list items-container", ["Items-Container"]),
    )
    if rng.random() < 0.7:
        html += f"<footer class='month-{month}'>"
    malformed_pages = [
        None,
        "",
        '{"error": 503}',
        html.partition("</div>")[0],
        f"<p class=items-container></p>{html}",
    ]
    return _maybe_edge_case(rng, html, malformed_pages, share=0.2)


def _area_names() -> list[tuple]:
    names = [
        ("centro", "Centro"),
        ("centro", "Centro"),
        ("belém", "Belém"),
        ("belém", ' O "Cais", \\ velho '),
    ]
    names += [
        ("alto", "Alto"),
        ("baixa", "Alto"),
        ("porto", "Porto\r\nNovo"),
        ("ilha", "Ilha"),
        ("ponte", "Ponte"),
    ]
    return [*names, ("", ""), ("#unused", "null"), ("slug", "geoJSON")]


def _features() -> list[str]:
    feature, square = build.feature, build.square
    unmapped_features = [feature(f"Blank {n}", square(3.0 + n, 0.0)) for n in range(4)]
    return [
        feature("Centro", square(0.0, 0.0), square(0.25, 0.25, 0.5)),
        feature("Ilha", square(0.25, 0.25, 0.5)[::-1]),
        feature("Belém", [square(1.0, 0.0)], [square(20.0, 40.0)], kind="MultiPolygon"),
        feature("Alto", square(2.0, 0.0)),
        feature("Alto", square(1.0, 1.0)),
        feature(
            "Ponte", [[-1.0, 0.0], [-0.0, -0.0], [-0.0, 1.0], [-0.0, 1.0], [-1.0, 0.0]]
        ),
        feature("Belém", square(2.0, 1.0)),
        feature("Far", square(50.0, 50.0)),
        *unmapped_features,
        feature("Porto\r\nNovo", 1.5, 2.5, kind="Point"),
        feature(""),
        feature(None, square(9.0, 9.0)),
        feature(7, square(9.0, 9.0)),
        feature("Cut", square(9.0, 9.0))[:-9],
        feature("Trailing") + " x",
        feature("Quoted").replace('"', "'"),
        f"[{feature('Listed')}]",
        "null",
        "",
    ]
