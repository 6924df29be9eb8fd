"""Test loading the area seed, the boundary file and individual page files. The malformed files are synthetic."""

import json
from unicodedata import normalize

import pytest

from rentroll.plans import loading
from rentroll.sources.files import Folder
from rentroll.sources.lookups import read_area_seed, read_feature_collection
from tests.support.build import AREA, at, feature, create_df, listing, square
from tests.support.compare import assert_same_rows, collect_sorted_rows


def test_seed_values_are_loaded_verbatim(warehouse, tmp_path):
    seed_path = tmp_path / "seed.csv"
    seed_path.write_bytes(
        'slug,geoJSON\r\nbelem,Belém\r\n a , b \r\nc,"x, ""y""\nz\\"\r\nbelem,Belém\r\nnull,\r\n'.encode()
    )
    expected = [
        ("belem", "Belém"),
        (" a ", " b "),
        ("c", 'x, "y"\nz\\'),
        ("belem", "Belém"),
        ("null", ""),
    ]
    for _ in range(2):
        assert_same_rows(loading.load_area_seed(warehouse, str(seed_path)), expected)


@pytest.mark.parametrize(
    "malformed",
    [
        "slug,geoJSON\nb,B\nalone\n",
        "slug,geoJSON\nb,B,extra\n",
        "b,B\nc,C\n",
        'slug,geoJSON\nb,"B"x"\n',
    ],
)
def test_malformed_seed_raises_and_preserves_existing_lookup(
    warehouse, tmp_path, malformed
):
    (tmp_path / "good.csv").write_text("slug,geoJSON\na,A\n")
    (tmp_path / "bad.csv").write_text(malformed)
    loading.load_area_seed(warehouse, str(tmp_path / "good.csv"))
    with pytest.raises(Exception, match="bad.csv"):
        loading.load_area_seed(warehouse, str(tmp_path / "bad.csv"))
    assert collect_sorted_rows(warehouse.read("freguesia_map")) == [("a", "A")]


def test_loads_boundary_file_with_mixed_geometries(spark, warehouse, tmp_path):
    features = [
        feature("Belém", square(0, 0)),
        feature(None),
        feature("Ilhas", [square(2, 2.5)], kind="MultiPolygon"),
    ]
    path = tmp_path / "areas.geojson"
    path.write_text(
        json.dumps(
            {"type": "FeatureCollection", "features": [*map(json.loads, features)]},
            indent=1,
        )
    )
    loaded_rows = collect_sorted_rows(
        loading.load_boundaries(warehouse, read_feature_collection(spark, str(path)))
    )
    assert [row[:4] for row in loaded_rows] == [
        (1, "Belém", "Polygon", 5),
        (3, "Ilhas", "MultiPolygon", 5),
    ]
    assert [json.loads(row[4]) for row in loaded_rows] == [
        json.loads(text)["geometry"] for text in features[::2]
    ]
    assert collect_sorted_rows(
        warehouse.read("boundary_rejects"), "feature_id", "reason"
    ) == [(2, "no_name")]


def test_derives_seed_from_boundary_file(spark, warehouse, tmp_path):
    names = [
        "Centro",
        "Centro",
        normalize("NFD", "São José"),
        ' Alto, "Novo"',
        "Sé",
        "SE",
        "日本",
        7,
    ]
    (tmp_path / "map.json").write_text(
        f'{{"features": [{",".join(map(feature, names))}]}}'
    )
    lookup_rows = [
        ("centro", "Centro"),
        ("sao-jose", "São José"),
        ("hill", "alto novo"),
    ]
    lookup_rows += [("two", "Centro"), ("two", "Alto Novo")]
    warehouse["freguesia_map"].replace(create_df(spark, "freguesia_map", lookup_rows))
    raw_rows = [
        listing(area=slug) for slug in ("centro", "centro", " Centro", "se", "--", None)
    ]
    warehouse["raw_listings"].replace(create_df(spark, "raw_listings", raw_rows))
    paths = str(tmp_path / "map.json"), str(tmp_path / "seed")
    expected = [
        ("centro", "Centro", "kept", 1, 2),
        (" Centro", "Centro", "added", 1, 1),
        ("sao-jose", names[2], "changed", 1, 0),
        ("hill", names[3], "changed", 1, 0),
        ("two", None, "ambiguous", 2, 0),
        ("se", None, "ambiguous", 2, 1),
        ("--", None, "unmatched", 0, 1),
    ]
    assert_same_rows(
        loading.propose_area_seed(warehouse, create_df(spark, "areas", [AREA]), *paths),
        expected,
    )
    assert_same_rows(read_area_seed(spark, paths[1]), [row[:2] for row in expected[:4]])
    assert_same_rows(warehouse.read("freguesia_map"), lookup_rows)


@pytest.mark.parametrize(
    "malformed", ["", '{"features": [{"type": "Feat', feature("Alone")]
)
def test_malformed_boundary_file_raises_without_writing_seed(
    spark, warehouse, tmp_path, malformed
):
    (tmp_path / "map.json").write_text(malformed)
    with pytest.raises(Exception, match="map.json"):
        loading.propose_area_seed(
            warehouse,
            create_df(spark, "areas", [AREA]),
            f"{tmp_path}/map.json",
            f"{tmp_path}/seed",
        )
    assert not (tmp_path / "seed").exists()


def write_manifest(path, file_names):
    timestamps = ["2024-01-20T10:00:00", "2024-01-20T10:00:00.000001"]
    entries = [
        {
            "url": str(name),
            "attempt": 1,
            "fetched_at": timestamps[name is None],
            "file_name": name,
        }
        for name in file_names
    ]
    path.write_text("\n".join(map(json.dumps, entries)))
    return str(path)


def test_each_file_is_loaded_verbatim_as_one_page(warehouse, tmp_path):
    html_by_file = {
        "a page.html": "\N{BYTE ORDER MARK} <p>é\r\n\r</p>\n\n",
        "_empty.html": "",
    }
    for name, html in html_by_file.items():
        (tmp_path / name).write_bytes(html.encode())
    manifest_path = write_manifest(
        tmp_path / "manifest.json", [*html_by_file, *html_by_file, None]
    )
    expected = [
        (name, html, at("2024-01-20 10:00")) for name, html in html_by_file.items()
    ]
    expected.append(("None", None, at("2024-01-20 10:00:00.000001")))
    for _ in range(2):
        snapshots_df = loading.load_page_files(
            warehouse, manifest_path, str(tmp_path), "january"
        )
        assert_same_rows(snapshots_df.select("url", "html", "fetched_at"), expected)


def test_missing_file_fails_load(warehouse, tmp_path):
    with pytest.raises(Exception, match="lost.html"):
        loading.load_page_files(
            warehouse,
            write_manifest(tmp_path / "m.json", ["lost.html"]),
            str(tmp_path),
            "january",
        )
    assert warehouse.read("page_snapshots").isEmpty()


def test_tasks_resolve_archive_path_against_default_file_system(
    warehouse, tmp_path, monkeypatch
):
    (tmp_path / "1.html").write_text("found")
    manifest_path = write_manifest(tmp_path / "m.json", ["1.html"])
    original_qualified = Folder.qualified
    # Simulate a default file system where /archive resolves to this test's temporary directory.
    mounts = {"/archive": f"file:{tmp_path}"}
    monkeypatch.setattr(
        Folder,
        "qualified",
        lambda folder: mounts.get(folder.path) or original_qualified(folder),
    )
    assert collect_sorted_rows(
        loading.load_page_files(warehouse, manifest_path, "/archive", "january"), "html"
    ) == [("found",)]
