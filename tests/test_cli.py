"""End-to-end CLI tests, from raw input files to a report."""

import json
import shlex

import pytest

from rentroll.cli import main
from tests.support.build import (
    AREA,
    card,
    feature,
    listing,
    page,
    snapshot,
    square,
    url,
    write_table,
)
from tests.support.compare import collect_sorted_rows


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``~`` to a temp directory containing a seed CSV and an areas table."""
    (tmp_path / "seed.csv").write_text("slug,geoJSON\ncentro,Centro\n")
    write_table(tmp_path / "areas.parquet", "areas", [AREA])
    return lambda command: main(
        [arg.replace("~", str(tmp_path)) for arg in shlex.split(command)]
    )


def test_each_pipeline_stage_runs_as_a_subcommand(spark, run, tmp_path, capsys):
    (tmp_path / "1.html").write_text(page(card(), total="31"), encoding="utf-8")
    manifest_entry = {
        "url": url(),
        "attempt": 1,
        "fetched_at": "2024-01-20T10:00:00",
        "file_name": "1.html",
    }
    (tmp_path / "manifest.json").write_text(json.dumps(manifest_entry))
    (tmp_path / "map.json").write_text(
        f'{{"features": [{feature("Centro", square(0, 0))}]}}'
    )
    write_table(
        tmp_path / "history.parquet",
        "raw_listings",
        [listing(price=2000), listing(price="Sob consulta")],
    )
    for command in (
        "attach ~/warehouse raw_listings ~/history.parquet",
        "load-seed ~/warehouse ~/seed.csv",
        "derive-seed ~/warehouse ~/map.json ~/proposed --areas ~/areas.parquet",
        "load-seed ~/warehouse ~/proposed",
        "purge ~/warehouse",
        "load-boundaries ~/warehouse ~/map.json",
        "load-pages ~/warehouse ~ --manifest ~/manifest.json --name january",
        "ingest ~/warehouse --areas ~/areas.parquet --run-at 2024-01-21",
        "pending ~/warehouse --areas ~/areas.parquet --run-at 2024-01-22 --output ~/pending",
        "compact-ledger ~/warehouse",
        "refresh ~/warehouse",
        "summarise ~/warehouse",
        "merge-listings ~/warehouse ~/history.parquet",
        "export ~/warehouse mart ~/exports",
        "map ~/warehouse --lift No",
    ):
        assert run(command) == 0, command
    assert "1,500" in capsys.readouterr().out
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "pending")), "url"
    ) == [(url(2),)]
    assert spark.read.parquet(str(tmp_path / "exports" / "mart_extract")).count() == 2
    assert run("build ~/warehouse --strict") == 1


def test_month_command_runs_full_pipeline(spark, run, tmp_path):
    write_table(tmp_path / "pages.parquet", "page_snapshots", [snapshot(page(card()))])
    input_args = "--areas ~/areas.parquet --seed ~/seed.csv --snapshots ~/pages.parquet"
    for day in (30, 31):
        assert (
            run(
                f"month ~/warehouse {input_args} --run-at 2024-01-{day} --output ~/{day}"
            )
            == 0
        )
        assert collect_sorted_rows(spark.read.parquet(str(tmp_path / str(day)))) == [
            (1000.0, 50.0, 1, "Centro")
        ]


def test_streams_and_queries_run_by_name(run, tmp_path, capsys):
    write_table(
        tmp_path / "data" / "raw_listings.parquet",
        "raw_listings",
        [listing("flat-7", price=1111)],
    )
    assert (
        run("stream ~/warehouse new-listings ~/data")
        == run("sql ~/warehouse 'FROM new_listings'")
        == 0
    )
    assert "flat-7" in capsys.readouterr().out
    assert run("query market.area_monthly_trend ~/data") == 0
    assert "1111.0" in capsys.readouterr().out


def test_unknown_filter_value_is_a_usage_error(run):
    with pytest.raises(SystemExit, match="2"):
        run("report ~/warehouse --garage maybe")


def test_report_without_mart_logs_missing_table(run, caplog):
    assert run("report ~/warehouse") == 1
    assert "no table mart_listings" in caplog.text


def test_results_print_untruncated_or_fail_above_row_limit(run, capsys, caplog):
    assert run("sql ~/warehouse 'SELECT repeat(string(id), 40) FROM range(700)'") == 0
    assert all(
        f"|{str(n) * 40}" in output
        for output in [capsys.readouterr().out]
        for n in range(700)
    )
    assert run("sql ~/warehouse 'FROM range(10001)'") == 1
    assert "--output" in caplog.text
    assert not capsys.readouterr().out
