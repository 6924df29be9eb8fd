"""Tests for running aggregates, quantiles and connected components against Python reference results."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentroll.operators import components, running
from rentroll.operators.quantiles import compute_exact_quantiles
from tests.support.build import create_df
from tests.support.compare import assert_same_rows


@pytest.fixture(params=[10, 10_000], ids=["large keys cut", "no key cut"])
def crowding(request, monkeypatch):
    monkeypatch.setattr(running, "_CROWDED_MIN_ROWS", request.param)


@pytest.mark.usefixtures("crowding")
@pytest.mark.parametrize("bucket_width", [1, 7, 1000])
def test_running_aggregates_are_independent_of_bucket_width(spark, bucket_width):
    rng = Random(1)
    times_by_key = {
        key: rng.sample(range(60), size)
        for key, size in {"large": 40, "small": 5, None: 25}.items()
    }
    rows = [
        (key, ts, rng.choice([None, 1, 5, -3]))
        for key in times_by_key
        for ts in times_by_key[key]
    ]
    expected = []
    for key, ts, value in rows:
        preceding = [v for k, t, v in rows if k == key and t < ts and v is not None]
        following = [v for k, t, v in rows if k == key and t > ts and v is not None]
        expected.append(
            (
                key,
                ts,
                value,
                sum(preceding),
                max(preceding, default=None),
                min(following, default=None),
            )
        )
    value = F.col("value")
    result_df = running.with_running(
        create_df(spark, "key string, at int, value int", rows),
        ["key"],
        "at",
        F.floor(F.col("at") / bucket_width),
        before={"total": ("sum", value), "highest": ("max", value)},
        after={"lowest": ("min", value)},
    )
    assert_same_rows(result_df, expected)


@pytest.mark.usefixtures("crowding")
def test_exact_quantiles_match_numpy(spark):
    rng = Random(2)
    groups = {
        "one": [7.0],
        "equal": [3.0] * 6,
        "tied": [float(rng.randrange(4)) for _ in range(101)],
        "wide": [rng.uniform(-1, 1) * 10 ** rng.randrange(-3, 9) for _ in range(500)],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    probabilities = {"low": 0, "third": 1 / 3, "median": 0.5, "high": 1}
    expected = [
        (name, len(xs), *np.quantile(xs, list(probabilities.values())).tolist())
        for name, xs in groups.items()
    ]
    assert_same_rows(
        compute_exact_quantiles(
            create_df(spark, "name string, x double", rows),
            ["name"],
            F.col("x"),
            probabilities,
        ),
        expected,
    )


@pytest.mark.parametrize("edges_in_hand", [4, 10_000])
def test_connected_components_of_chain_star_and_ring_graphs(
    spark, settings, monkeypatch, edges_in_hand
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": str(edges_in_hand)})
    monkeypatch.setattr(components, "_BATCHES_IN_MEMORY", 1)
    chain = [(f"c{n:03}", f"c{n + 1:03}") for n in range(150)]
    star = [("s9", f"s{n}") for n in range(100)]
    ring = [(f"r{n}", f"r{(n + 1) % 5}") for n in range(5)] * 2
    edges = [*chain, *star, *ring, ("alone", "alone"), ("nowhere", None)]
    expected = []
    for component_edges in (chain, star, ring):
        nodes = {node for edge in component_edges for node in edge}
        expected += [(node, min(nodes), len(nodes)) for node in nodes]
    assert_same_rows(
        components.connected_components(create_df(spark, "a string, b string", edges)),
        expected,
    )


def test_empty_edge_list_returns_no_components(spark):
    result_df = components.connected_components(
        create_df(spark, "a string, b string", [])
    )
    assert (result_df.columns, result_df.count()) == (["node", "component", "size"], 0)
