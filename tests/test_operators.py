"""Tests for distributed operators against brute force, using settings that force partitioning."""

import random
import statistics
from datetime import date
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from epistats.operators import graph, joins, keys, nearest, ranking, spelling
from epistats.runtime import materialize
from tests import brute_force
from tests.support import assert_same_rows, configured, explain_plan, collect_tuples

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_deduplication_keeps_entire_first_row_including_nulls(spark):
    rows = [("a", 2, 20), ("a", 1, None), (None, 4, 40), (None, 3, 30)]
    df = spark.createDataFrame(rows, "key string, id int, value int")
    expected = [("a", 1, None), (None, 3, 30)]
    assert_same_rows(collect_tuples(keys.first_per_key(df, ["key"], ["id"])), expected)
    assert_same_rows(
        collect_tuples(keys.min_id_row_per_key(df, ["key"], "id")), expected
    )


@pytest.mark.parametrize(("match_nulls", "for_null"), [(False, None), (True, 0)])
def test_lookup_matches_null_keys_only_when_enabled(spark, match_nulls, for_null):
    df = spark.createDataFrame([("a",), ("",), (None,)], "key string")
    lookup_df = spark.createDataFrame(
        [("a", 1), ("a", 2), (None, 0)], "key string, value int"
    )
    joined_df = joins.lookup(df, lookup_df, ["key"], match_nulls=match_nulls)
    assert_same_rows(
        collect_tuples(joined_df), [("a", 1), ("a", 2), ("", None), (None, for_null)]
    )


def test_lookup_against_aggregate_uses_skew_join_for_hot_key(spark):
    ids_df = spark.range(90_000, numPartitions=8)
    skewed_df = ids_df.selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    lookup_df = spark.range(90_000).groupBy(F.col("id").alias("key")).count()
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with configured(spark, large_table_conf):
        joined_df = joins.lookup(skewed_df, lookup_df, ["key"])
        assert joined_df.toArrow().num_rows == 90_000
        assert "skew=true" in explain_plan(joined_df)


def test_trailing_and_as_of_joins_exclude_future_rows(spark):
    days = [("a", date(2021, 1, day), day) for day in (1, 2, 8, 9)] + [("a", None, 100)]
    daily_df = spark.createDataFrame(days, "key string, date date, value int")
    weeks = [("a", date(2021, 1, 8)), ("a", date(2021, 6, 1)), ("b", date(2021, 1, 8))]
    weekly_df = spark.createDataFrame(weeks, "key string, date date")
    totals_df = joins.trailing_join(
        weekly_df, daily_df, ["key"], {"total": F.sum("value")}, days=7
    )
    assert collect_tuples(totals_df.orderBy("key", "date"), "total") == [
        (10,),
        (None,),
        (None,),
    ]
    latest_df = joins.as_of_join(weekly_df, daily_df, ["key"])
    assert collect_tuples(latest_df.orderBy("key", "date"), "value") == [
        (8,),
        (9,),
        (None,),
    ]


def test_ties_across_partitions_share_one_rank(spark):
    rng = random.Random(1)
    values = [rng.choice([5.0, rng.uniform(0, 10)]) for _ in range(400)]
    df = spark.createDataFrame(list(enumerate(values)), "id int, value double")
    with configured(spark, NO_COALESCE_CONF):
        ranked = collect_tuples(
            ranking.with_descending_rank(df, "value", "id", "rank"), "id", "rank"
        )
    assert dict(ranked) == {
        n: 1 + sum(v > value for v in values) for n, value in enumerate(values)
    }


def test_median_is_exact_for_groups_exceeding_task_limit(spark):
    rng = random.Random(2)
    groups = {
        size: [rng.randrange(10**9) for _ in range(size)]
        for size in (1, 2, 7, 8, 20_000)
    }
    groups[None] = [3] * 500 + [4] * 500
    pairs = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ]
    df = spark.createDataFrame(pairs, "key int, value long")
    with configured(spark, NO_COALESCE_CONF):
        medians_df = ranking.exact_median(df, ["key"], "value", "median", max_in_task=5)
    assert dict(collect_tuples(medians_df)) == {
        key: statistics.median(v) for key, v in groups.items()
    }


@pytest.mark.parametrize("long_above", [spelling.MAX_LENGTH_FOR_DELETION_VARIANTS, 5])
def test_fuzzy_matching_agrees_with_brute_force(spark, long_above):
    rng = random.Random(3)

    def make_random_strings(count: int) -> dict[str, str]:
        forms = (
            "".join(rng.choices("abc😀", k=rng.randrange(11))) for _ in range(count)
        )
        return {f"{i:03d}": form for i, form in enumerate(forms)}

    search_terms = make_random_strings(300)
    candidates = make_random_strings(80)
    input_dfs = (
        spark.createDataFrame(terms.items(), ["name", "form"])
        for terms in (search_terms, candidates)
    )
    expected = list(brute_force.closest_spellings(search_terms, candidates))
    assert {distance for *_, distance in expected} == {0, 1, 2, None}
    assert_same_rows(
        collect_tuples(spelling.find_closest_spelling(*input_dfs, long_above)), expected
    )


def _make_edge_case_points() -> list[tuple[float, float]]:
    rng = random.Random(4)
    sparse_points = [(rng.uniform(-180, 0), rng.uniform(-90, 90)) for _ in range(100)]
    dense_cluster = [(rng.gauss(20, 1e-4), rng.gauss(50, 1e-4)) for _ in range(100)]
    boundary_points = [
        (179.9, 0.0),
        (-179.9, 0.0),
        (10.0, 89.99),
        (-170.0, 89.99),
        (100.0, -40.0),
    ]
    return sparse_points + dense_cluster + boundary_points + [(-7.0, 7.0)] * 100


@pytest.mark.parametrize(
    "places", [_make_edge_case_points(), [(0.0, 0.0), (180.0, 0.0)]], ids=len
)
def test_nearest_neighbours_match_brute_force(spark, monkeypatch, places):
    monkeypatch.setattr(nearest, "POINTS_PER_STRETCH", 16)
    points = {f"{i:03d}": coords for i, coords in enumerate(places)}
    rows = [(point_id, *coords) for point_id, coords in points.items()]
    points_df = spark.createDataFrame(rows, ["id", "longitude", "latitude"])
    result_df = nearest.nearest_neighbours(points_df, 3)
    assert_same_rows(
        collect_tuples(result_df), brute_force.nearest_neighbours(points, 3)
    )


@pytest.fixture(scope="module")
def links() -> list[tuple[str, str]]:
    """Return bidirectional edges for a long shuffled path, a star and a sparse random graph."""
    rng = random.Random(5)
    path_edges = pairwise(f"p{i}" for i in rng.sample(range(150), 150))
    star_edges = (("hub", f"h{i}") for i in range(100))
    random_edges = (tuple(f"l{i}" for i in rng.sample(range(90), 2)) for _ in range(45))
    return list(
        dict.fromkeys(
            edge
            for a, b in (*path_edges, *star_edges, *random_edges)
            for edge in ((a, b), (b, a))
        )
    )


def test_connected_components_span_multiple_blocks(spark, links):
    edges_df = spark.createDataFrame(links, ["source", "target"])
    component_by_node = dict(
        collect_tuples(graph.connected_components(edges_df, edges_per_block=25))
    )
    assert component_by_node.keys() == {source for source, _ in links}
    for component in set(component_by_node.values()):
        members = {
            node for node in component_by_node if component_by_node[node] == component
        }
        assert members == brute_force.hops([component], links).keys()


def test_shortest_paths_span_multiple_blocks(spark, links):
    origins = ["p3", "p77", "h9", "h10", "l1", "alone"]
    indexed_edges = [(*edge, i) for i, edge in enumerate(links)]
    edges_df = spark.createDataFrame(indexed_edges, ["source", "target", "locality"])
    origins_df = spark.createDataFrame([(origin,) for origin in origins], ["node"])
    actual = collect_tuples(
        graph.shortest_hops_from(origins_df, edges_df, edges_per_block=70)
    )
    assert_same_rows(
        actual,
        ((n, *shortest) for n, shortest in brute_force.hops(origins, links).items()),
    )


def test_distant_outlier_does_not_cause_join_key_skew(spark, monkeypatch):
    def spy_on_join(probes_df, index_df, join_key):
        max_key_counts.append(
            index_df.groupBy(join_key).count().agg(F.max("count")).first()[0]
        )
        return joins.join_exploded(probes_df, index_df, join_key)

    max_key_counts = []
    dense_cluster = {
        f"{n:03d}": (20 + n % 20 / 99, 50 + n // 20 / 97) for n in range(300)
    }
    points = dense_cluster | {"far": (-100.0, -40.0)}
    monkeypatch.setattr(nearest, "POINTS_PER_KEY", 20)
    monkeypatch.setattr(nearest, "join_exploded", spy_on_join)
    rows = [(point_id, *coords) for point_id, coords in points.items()]
    points_df = spark.createDataFrame(rows, ["id", "longitude", "latitude"])
    assert_same_rows(
        collect_tuples(nearest.nearest_neighbours(points_df, 2)),
        brute_force.nearest_neighbours(points, 2),
    )
    assert max_key_counts[0] <= 40


def test_small_frontier_prunes_other_block_partitions(spark):
    edges = [("a", "b", 0), ("b", "c", 0), ("c", "d", 1)]
    edges_df = materialize(
        spark.createDataFrame(edges, ["source", "target", "block"]), "block"
    )
    for path in edges_df.inputFiles():
        if "block=1" in path:
            Path(urlparse(path).path).write_text(
                "damaged on purpose: reading this would fail"
            )
    frontier_df = spark.createDataFrame(
        [("a", 0, "a", 0)], ["node", "hops", "origin", "block"]
    )
    visited_df = graph._traverse_blocks(edges_df, frontier_df)
    assert dict(collect_tuples(visited_df, "node", "path.hops")) == {
        "a": 0,
        "b": 1,
        "c": 2,
    }
