"""Operators on small rows built here, with the awkward cases: NULLs, ties, copies, skew."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tablewright.functions import blank_fill, decode_sentinel, digits_only, trim_spaces, zero_pad_right
from tablewright.operators import mutations
from tablewright.operators.constraints import KeyViolation, foreign_key_orphans, new_key_conflicts, primary_key_violations
from tablewright.operators.graph import component_sizes, connected_components
from tablewright.operators.mutations import (
    BadBatch,
    coerce_batch,
    delete_where,
    merge,
    require_mergeable_source,
    update_where,
)
from tablewright.operators.relational import high_water_mark, latest_per_key, max_with_label, min_with_label, number_rows, top_k
from tablewright.operators.screening import mark_possible
from tablewright.sources.warehouse import Warehouse

T = "k long, v string, flag int"


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


# -- merge ----------------------------------------------------------------------------


def test_merge_updates_all_copies_inserts_once_and_keeps_null_keys(spark):
    target = spark.createDataFrame([(1, "a", 0), (1, "a", 0), (2, "b", 0), (None, "n", 0)], T)
    source = spark.createDataFrame([(1, None, 0), (3, "c", 0)], T)
    plan = merge(target, source, ["k"])
    assert rows(plan.state, "k", "v") == [(None, "n", 0), (1, None, 0), (1, None, 0), (2, "b", 0), (3, "c", 0)]
    m = plan.metrics.collect()[0]
    assert (m.num_updated, m.num_inserted, m.num_deleted, m.num_affected_rows) == (2, 1, 0, 3)


def test_merge_null_source_key_inserts_each_run(spark):
    target = spark.createDataFrame([(None, "n", 0)], T)
    source = spark.createDataFrame([(None, "x", 0)], T)
    assert plan_count(merge(target, source, ["k"])) == 2


def plan_count(plan):
    return plan.state.count()


def test_merge_with_empty_sides(spark):
    empty = spark.createDataFrame([], T)
    some = spark.createDataFrame([(1, "a", 0)], T)
    assert rows(merge(empty, some, ["k"]).state, "k") == [(1, "a", 0)]
    assert rows(merge(some, empty, ["k"]).state, "k") == [(1, "a", 0)]


def test_merge_delete_conditions(spark):
    target = spark.createDataFrame([(1, "a", 1), (2, "b", 0), (4, "d", 1)], T)
    source = spark.createDataFrame([(1, "A", 0), (2, "B", 0), (3, "C", 1)], T)
    by_target = merge(target, source, ["k"], delete_if_target=F.col("flag") == 1)
    assert rows(by_target.state, "k") == [(2, "B", 0), (3, "C", 1), (4, "d", 1)]
    by_source = merge(target, source, ["k"], delete_if_source=F.col("flag") == 1)
    assert rows(by_source.state, "k") == [(1, "A", 0), (2, "B", 0), (4, "d", 1)]
    m = by_target.metrics.collect()[0]
    assert (m.num_updated, m.num_deleted, m.num_inserted) == (1, 1, 1)


def test_merge_refuses_repeated_or_null_source_keys(spark):
    with pytest.raises(KeyViolation):
        require_mergeable_source(spark.createDataFrame([(1, "a", 0), (1, "b", 0)], T), ["k"])
    with pytest.raises(KeyViolation):
        require_mergeable_source(spark.createDataFrame([(None, "a", 0)], T), ["k"])


def test_merge_twice_equals_once(spark):
    target = spark.createDataFrame([(i, f"v{i}", 0) for i in range(20)], T)
    source = spark.createDataFrame([(i, f"w{i}", 0) for i in range(10, 30)], T)
    once = merge(target, source, ["k"]).state
    twice = merge(once, source, ["k"]).state
    assert rows(once, "k") == rows(twice, "k")


def test_a_large_merge_is_dealt_to_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(mutations, "ROWS_A_TASK", 1000)
    monkeypatch.setattr(mutations, "SMALL_SOURCE", 1000)
    numbered = lambda first, end, v: spark.range(first, end).select(F.col("id").alias("k"), F.lit(v).alias("v"), (F.col("id") % 7).cast("int").alias("flag"))
    target = numbered(0, 20_000, "old").unionByName(numbered(0, 9, "copy")).unionByName(spark.createDataFrame([(None, "n", 0)] * 3, T))
    source = numbered(0, 5_000, "new").unionByName(numbered(30_000, 31_000, "new"))
    options = {"delete_if_source": F.col("flag") == 1}
    dealt = mutations.merge_changes(target, source, ["k"], tasks=mutations.merge_tasks(target, source), **options)
    assert dealt.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 2000
    plain = mutations.merge_changes(target, source, ["k"], **options)
    assert dealt.exceptAll(plain).count() == plain.exceptAll(dealt).count() == 0 < dealt.where("k is null").count()
    assert mutations.merge_tasks(target, source.limit(9)) is None


# -- update, delete, insert ----------------------------------------------------------------


def test_update_swaps_with_old_values_and_keeps_null_predicates(spark):
    df = spark.createDataFrame([(1, "x", 5), (2, "y", None)], "k long, a string, b int")
    out = update_where(df, F.col("b") > 0, {"a": F.col("b").cast("string"), "b": F.length("a")})
    assert rows(out, "k") == [(1, "5", 1), (2, "y", None)]


def test_delete_keeps_rows_whose_predicate_is_null(spark):
    df = spark.createDataFrame([(1, "Intern"), (2, None), (3, "Lead")], "k long, role string")
    assert rows(delete_where(df, F.col("role") == "Intern"), "k") == [(2, None), (3, "Lead")]


def test_text_batch_converts_and_refuses_bad_values(spark):
    schema = spark.createDataFrame([], "id long, d date, name string").schema
    good = spark.createDataFrame([(None, "2023-08-01", "7"), ("x", None, None)], "name string, d string, id string")
    assert rows(coerce_batch(good, schema), "id") == [(None, None, "x"), (7, dt.date(2023, 8, 1), None)]
    with pytest.raises(BadBatch):
        coerce_batch(spark.createDataFrame([("x7", "2023-08-01", "n")], "id string, d string, name string"), schema)
    with pytest.raises(BadBatch):
        coerce_batch(spark.createDataFrame([("7", "2023-02-30", "n")], "id string, d string, name string"), schema)


def test_refused_append_leaves_table_unchanged(spark):
    from tablewright.plans.retail_loads import insert_text_batch

    wh = Warehouse.for_run(spark, "test")
    schema = spark.createDataFrame([], "id long, name string").schema
    wh.create_if_missing("people", schema)
    wh.append("people", spark.createDataFrame([(1, "a")], schema))
    with pytest.raises(KeyViolation):
        insert_text_batch(wh, "people", spark.createDataFrame([("1", "b")], "id string, name string"), ["id"])
    with pytest.raises(BadBatch):
        insert_text_batch(wh, "people", spark.createDataFrame([("zz", "b")], "id string, name string"), ["id"])
    assert rows(wh.read("people"), "id") == [(1, "a")]


def test_add_column_reads_null_and_truncate_keeps_schema(spark):
    wh = Warehouse.for_run(spark, "test")
    schema = spark.createDataFrame([], "id long, name string").schema
    wh.create_if_missing("t", schema)
    wh.append("t", spark.createDataFrame([(1, "a")], schema))
    wh.add_column("t", "note", "string")
    assert rows(wh.read("t"), "id") == [(1, "a", None)]
    emptied = wh.truncate("t")
    assert emptied.count() == 0 and emptied.columns == ["id", "name", "note"]


# -- keys ------------------------------------------------------------------------------


def test_key_checks(spark):
    df = spark.createDataFrame([(1,), (1,), (None,), (None,), (2,)], "k long")
    got = {(r.k, r.row_count, r.reason) for r in primary_key_violations(df, ["k"]).collect()}
    assert got == {(1, 2, "duplicate_key"), (None, 2, "null_key")}
    child = spark.createDataFrame([(1,), (5,), (5,), (None,)], "p long")
    parent = spark.createDataFrame([(1,), (2,)], "k long")
    assert sorted(r.p for r in foreign_key_orphans(child, "p", parent, "k").collect()) == [5, 5]


# -- relational ----------------------------------------------------------------------------


def test_latest_per_key_ties_and_nulls(spark):
    df = spark.createDataFrame(
        [("a", None, "z"), ("a", dt.date(2024, 1, 2), "m"), ("a", dt.date(2024, 1, 2), "n"),
         ("b", None, "q"), ("b", None, "r")],
        "k string, d date, name string",
    )
    out = latest_per_key(df, ["k"], [F.col("d"), F.col("name")])
    assert rows(out, "k") == [("a", dt.date(2024, 1, 2), "n"), ("b", None, "r")]


def test_labelled_extremes(spark):
    df = spark.createDataFrame([("2020-01", 5.0), ("2020-02", 9.0), ("2020-03", 9.0), ("2020-04", None),
                                ("2020-05", 1.0), ("2019-12", 1.0)], "m string, v double")
    assert tuple(max_with_label(df, "v", "m").collect()[0]) == ("2020-03", 9.0)
    assert tuple(min_with_label(df, "v", "m").collect()[0]) == ("2019-12", 1.0)
    nothing = spark.createDataFrame([("2020-01", None)], "m string, v double")
    assert tuple(max_with_label(nothing, "v", "m").collect()[0]) == (None, None)


def test_number_rows_matches_sorted_positions(spark):
    rnd = random.Random(5)
    data = [(i, rnd.choice(["b", "a", "C", " a", None]), rnd.randint(0, 3)) for i in range(500)]
    df = spark.createDataFrame(data, "id long, name string, g int").repartition(7)
    out = number_rows(df, [F.col("name").asc_nulls_last(), F.col("id").asc()])
    got = [r.id for r in out.orderBy("row_pos").collect()]
    want = [r[0] for r in sorted(data, key=lambda r: (r[1] is None, r[1] or "", r[0]))]
    assert got == want
    assert [r.row_pos for r in out.orderBy("row_pos").collect()] == list(range(1, 501))


def test_top_k_and_high_water_mark(spark):
    df = spark.createDataFrame([(i, float(i % 4)) for i in range(10)], "id long, s double")
    assert [(r.id, r.row_pos) for r in top_k(df, [F.col("s").desc(), F.col("id")], 3).collect()] == [
        (3, 1), (7, 2), (2, 3)]
    empty = spark.createDataFrame([], "d date")
    assert high_water_mark(empty, "d") == dt.date(1900, 1, 1)


# -- components ----------------------------------------------------------------------------


def _brute_components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_attr = {}
    for e, a in edges:
        if e is None or a is None:
            continue
        find(e)
        if a in by_attr:
            ra, rb = find(by_attr[a]), find(e)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
        else:
            by_attr[a] = e
    groups = {}
    for e in parent:
        groups.setdefault(find(e), []).append(e)
    return {e: (min(g), len(g)) for g in groups.values() for e in g}


def test_components_match_union_find(spark):
    rnd = random.Random(11)
    # A long chain, a hot attribute shared by many entities, repeats and NULLs.
    edges = [(i, f"c{i}") for i in range(60)] + [(i + 1, f"c{i}") for i in range(59)]
    edges += [(100 + i, "hot") for i in range(80)] + [(200 + rnd.randint(0, 40), f"r{rnd.randint(0, 30)}")
                                                      for _ in range(120)]
    edges += [(5, None), (None, "c3"), (300, "lonely"), (300, "lonely")]
    df = spark.createDataFrame(edges, "entity long, attribute string")
    got = component_sizes(connected_components(df))
    want = _brute_components(edges)
    assert {r.entity: (r.component, r.component_size) for r in got.collect()} == want


def test_components_of_shuffled_chains_match_union_find(spark):
    # Chains whose entity ids are shuffled, so the smallest id sits anywhere
    # along the chain, plus a star joining two of them through one attribute.
    rnd = random.Random(5)
    edges = []
    for start, length in ((0, 300), (1000, 120), (2000, 2)):
        ids = list(range(start, start + length))
        rnd.shuffle(ids)
        edges += [(ids[i], f"k{start}-{i}") for i in range(length - 1)]
        edges += [(ids[i + 1], f"k{start}-{i}") for i in range(length - 1)]
    edges += [(1050, "star"), (2001, "star")]
    df = spark.createDataFrame(edges, "entity long, attribute string")
    got = component_sizes(connected_components(df))
    want = _brute_components(edges)
    assert {r.entity: (r.component, r.component_size) for r in got.collect()} == want


# -- cleansing --------------------------------------------------------------------------


def test_cleansing_expressions(spark):
    df = spark.createDataFrame(
        [("123.456.789-09", "37", None, " -2 "), ("N/A", "1000037", "", "-1"), (None, " 7", "   ", "\t-3"),
         ("abc", None, "\t", "x")],
        "tax string, erp string, attr string, code string",
    )
    out = df.select(digits_only("tax"), zero_pad_right("erp"), blank_fill("attr"), decode_sentinel("code"),
                    trim_spaces("code")).collect()
    assert [tuple(r) for r in out] == [
        ("12345678909", "000037", "-1", "NAO SE APLICA", "-2"),
        ("", "000037", "-1", "NAO IDENTIFICADO", "-1"),
        (None, "0000 7", "   ", "\t-3", "\t-3"),
        ("", None, "\t", "x", "x"),
    ]


def test_cluster_session_without_shared_folder_is_refused():
    from tablewright.session import shared_root

    class Conf:
        def get(self, key, default=None):
            return default

    class Context:
        master = "spark://cluster:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        conf = Conf()
        sparkContext = Context()

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(Session())


def test_rows_whose_key_cannot_match_are_marked(spark):
    rows = spark.range(50_000).selectExpr("id", "cast(id % 7 as string) as name", "id as possible_id")
    keys = spark.range(0, 50_000, 500).selectExpr("cast(id as int) as id", "cast(id % 7 as string) as name").unionByName(
        spark.createDataFrame([(None, "x")], "id int, name string"))
    marked = mark_possible(rows, ["id", "name"], keys)
    assert marked.columns == [*rows.columns, "possible"] and marked.count() == 50_000
    assert marked.where("possible and id % 500 = 0").count() == 100
    assert marked.where("possible").count() < 150
    assert mark_possible(rows, ["id"], keys.limit(0)).where("possible").count() == 0


def test_stored_keys_are_screened_before_the_shuffle(spark):
    stored = spark.range(20_000).selectExpr("id as key", "id as value")
    batch = spark.createDataFrame([(5, 0), (5, 1), (30_000, 0), (None, 0)], "key long, value long")
    clashes = new_key_conflicts(stored, batch, ["key"])
    assert [r.key for r in clashes.collect()] == [5]
    plan = clashes._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate [key") < plan.index("getbit")
