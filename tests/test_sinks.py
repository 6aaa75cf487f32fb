"""Keyed upserts and file round trips."""

import datetime as dt
import os

from pyspark.sql import functions as F

from hiresight.plans import batch
from hiresight.schemas import LOCATION_COUNTS_SCHEMA
from hiresight.sinks.files import sink_csv
from hiresight.sinks.keyed import CountTable, KeyedTable
from hiresight.sources.files import scan_csv, scan_csv_layouts

T0 = dt.datetime(2026, 1, 1)


def test_upsert_replaces_and_keeps(spark, scratch):
    table = KeyedTable(spark, os.path.join(scratch, "t"), LOCATION_COUNTS_SCHEMA, ["location"])
    assert table.current().count() == 0
    table.seed(spark.createDataFrame([("a", 5, T0), ("b", 1, T0)], LOCATION_COUNTS_SCHEMA))
    table.upsert(spark.createDataFrame([("a", 2, T0), (None, 9, T0), ("", 3, T0)], LOCATION_COUNTS_SCHEMA))
    assert sorted((r[0], r[1]) for r in table.current().collect()) == [("a", 2), ("b", 1)]


def test_upsert_order_and_late_rows(spark, scratch):
    schema = "k string, v string, ts bigint"
    table = KeyedTable(spark, os.path.join(scratch, "t"), spark.createDataFrame([], schema).schema, ["k"])
    table.seed(spark.createDataFrame([("a", "old", 0)], schema))
    table.upsert(spark.createDataFrame([("a", "x", 5), ("a", None, 7)], schema), order=[F.col("ts")], version=1)
    assert table.current().collect() == [("a", None, 7)]
    # A late, older version in a later batch does not win.
    table.upsert(spark.createDataFrame([("a", "late", 6)], schema), order=[F.col("ts")], version=2)
    assert table.current().collect() == [("a", None, 7)]
    # A replayed version is skipped.
    table.upsert(spark.createDataFrame([("a", "again", 99)], schema), order=[F.col("ts")], version=2)
    assert table.current().collect() == [("a", None, 7)]


def test_location_serving_upsert_is_idempotent(spark, sf001, scratch):
    now = dt.datetime(2026, 7, 1, 12)
    first = batch.location_mentions_serving(spark, sf001, now, work_dir=scratch)
    rows = sorted(map(tuple, first.collect()), key=str)
    again = batch.location_mentions_serving(spark, sf001, now, work_dir=scratch)
    assert sorted(map(tuple, again.collect()), key=str) == rows
    stored = {r[0]: r for r in spark.read.parquet(os.path.join(sf001, "serving_locations.parquet")).collect()}
    counted = {r[0]: r[1] for r in batch.location_mentions(spark, sf001, now).collect()}
    for loc, cnt, created in rows:
        if loc in counted:
            assert (cnt, created) == (counted[loc], now)
        else:
            assert (cnt, created) == (stored[loc][1], stored[loc][2])
    assert {r[0] for r in rows} == (set(stored) | set(counted)) - {None, ""}


def test_csv_round_trip_is_lossless(spark, scratch):
    # Made-up values covering nulls, empties, padding, quotes and line breaks.
    rows = [(None, "x"), ("", "y"), ("  padded  ", "z"), ('a,"quoted", and\nnew line', "w"), ("\\N-like", "v")]
    df = spark.createDataFrame(rows, "a string, b string")
    path = os.path.join(scratch, "out")
    sink_csv(df, path)
    back = scan_csv(spark, path, "a string, b string").collect()
    assert sorted(map(tuple, back), key=str) == sorted(rows, key=str)


def test_layouts_read_with_their_own_headers(spark, scratch):
    p1, p2 = os.path.join(scratch, "one.csv"), os.path.join(scratch, "two.csv")
    with open(p1, "w") as f:
        f.write("a,b\n1,2\n")
    with open(p2, "w") as f:
        f.write("b,c,d\n3,4,5\n")
    df = scan_csv_layouts(spark, [p1, p2])
    assert df.columns == ["a", "b", "c", "d"]
    assert sorted(map(tuple, df.collect()), key=str) == sorted([("1", "2", None, None), (None, "3", "4", "5")], key=str)


def test_sorted_outputs_are_written_in_byte_order(spark, sf001, scratch):
    out = os.path.join(scratch, "roles")
    batch.role_job_counts(spark, sf001, out_dir=out)
    lines = []
    for name in sorted(os.listdir(out)):
        if name.startswith("part-"):
            with open(os.path.join(out, name), encoding="utf-8", newline="\n") as f:
                lines.extend(f.read().split("\n")[:-1])
    keys = [line.rsplit("\t", 1)[0].encode("utf-8") for line in lines]
    assert keys == sorted(keys)
    assert sum(int(line.rsplit("\t", 1)[1]) for line in lines) == spark.read.parquet(
        os.path.join(sf001, "job_postings.parquet")).count()


def test_keyword_ranking_order(spark, sf001):
    rows = batch.keyword_ranking(spark, sf001).collect()
    keys = [(-r["count"], r["word"].encode("utf-8")) for r in rows]
    assert keys == sorted(keys)


def test_uppercase_export_refuses_existing_folder(spark, sf0001, scratch):
    out = os.path.join(scratch, "upper")
    batch.uppercase_export(spark, sf0001, out_dir=out).count()
    try:
        batch.uppercase_export(spark, sf0001, out_dir=out)
    except Exception as e:
        assert "already exists" in str(e).lower() or "path" in str(e).lower()
    else:
        raise AssertionError("an existing output folder was overwritten")


def test_uppercase_export_reads_back_with_plain_csv_options(spark, sf001, scratch):
    out = os.path.join(scratch, "upper")
    rows = batch.uppercase_export(spark, sf001, out_dir=out)
    back = (spark.read.option("header", "true").option("multiLine", "true").option("escape", '"')
            .schema(rows.schema).csv(out))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, rows.collect()), key=str)


def test_keyword_serving_keeps_words_not_counted(spark, sf0001, sf001, scratch):
    now = dt.datetime(2026, 7, 1)
    first = {r[0]: r[1] for r in batch.keyword_mentions_serving(spark, sf001, now, work_dir=scratch).collect()}
    later = dt.datetime(2026, 7, 2)
    counted = {r[0]: r[1] for r in batch.keyword_mentions_serving(spark, sf0001, later, work_dir=scratch).collect()}
    from hiresight.schemas import WORD_COUNTS_SCHEMA
    from hiresight.sinks.keyed import KeyedTable
    table = {r[0]: (r[1], r[2]) for r in KeyedTable(spark, os.path.join(scratch, "words"), WORD_COUNTS_SCHEMA,
                                                    ["word"]).current().collect()}
    assert set(table) == set(first) | set(counted)
    for w, (n, created) in table.items():
        assert (n, created) == ((counted[w], later) if w in counted else (first[w], now))


def test_writes_follow_the_batch_and_readers_keep_their_rows(spark, scratch):
    path, schema = os.path.join(scratch, "keyed"), "k string, v bigint"
    table = KeyedTable(spark, path, spark.createDataFrame([], schema).schema, ["k"])
    table.seed(spark.range(5000).select(F.col("id").cast("string").alias("k"), F.lit(0).cast("bigint").alias("v")))
    held = table.current()
    for i in range(1, 13):
        table.upsert(spark.createDataFrame([("7", i), (f"new{i}", i)], schema), version=i)
        if i == 6:
            table.fold()
    assert held.count() == 5000 and held.where("v != 0").count() == 0
    now = {r[0]: r[1] for r in table.current().collect()}
    assert len(now) == 5012 and now["7"] == 12 and now["new3"] == 3
    assert {r[0]: r[1] for r in table.current(before=4).collect()}["7"] == 3
    written = [spark.read.parquet(f"{path}/{name}").count() for name in sorted(os.listdir(path)) if name.startswith("rows=")]
    assert written == [2] * 12


def test_fold_keeps_the_order_of_late_rows(spark, scratch):
    schema = "k string, v string, ts bigint"
    table = KeyedTable(spark, os.path.join(scratch, "t"), spark.createDataFrame([], schema).schema, ["k"])
    table.upsert(spark.createDataFrame([("a", "new", 9)], schema), [F.col("ts")], 1)
    table.fold()
    table.upsert(spark.createDataFrame([("a", "late", 3), ("b", "x", 1)], schema), [F.col("ts")], 2)
    assert sorted(table.current().collect()) == [("a", "new", 9), ("b", "x", 1)]


def test_counts_add_up_changes(spark, scratch):
    schema = "k string, n bigint"
    table = CountTable(spark, os.path.join(scratch, "counts"), spark.createDataFrame([], schema).schema)
    assert table.current().count() == 0
    table.add(spark.createDataFrame([("a", 2), (None, 1), ("b", 1)], schema), 1)
    table.add(spark.createDataFrame([("a", 50)], schema), 1)  # a replay
    table.fold()
    table.add(spark.createDataFrame([("b", -1), ("a", 1)], schema), 2)
    assert sorted(map(tuple, table.current().collect()), key=str) == [("a", 3), (None, 1)]

def test_run_folders_are_new_and_under_the_work_root(spark):
    from hiresight.runtime import run_dir, work_root

    root = work_root(spark)
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)
