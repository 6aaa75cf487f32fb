"""Text lines, console output and the remote filter."""

import pytest

from hiresight.operators.remote import filter_remote
from hiresight.sinks.files import sink_console, sink_kv_text, stream_sink_console
from hiresight.streaming.feed_streams import sink_text_stream

VALUES = [("a\nb",), ("c",), (None,), ("",), ("d\r\te",)]


@pytest.fixture
def stream(spark, scratch):
    spark.createDataFrame(VALUES, "v string").coalesce(1).write.parquet(f"{scratch}/in")
    return spark.readStream.schema("v string").parquet(f"{scratch}/in")


def test_text_stream_has_one_line_for_each_value(spark, scratch, stream):
    sink_text_stream(stream, "v", f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
    assert sorted(r[0] for r in spark.read.text(f"{scratch}/out").collect()) == ["", "a b", "c", "d \te"]


def test_key_and_value_are_one_line(spark, scratch):
    sink_kv_text(spark.createDataFrame([("a\nb\tc", 1), (None, 2)], "k string, n int").coalesce(1), f"{scratch}/kv", "k", "n")
    assert [r[0] for r in spark.read.text(f"{scratch}/kv").collect()] == ["a b c\t1", "\t2"]


def test_console(spark, capsys):
    sink_console(spark.createDataFrame([("first " * 10,), ("second",)], "v string"), 1)
    shown = capsys.readouterr().out
    assert "first " * 10 in shown and "second" not in shown and "only showing top 1 row" in shown


def test_stream_on_the_console(scratch, stream):
    query = stream_sink_console(stream, f"{scratch}/checkpoint")
    query.awaitTermination()
    assert query.exception() is None and sum(p["numInputRows"] for p in query.recentProgress) == len(VALUES)


@pytest.mark.parametrize("encoding, kept", [("numeric", {1}), ("boolean", {2, 3}), ("any", {1, 2, 3})])
def test_remote_filter(spark, encoding, kept):
    flags = [(1, "1.0"), (2, "true"), (3, "TRUE"), (4, "1"), (5, "0.0"), (6, None), (7, " true"), (8, "yes")]
    assert {r[0] for r in filter_remote(spark.createDataFrame(flags, "id int, remote_allowed string"), encoding).collect()} == kept
