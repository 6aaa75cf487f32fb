"""Column functions and small operators on hand-built rows with known answers."""

import datetime as dt


from hiresight.functions import (
    collapse_whitespace,
    decimal_or_null,
    normalise_title,
    parse_boolean,
    replace_newlines,
    resolve_escapes,
    split_on_space,
    split_on_space_trailing_dropped,
    split_on_whitespace,
)
from hiresight.operators import catalogs, keywords, remote, salary
from hiresight.streaming.location_streams import message_location


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_resolve_escapes(spark):
    bs = "\\"
    values = ["Zürich", "Z" + bs + "u00fcrich", "end" + bs, None, "", "C:" + bs + "users",
              "a" + bs + "nb", "q" + bs + '"x' + bs + '"', bs + bs + "n",
              bs + "ud83d" + bs + "ude00", "keep " + bs + "/ and " + bs + "x41"]
    got = [r[0] for r in one_col(spark, values).select(resolve_escapes("v")).collect()]
    assert got == ["Zürich", "Zürich", "end" + bs, None, "", "C:" + bs + "users", "a\nb",
                   'q"x"', bs + "n", "\U0001F600", "keep " + bs + "/ and " + bs + "x41"]


def test_splits(spark):
    df = one_col(spark, ["a  b ", "", "   ", None, " x"])
    rows = df.select(split_on_space("v").alias("s"), split_on_space_trailing_dropped("v").alias("j"),
                     split_on_whitespace("v").alias("w")).collect()
    assert rows[0] == (["a", "", "b", ""], ["a", "", "b"], ["a", "b"])
    assert rows[1] == ([""], [""], [])
    assert rows[2] == (["", "", "", ""], [], [])
    assert rows[3] == (None, None, None)
    assert rows[4] == (["", "x"], ["", "x"], ["x"])


def test_whitespace_cleaning(spark):
    df = one_col(spark, ["a\r\nb\t\tc  d\u000be", None, " x "])
    rows = df.select(replace_newlines("v"), collapse_whitespace("v"), normalise_title("v")).collect()
    assert rows[0] == ("a  b\t\tc  d\u000be", "a b c d e", "a b c d e")
    assert rows[1] == (None, None, None)
    assert rows[2] == (" x ", " x ", "x")


def test_flags_and_numbers(spark):
    df = one_col(spark, ["1.0", "1", "TRUE", "True ", "0.0", None, " 85000.0 ", "$95,000", "n/a", "", ".5", "1e5"])
    rows = df.select(parse_boolean("v"), decimal_or_null("v")).collect()
    assert [r[0] for r in rows] == [False, False, True, False, False, False, False, False, False, False, False, False]
    assert [r[1] for r in rows] == [1.0, 1.0, None, None, 0.0, None, 85000.0, None, None, None, 0.5, None]


def test_remote_counts_edge_cases(spark):
    df = one_col(spark, ["1.0", "1", "TRUE", "0.0", None]).withColumnRenamed("v", "remote_allowed")
    assert remote.remote_count(df).collect()[0][0] == 1
    assert remote.remote_count_boolean(df).collect() == [("remote", 1)]
    share = remote.remote_share(df).collect()[0]
    assert tuple(share) == (1, 5, 0.2)
    empty = df.where("false")
    assert remote.remote_count(empty).collect()[0][0] == 0
    assert remote.remote_count_boolean(empty).collect() == []
    assert remote.remote_share(empty).collect()[0][2] is None


def test_average_salary_is_a_true_mean(spark):
    rows = [("30", "20", "10"), ("60", "50", "40"), ("120", "110", "100"), ("9", None, "3")]
    df = spark.createDataFrame(rows, "max_salary string, med_salary string, min_salary string").repartition(2)
    assert salary.average_salary(df).collect()[0]["avg_salary"] == 60.0
    none_usable = spark.createDataFrame([("x", "1", "2")], df.schema)
    assert salary.average_salary(none_usable).collect() == [("salary", None)]
    assert salary.average_salary(df.where("false")).collect() == []


def test_location_mentions_case_sensitive(spark):
    a = one_col(spark, ["Oslo", "oslo", None]).withColumnRenamed("v", "loc")
    b = one_col(spark, ["Oslo"]).withColumnRenamed("v", "Location")
    now = dt.datetime(2026, 1, 1)
    out = catalogs.location_mentions({"a": a, "b": b}, {"a": "loc", "b": "Location"}, now).collect()
    assert sorted((r[0], r[1]) for r in out) == [("Oslo", 2), ("oslo", 1)]
    assert {r[2] for r in out} == {now}


def test_location_catalog_scopes(spark):
    a = one_col(spark, ["x", "x", None]).withColumnRenamed("v", "l")
    b = one_col(spark, ["x"]).withColumnRenamed("v", "l")
    src, cols = {"a": a, "b": b}, {"a": "l", "b": "l"}
    assert catalogs.location_catalog(src, cols).count() == 3
    assert catalogs.location_catalog(src, cols, scope="global").count() == 2


def test_keyword_counts_split_at_single_spaces(spark):
    df = spark.createDataFrame([("Data data SQL", 1), ("data, data", 22), (None, 12345)], "t string, n bigint")
    counts = dict(keywords.keyword_counts(df).collect())
    assert counts == {"Data": 1, "data": 2, "data,": 1, "12345": 1}


def test_skill_tokens(spark):
    df = one_col(spark, ["sql; AI; Node.js; SQL.", "C++", "C# and .NET", None]).withColumnRenamed("v", "text")
    counts = dict(keywords.skill_keywords(df).collect())
    assert counts["sql"] == 2 and counts["node.js"] == 1 and counts["c++"] == 1
    assert counts["c#"] == 1 and counts["net"] == 1 and counts["ai"] == 1


def test_top_keywords_ties_go_to_smaller_word(spark):
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("c", 1)], "word string, count bigint")
    assert keywords.keywords_top(counts, 1).collect() == [(1, "a", 2)]


def test_positional_fields(spark):
    lines = one_col(spark, ["a,b,,", "a,,c,d", "x,y,z,w\r", ",,,,", ""]).withColumnRenamed("v", "value")
    assert dict(keywords.positional_field_counts(lines).collect()) == {"c": 1, "z": 1}


def test_message_location(spark):
    df = spark.createDataFrame([(b"Oslo",), (b'{"location": "Rome"}',), (b"{bad",), (b'{"x": 1}',),
                                (None,), (b" Oslo ",), (b"",)], "value binary")
    got = [r[0] for r in df.select(message_location()).collect()]
    assert got == ["Oslo", "Rome", None, None, None, " Oslo ", ""]


def test_end_of_text_is_not_before_a_final_line_break(spark):
    # A space before a final line feed is not trailing, and a comma before a
    # final carriage return is not a trailing empty field.
    df = one_col(spark, [" \n", "a,b,\r"])
    rows = df.select(split_on_space_trailing_dropped("v")).collect()
    assert rows[0][0] == ["", "\n"]
    lines = one_col(spark, ["x,a,b,\r"]).withColumnRenamed("v", "value")
    assert dict(keywords.positional_field_counts(lines).collect()) == {"b": 1}
    # A line separator after the number is not surrounding white space.
    assert one_col(spark, ["85000.0\u2028"]).select(decimal_or_null("v")).collect() == [(None,)]
