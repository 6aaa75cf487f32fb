"""Rising words against exact decayed shares of all words."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hiresight.operators import feed
from hiresight.operators.keywords import SKILL_TOKEN
from hiresight.plans import live
from hiresight.schemas import BROKER_RECORD_SCHEMA
from hiresight.streaming import rising_words


def exact_shares(records):
    now = records.agg(F.max("timestamp")).first()[0]
    postings = feed.resolve_posting_escapes(feed.parse_postings(records, fields=["title", "description"]))
    tokens = [F.regexp_extract_all(F.lower(F.coalesce(c, F.lit(""))), F.lit(SKILL_TOKEN), 0) for c in ("title", "description")]
    total, words = [0.0, 0.0], defaultdict(lambda: [0.0, 0.0])
    for at, a, b in postings.select("timestamp", *tokens).collect():
        weights = [2 ** (-(now - at).total_seconds() / 86400 / days) for days in (7, 28)]
        for sums in (total, *[words[w] for w in {*a, *b}]):
            sums[0] += weights[0]
            sums[1] += weights[1]
    return {w: (r / total[0], u / total[1]) for w, (r, u) in words.items()}


def check(got, exact):
    rises = sorted((r - u for r, u in exact.values() if r > u), reverse=True)
    bar = rises[19] if len(rises) > 19 else 0.0
    assert len(got) == min(20, len(rises)) or bar < 0.002
    for word, recent, usual, rise in got:
        assert (recent, usual) == pytest.approx(exact[word], abs=5e-4) and rise == pytest.approx(recent - usual)
        assert exact[word][0] - exact[word][1] > bar - 0.002
    assert {w for w, (r, u) in exact.items() if r - u > bar + 0.002} <= {r[0] for r in got}


def test_every_stop_and_restart(spark, sf001, scratch):
    records = spark.read.parquet(f"{sf001}/feed_messages.parquet").orderBy("timestamp")
    rows = records.collect()
    half = len(rows) // 2
    for a, b in ((0, half), (half, len(rows))):
        spark.createDataFrame(rows[a:b], BROKER_RECORD_SCHEMA).repartition(2).write.mode("append").parquet(f"{scratch}/t/feed_messages.parquet")
        got = live.live_rising_words(spark, f"{scratch}/t", f"{scratch}/work", max_files=1).collect()
        check(list(map(tuple, got)), exact_shares(spark.createDataFrame(rows[:b], BROKER_RECORD_SCHEMA)))
    kept = rising_words.RisingWords(spark, f"{scratch}/work").words.current().count()
    assert 20 <= kept <= len(exact_shares(records))
