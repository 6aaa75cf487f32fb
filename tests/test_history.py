"""Jobs over time, against SQL or plain Python."""

import datetime as dt
import os
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from hiresight.operators.history import COMPARED_FIELDS, VERSION_FIELDS, rising_locations
from hiresight.operators.stated_salaries import salary_from_text
from hiresight.plans import history, live
from tests.conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark
from tests.test_streams import plain_postings, unescape


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job, sql", [("open_jobs_daily", history.OPEN_JOBS_DAILY_SQL),
                                      ("role_distinctive_words", history.ROLE_DISTINCTIVE_WORDS_SQL)])
def test_matches_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(rows_of_spark(getattr(history, job)(spark, base)), rows_of_duck(duck(base), sql), rel=1e-6)


def lowered_scrapes(spark, base):
    """(joburl, recency, fields) of the feed in order, in plain Python."""
    out = []
    for at, posting in plain_postings(spark, base):
        low = {k.lower(): v and v.lower() for k, v in posting.items()}
        for c in ("title", "companyname", "location", "description"):
            low[c] = unescape(low.get(c))
        if low.get("joburl"):
            out.append((low["joburl"], at, low))
    return sorted(out, key=lambda s: s[:2])


def test_posting_history(spark, sf001):
    expected = []
    for url, scrapes in groupby(lowered_scrapes(spark, sf001), key=lambda s: s[0]):
        versions = [list(v) for _, v in groupby(scrapes, key=lambda s: [s[2].get(c) or None for c in VERSION_FIELDS])]
        starts = [v[0][1][0] for v in versions] + [None]
        expected += [(url, i + 1, *[v[0][2].get(c) or None for c in VERSION_FIELDS], len(v), starts[i], starts[i + 1])
                     for i, v in enumerate(versions)]
    assert_same_rows(rows_of_spark(history.feed_posting_history(spark, sf001)), expected)


def test_store_audit_and_repair(spark, sf001, scratch):
    latest = {url: low for url, _, low in lowered_scrapes(spark, sf001)}
    store = {r["joburl"]: r.asDict() for r in spark.read.parquet(os.path.join(sf001, "serving_postings.parquet")).collect()}
    expected = []
    for url in latest.keys() | store.keys():
        differing = [c for c in COMPARED_FIELDS if latest[url].get(c) != store[url][c]] if url in latest and url in store else []
        status = "missing" if url not in store else "extra" if url not in latest else "stale" if differing else "current"
        expected.append((url, status, differing))
    repair = os.path.join(scratch, "repair")
    got = history.serving_postings_audit(spark, sf001, repair_dir=repair)
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert spark.read.parquet(repair).count() == sum(s in ("missing", "stale") for _, s, _ in expected)


def test_rising_locations_by_hand(spark):
    # Made-up mentions over three weeks.
    day = dt.date(2026, 1, 1)
    mentions = {(day + dt.timedelta(d), place): n for d in range(21) for place, n in
                (("oslo", d), ("rome", 5), ("bern", d // 2), ("york", 21 - d)) if n}
    got = rising_locations(spark.createDataFrame([(d, p, n) for (d, p), n in mentions.items()], "day date, location string, n long"), 2)
    expected = []
    for d in (day + dt.timedelta(i) for i in range(13, 21)):
        week = {p: [sum(mentions.get((d - dt.timedelta(k), p), 0) for k in r) for r in (range(7), range(7, 14))]
                for p in ("oslo", "rome", "bern", "york")}
        best = sorted((b - a, p, a, b) for p, (a, b) in week.items() if a > b)[:2]
        expected += [(d, i, p, a, b, a - b) for i, (_, p, a, b) in enumerate(best, 1)]
    assert sorted(map(tuple, got.collect())) == expected


def test_live_alerts_and_trends_do_not_depend_on_batches(spark, sf001, scratch):
    chunks = os.path.join(scratch, "tables")
    for name in ("feed_messages", "location_messages"):
        spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).repartition(3).write.parquet(os.path.join(chunks, f"{name}.parquet"))
    expected = []
    for url, scrapes in groupby(((u, at, {k.lower(): v for k, v in p.items()}) for u, at, p in raw_scrapes(spark, sf001)), key=lambda s: s[0]):
        pairs = [(at[0], unescape(p.get("title")) or None, p.get("salary") or None) for _, at, p in scrapes]
        earlier = [p for p in pairs if p[1:] != pairs[-1][1:]]
        if earlier:
            expected.append((url, *pairs[-1][1:], *earlier[-1][1:], pairs[-1][0]))
    assert_same_rows(rows_of_spark(live.live_rescrape_alerts(spark, chunks, max_files=1)), expected)
    one, three = (sorted(map(tuple, live.live_trending_locations(spark, base, max_files=1).collect())) for base in (sf001, chunks))
    assert one == three and one


def raw_scrapes(spark, base):
    found = [(p["jobUrl"].lower(), at, p) for at, p in plain_postings(spark, base) if p.get("jobUrl")]
    return sorted(found, key=lambda s: s[:2])


def test_salary_texts(spark):
    # Made-up texts in the forms that postings use.
    cases = {"$61,000.00 - $92,500.00 Annual": (76750.0, "USD", "YEARLY"), "$85,000.00/yr - $110,500.00/yr": (97750.0, "USD", "YEARLY"),
             "€45/hr": (45.0, "EUR", "HOURLY"), "450 000 - 600 000 per month": (525000.0, None, "MONTHLY"), "£30 Hourly": (30.0, "GBP", "HOURLY"),
             "Competitive": (None,) * 3, "": (None,) * 3, "$10 to $20": (None,) * 3}
    df = spark.createDataFrame([(t,) for t in cases], "t string").select("t", salary_from_text(F.col("t")).alias("s"))
    assert {r["t"]: tuple(r["s"]) for r in df.collect()} == cases


def test_salaries_of_all_sources(spark, odd, scratch):
    got = history.salary_per_job_all_sources(spark, odd, out_dir=scratch).collect()
    rows = spark.read.parquet(f"{scratch}/salaries").where("title != ''")
    assert sum(r["postings"] for r in got) == rows.count() and {r["source"] for r in rows.select("source").distinct().collect()} >= {
        "job_postings", "nyc_jobs", "feed_messages"}
    assert len({(r["title"], r["currency"], r["pay_period"]) for r in got}) == len(got)
    unread = {r["stated"] for r in spark.read.parquet(f"{scratch}/quarantine").collect()}
    assert not any(t[:1] in "$€£" and t[1:2].isdigit() and t.endswith(("Annual", "Hourly", "/yr", "/hr")) for t in unread)
