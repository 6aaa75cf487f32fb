"""Closed jobs, salary trends and the field report against plain Python, on made-up feed records."""

import datetime as dt
import json
import os
import random
from collections import defaultdict

import pytest

from hiresight.operators.salary_trend import SalaryTrend
from hiresight.plans import history, live
from hiresight.schemas import BROKER_RECORD_SCHEMA
from hiresight.sinks import keyed
from hiresight.streaming.closings import closed_jobs, scrape_table

START, DAYS = dt.datetime(2026, 1, 1), dt.timedelta(days=30)


def made_up_records(rng, n):
    rows = []
    for i in range(n):
        at = START + dt.timedelta(hours=rng.choice([rng.randrange(5000), 720 * rng.randrange(6)]))
        jobs = [{"jobUrl": rng.choice(["http://X/A", "http://x/a", "b", "c", "d", "", None, *map(str, range(20))]), "title": f"t{i}-{k}", "companyName": "c\\u00e9"}
                for k in range(rng.randrange(3))]
        rows.append(("job_data_topic", i % 3, i // 3, at, None, bytearray(json.dumps(jobs).encode() if i % 17 else b"[{")))
    return rows


def plain_closings(rows):
    now, scrapes, out = max(r[3] for r in rows), defaultdict(list), set()
    for _, partition, offset, at, _, value in rows:
        for k, p in enumerate(json.loads(bytes(value)) if value != b"[{" else []):
            if p["jobUrl"]:
                scrapes[p["jobUrl"].lower()].append((at, partition, offset, k, p["title"]))
    for job, seen in scrapes.items():
        seen.sort()
        first = 0
        for i, s in enumerate(seen):
            if (seen[i + 1][0] if i + 1 < len(seen) else dt.datetime.max) > s[0] + DAYS:
                if s[0] + DAYS <= now:
                    out.add((job, s[0] + DAYS, seen[first][0], s[0], i + 1 - first, s[4], "cé"))
                first = i + 1
    return out


def test_closed_jobs_follow_every_micro_batch(spark, scratch, monkeypatch):
    monkeypatch.setattr(keyed, "FOLD_AFTER", 2)
    rows = made_up_records(random.Random(3), 240)
    folder = f"{scratch}/base/feed_messages.parquet"
    for part in range(6):
        spark.createDataFrame(rows[40 * part:40 * part + 40], BROKER_RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        if part % 2:
            got = live.live_closed_jobs(spark, f"{scratch}/base", f"{scratch}/work", max_files=1).collect()
            assert set(map(tuple, got)) == plain_closings(rows[:40 * part + 40]) and len(got) == len(set(got))
    assert any(name.startswith("base=") for name in os.listdir(f"{scratch}/work/scrapes"))
    assert closed_jobs(scrape_table(spark, f"{scratch}/work/scrapes")).count() == len(got)


def check_medians(got, postings):
    by_group, months = defaultdict(list), set()
    for _, *group, month, salary in postings:
        months.add((*group, month))
        for later in range(3):
            m = month.month - 1 + later
            by_group[(*group, dt.date(month.year + m // 12, m % 12 + 1, 1))].append(salary)
    assert {tuple(r)[:4] for r in got} == months and len(got) == len(months)
    for *group, count, median in map(tuple, got):
        salaries = by_group[tuple(group)]
        assert count == len(salaries) and median in salaries
        assert max(sum(s < median for s in salaries), sum(s > median for s in salaries)) <= 0.51 * count


def test_salary_trend_in_portions(spark, scratch, monkeypatch):
    monkeypatch.setattr(keyed, "FOLD_AFTER", 1)
    rng = random.Random(6)
    rows = [(i, rng.choice("ab"), rng.choice(["USD", None]), "YEARLY", dt.date(2026, rng.randrange(1, 13), 1), float(rng.randrange(9000))) for i in range(30_000)]
    trend = SalaryTrend(spark, f"{scratch}/trend")
    schema = "job_id long, title string, currency string, pay_period string, month date, salary double"
    assert trend.medians().count() == 0
    for a, b in ((20_000, 30_000), (0, 12_000), (10_000, 25_000)):
        trend.load(spark.createDataFrame(rows[a:b] + rows[a:a + 50], schema))
    check_medians(trend.medians().collect(), rows)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_salary_trend_of_the_tables(spark, request, folder, scratch):
    base = request.getfixturevalue(folder)
    first = history.salary_trend_by_title(spark, base, f"{scratch}/trend").orderBy("title", "currency", "pay_period", "month").collect()
    again = history.salary_trend_by_title(spark, base, f"{scratch}/trend").orderBy("title", "currency", "pay_period", "month").collect()
    assert first and [tuple(r)[:5] for r in first] == [tuple(r)[:5] for r in again]
