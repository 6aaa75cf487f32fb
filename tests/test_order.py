"""Sorted jobs return and write sorted rows, however many files hold them."""

import re

import pytest

from hiresight.plans import batch

JOBS = {"keyword_ranking": lambda r: (-r[1], r[0].encode()), "word_count_lines": lambda r: r[0].encode(),
        "positional_field_counts": lambda r: r[0].encode(), "role_job_counts": lambda r: (r[0] is not None, (r[0] or "").encode()),
        "location_job_counts": lambda r: (r[0] is not None, (r[0] or "").encode())}


@pytest.fixture
def many_files(spark):
    settings = {"spark.sql.shuffle.partitions": "6", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("name", JOBS)
def test_sorted(spark, sf0001, scratch, many_files, name):
    rows = [tuple(r) for r in getattr(batch, name)(spark, sf0001, f"{scratch}/out").collect()]
    assert len(rows) > 4 and rows == sorted(rows, key=JOBS[name])
    written = spark.sparkContext.wholeTextFiles(f"{scratch}/out/part-*").sortByKey().values().collect()
    assert len(written) > 1
    if name != "keyword_ranking":
        lines = [line for text in written for line in text.split("\n") if line]
        assert lines == [f"{re.sub('[\\t\\r\\n]', ' ', r[0] or '')}\t{r[1]}" for r in rows]
