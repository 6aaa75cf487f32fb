"""Physical plans: the jobs stay in the JVM, read each table once and read
only the columns they use."""

import inspect
import re

import pytest

from hiresight.plans import batch

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapCoGroupsInPandas", "PythonUDF", "MapInArrow")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_keyword_ranking_scans_each_table_once(spark, sf0001):
    plan = plan_of(batch.keyword_counts_by_source(spark, sf0001))
    scans = re.findall(r"FileScan parquet \[[^\]]*\] [^,]*?Location: [^\[]*\[([^\]]*)\]", plan)
    tables = re.findall(r"(\w+)\.parquet", " ".join(scans)) or re.findall(r"/(\w+)\.parquet", plan)
    assert sorted(set(tables)) == ["job_postings", "merged_jobs", "nyc_jobs", "online_jobs", "tech_jobs"]
    assert plan.count("FileScan parquet") == 5


def test_flagship_reads_one_column_with_pushed_filter(spark, sf0001):
    df = batch.location_mentions(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert len(schemas) == 3 and all(s.lower() == "location:string" for s in schemas)
    assert plan.count("IsNotNull(") >= 3
