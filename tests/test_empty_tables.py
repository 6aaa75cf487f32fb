"""Every job runs on tables with no rows, and the few whose empty answer is
defined give it."""

import inspect
import os

import pytest

from hiresight.plans import batch


@pytest.fixture(scope="module")
def empty_tables(spark, sf0001, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("empty-tables"))
    for name in os.listdir(sf0001):
        if name.endswith(".parquet"):
            spark.read.parquet(os.path.join(sf0001, name)).limit(0).coalesce(1).write.parquet(
                os.path.join(base, name))
    return base


def test_defined_empty_answers(spark, empty_tables):
    assert batch.remote_count(spark, empty_tables).collect() == [(0,)]
    assert batch.remote_count_boolean(spark, empty_tables).collect() == []
    assert tuple(batch.remote_share(spark, empty_tables).collect()[0]) == (0, 0, None)
    assert batch.average_salary(spark, empty_tables).collect() == []
    assert batch.approx_salary_quantiles(spark, empty_tables).collect() == []
    assert batch.tech_skill_demand(spark, empty_tables).count() == 31
