"""CSV exports load by header name, and jobs run on the loaded tables."""

import os

import pytest

from hiresight.plans import batch
from hiresight.sources.exports import column_name, import_exports, load_export


def test_headers():
    assert [column_name(h) for h in ("Job ID", "# Of Positions", "C++", "POWER BI", "Full-Time/Part-Time indicator", "_c0")] == [
        "job_id", "number_of_positions", "cpp", "power_bi", "full_time_part_time_indicator", "_c0"]


def test_columns_in_any_order_and_case(spark, scratch):
    # Made-up export with its columns turned round.
    path = os.path.join(scratch, "merged.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(',TYPE,location,Workplace,Category,Department,New\n7,Full," Oslo, ""C""\nNorway ",,Dev,é,1\nx,,,,,,\n')
    rows = load_export(spark, path, "merged_jobs").collect()
    assert [tuple(r) for r in rows] == [(7, "Dev", None, ' Oslo, "C"\nNorway ', "é", "Full"), (None,) * 6]
    with pytest.raises(ValueError, match="agency"):
        load_export(spark, path, "nyc_jobs")


def test_a_job_gives_the_same_from_csv_and_from_tables(spark, sf0001, scratch):
    exports = {}
    for table in ("tech_jobs", "merged_jobs", "online_jobs"):
        exports[table] = os.path.join(scratch, "csv", table)
        spark.read.parquet(os.path.join(sf0001, f"{table}.parquet")).write.csv(
            exports[table], header=True, escape='"', emptyValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    import_exports(spark, exports, os.path.join(scratch, "tables"))
    a, b = (sorted((r[0] or "", r[1]) for r in batch.location_mentions(spark, base).collect()) for base in (sf0001, os.path.join(scratch, "tables")))
    assert a == b
