"""The median pay of each title month by month, from summaries that grow with every load.

A load adds a quantile sketch for each title, currency, pay period and month,
and the ids of the postings it counted.  Sketches merge, so earlier postings
are never read again, only their ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hiresight.runtime import stored
from hiresight.sinks.keyed import SummaryTable

GROUP = ["title", "currency", "pay_period"]
#: Size of a sketch; medians are then off by a rank error of about a quarter of a percent.
SKETCH_SIZE = 2000
MONTHS = 3


class SalaryTrend:
    """Sketches and counted ids in one table, so that a load is there as a whole or not at all."""

    def __init__(self, spark: SparkSession, path: str):
        schema = T.StructType.fromDDL("job_id long, title string, currency string, pay_period string, month date, postings long, sketch binary")
        self.table = SummaryTable(spark, path, schema, {
            "postings": lambda c: F.sum(c).cast("long"), "sketch": lambda c: F.when(F.count(c) > 0, F.kll_merge_agg_double(c, SKETCH_SIZE))})

    def load(self, postings: DataFrame) -> None:
        """Add postings (job_id, title, currency, pay_period, month, salary); those already counted, or
        repeated among them, count once."""
        counted = self.table.read()
        new = postings.dropDuplicates(["job_id"])
        if counted is not None:
            new = new.join(counted.select("job_id").where("job_id is not null"), "job_id", "left_anti")
        new = stored(new, "new-salaries")
        sketches = new.groupBy(*GROUP, "month").agg(F.count(F.lit(1)).alias("postings"), F.kll_sketch_agg_double("salary", SKETCH_SIZE).alias("sketch"))
        self.table.write(sketches.unionByName(new.select("job_id"), allowMissingColumns=True).select(*self.table.schema.names), None)

    def medians(self) -> DataFrame:
        """Postings and median salary of each month that has postings, over it and the two months before."""
        sketches = self.table.read()
        if sketches is None:
            sketches = self.table.none()
        reach = sketches.where("sketch is not null").select(*GROUP, "postings", "sketch", F.explode(F.sequence(F.lit(0), F.lit(MONTHS - 1))).alias("later"),
                                                            F.add_months("month", F.col("later")).alias("month"))
        return (reach.groupBy(*GROUP, "month").agg(F.sum("postings").alias("postings"), F.min("later").alias("own"),
                                                   F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
                .where("own = 0").select(*GROUP, "month", "postings", F.kll_sketch_get_quantile_double("sketch", F.lit(0.5)).alias("median_salary")))
