"""Company alias groups: names joined, transitively, by shared company pages.

Connected components by iterated minimum-label propagation over the
name-link graph, with pointer jumping (a name takes its label's label), so
the number of rounds grows with the logarithm of the longest chain rather
than its length.  Every round is a few joins and two aggregations with
partial aggregation, and its labels are written as a table, so the job
survives lost executors; only one number per round (how many labels changed)
reaches the driver.  The rounds end when nothing changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiresight.runtime import stored


def alias_edges(postings: DataFrame) -> DataFrame:
    """Distinct (name, link) pairs: name trimmed and lower-cased, link
    lower-cased without its query string; empty or null sides are ignored."""
    name = F.lower(F.regexp_replace(F.col("companyName"), r"^\s+|\s+\z", ""))
    link = F.substring_index(F.lower(F.col("companyUrl")), "?", 1)
    edges = postings.select(name.alias("name"), link.alias("link"))
    return edges.where(F.col("name").isNotNull() & (F.col("name") != "")
                       & F.col("link").isNotNull() & (F.col("link") != "")).distinct()


def connected_names(edges: DataFrame) -> DataFrame:
    """Label every name with the smallest name of its component."""
    edges = stored(edges, "alias-edges")
    labels, changed = edges.select("name").distinct().withColumn("label", F.col("name")), True
    while changed:
        link_labels = (edges.join(labels, "name").groupBy("link")
                       .agg(F.min("label").alias("label")))
        proposed = (edges.join(link_labels, "link").groupBy("name")
                    .agg(F.min("label").alias("proposed")))
        stepped = (labels.join(proposed, "name", "left")
                   .select("name", "label", F.least("label", F.coalesce("proposed", "label")).alias("new")))
        # Pointer jumping: a name also takes its new label's new label, which
        # halves the length of label chains each round.
        hops = stepped.select(F.col("name").alias("new"), F.col("new").alias("hop"))
        updated = (stepped.join(hops, "new", "left")
                   .select("name", F.least("new", F.coalesce("hop", "new")).alias("label"),
                           (F.least("new", F.coalesce("hop", "new")) < F.col("label")).alias("_changed")))
        updated = stored(updated, "alias-labels")
        changed = not updated.where("_changed").isEmpty()
        labels = updated.select("name", "label")
    return labels


def alias_groups(postings: DataFrame) -> DataFrame:
    """One row per name: its group's smallest name and the group's size."""
    labels = connected_names(alias_edges(postings))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select("name", F.col("label").alias("group_name"), "group_size")
