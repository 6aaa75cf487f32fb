"""Learned models over postings, built with Spark ML.

Features are hashed term frequencies (no vocabulary is collected to the
driver), weighted by IDF, plus indexed categorical columns; training and
scoring are distributed.  Splits are by a hash of the posting id, so they
are reproducible and do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    IDF,
    FeatureHasher,
    HashingTF,
    Normalizer,
    RegexTokenizer,
    StopWordsRemover,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hiresight.operators.salary import yearly_salary_value
from hiresight.runtime import stored


def holdout_split(id_col: str | Column, test_percent: int = 20) -> Column:
    """``test`` for about ``test_percent`` percent of ids, ``train`` otherwise."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.when(F.pmod(F.xxhash64(c), F.lit(100)) < test_percent, "test").otherwise("train")


def _counted_terms(docs: DataFrame, columns: list[str], num_features: int) -> DataFrame:
    """Store ``docs`` with the hashed term counts of each text column in place
    of the text, so that fitting and scoring split no text again."""
    for c in columns:
        for stage in (RegexTokenizer(inputCol=c, outputCol="_tokens", pattern=r"[^\p{L}\p{N}+#]+", toLowercase=True),
                      StopWordsRemover(inputCol="_tokens", outputCol="_terms"),
                      HashingTF(inputCol="_terms", outputCol=f"{c}_tf", numFeatures=num_features)):
            docs = stage.transform(docs)
        docs = docs.drop(c, "_tokens", "_terms")
    return stored(docs, "model-terms")


def remote_label(flag: str | Column = "remote_allowed") -> Column:
    """1 for a remote flag (``1.0``, ``1`` or ``true`` in any case), 0 for a
    non-remote one (``0.0``, ``0``, ``false``), null when unknown."""
    c = F.lower(F.trim(F.col(flag) if isinstance(flag, str) else flag))
    return (F.when(c.isin("1.0", "1", "true"), 1.0)
            .when(c.isin("0.0", "0", "false"), 0.0))


def remote_flag_model(postings: DataFrame, num_features: int = 1 << 16, reg_param: float = 0.1,
                      max_iter: int = 30) -> DataFrame:
    """Train a logistic regression on title and description text of flagged
    postings and score every posting.

    Returns ``job_id, label, split, probability, prediction`` where ``split``
    is ``train``, ``test`` (held out) or ``unlabeled``.
    """
    docs = postings.dropDuplicates(["job_id"]).select(
        "job_id",
        F.concat_ws(" ", "title", "description").alias("text"),
        remote_label().alias("label"),
    )
    docs = docs.withColumn("split", F.when(F.col("label").isNull(), "unlabeled").otherwise(holdout_split("job_id")))
    docs = _counted_terms(docs, ["text"], num_features)
    stages = [
        IDF(inputCol="text_tf", outputCol="text_tfidf"),
        LogisticRegression(featuresCol="text_tfidf", labelCol="label", maxIter=max_iter, regParam=reg_param,
                           tol=1e-4)]
    train = docs.where(F.col("split") == "train")
    if train.isEmpty():
        return docs.select("job_id", "label", "split", F.lit(None).cast("double").alias("probability"),
                           F.lit(None).cast("double").alias("prediction"))
    scored = Pipeline(stages=stages).fit(train).transform(docs)
    return scored.select("job_id", "label", "split",
                         vector_to_array("probability")[1].alias("probability"),
                         F.col("prediction").cast("double").alias("prediction"))


def salary_estimate_model(postings: DataFrame, num_features: int = 1 << 14, reg_param: float = 0.5,
                          max_iter: int = 30) -> DataFrame:
    """Train a linear model of log yearly salary on title, location,
    experience level, currency and skills of postings with a salary above 0,
    and score every posting.  Salaries beyond the outer hundredths count as
    those, so that misread ones, however large or small, do not pull the fit.

    Returns ``job_id, split, yearly_salary, predicted_salary``.
    """
    docs = postings.dropDuplicates(["job_id"]).select(
        "job_id",
        F.coalesce("title", F.lit("")).alias("title"),
        F.coalesce("skills_desc", F.lit("")).alias("skills"),
        F.coalesce("location", F.lit("unknown")).alias("location"),
        F.coalesce("formatted_experience_level", F.lit("unknown")).alias("level"),
        F.coalesce("currency", F.lit("unknown")).alias("currency"),
        yearly_salary_value().alias("yearly_salary"),
    )
    usable = F.col("yearly_salary") > 0
    docs = docs.withColumn("split", F.when(usable, holdout_split("job_id")).otherwise("unlabeled"))
    docs = docs.withColumn("label", F.when(usable, F.log(F.col("yearly_salary"))))
    docs = _counted_terms(docs, ["title", "skills"], num_features)
    stages = [
        IDF(inputCol="title_tf", outputCol="title_tfidf"),
        IDF(inputCol="skills_tf", outputCol="skills_tfidf"),
        # Categories are hashed, so no vocabulary of locations is gathered on the driver.
        FeatureHasher(inputCols=["location", "level", "currency"], outputCol="categories", numFeatures=1 << 14),
        VectorAssembler(inputCols=["title_tfidf", "skills_tfidf", "categories"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg_param,
                         elasticNetParam=0.0, tol=1e-4, solver="l-bfgs"),
    ]
    train = docs.where(F.col("split") == "train")
    if train.isEmpty():
        return docs.select("job_id", "split", "yearly_salary", F.lit(None).cast("double").alias("predicted_salary"))
    low, high = train.agg(F.percentile_approx("label", [0.01, 0.99])).first()[0]
    train = train.withColumn("label", F.least(F.greatest("label", F.lit(low)), F.lit(high)))
    scored = Pipeline(stages=stages).fit(train).transform(docs)
    return scored.select("job_id", "split", "yearly_salary", F.exp("prediction").alias("predicted_salary"))


def topic_clusters(docs: DataFrame, k: int = 8, num_features: int = 1 << 15, max_iter: int = 15,
                   seed: int = 7, top_terms: int = 5) -> DataFrame:
    """Cluster texts by k-means over normalised TF-IDF vectors.

    ``docs`` has ``source, posting_id, text``; returns ``source, posting_id,
    cluster, cluster_size, top_terms``.  Terms are hashed, so none is left out
    and no vocabulary is gathered.  Each cluster is named by the terms of its
    own texts that weigh most against all texts.  k-means refines the centres
    over several passes of the data; every pass is one distributed aggregation.
    """
    usable = docs.where(F.length("text") > 0).withColumn("words", F.array_distinct(
        F.split(F.lower("text"), r"[^\p{L}\p{N}+#]+")))
    usable = _counted_terms(usable, ["text"], num_features)
    if usable.isEmpty():
        return docs.sparkSession.createDataFrame(
            [], "source string, posting_id string, cluster int, cluster_size bigint, top_terms array<string>")
    stages = [
        IDF(inputCol="text_tf", outputCol="tfidf"),
        Normalizer(inputCol="tfidf", outputCol="features"),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, maxIter=max_iter, seed=seed),
    ]
    out = stored(Pipeline(stages=stages).fit(usable).transform(usable).select(
        "source", "posting_id", "words", F.col("cluster").cast("int")), "clusters")
    sizes = out.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    stop = StopWordsRemover.loadDefaultStopWords("english")
    terms = out.select("cluster", F.explode("words").alias("term")).where((F.col("term") != "") & ~F.col("term").isin(stop))
    terms = stored(terms.groupBy("cluster", "term").agg(F.count(F.lit(1)).alias("n")), "cluster-terms")
    everywhere = terms.groupBy("term").agg(F.sum("n").alias("all"))
    weight = F.col("n") * F.log(F.lit(out.count() + 1.0) / F.col("all"))
    heaviest = Window.partitionBy("cluster").orderBy(F.desc("weight"), "term")
    names = (terms.join(everywhere, "term").withColumn("weight", weight)
             .withColumn("place", F.row_number().over(heaviest)).where(F.col("place") <= top_terms)
             .groupBy("cluster").agg(F.sort_array(F.collect_list(F.struct("place", "term")))["term"].alias("top_terms")))
    return (out.join(sizes, "cluster").join(names, "cluster", "left")
            .select("source", "posting_id", "cluster", "cluster_size", "top_terms"))
