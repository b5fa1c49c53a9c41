"""Learning on message text: responsiveness model and topic clusters (Spark ML)."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailscope.functions.stopwords import ENGLISH_STOP_WORDS
from mailscope.plans.archive import expected_text_paths
from mailscope.plans.review import latest_codes
from mailscope.sources import tables
from mailscope.workspace import fresh_dir, stored

FEATURES = 1 << 18


def document_texts(spark: SparkSession, archive: str) -> DataFrame:
    """``doc_id, text``: the delivered text files of each manifest document, joined in path order."""
    expected = expected_text_paths(tables.xml_files(spark, archive)).select("doc_id", "path").distinct()
    bodies = tables.text_bodies(spark, archive).select("path", "text")
    parts = expected.join(bodies, "path")
    ordered = F.array_sort(F.collect_list(F.struct("path", "text")))
    return parts.groupBy("doc_id").agg(F.array_join(F.transform(ordered, lambda x: x["text"]), "").alias("text"))


def labelled_documents(spark: SparkSession, archive: str) -> DataFrame:
    """``doc_id, text, label`` for documents whose current code decides responsiveness."""
    codes = latest_codes(tables.review_codes(spark, archive)).where(F.col("responsive").isNotNull())
    texts = document_texts(spark, archive)
    return codes.select("doc_id", F.col("responsive").cast("double").alias("label")).join(
        texts, "doc_id", "left"
    ).select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "label")


def text_features() -> list:
    """Tokenise (lower case), drop stop words, hash term counts, weight by IDF."""
    return [
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^A-Za-z0-9']+", toLowercase=True),
        StopWordsRemover(inputCol="tokens", outputCol="terms", stopWords=list(ENGLISH_STOP_WORDS)),
        HashingTF(inputCol="terms", outputCol="tf", numFeatures=FEATURES),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
    ]


def responsiveness_pipeline() -> Pipeline:
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01)
    return Pipeline(stages=[*text_features(), lr])


def reloaded(spark: SparkSession, model: PipelineModel) -> PipelineModel:
    """The fitted model saved to the shared folder and loaded again.

    A freshly fitted one holds its training summary and with it the session,
    which can't be sent to tasks once job metrics have been observed in it.
    """
    path = fresh_dir(spark, "model")
    model.write().save(path)
    return PipelineModel.load(path)


def responsive_model_eval(spark: SparkSession, archive: str) -> DataFrame:
    """Train on reviewed documents whose DocID does not end in a digit; report AUC on the rest."""
    docs = stored(labelled_documents(spark, archive), "reviewed_texts")
    is_test = F.col("doc_id").rlike(r"[0-9]\z")
    train, test = docs.where(~is_test), docs.where(is_test)
    n_train = train.count()
    counts = test.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("pos")).first()
    n_test, n_pos = counts["n"], int(counts["pos"] or 0)
    auc = None
    if n_train > 0 and n_test > 0 and 0 < n_pos < n_test and train.select("label").distinct().count() == 2:
        model = reloaded(spark, responsiveness_pipeline().fit(train))
        scored = model.transform(test)
        # Without bins the curve has every score, so the area is exact.
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction", numBins=0).evaluate(scored)
    return spark.createDataFrame(
        [(n_train, n_test, n_pos, auc)], "n_train bigint, n_test bigint, n_test_positive bigint, auc double"
    )


def responsive_classifier(spark: SparkSession, archive: str) -> DataFrame:
    """Probability of responsiveness for every message not yet reviewed, learned from reviewed ones."""
    labelled = stored(labelled_documents(spark, archive), "reviewed_texts")
    reviewed = tables.review_codes(spark, archive).select("doc_id").distinct()
    messages = tables.xml_tags(spark, archive).select("doc_id").distinct().join(reviewed, "doc_id", "left_anti")
    texts = document_texts(spark, archive)
    pending = messages.join(texts, "doc_id", "left").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    if labelled.select("label").distinct().count() < 2:
        # Nothing to learn from (no reviewed documents, or only one class).
        return pending.select("doc_id", F.lit(None).cast("double").alias("probability"))
    model = reloaded(spark, responsiveness_pipeline().fit(labelled))
    scored = model.transform(pending)
    return scored.select("doc_id", vector_to_array("probability")[1].alias("probability"))


def topic_clusters(spark: SparkSession, archive: str, k: int = 8, top_terms: int = 10) -> DataFrame:
    """Cluster text files by their stop-word-free TF-IDF vectors (k-means).

    Returns ``path, cluster, top_terms``: each file's cluster and the terms
    that occur most often in that cluster's files.
    """
    bodies = tables.text_bodies(spark, archive).select("path", "text")
    if bodies.limit(1).count() == 0:
        return spark.createDataFrame([], "path string, cluster int, top_terms array<string>")
    *counting, weighting = text_features()
    # Read several times below, so texts are split into terms only once.
    counted = stored(PipelineModel(counting).transform(bodies).select("path", "terms", "tf"), "text_terms")
    features = weighting.fit(counted).transform(counted)
    model = KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=7).fit(features)
    assigned = model.transform(features).select("path", "cluster", "terms")
    counts = assigned.select("cluster", F.explode("terms").alias("term")).groupBy("cluster", "term").count()
    # Rank each cluster's distinct terms and keep the best few before any
    # list is built, so no cluster's whole vocabulary lands in one row.
    rank = Window.partitionBy("cluster").orderBy(F.desc("count"), F.asc("term"))
    best = counts.withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= top_terms)
    terms = best.groupBy("cluster").agg(F.sort_array(F.collect_list(F.struct("rank", "term"))).alias("t")).select(
        "cluster", F.transform("t", lambda x: x["term"]).alias("top_terms")
    )
    return assigned.select("path", "cluster").join(terms, "cluster").select("path", "cluster", "top_terms")
