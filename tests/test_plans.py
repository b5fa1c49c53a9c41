"""Shape of the physical plans: pruned scans, pushed filters, partial
aggregation, top-k without a global sort, and no Python in SQL-only queries."""

from __future__ import annotations

from mailscope.plans import corpus, messages, recipients, sizes, words

from .conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_size_stats_prunes_nested_columns_and_pushes_filter(spark):
    plan = _plan(sizes.email_size_stats(spark, data_dir("sf0.01")))
    assert "StringContains(file_type,Text)" in plan
    assert "ReadSchema: struct<file_type:string,external_file:struct<file_size:string>>" in plan
    assert plan.count("FileScan") == 1


def test_top_recipients_is_top_k_after_partial_aggregation(spark):
    plan = _plan(recipients.top_recipients_from_tags(spark, data_dir("sf0.01")))
    assert "TakeOrderedAndProject" in plan
    assert "partial_count" in plan
    assert "Sort [" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_word_length_stats_single_scan_no_python(spark):
    plan = _plan(words.word_length_stats(spark, data_dir("sf0.01")))
    assert plan.count("FileScan") == 1
    read = plan.split("ReadSchema: ")[1]
    assert "text:string" in read and "file_mtime" not in read
    assert not any(node in plan for node in PYTHON_NODES)


def test_cleaning_is_narrow(spark):
    from mailscope.operators.corpus import cleaned_files
    from mailscope.sources import tables

    plan = _plan(cleaned_files(tables.text_bodies(spark, data_dir("sf0.01"))))
    assert "HashAggregate" not in plan and "SortMergeJoin" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_dimension_join_is_broadcast(spark):
    plan = _plan(sizes.size_stats_by_custodian(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan


def test_document_dedupe_is_hash_aggregate(spark):
    plan = _plan(messages.message_fanout(spark, data_dir("sf0.01")))
    assert "SortAggregate" not in plan
    assert "HashAggregate(keys=[doc_id" in plan


def test_stop_word_stats_need_no_shuffle(spark):
    plan = _plan(corpus.stopword_removal_stats(spark, data_dir("sf0.01")))
    assert "HashAggregate" not in plan


def test_broadcast_needs_a_proven_small_side(spark):
    from mailscope.operators.joins import is_small, join_dimension

    fact = spark.range(1000).withColumnRenamed("id", "k")
    dim = spark.range(50).withColumnRenamed("id", "k")
    assert is_small(dim)
    assert not is_small(dim, limit=10)
    assert not is_small(dim, max_bytes=100)
    assert "BroadcastHashJoin" in _plan(join_dimension(fact, dim, "k", "inner"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" not in _plan(join_dimension(fact, dim, "k", "inner", limit=10))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
