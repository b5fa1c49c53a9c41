"""Streaming jobs across stops and restarts, on small Tags and review rows built here
(all names and values are made up for the test)."""

from __future__ import annotations

import datetime as dt
import os

from mailscope.plans.review import latest_codes
from mailscope.sources.tables import SCHEMAS
from mailscope.streaming import jobs


def _tag(name, value):
    return {"tag_data_type": "Text", "tag_name": name, "tag_value": value}


def _tags_rows(doc, to, cc=None, day=1):
    tags = [_tag("#From", "Sam Reed"), _tag("#To", to)]
    if cc is not None:
        tags.append(_tag("#CC", cc))
    return (doc, "edrm-v2_reed001_xml/zl_reed001_000000.xml", dt.datetime(2001, 1, day, 12), tags)


def _land(spark, rows, table, folder):
    spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.mode("errorifexists").parquet(folder)


def _counts(df):
    return sorted(tuple(r) for r in df.select("email_id", "email_count", "to_count", "cc_count").collect())


def test_recipient_counts_survive_restart(spark, scratch):
    landing = os.path.join(scratch, "landing")
    ckpt, result = os.path.join(scratch, "ckpt"), os.path.join(scratch, "result")
    day1 = [_tags_rows("d1", "Ada Park, Bo Lin", "Cy Dunn"), _tags_rows("d2", "Ada Park")]
    day2 = [_tags_rows("d3", "Bo Lin,,", "Ada Park", day=2), _tags_rows("d3", "Bo Lin,,", "Ada Park", day=2)]
    _land(spark, day1, "xml_tags", os.path.join(landing, "day=1"))

    def run():
        stream = jobs.read_landing(spark, "xml_tags", os.path.join(landing, "day=*"), 1)
        jobs.stream_recipient_counts(stream, ckpt, result).awaitTermination()
        return _counts(jobs.recipient_counts_result(spark, result))

    assert run() == [("Ada Park", 2, 2, 0), ("Bo Lin", 1, 1, 0), ("Cy Dunn", 1, 0, 1)]
    _land(spark, day2, "xml_tags", os.path.join(landing, "day=2"))
    after = run()
    assert after == [("Ada Park", 4, 2, 2), ("Bo Lin", 3, 3, 0), ("Cy Dunn", 1, 0, 1)]
    assert run() == after


def test_state_partitions_follow_the_cores(spark, scratch):
    landing, result = os.path.join(scratch, "landing"), os.path.join(scratch, "result")
    ckpt = os.path.join(scratch, "ckpt")
    _land(spark, [_tags_rows("d1", "Ada Park")], "xml_tags", os.path.join(landing, "day=1"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    try:
        stream = jobs.read_landing(spark, "xml_tags", os.path.join(landing, "day=*"), 1)
        jobs.stream_recipient_counts(stream, ckpt, result).awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "60"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    partitions = [name for name in os.listdir(os.path.join(ckpt, "state", "0")) if name.isdigit()]
    assert len(partitions) == 2 * spark.sparkContext.defaultParallelism
    assert _counts(jobs.recipient_counts_result(spark, result)) == [("Ada Park", 1, 1, 0)]


def test_review_codes_keep_newest_across_batches(spark, scratch):
    landing = os.path.join(scratch, "codes")
    ckpt, result = os.path.join(scratch, "ckpt"), os.path.join(scratch, "result")
    t = dt.datetime(2026, 11, 1)
    newer = [(2, "d1", "rev02", t + dt.timedelta(days=2), True, False, []),
             (3, "d2", "rev03", t, None, None, [])]
    older = [(1, "d1", "rev01", t, False, True, ["x"]),
             (4, "d2", "rev04", t + dt.timedelta(days=1), False, False, [])]
    _land(spark, newer, "review_codes", os.path.join(landing, "b=1"))

    def run():
        stream = jobs.read_landing(spark, "review_codes", os.path.join(landing, "b=*"), 1)
        jobs.stream_review_codes_latest(stream, ckpt, result).awaitTermination()
        return sorted(tuple(r) for r in jobs.review_codes_result(spark, result).select("doc_id", "review_id").collect())

    assert run() == [("d1", 2), ("d2", 3)]
    _land(spark, older, "review_codes", os.path.join(landing, "b=2"))
    assert run() == [("d1", 2), ("d2", 4)]
    both = spark.createDataFrame(newer + older, SCHEMAS["review_codes"])
    assert run() == sorted(tuple(r) for r in latest_codes(both).select("doc_id", "review_id").collect())


def test_watermarked_volume_emits_final_months_once(spark, scratch):
    landing = os.path.join(scratch, "tags")
    ckpt, result = os.path.join(scratch, "ckpt"), os.path.join(scratch, "result")

    def doc(i, month):
        sent = f"2001-{month:02d}-10T10:00:00.0+00:00"
        return (f"d{i}", "edrm-v2_reed001_xml/zl.xml", dt.datetime(2026, 1, 1),
                [_tag("#From", "Sam Reed"), {"tag_data_type": "DateTime", "tag_name": "#DateSent", "tag_value": sent}])

    _land(spark, [doc(1, 1), doc(2, 1), doc(2, 1)], "xml_tags", os.path.join(landing, "b=1"))
    _land(spark, [doc(3, 5)], "xml_tags", os.path.join(landing, "b=2"))
    _land(spark, [doc(4, 9)], "xml_tags", os.path.join(landing, "b=3"))
    _land(spark, [doc(5, 1)], "xml_tags", os.path.join(landing, "b=4"))
    stream = jobs.read_landing(spark, "xml_tags", os.path.join(landing, "b=*"), 1)
    jobs.stream_monthly_volume_watermark(stream, ckpt, result).awaitTermination()
    emitted = spark.read.parquet(os.path.join(result, "batch=*"))
    rows = sorted(tuple(r) for r in emitted.collect())
    # Spark drops a row as late against the previous batch's watermark: once
    # May has moved the watermark past January and another batch has run,
    # a January document is too late.  January (two distinct documents) and
    # May are final and emitted once; September is not final yet.
    assert rows == [("2001-01", 2), ("2001-05", 1)]
