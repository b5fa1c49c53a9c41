"""Jobs that are stopped and run again, models after observed metrics, and large broadcasts."""

from __future__ import annotations

import re
import datetime as dt
import os

import pytest

from mailscope.__main__ import main
from mailscope.operators.messages import message_headers
from mailscope.plans import incremental, learning, messages, sizes
from mailscope.sinks import files
from mailscope.sinks.files import qualified, read_text_per_file, write_text_per_file
from mailscope.sources.tables import SCHEMAS
from mailscope.streaming.jobs import stream_clean_corpus

from .conftest import data_dir

NOW = dt.datetime(2001, 1, 1)


def save(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def listing(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, files in os.walk(folder) for f in files}


def test_stopped_cleaning_goes_on_where_it_was(spark, scratch, monkeypatch):
    monkeypatch.setattr(files, "FILES_PER_RECORD", 3)
    good = [(f"in/a/{i:04d}.txt", NOW, f"the text {i}") for i in range(250)]
    # No file system takes a name this long, so the job stops there.
    save(spark, scratch, "text_bodies", [*good, ("in/a/" + "x" * 300, NOW, "never written")])
    out = f"{scratch}/out"
    with pytest.raises(Exception, match="(?i)too long|errno 36"):
        incremental.clean_corpus_resume(spark, scratch, out)
    before = listing(out)
    recorded = {f"{out}/{r.file_name}" for r in files.finished_files(spark, out).collect()}
    assert recorded and recorded <= before.keys()
    save(spark, f"{scratch}/second", "text_bodies", good)
    result = incremental.clean_corpus_resume(spark, f"{scratch}/second", out)
    after = listing(out)
    assert all(after[f] == before[f] for f in recorded)
    expected = {r.file_name: r.text for r in result.collect()}
    assert expected == {r.file_name: r.text for r in read_text_per_file(spark, out).collect()} and len(expected) == 250
    incremental.clean_corpus_resume(spark, f"{scratch}/second", out)
    assert listing(out) == after


def test_a_late_day_counts_as_in_a_fresh_run(spark, scratch):
    def row(doc, day, names):
        return (doc, "edrm-v2_a_xml/z.xml", dt.datetime(2001, 1, day, 12), [("Text", "#To", names)])

    early, late = [row("d1", 2, "Ada Park"), row("d2", 4, "Bo Lin")], [row("d3", 3, "Cy Moss"), row("d2", 3, "Old Name")]
    table = f"{scratch}/table"
    save(spark, scratch, "xml_tags", early)
    incremental.recipient_counts_upsert(spark, scratch, table).collect()
    save(spark, f"{scratch}/all", "xml_tags", early + late)
    resumed = incremental.recipient_counts_upsert(spark, f"{scratch}/all", table).collect()
    fresh = incremental.recipient_counts_upsert(spark, f"{scratch}/all").collect()
    assert {r.email_id for r in resumed} == {"Ada Park", "Bo Lin", "Cy Moss"}
    assert sorted(resumed) == sorted(fresh)


def test_models_work_after_observed_metrics(spark):
    archive = data_dir("sf0.01")
    sizes.email_size_stats(spark, archive).collect()
    assert learning.responsive_model_eval(spark, archive).first()["auc"] > 0.6
    scores = [r["probability"] for r in learning.responsive_classifier(spark, archive).collect()]
    assert scores and all(0 <= p <= 1 for p in scores)


def test_topics_cover_every_file(spark):
    archive = data_dir("sf0.001")
    rows = learning.topic_clusters(spark, archive, k=3).collect()
    assert len(rows) == spark.read.parquet(f"{archive}/text_bodies.parquet").count()
    assert all(len(r["top_terms"]) == 10 for r in rows) and len({r["cluster"] for r in rows}) == 3


def test_pairs_of_a_large_broadcast(spark, scratch):
    names = ",".join(f"N{i} X" for i in range(2000))
    save(spark, scratch, "xml_tags", [(f"d{i}", "edrm-v2_a_xml/z.xml", NOW, [("Text", "#To", names + f",Only {i}")]) for i in range(3)])
    pairs = messages.recipient_cooccurrence(spark, scratch)
    assert pairs.where("messages = 3 and id_a < id_b").distinct().count() == pairs.count() == 2000 * 1999 // 2


def test_tasks_that_list_pairs_follow_from_the_number_of_pairs(spark, scratch, monkeypatch):
    monkeypatch.setattr(messages, "PAIRS_PER_TASK", 1000)
    names = ",".join(f"N{i} X" for i in range(100))
    save(spark, scratch, "xml_tags", [(f"d{i}", "edrm-v2_a_xml/z.xml", NOW, [("Text", "#To", names)]) for i in range(3)])
    plan = messages.recipient_cooccurrence(spark, scratch)._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression [a#" in plan and re.search(r"RepartitionByExpression .*, 5\b", plan)


def test_pairs_of_odd_recipient_lists(spark, scratch):
    lists = ["Zoe X,émile x,,Ann X", "émile x,Zoe X,Ann X,Ann X,", None, "Ann X", ",émile x,Zoe X"]
    rows = [(f"d{i}", "edrm-v2_a_xml/z.xml", NOW, [("Text", "#To", x)]) for i, x in enumerate(lists)]
    save(spark, scratch, "xml_tags", rows + rows[:2] + [("none", "edrm-v2_a_xml/z.xml", NOW, None)])
    pairs = messages.recipient_cooccurrence(spark, scratch, min_messages=2).collect()
    ids = {x for r in pairs for x in (r.id_a, r.id_b)}
    assert len(ids) == 4 and "" in ids and all(r.id_a < r.id_b for r in pairs)
    assert sorted(r.messages for r in pairs) == [2, 2, 2, 2, 3]


def test_output_folders_with_and_without_a_scheme(spark, scratch):
    texts = spark.createDataFrame([("a.txt", "x\n")], "file_name string, text string")
    for out in (f"{scratch}/plain", f"file://{scratch}/uri"):
        assert qualified(spark, out).startswith("file:")
        write_text_per_file(texts, out)
        assert read_text_per_file(spark, out).first()["text"] == "x\n"


def test_streamed_file_never_replaces_another(spark, scratch):
    def land(n, path):
        rows = spark.createDataFrame([(path, NOW, "of text")], SCHEMAS["text_bodies"])
        rows.coalesce(1).write.parquet(f"{scratch}/landing/g={n}")

    def run(checkpoint):
        bodies = spark.readStream.schema(SCHEMAS["text_bodies"]).parquet(f"{scratch}/landing/g=*")
        stream_clean_corpus(bodies, f"{scratch}/{checkpoint}", f"{scratch}/out").awaitTermination()

    land(1, "in/a/one.txt")
    run("first")
    run("replayed")
    land(2, "in/b/one.txt")
    with pytest.raises(Exception, match="would overwrite one.txt"):
        run("first")


def test_command_line_takes_domain_and_output_folder(spark, scratch):
    xml = """<Root><Documents><Document DocID="1"><Tags>
    <Tag TagName="#To" TagDataType="Text" TagValue="&lt;ada.park@corp.test&gt;,bo@example.com"/></Tags></Document></Documents></Root>"""
    with open(f"{scratch}/load.xml", "w") as file:
        file.write(xml)
    main(["files.extract_recipients_from_xml", f"{scratch}/load.xml", "--set", f"out_dir={scratch}/out", "--set", "domain=corp.test"])
    lines = {r.value for r in spark.read.text(f"{scratch}/out/ToEmail").collect()}
    assert lines == {"ada.park@corp.test,1.0", "bo@example.com,1.0"}


def test_reports_shuffle_no_whole_tag_list(spark):
    archive = data_dir("sf0.01")
    plan = messages.message_fanout(spark, archive)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "HashAggregate(keys=[doc_id" in plan and "tag#" not in plan.split("Exchange hashpartitioning")[0].split("HashAggregate")[1]
    assert "tag" in message_headers(spark.read.parquet(f"{archive}/xml_tags.parquet")).columns
