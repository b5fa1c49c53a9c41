"""Sources and sinks through real files: XML load files, hand-off files, per-file text."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from mailscope.operators.corpus import cleaned_files, require_unique_base_names
from mailscope.operators.recipients import recipient_rows
from mailscope.operators.sizes import size_summary, text_files, files_at_path
from mailscope.plans.recipients import extract_recipients_to, rank_by_count, top_recipients_of_lines
from mailscope.sinks import files
from mailscope.sinks.files import read_text_per_file, write_text_per_file
from mailscope.sources.files import scan_handoff_lines, scan_whole_files
from mailscope.sources.xml import file_manifest, message_tags, scan_documents, scan_file_rows

# A small load file; every name and address is made up for the test.
LOAD_FILE = """<Root>
  <Document DocID="3.1.A">
    <Tags>
      <Tag TagName="#From" TagDataType="Text" TagValue="Sam Reed"/>
      <Tag TagName="#To" TagDataType="Text" TagValue="Ada Park, bo.lin@example.com,Ada  Park"/>
      <Tag TagName="#CC" TagDataType="Text" TagValue="Cy Dunn &lt;cy@example.com&gt;"/>
      <Tag TagName="#DateSent" TagDataType="DateTime" TagValue="2024-01-02T03:04:05.0+00:00"/>
    </Tags>
    <Files>
      <File FileType="Native"><ExternalFile FilePath="native_000" FileName="a.eml" FileSize="900"/></File>
      <File FileType="Text"><ExternalFile FilePath="text_000" FileName="3.1.A.txt" FileSize="100"/></File>
    </Files>
  </Document>
  <Document DocID="3.2.B">
    <Tags>
      <Tag TagName="#To" TagDataType="Text" TagValue="Park, Ada,"/>
      <Tag TagName="#CC" TagDataType="Text" TagValue="Cy Dunn,,Cy Dunn"/>
      <Tag TagName="#BCC" TagDataType="Text" TagValue="Eve Moss"/>
    </Tags>
    <Files>
      <File FileType="Text"><ExternalFile FilePath="text_001" FileName="3.2.B.txt" FileSize="250"/></File>
      <File FileType="Text"><ExternalFile FilePath="text_000" FileName="3.2.B.2.txt"/></File>
    </Files>
  </Document>
  <Document DocID="3.3.C">
    <Tags>
      <Tag TagName="#ToList" TagDataType="Text" TagValue="&lt;bo.lin@example.com&gt;"/>
    </Tags>
    <Files>
      <File FileType="RichText"><ExternalFile FilePath="text_000" FileName="3.3.C.txt" FileSize="40"/></File>
      <File FileType="text"><ExternalFile FilePath="text_000" FileName="3.3.C.2.txt" FileSize="10"/></File>
    </Files>
  </Document>
</Root>
"""


@pytest.fixture
def load_dir(scratch):
    folder = os.path.join(scratch, "edrm-v2_reed001_xml")
    os.makedirs(folder)
    with open(os.path.join(folder, "zl_reed001_000000.xml"), "w", encoding="utf-8") as f:
        f.write(LOAD_FILE)
    return scratch


def test_xml_file_rows_and_sizes(spark, load_dir):
    docs = scan_documents(spark, f"{load_dir}/*/*.xml", root=load_dir)
    files = file_manifest(docs)
    assert files.count() == 6
    assert scan_file_rows(spark, f"{load_dir}/*/*.xml").count() == 6
    row = size_summary(text_files(files)).first()
    assert (row["total_size"], row["email_count"], row["avg_size"]) == (390.0, 3, 130.0)
    by_path = size_summary(files_at_path(files, "text_000")).first()
    assert (by_path["total_size"], by_path["email_count"]) == (150.0, 3)
    assert files.select("xml_file").distinct().first()["xml_file"] == "edrm-v2_reed001_xml/zl_reed001_000000.xml"


def test_xml_tags_to_recipients(spark, load_dir):
    tags = message_tags(scan_documents(spark, f"{load_dir}/*/*.xml", root=load_dir))
    rows = recipient_rows(tags).select("role", "email_id", "weight").collect()
    to = sorted(r["email_id"] for r in rows if r["role"] == "To")
    cc = sorted(r["email_id"] for r in rows if r["role"] == "CC")
    assert to == ["Ada", "Ada Park", "Ada Park", "Park", "bo.lin@example.com", "bo.lin@example.com"]
    assert cc == ["", "Cy Dunn", "Cy Dunn", "Cy Dunn"]
    ranking = [tuple(r) for r in rank_by_count(recipient_rows(tags)).collect()]
    assert ranking[:3] == [("Cy Dunn", 3), ("Ada Park", 2), ("bo.lin@example.com", 2)]


def test_handoff_round_trip(spark, load_dir, scratch):
    tags = message_tags(scan_documents(spark, f"{load_dir}/*/*.xml", root=load_dir))
    out = os.path.join(scratch, "out")
    extract_recipients_to(tags, out)
    lines = scan_handoff_lines(spark, out)
    assert sorted(lines.select("line").toPandas()["line"]) == sorted(
        ["Ada Park,1.0", "bo.lin@example.com,1.0", "Ada Park,1.0", "Park,1.0", "Ada,1.0",
         "bo.lin@example.com,1.0", "Cy Dunn,0.5", ",0.5", "Cy Dunn,0.5", "Cy Dunn,0.5"]
    )
    assert lines.where(F.col("line_no") < 1).count() == 0
    direct = [tuple(r) for r in rank_by_count(recipient_rows(tags)).collect()]
    via_files = [tuple(r) for r in top_recipients_of_lines(lines).collect()]
    assert direct == via_files
    with pytest.raises(FileExistsError):
        extract_recipients_to(tags, out)


def test_clean_corpus_files_round_trip(spark, scratch):
    src = os.path.join(scratch, "bodies")
    os.makedirs(src)
    bodies_in = {
        "a.txt": "The gas  is in the pipe.\n\nMail bo.lin@example.com --- gas, Gas\n",
        "b.txt": "of THE\r\ncafé\tand gas",
    }
    for name, text in bodies_in.items():
        with open(os.path.join(src, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    bodies = scan_whole_files(spark, src, root=src)
    out = os.path.join(scratch, "clean")
    require_unique_base_names(bodies)
    write_text_per_file(cleaned_files(bodies), out)
    got = {r["file_name"]: r["text"] for r in read_text_per_file(spark, out).collect()}
    assert got == {"a.txt": "gas pipe.\n\nMail bo.lin@example.com --- gas, Gas\n", "b.txt": "\ncafé gas\n"}
    with open(os.path.join(out, "b.txt"), "rb") as f:
        assert f.read() == "\ncafé gas\n".encode("utf-8")


def test_duplicate_base_names_fail_before_writing(spark):
    rows = [("x/one/a.txt", None, "gas"), ("x/two/a.txt", None, "oil")]
    bodies = spark.createDataFrame(rows, "path string, file_mtime timestamp, text string")
    with pytest.raises(ValueError):
        require_unique_base_names(bodies)


def test_size_metrics_are_observed(spark):
    from mailscope.plans.sizes import email_size_stats_observed

    from .conftest import data_dir

    df, observation = email_size_stats_observed(spark, data_dir("sf0.01"))
    row = df.first()
    metrics = observation.get
    assert metrics["email_count"] == row["email_count"]
    assert abs(metrics["total_size"] - row["total_size"]) < 1e-6


def test_sql_form_of_top_recipients_matches(spark):
    from mailscope.plans.recipients import top_recipients, top_recipients_sql

    from .conftest import data_dir

    archive = data_dir("sf0.01")
    assert [tuple(r) for r in top_recipients_sql(spark, archive).collect()] == [
        tuple(r) for r in top_recipients(spark, archive).collect()
    ]


def test_malformed_xml_fails_instead_of_dropping_rows(spark, scratch):
    folder = os.path.join(scratch, "edrm-v2_bad001_xml")
    os.makedirs(folder)
    with open(os.path.join(folder, "zl_bad001_000000.xml"), "w", encoding="utf-8") as f:
        f.write(LOAD_FILE.replace('TagValue="Sam Reed"', 'TagValue="Sam & Reed"'))
    with pytest.raises(Exception):
        scan_documents(spark, f"{scratch}/*/*.xml").count()


def test_odd_file_names_and_empty_bodies_round_trip(spark, scratch):
    from mailscope.plans.corpus import read_cleaned

    src = os.path.join(scratch, "odd_bodies")
    os.makedirs(src)
    # Made-up bodies: a name with a space and a plus sign, a body of stop words only, an empty body.
    bodies_in = {"c d+e.txt": "Gas and oil\n", "only stop.txt": "the of and\n", "empty.txt": ""}
    for name, text in bodies_in.items():
        with open(os.path.join(src, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    bodies = scan_whole_files(spark, src, root=src)
    # Spark's file listing skips zero-byte files, so the empty body is not read.
    assert sorted(r["path"] for r in bodies.collect()) == ["c d+e.txt", "only stop.txt"]
    out = os.path.join(scratch, "odd_clean")
    write_text_per_file(cleaned_files(bodies), out)
    got = {r["file_name"]: (r["text"], r["lines"]) for r in read_cleaned(spark, out, cleaned_files(bodies)).collect()}
    assert got == {"c d+e.txt": ("Gas oil\n", 1), "only stop.txt": ("\n", 1)}


def test_small_files_are_read_back_by_few_tasks(spark, scratch, monkeypatch):
    texts = {f"{i}.txt": f"line {i}\n" * (i % 3) for i in range(60)}
    write_text_per_file(spark.createDataFrame([*texts.items()], "file_name string, text string"), f"{scratch}/out")
    monkeypatch.setattr(files, "FILES_PER_TASK", 30)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4m")
    try:
        back = read_text_per_file(spark, f"{scratch}/out")
        assert back.rdd.getNumPartitions() == 3
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert {r.file_name: r.text for r in back.collect()} == {name: text for name, text in texts.items() if text}


def test_jobs_on_raw_files(spark, load_dir, scratch):
    from mailscope.plans import files as jobs

    xml = f"{load_dir}/*/*.xml"
    row = jobs.email_size_stats_from_xml(spark, xml).first()
    assert (row["total_size"], row["email_count"], row["avg_size"]) == (390.0, 3, 130.0)
    assert jobs.email_size_stats_by_path_from_xml(spark, xml).first()["total_size"] == 150.0
    out = os.path.join(scratch, "handoff")
    assert jobs.extract_recipients_from_xml(spark, xml, out).count() == 10
    ranking = [tuple(r) for r in jobs.top_recipients_from_handoff(spark, out).collect()]
    assert ranking == [("Cy Dunn", 3), ("Ada Park", 2), ("bo.lin@example.com", 2), ("", 1), ("Ada", 1), ("Park", 1)]
    weighted = [tuple(r) for r in jobs.top_recipients_weighted_from_handoff(spark, out).collect()]
    assert weighted[:3] == [("Ada Park", 2.0), ("bo.lin@example.com", 2.0), ("Cy Dunn", 1.5)]

    src = os.path.join(scratch, "texts")
    os.makedirs(src)
    # Made-up bodies.
    for name, text in {"a.txt": "The gas  is in the pipe.\n\nMail bo.lin@example.com --- gas, Gas\n",
                       "b.txt": "of THE\r\ncafé\tand gas"}.items():
        with open(os.path.join(src, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    stats = jobs.word_length_stats_from_text(spark, src).first()
    assert (stats["unique_words"], stats["total_length"]) == (13, 37)
    strict = jobs.word_length_stats_from_text(spark, src, strict=True).first()
    assert (strict["unique_words"], strict["total_length"]) == (11, 32)
    cleaned = {r["file_name"]: r["text"] for r in jobs.clean_corpus_files(spark, src, os.path.join(scratch, "c")).collect()}
    assert cleaned == {"a.txt": "gas pipe.\n\nMail bo.lin@example.com --- gas, Gas\n", "b.txt": "\ncafé gas\n"}


def test_partitioned_cleaning_round_trip(spark, scratch):
    from mailscope.plans.corpus import clean_corpus_partitioned_to, cleaned_lines, read_partitioned_lines

    rows = [("x/a.txt", None, "The gas\n\nof oil\n"), ("y/b.txt", None, "gas and oil")]
    bodies = spark.createDataFrame(rows, "path string, file_mtime timestamp, text string")
    out = os.path.join(scratch, "parts")
    clean_corpus_partitioned_to(bodies, out)
    back = sorted(tuple(r) for r in read_partitioned_lines(spark, out).collect())
    assert back == [("a.txt", 1, "gas"), ("a.txt", 2, ""), ("a.txt", 3, "oil"), ("b.txt", 1, "gas oil")]
    assert back == sorted(tuple(r) for r in cleaned_lines(bodies).collect())
    assert {"file_name=a.txt", "file_name=b.txt"} <= set(os.listdir(out))


def test_line_numbers_across_input_splits(spark, scratch):
    from mailscope.sources.files import scan_numbered_lines

    folder = os.path.join(scratch, "lines")
    os.makedirs(folder)
    expected = {}
    for name, count in (("part-00000", 5000), ("part-00001", 7)):
        # Made-up hand-off lines, one id per line.
        lines = [f"id{i:05d},1.0" for i in range(count)]
        expected[name] = lines
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        assert spark.read.text(folder).rdd.getNumPartitions() > 10
        rows = scan_numbered_lines(spark, folder, root=folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    got = {}
    for r in rows:
        got.setdefault(r["path"], {})[r["line_no"]] = r["line"]
    for name, lines in expected.items():
        assert got[name] == {i + 1: line for i, line in enumerate(lines)}


def test_xml_attributes_keep_surrounding_spaces(spark, scratch):
    folder = os.path.join(scratch, "edrm-v2_pad001_xml")
    os.makedirs(folder)
    # A made-up load file whose To list ends in a comma and a space.
    doc = '<Root><Document DocID="9.1.P"><Tags><Tag TagName="#To" TagDataType="Text" TagValue="Ada Park, "/></Tags></Document></Root>'
    with open(os.path.join(folder, "zl_pad001_000000.xml"), "w", encoding="utf-8") as f:
        f.write(doc)
    tags = message_tags(scan_documents(spark, f"{scratch}/edrm-v2_pad001_xml/*.xml"))
    assert tags.first()["tag"][0]["tag_value"] == "Ada Park, "
    assert sorted(r["email_id"] for r in recipient_rows(tags).collect()) == ["", "Ada Park"]


def test_cleaned_files_are_read_as_written_whatever_their_names(spark, scratch):
    out = os.path.join(scratch, "out")
    texts = {"plain.txt": "a\r\nb\n", "notes.gz": "not compressed\n", "empty.txt": ""}
    write_text_per_file(spark.createDataFrame(list(texts.items()), "file_name string, text string"), out)
    got = {r["file_name"]: r["text"] for r in read_text_per_file(spark, out).collect()}
    assert got == {name: text for name, text in texts.items() if text}
