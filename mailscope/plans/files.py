"""The core jobs on raw archive files instead of Parquet tables.

Each function reads the files with ``mailscope.sources`` and runs the same
operators as the table-based queries, so both forms give the same answers:

* XML load files (``<Document>`` rows with Tags and Files) for sizes and
  recipients;
* hand-off folders (``ToEmail``/``CCEmail`` part files) for the rankings;
* folders of extracted text files for the word statistics and cleaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.functions.recipients import DEFAULT_DOMAIN
from mailscope.operators.corpus import cleaned_files, require_unique_base_names
from mailscope.operators.recipients import recipient_rows, valid_handoff_rows
from mailscope.operators.sizes import files_at_path, size_summary, text_files
from mailscope.operators.words import vocabulary, vocabulary_summary
from mailscope.plans.recipients import rank_by_count, rank_by_score
from mailscope.sinks.files import write_handoff_files, write_text_per_file
from mailscope.sources.files import scan_handoff_lines, scan_text_lines, scan_whole_files
from mailscope.sources.xml import file_manifest, message_tags, scan_documents


def email_size_stats_from_xml(spark: SparkSession, xml_path: str) -> DataFrame:
    """Average declared size of the Text files listed in XML load files (file, folder or glob)."""
    return size_summary(text_files(file_manifest(scan_documents(spark, xml_path))))


def email_size_stats_by_path_from_xml(spark: SparkSession, xml_path: str, file_path: str = "text_000") -> DataFrame:
    """The same statistics for File rows whose external file path is ``file_path``."""
    return size_summary(files_at_path(file_manifest(scan_documents(spark, xml_path)), file_path))


def extract_recipients_from_xml(
    spark: SparkSession, xml_path: str, out_dir: str, domain: str = DEFAULT_DOMAIN
) -> DataFrame:
    """Write the To/CC hand-off files for XML load files and return the extracted rows.

    ``domain`` is the archive's own mail domain, whose addresses are shortened to ids.
    """
    rows = recipient_rows(message_tags(scan_documents(spark, xml_path)), domain)
    return write_handoff_files(rows.select("role", "email_id", "weight"), out_dir)


def top_recipients_from_handoff(spark: SparkSession, out_dir: str, k: int = 100) -> DataFrame:
    """Top k ids of the hand-off files under ``out_dir`` by number of lines."""
    return rank_by_count(valid_handoff_rows(scan_handoff_lines(spark, out_dir)), k)


def top_recipients_weighted_from_handoff(spark: SparkSession, out_dir: str, k: int = 100) -> DataFrame:
    """Top k ids of the hand-off files under ``out_dir`` by summed weight."""
    return rank_by_score(valid_handoff_rows(scan_handoff_lines(spark, out_dir)), k)


def word_length_stats_from_text(spark: SparkSession, text_path: str, strict: bool = False) -> DataFrame:
    """Vocabulary size and mean distinct-word length of text files, read line by line.

    Reading lines rather than whole files keeps memory per row small; the
    words are the same, since pieces never span lines.
    """
    lines = scan_text_lines(spark, text_path).select(F.col("line").alias("text"))
    return vocabulary_summary(vocabulary(lines, strict))


def clean_corpus_files(spark: SparkSession, text_path: str, out_dir: str) -> DataFrame:
    """Remove stop words from every text file under ``text_path`` and write each
    cleaned file to ``out_dir`` under its base name; returns ``file_name, text, lines``."""
    bodies = scan_whole_files(spark, text_path)
    require_unique_base_names(bodies)
    write_text_per_file(cleaned_files(bodies), out_dir)
    return cleaned_files(bodies).select("file_name", "text", "lines")
