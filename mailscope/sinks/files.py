"""Writers for the archive's file outputs.

* Recipient hand-off files: ``id,weight`` text lines under ``ToEmail/`` and
  ``CCEmail/``.
* Per-file text output: one output file per input file, under its own name.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.sources.xml import decoded_path
from mailscope.workspace import ensure_checkpoint_dir

#: Folder inside an output folder that records finished inputs; readers of text files skip it.
LEDGER = "_finished"
LEDGER_SCHEMA = "path string, file_name string"
FILES_PER_RECORD = 100
#: Files that one task reads back, at most; fewer where they are larger than a message.
FILES_PER_TASK, BYTES_PER_TASK = 256, 64 << 20

ROLE_FOLDERS = (("To", "ToEmail"), ("CC", "CCEmail"))


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its (Hadoop-compatible) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def write_handoff_files(recipients: DataFrame, out_dir: str) -> DataFrame:
    """Write To rows as ``id,1.0`` lines to ``out_dir/ToEmail`` and CC rows as
    ``id,0.5`` lines to ``out_dir/CCEmail``; returns the rows.

    Fails before writing anything if either folder exists.  The rows are
    computed once: they are checkpointed to the shared folder, and both
    folders are written from there.
    """
    spark = recipients.sparkSession
    targets = [(role, posixpath.join(out_dir, folder)) for role, folder in ROLE_FOLDERS]
    existing = [t for _, t in targets if path_exists(spark, t)]
    if existing:
        raise FileExistsError(f"output folder already exists: {existing[0]}")
    ensure_checkpoint_dir(spark)
    rows = recipients.checkpoint(eager=True)
    lines = rows.select("role", F.concat_ws(",", F.col("email_id"), F.col("weight").cast("string")).alias("value"))
    for role, target in targets:
        lines.where(F.col("role") == role).select("value").write.mode("errorifexists").text(target)
    return rows


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system's scheme; without one, that of the cluster's default file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toString()


def finished_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """``path, file_name`` of the inputs recorded as published in ``out_dir``."""
    ledger = posixpath.join(out_dir, LEDGER)
    if not path_exists(spark, ledger):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).json(ledger)


def _folder_opener():
    def open_dir(path):
        # Self-contained so that tasks need nothing but pyarrow.
        from pyarrow import fs

        if path.startswith("file:"):
            return fs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
        return fs.FileSystem.from_uri(path)

    return open_dir


def publish_text_files(files: DataFrame, out_dir: str, record: bool = False) -> DataFrame:
    """Lazily write each row's ``text`` to ``out_dir/<file_name>`` (UTF-8) and pass the rows on.

    Spark's writers cannot choose file names, so each task writes its rows
    itself through ``pyarrow.fs`` (inside ``mapInPandas``, one Arrow batch at
    a time) and returns them unchanged, so one pass both publishes the files
    and yields the result.  A file is written under a unique temporary name
    and then renamed, so a retried or speculative task never leaves a
    half-written output behind and rewriting gives the same bytes.
    ``out_dir`` must be on a file system all executors share (the cluster's
    default one if it names none); file names must be unique (see
    ``require_unique_base_names``).  With ``record``, the inputs' ``path`` and
    ``file_name`` are added to the folder's ledger after every few files.
    Files are written when the returned frame is computed.
    """
    target, ledger, at_once = qualified(files.sparkSession, out_dir), LEDGER, FILES_PER_RECORD
    open_dir = _folder_opener()

    def publish(batches):
        import posixpath as pp
        import uuid as uu

        fsys, base = open_dir(target)
        fsys.create_dir(base, recursive=True)

        def put(folder, name, data):
            temp = pp.join(folder, f".{uu.uuid4().hex}.tmp")
            with fsys.open_output_stream(temp) as stream:
                stream.write(data)
            fsys.move(temp, pp.join(folder, name))

        for pdf in batches:
            for start in range(0, len(pdf), at_once):
                part = pdf.iloc[start : start + at_once]
                for name, text in zip(part["file_name"], part["text"]):
                    put(base, name, text.encode("utf-8"))
                if record:
                    fsys.create_dir(pp.join(base, ledger), recursive=True)
                    lines = part[["path", "file_name"]].to_json(orient="records", lines=True)
                    put(pp.join(base, ledger), f"{uu.uuid4().hex}.json", lines.encode("utf-8"))
            yield pdf

    return files.mapInPandas(publish, files.schema)


def write_text_per_file(files: DataFrame, out_dir: str) -> None:
    """Write each row's ``text`` to ``out_dir/<file_name>`` now (see ``publish_text_files``)."""
    publish_text_files(files.select("file_name", "text"), out_dir).write.format("noop").mode("overwrite").save()


def write_partitioned_lines(files: DataFrame, out_dir: str) -> None:
    """Write each row's ``lines`` as a Parquet dataset of ``line_no, line``, partitioned by ``file_name``.

    The layout is that of ``partitionBy("file_name")``.  Spark's own writer
    takes many times as long for a folder and file this small, so tasks write them
    through ``pyarrow``, each under a temporary name first.  A repeated task
    replaces its files with equal ones.  File names must be unique; a file
    without lines gets no folder.  ``_SUCCESS`` marks a complete dataset.
    """
    spark = files.sparkSession
    if path_exists(spark, out_dir):
        raise FileExistsError(f"output folder already exists: {out_dir}")
    target, open_dir = qualified(spark, out_dir), _folder_opener()

    def write(batches):
        import posixpath as pp
        import re
        import uuid as uu

        import pyarrow as pa
        import pyarrow.parquet as pq

        fsys, base = open_dir(target)
        for batch in batches:
            for name, lines in zip(batch.column("file_name"), batch.column("lines")):
                # Characters that Spark escapes in the names of partition folders.
                escaped = re.sub(r"""[\x01-\x1f"#%'*/:=?\\\x7f{}\[\]^]""", lambda m: f"%{ord(m[0]):02X}", name.as_py() or "")
                folder = pp.join(base, f"file_name={escaped or '__HIVE_DEFAULT_PARTITION__'}")
                fsys.create_dir(folder, recursive=True)
                temp = pp.join(folder, f".{uu.uuid4().hex}.tmp")
                table = pa.table({"line_no": pa.array(range(1, len(lines) + 1), pa.int64()), "line": lines.values})
                with fsys.open_output_stream(temp) as stream:
                    pq.write_table(table, stream)
                fsys.move(temp, pp.join(folder, "lines.parquet"))
            yield pa.RecordBatch.from_pydict({"files": [len(batch)]}, pa.schema([("files", pa.int64())]))

    files.where(F.size("lines") > 0).mapInArrow(write, "files long").write.format("noop").mode("overwrite").save()
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(posixpath.join(target, "_SUCCESS"))
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker).close()


def read_text_per_file(spark: SparkSession, out_dir: str) -> DataFrame:
    """``file_name, text`` of the non-empty files in ``out_dir`` (whole content).

    Read as binary files: the text reader sets up a Hadoop record reader for
    each file, which takes far longer than reading a message.  Spark counts a
    small file as megabytes and gives a task only a few, so tasks are merged.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(out_dir)
    content = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(folder)
    tasks = max(content.getFileCount() // FILES_PER_TASK, content.getLength() // BYTES_PER_TASK) + 1
    raw = spark.read.format("binaryFile").load(out_dir).coalesce(tasks).where("length > 0")
    name = F.substring_index(decoded_path(F.col("_metadata.file_path")), "/", -1)
    return raw.select(name.alias("file_name"), F.col("content").cast("string").alias("text"))
