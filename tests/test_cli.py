"""The command-line runner writes a query's result."""

from __future__ import annotations

import os

from mailscope.__main__ import main

from .conftest import data_dir


def test_cli_writes_result(spark, scratch):
    out = os.path.join(scratch, "result")
    main(["sizes.email_size_stats", data_dir("sf0.01"), "--out", out])
    row = spark.read.parquet(out).first()
    assert row["email_count"] > 0 and row["avg_size"] > 0
