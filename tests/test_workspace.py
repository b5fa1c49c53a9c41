"""Tables stored between steps."""

from __future__ import annotations

import time

from mailscope.workspace import FREE_SHUFFLES, stored


def test_storing_a_table_leaves_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffles():
        files = disk.getAllFiles()
        return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}

    before, setting = shuffles(), spark.conf.get(FREE_SHUFFLES, "false")
    table = stored(spark.range(1000).repartition(3, "id"), "numbers")
    end = time.time() + 20
    while shuffles() - before and time.time() < end:
        time.sleep(0.2)
    assert not shuffles() - before
    assert table.count() == 1000
    assert spark.conf.get(FREE_SHUFFLES, "false") == setting
