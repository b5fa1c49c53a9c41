"""The stages one after the other on a corpus folder made by the test."""

from __future__ import annotations

import corpus_pipeline


def test_stages(spark, scratch):
    # Invented prose, junk and copies.
    good = [f"The committee met on day {i} and agreed that plan number {i * 7} should go ahead before winter, {i}." for i in range(60)]
    junk = [f"BUY {'NOW ' * 9}!!! $$$ {i} ###" for i in range(20)]
    passage = "This passage of the minutes is repeated word for word in two quite different documents and is long enough to count. "
    extra = [None, "", "12345 --- 678", good[3], passage + "First of them.", "Second document with other words. " + passage]
    texts = good + junk + extra
    rows = [(i, t, "en" if i % 5 else None, "web", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i < 60), 0) for i in range(80)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")

    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, scratch)
        if name != "packing":
            assert result.schema == docs.schema or result.dtypes == docs.dtypes
            kept[name] = {r.doc_id: r.text for r in result.collect()}
            result.write.parquet(f"{scratch}/{name}")
            docs = spark.read.parquet(f"{scratch}/{name}")
    assert set(range(86)) - kept["language"].keys() == {80, 81, 82}
    assert not kept["quality"].keys() & set(range(60, 80))
    assert kept["quality"].keys() >= set(range(60))
    assert 83 not in kept["near_duplicates"] and {84, 85} <= kept["near_duplicates"].keys()
    assert kept["repeats"][84] == passage + "First of them."
    assert passage[:-1] not in kept["repeats"][85] and kept["repeats"][85].startswith("Second document with other words.")
    pieces = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in pieces.collect()} == kept["repeats"].keys()
