"""mailscope: e-mail archive analytics on Apache Spark.

Reads an EDRM-style e-mail archive (XML load files, extracted text bodies,
recipient hand-off files and review codes) into DataFrames and answers
questions about it: message sizes, recipient rankings, vocabulary
statistics, stop-word removal, threads, duplicates, review state and more.

Layout:

* ``mailscope.functions``  column expressions encoding the parsing rules;
* ``mailscope.sources``    readers (Parquet tables, XML, text files);
* ``mailscope.operators``  DataFrame-to-DataFrame building blocks;
* ``mailscope.sinks``      writers for hand-off and per-file outputs;
* ``mailscope.plans``      the end-to-end queries, one function each;
* ``mailscope.streaming``  incremental versions of the jobs.
"""

__version__ = "0.1.0"
