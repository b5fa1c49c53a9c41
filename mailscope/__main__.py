"""Run one query from the command line and show or save its result.

    python -m mailscope sizes.email_size_stats /data/archive
    python -m mailscope recipients.top_recipients_from_tags /data/archive --show 100
    python -m mailscope messages.message_fanout /data/archive --out /data/reports/fanout
    python -m mailscope files.extract_recipients_from_xml /data/xml --set out_dir=/data/handoff --set domain=example.org

The query is named as ``<module>.<function>`` of ``mailscope.plans``; the
function is called with the session and the archive folder.  ``--out``
writes the result as Parquet instead of printing it.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m mailscope", description=__doc__.split("\n\n")[0])
    parser.add_argument("query", help="<module>.<function> in mailscope.plans, e.g. sizes.email_size_stats")
    parser.add_argument("archive", help="folder holding the archive tables (<name>.parquet)")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--out", help="write the result as Parquet to this folder instead of printing")
    parser.add_argument(
        "--set", action="append", default=[], metavar="NAME=VALUE",
        help="a further argument of the query, such as out_dir=/data/handoff or domain=example.org",
    )
    args = parser.parse_args(argv)
    more = dict(pair.split("=", 1) for pair in args.set)

    module_name, _, function_name = args.query.partition(".")
    module = importlib.import_module(f"mailscope.plans.{module_name}")
    query = getattr(module, function_name)

    spark = SparkSession.builder.appName(f"mailscope {args.query}").getOrCreate()
    result = query(spark, args.archive, **more)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
