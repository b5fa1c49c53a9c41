"""SQL over intermediate results registered as temporary views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_over_views(spark: SparkSession, query: str, **views: DataFrame) -> DataFrame:
    """Register each DataFrame as a temporary view under its keyword name and run ``query``.

    Views are session-scoped and replaced on each call, so the same names can
    be reused by later jobs; Catalyst plans the query together with the
    views' own plans, exactly as if it had been written with the DataFrame API.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
