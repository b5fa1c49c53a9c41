"""Correspondence graph reports: PageRank, connected groups and communities.

The graph is the weighted sender-to-recipient edge list of the archive
(each document once; To weighs 1.0 and CC 0.5).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.operators.graph import communities, connected_components, pagerank
from mailscope.plans.messages import edges_of
from mailscope.sources import tables


def correspondence_edges(spark: SparkSession, archive: str) -> DataFrame:
    """``src, dst, weight`` of the sender-to-recipient graph."""
    edges = edges_of(tables.xml_tags(spark, archive))
    return edges.select(F.col("sender").alias("src"), F.col("email_id").alias("dst"), "weight")


def correspondence_pagerank(spark: SparkSession, archive: str) -> DataFrame:
    """PageRank of every correspondent over the weighted sender-to-recipient graph."""
    return pagerank(correspondence_edges(spark, archive))


def correspondence_components(spark: SparkSession, archive: str) -> DataFrame:
    """Connected groups of correspondents (direction ignored), with each group's size."""
    labels = connected_components(correspondence_edges(spark, archive))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("node", "component", "component_size")


def correspondence_communities(spark: SparkSession, archive: str) -> DataFrame:
    """Correspondents by community: people who write to each other much more than to others."""
    groups = communities(correspondence_edges(spark, archive))
    sizes = groups.groupBy("community").agg(F.count(F.lit(1)).alias("community_size"))
    return groups.join(sizes, "community").select("node", "community", "community_size")
