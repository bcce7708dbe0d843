"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.llm.stored import stored


def _contract(edges: DataFrame, among_smaller: bool) -> DataFrame:
    """Attach the neighbours of each vertex to the smallest of them.

    Edges run from the larger vertex to the smaller. The small star moves a
    vertex's smaller neighbours, the large star its larger ones.
    """
    if among_smaller:
        near = edges
    else:
        near = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = near.groupBy("high").agg(F.least(F.min("low"), F.first("high")).alias("least"))
    moved = near.join(least, "high")
    if among_smaller:
        moved = moved.select(F.explode(F.array("high", "low")).alias("high"), F.col("least").alias("low"))
    else:
        moved = moved.where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.where("high > low").distinct()


def _settled(edges: DataFrame) -> bool:
    """Whether every vertex hangs on one that hangs on none: nothing is left to contract."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("high").alias("vertex"), F.lit(1).alias("hangs")),
                                          F.struct(F.col("low").alias("vertex"), F.lit(0).alias("hangs"))))).select("col.*")
    return (ends.groupBy("vertex").agg(F.sum("hangs").alias("hangs"), F.min("hangs").alias("least"))
            .where("hangs > 1 or (hangs = 1 and least = 0)").isEmpty())


def component_labels(links: DataFrame) -> DataFrame:
    """(vertex, component) for every vertex of ``links`` (columns a, b), the component being its smallest vertex.

    Vertices that are not the smallest of their component are returned; a
    vertex without links, or the smallest one, is its own component. Each
    round only moves edges, so the table never outgrows the links, and the
    number of rounds grows with the logarithm of a component's size.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                   .distinct(), "links")
    while not _settled(edges):
        edges = stored(_contract(_contract(edges, False), True), "links")
    return edges.select(F.col("high").alias("vertex"), F.col("low").alias("component"))
