"""A stated set of queries against all rows, in blocks of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def part_of(key: str, parts: int) -> Column:
    """The part, from 0 to ``parts`` - 1, that a key belongs to."""
    return F.pmod(F.xxhash64(key), F.lit(parts))


def every_part(parts: int) -> Column:
    """One row for each part."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))


def together(rows: DataFrame, asked: DataFrame, cells: int):
    """Co-group two tables on their columns row_part and ask_part, of which ``cells`` pairs exist."""
    asked = asked.toDF(*asked.columns)  # columns that both sides share by origin would be lost
    left, right = (side.repartition(cells, "row_part", "ask_part").groupBy("row_part", "ask_part")
                   for side in (rows, asked))
    return left.cogroup(right)


def meet(rows: DataFrame, row_key: str, row_parts: int, asked: DataFrame, ask_key: str, ask_parts: int):
    """Co-grouped parts: each of the ``row_parts`` of the rows meets each of the ``ask_parts`` of the queries once.

    A group holds one part of each side, so its size does not grow with the tables.
    """
    return together(rows.select("*", part_of(row_key, row_parts).alias("row_part"), every_part(ask_parts).alias("ask_part")),
                    asked.select("*", every_part(row_parts).alias("row_part"), part_of(ask_key, ask_parts).alias("ask_part")),
                    row_parts * ask_parts)
