"""Connected components of a link table, by alternating star contractions.

Each round links every node's larger neighbours, then its smaller ones, to the
smallest node among them.  Rounds are joins and minimum aggregates over links,
so no component is ever gathered in one place; the number of rounds grows with
the logarithm of the longest chain of links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossline.llm.corpus import Scratch


def _to_smallest(links: DataFrame) -> DataFrame:
    """Link the neighbours ``v`` of each ``u`` to the smallest of them and ``u``."""
    smallest = links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return links.join(smallest, "u")


def _stars(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    larger = _to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    smaller = _to_smallest(larger)
    return (smaller.select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(smaller.select("u", F.col("m").alias("v"))).where("u <> v").distinct())


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``node`` and ``root``, the smallest node that links reach from it.

    ``links`` holds two columns of longs in either order, repeats and self-links
    allowed; links with a null end are ignored.  Nodes that are their own root
    are left out, as are nodes without links.
    """
    a, b = links.columns
    current = scratch.save(links.where(F.col(a) != F.col(b))
                           .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    state = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    before = state(current)
    while before[0]:
        contracted = scratch.save(_stars(current))
        scratch.drop(current)
        current, after = contracted, state(contracted)
        if after == before:
            break
        before = after
    return current.select(F.col("u").alias("node"), F.col("v").alias("root"))
