"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node, named by its smallest member.

    ``links`` has two columns of one orderable type; direction, repeats and
    links from a node to itself do not matter, and links with a null end are
    ignored. Returns ``node, component`` for nodes with at least one link to
    another node, ``component`` itself included.

    Each pass points the neighbours of every node at the smallest node nearby
    (first the larger neighbours, then the smaller ones), until every
    component is a star around its smallest member. That takes a number of
    passes that grows with the logarithm of the component's size. All steps are
    grouped minima and joins, so a node with very many links is combined before
    the shuffle and split by adaptive skew joins.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    pairs = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    pairs = saved(pairs.where(a.isNotNull() & b.isNotNull() & (a != b)).distinct(), "links")
    state = _state(pairs)
    while state[0]:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        nearest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(nearest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = saved(smaller.unionByName(nearest.withColumnRenamed("m", "v")).distinct(), "links")
        before, state = state, _state(pairs)
        if state == before:
            break
    roots = pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def _state(pairs: DataFrame) -> tuple[int, int | None]:
    """Count and order-free checksum of the links, to see whether a pass changed them."""
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
