"""Connected components of an undirected graph, for graphs of any size.

Edges are rewired in rounds until every component is a star around its
smallest vertex.  A round has two steps: each vertex links its larger
neighbours to the smallest vertex it knows, then its smaller neighbours and
itself to the smallest of them.  Both are a grouped minimum joined back to the
edges, so no task ever holds all neighbours of a vertex.  The number of rounds
grows with the logarithm of the longest chain, and nothing limits it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodgrid.session import cut_lineage


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(vertex, component) for every vertex with an edge to another one.

    The component is its smallest vertex.  Edges with a null end and edges of
    a vertex to itself connect nothing.
    """
    links = cut_lineage(edges.filter(F.col(a) != F.col(b))
                        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    state = None
    while (now := _fingerprint(links)) != state:
        state = now
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = both.filter("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = cut_lineage(small.unionByName(least.withColumnRenamed("m", "v")).distinct())
    return links.select(F.col("u").alias("vertex"), F.col("v").alias("component")).unionByName(
        links.select(F.col("v").alias("vertex"), F.col("v").alias("component")).distinct())


def _fingerprint(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    hashed = F.xxhash64("u", "v")
    return tuple(links.agg(F.count("*"), F.bit_xor(hashed), F.sum(F.shiftright(hashed, 8))).first())
