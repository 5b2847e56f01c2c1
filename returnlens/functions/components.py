"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnlens.session import stored


def connected_nodes(edges: DataFrame, a: str, b: str) -> DataFrame:
    """node and component (the component's smallest node) for every node on an edge.

    Alternates two contractions until no edge changes: every node hands its larger neighbours, then
    its smaller ones, to the smallest node it knows. Edges never multiply, and the number of rounds
    grows with the logarithm of the longest path. Each round is written to the shared folder.
    """
    links = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct()
    links, state = stored(links, "links"), (0, None)
    while True:
        found = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if found == state:
            break
        state = found
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array("u", "v")).alias("u"), "m")
        links = stored(small.select("u", F.col("m").alias("v")).where("u != v").distinct(), "links")
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(links.select("v", "v")).distinct()
