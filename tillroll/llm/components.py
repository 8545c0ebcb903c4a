"""Connected components of a graph given as a table of links.

Alternating star contraction: in each round every node points its neighbours
at the smallest node it knows, first the larger neighbours, then the smaller
ones. The number of rounds grows with the logarithm of the longest chain. A
node's neighbours are never gathered; only their minimum is, which Spark
computes before the shuffle, so a node with millions of links is harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import materialize


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Point each node's larger (or smaller) neighbours at the smallest node among them and itself."""
    turned = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    # every link once from its larger node; the large star also needs it from the smaller one
    views = links.unionByName(turned) if large else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = views.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    if large:
        moved = views.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = views.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        moved = moved.unionByName(least.select("a", F.col("least").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that has a link; the component is its smallest node.

    ``links`` has two columns of one comparable type, in either direction and
    with repetitions. Links with a null end and links from a node to itself
    are ignored.
    """
    a, b = links.columns
    current = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b")
    mark = None
    while True:
        current = materialize(_star(_star(current, large=True), large=False), "stars")
        count, digest = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if (count, digest) == mark or not count:
            break
        mark = (count, digest)
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
