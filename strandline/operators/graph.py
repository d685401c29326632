"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest member of each node's component: ``node, component``, for all nodes with a link to another.

    ``links`` holds two columns of one comparable type, in any direction and number.  Each round ties the
    neighbours of a node to the smallest of them, first the larger ones and then the smaller ones, until every
    component is a star around its smallest member.  The number of links never grows, and no node's
    neighbours have to fit in one task.
    """
    checkpoint_root(links.sparkSession)
    one, two = (F.col(name) for name in links.columns)
    edges = links.select(F.greatest(one, two).alias("u"), F.least(one, two).alias("v")).filter("u > v").distinct().checkpoint()
    while True:
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("low"))
        larger = both.filter("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = larger.groupBy("u").agg(F.min("v").alias("low"))
        smaller = larger.join(lowest, "u").filter("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        tied = smaller.union(lowest).distinct().checkpoint()
        if tied.count() == edges.count() and tied.join(edges, ["u", "v"], "left_anti").isEmpty():
            break
        edges = tied
    centres = edges.select("v", F.col("v").alias("component")).distinct()
    return edges.union(centres).toDF("node", "component")
