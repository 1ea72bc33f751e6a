"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.sources.saved import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """``node``, ``root`` for every node of ``edges`` (two columns ``a``, ``b``).

    The root is the smallest node of the component. Alternating large-star and
    small-star steps hang every node ever closer to its root; the number of
    edges never grows, and a few rounds suffice even for long chains. A table
    without edges gives no rows.
    """
    links = saved(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                  .filter("node <> root").distinct(), "components")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))).first()
        if state == before:
            return links.union(links.select("root", "root").distinct())
        before = state
        both = links.union(links.select("root", "node")).toDF("node", "other")
        nearest = both.groupBy("node").agg(F.least(F.min("other"), "node").alias("root"))
        large = (both.filter("other > node").join(nearest, "node")
                 .select(F.col("other").alias("node"), "root").distinct())
        lowest = large.groupBy("node").agg(F.min("root").alias("lowest"))
        small = (large.join(lowest, "node").filter("root <> lowest").select("root", "lowest")
                 .union(lowest).toDF("node", "root").distinct())
        links = saved(small, "components")
