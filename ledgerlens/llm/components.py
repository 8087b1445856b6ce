"""Connected components of links that no single machine holds."""

from __future__ import annotations

import uuid
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for each node of ``links``
    (columns ``a`` and ``b``, integers) other than the smallest ones themselves.

    Every round points a node's larger neighbours, then its smaller ones, at the
    smallest of them, which at least halves the length of paths. Rounds are
    stored in the shared folder, so lineage stays short and lost executors cost
    one round. Links of a node to itself and repeated links don't matter.
    """
    folder = work_dir(links.sparkSession, "components", uuid.uuid4().hex)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).distinct()
    for round_no in count():
        edges.write.parquet(f"{folder}/{round_no}")
        edges = links.sparkSession.read.parquet(f"{folder}/{round_no}")
        # Done when every node has one link down, to a node that has none.
        ends = edges.select("node", F.lit(1).alias("down")).union(edges.select("component", F.lit(0)))
        ends = ends.groupBy("node").agg(F.sum("down").alias("down"), F.min("down").alias("least"))
        if not ends.where("down > 1 OR (down = 1 AND least = 0)").count():
            return edges

        both = edges.union(edges.select("component", "node"))
        smallest = both.groupBy("node").agg(F.least(F.min("component"), F.col("node")).alias("smallest"))
        larger = both.join(smallest, "node").where("component > node").select(F.col("component").alias("node"), F.col("smallest").alias("component"))
        smallest = larger.groupBy("node").agg(F.min("component").alias("smallest"))
        smaller = larger.join(smallest, "node").where("component > smallest").select("component", "smallest")
        edges = smaller.union(smallest).distinct().toDF("node", "component")
