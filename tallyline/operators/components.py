"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.session import run_dir


def _stored(edges: DataFrame) -> DataFrame:
    path = run_dir(edges.sparkSession, "links")
    edges.write.parquet(path)
    return edges.sparkSession.read.schema(edges.schema).parquet(path)


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """Every (node, neighbour) with the smallest of the node and all its neighbours."""
    least = edges.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    return edges.join(least, "node")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of ``links``, a table with the columns a and b.

    ``component`` is the smallest node that can be reached. Alternates two steps until nothing
    changes: each node passes its smallest neighbour to the larger ones, then to the smaller
    ones and itself. Every round shuffles links by node and at least halves long chains, and
    the hub of a large star is summed up before the shuffle. Self links and repeated links
    are allowed; a null end drops the link.
    """
    edges = _stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct()
    )
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = (
            _least_neighbour(both)
            .where("other > node")
            .select(F.col("other").alias("node"), F.col("least").alias("other"))
            .where("node <> other")
            .distinct()
        )
        passed = _least_neighbour(larger)
        edges = _stored(
            passed.select(F.col("other").alias("node"), F.col("least").alias("other"))
            .unionByName(passed.select("node", F.col("least").alias("other")))
            .where("node <> other")
            .distinct()
        )
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("other").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select("node", F.col("other").alias("component")).unionByName(roots)
