"""Connected components of links between documents, and tables kept between steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotsketch.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work folder and read it back.  Later steps
    start from the files, so a lost executor costs no recomputation."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that can be reached from each linked id.

    ``links`` has two long columns, ``a`` and ``b``, in any direction.  Returns
    ``node`` and ``component`` for every node that isn't the smallest of its
    component.  Each step hangs all neighbours of a node on the smallest of them,
    first the larger ones and then the smaller ones, until nothing changes; the
    number of steps follows the logarithm of a component's size.  A node may have
    any number of links: its minimum is aggregated before the shuffle, and Spark
    splits large keys of the join.
    """
    a, b = F.col("a"), F.col("b")
    edges = stored(links.where(a != b).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = both.join(least, "a").where(b > a).select(b.alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        hung = edges.join(least, "a").where(b != F.col("m")).select(b.alias("a"), F.col("m").alias("b"))
        edges = stored(hung.union(least).distinct(), "links")
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == before:
            return edges.select(a.alias("node"), b.alias("component"))
        before = now
