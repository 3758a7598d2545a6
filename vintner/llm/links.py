"""Links between texts: fetching the texts of pairs, and the groups that links form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintner.session import run_folder


def stored(frame: DataFrame, label: str) -> DataFrame:
    """The frame written to the shared folder and read again, so that nothing before it runs twice."""
    folder = run_folder(frame.sparkSession, label)
    frame.write.parquet(folder)
    return frame.sparkSession.read.parquet(folder)


def connected(links: DataFrame) -> DataFrame:
    """The groups that links (a, b) form: each node other than a group's smallest, with that smallest one.

    Alternates two kinds of steps that hang nodes onto smaller neighbours until every group is a star. A
    node with very many links is never gathered: its smallest neighbour is an aggregate, joined back.
    """
    def smallest(pairs: DataFrame) -> DataFrame:
        """Pairs (u, v) with the smallest of u and its neighbours."""
        least = pairs.groupBy("u").agg(F.min("v").alias("least"))
        return pairs.join(least.select("u", F.least("u", "least").alias("least")), "u")

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
                   "groups")
    before = state(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        near = smallest(large)
        small = near.where("v <> least").select(F.col("v").alias("u"), F.col("least").alias("v")).unionByName(
            near.select("u", F.col("least").alias("v"))).where("u <> v").distinct()
        edges = stored(small, "groups")
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))


def with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (a, b, ...) with both texts as UTF-8, from ``texts`` (key, body), whose keys are unique."""
    return pairs.join(texts.select(F.col("key").alias("a"), F.col("body").alias("a_body")), "a").join(
        texts.select(F.col("key").alias("b"), F.col("body").alias("b_body")), "b")
