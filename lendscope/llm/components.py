"""Distributed connected components, computed without collecting the graph on one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    when,
)

from lendscope.llm.frames import CheckpointFn, salt_lookup, hash_salt


def connected_components(input_edges: DataFrame, checkpoint: CheckpointFn) -> DataFrame:
    """Given edges (`a`, `b`), map each `node` to the `smallest` node in its component, which itself gets no row.

    In each iteration, every node takes its minimum lower-numbered neighbour as its parent, and every edge moves to
    the parents of its endpoints (Liu and Tarjan, 2019). Path lengths halve, so components converge to stars in a few
    iterations. Parents use partial aggregation and a salted join, so a star's centre does not become a hot key.
    """
    edges = checkpoint(
        _canonicalize_edges(
            input_edges.withColumn("moved", lit(True)), col("a"), col("b")
        )
    )
    while not edges.filter("moved").isEmpty():
        edges = checkpoint(_contract_edges(edges))
    return edges.select(col("high").alias("node"), col("low").alias("smallest"))


def _contract_edges(edges: DataFrame) -> DataFrame:
    parents = edges.groupBy(col("high").alias("node")).agg(F.min("low").alias("parent"))
    salted = edges.select(
        "high", "low", hash_salt(edges.sparkSession, "high", "low").alias("salt")
    )
    lookup_keys = salted.select(explode(array("high", "low")).alias("node"), "salt")
    salted_parents = salt_lookup(parents, lookup_keys, "node")
    for endpoint in ("high", "low"):
        salted = salted.join(
            salted_parents.toDF(endpoint, "salt", f"above_{endpoint}"),
            [endpoint, "salt"],
            "left",
        )

    # A node keeps the edge to its own parent, but that edge is redirected to the grandparent (pointer jumping).
    src = when(col("low") == col("above_high"), col("high")).otherwise(
        col("above_high")
    )
    dst = coalesce("above_low", "low")
    return _canonicalize_edges(
        salted.withColumn("moved", (src != col("high")) | (dst != col("low"))), src, dst
    )


def _canonicalize_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    ordered = edges.filter(src != dst).select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low"), "moved"
    )
    return ordered.groupBy("high", "low").agg(F.max("moved").alias("moved"))
