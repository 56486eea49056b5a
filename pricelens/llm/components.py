"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.common import join_in_parts, stage


def spanning_stars(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace the links ``a``, ``b`` of one partition by one link from each node
    to the smallest node it reaches there: never more rows than nodes."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while (up := parent.get(top, top)) != top:
            top = up
        while x != top:
            parent[x], x = top, parent.get(x, x)
        return top

    for batch in batches:
        for a, b in zip(batch["a"].tolist(), batch["b"].tolist()):
            ra, rb = root(a), root(b)
            parent.setdefault(a, ra)
            parent.setdefault(b, rb)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    nodes = [x for x in parent if root(x) != x]
    for i in range(0, len(nodes), 100_000):
        part = nodes[i : i + 100_000]
        yield pd.DataFrame({"a": part, "b": [root(x) for x in part]}, dtype="int64")


def components(links: DataFrame, name: str = "components") -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for
    every node of ``links`` (``a``, ``b``: longs) but those alone with themselves.

    Partitions first shrink their own links.  Then each round links every
    node's larger neighbours to its smallest one, and its smaller ones too,
    until each node has one link, to the smallest node of its component.  Rounds
    grow with the logarithm of the component's size, and no component is ever
    gathered in one task: one node can have a third of all links, so these are joined in parts."""
    edges = stage(links.select("a", "b").where("a <> b").mapInPandas(spanning_stars, "a long, b long"), name)
    while True:
        # a > b throughout.  A star forest is done: no node has two links, and no centre has any.
        both = edges.select("a", "b").union(edges.select(F.col("b"), F.col("a"))).toDF("u", "v")
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = join_in_parts(both, least, "u", "v").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = join_in_parts(large, least, "u", "v")
        moved = small.where("v <> m").select(F.col("v").alias("a"), F.col("m").alias("b"))
        kept = least.select(F.col("u").alias("a"), F.col("m").alias("b"))
        edges = stage(moved.union(kept).distinct(), name)
        rows = edges.agg(F.count("*").alias("links"), F.countDistinct("a").alias("nodes")).first()
        centres = edges.select("b").distinct().join(edges.select(F.col("a").alias("b")), "b", "left_semi").limit(1)
        if rows.links == rows.nodes and centres.isEmpty():
            break
    found = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found.union(edges.select("b", "b").distinct())
