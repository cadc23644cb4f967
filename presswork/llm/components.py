"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from presswork.llm.storage import stored


def smallest_reachable(nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node that each of ``nodes`` numbered nodes reaches over the edges a-b."""
    label = np.arange(nodes)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for end in (a, b, label[a], label[b]):
            np.minimum.at(new, end, low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each batch's edges by one edge from every node to the smallest it reaches there.

    The edge of a batch's last ``high`` is handed on to the next batch, so that
    of edges in the order of ``high`` all those of one node meet.
    """
    held = np.empty((2, 0), np.int64)
    for batch in batches:
        if not len(batch):
            continue
        edges = np.hstack([held, [np.asarray(batch.column(0)), np.asarray(batch.column(1))]])
        ids, at = np.unique(edges.ravel(), return_inverse=True)
        root = ids[smallest_reachable(len(ids), *at.reshape(2, -1))]
        far = root != ids
        last = far & (ids == edges[0, -1])
        held, far = np.array([ids[last], root[last]]), far & ~last
        yield pa.RecordBatch.from_arrays([pa.array(ids[far]), pa.array(root[far])], ["high", "low"])
    yield pa.RecordBatch.from_arrays([pa.array(held[0]), pa.array(held[1])], ["high", "low"])


def _written(edges: DataFrame) -> tuple[DataFrame, dict]:
    """The stars of ``edges``, stored, and a fingerprint of them that is taken while they are written."""
    seen = Observation()
    stars = edges.mapInArrow(_stars, "high long, low long")
    content = F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
    return stored(stars.observe(seen, F.count(F.lit(1)).alias("n"), content.alias("content")), "edges"), seen.get


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node in edges of (high, low), both long.

    A component's id is its smallest node. In each round every edge moves on from
    its lower end to the smallest node that this end has an edge to, and then the
    lower ends that a node has edges to are joined. Each round about halves the
    paths, and the last finds one edge from every node to the smallest of all.
    Of a node with very many smaller neighbours every batch keeps one edge, so
    they are never gathered.
    """
    now, seen = _written(edges.where("high <> low"))
    before = None
    while seen != before and seen["n"]:
        before = seen
        least = now.groupBy(F.col("high").alias("low")).agg(F.min("low").alias("m"))
        moved = now.join(least, "low", "left").select("high", F.coalesce("m", "low").alias("low"))
        now, seen = _written(moved.repartition("high").sortWithinPartitions("high"))
    return now.select(F.col("high").alias("node"), F.col("low").alias("component")).union(now.select("low", "low").distinct())
