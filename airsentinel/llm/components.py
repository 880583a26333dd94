"""Connected components of a graph given as a DataFrame of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airsentinel.session import ensure_checkpoint_dir, ship_package

#: Edges that one task connects on its own, about 50 MB; more are first reduced in rounds.
TASK_EDGES = 1_000_000


def joined(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(nodes, root of each) of the edges a - b; the root is the smallest node."""
    nodes, numbers = np.unique(np.concatenate([a, b]), return_inverse=True)
    parent = list(range(len(nodes)))
    for x, y in zip(numbers[:len(a)].tolist(), numbers[len(a):].tolist()):
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        while parent[y] != y:
            parent[y] = y = parent[parent[y]]
        parent[max(x, y)] = min(x, y)
    for i, p in enumerate(parent):  # a parent is never larger, so it is final before its children
        parent[i] = parent[p]
    return nodes, nodes[np.array(parent, np.int64)]


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = pa.Table.from_batches(list(batches), pa.schema([("a", pa.int64()), ("b", pa.int64())]))
    yield pa.RecordBatch.from_arrays([*map(pa.array, joined(edges["a"].to_numpy(), edges["b"].to_numpy()))],
                                     ["node", "root"])


def connected_components(edges: DataFrame, task_edges: int = TASK_EDGES) -> DataFrame:
    """(node, root) for each node of the edges (a, b), long ids; a component has one root.

    Each round every node moves to its neighbour (or itself) that comes first in a random
    order, and edges are drawn between where their ends moved; those within a node vanish.
    A round leaves a fraction of the nodes. Once `TASK_EDGES` edges or fewer are left, one task
    connects them. Nodes with many edges are reduced by partial aggregation. Rounds are cut off from each
    other by checkpoints in the session's shared folder.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    ship_package(edges.sparkSession)
    edges = edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    moved, round_no = None, 0
    while edges.count() > task_edges:
        order = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(round_no)).alias("h"), F.col(c).alias("id"))
        both = edges.select("a", "b").union(edges.select("b", "a"))
        steps = (both.groupBy(F.col("a").alias("node")).agg(F.min(order("b")).alias("best"))
                 .select("node", F.least("best", order("node"))["id"].alias("root")).checkpoint())
        to = lambda c: steps.select(F.col("node").alias(c), F.col("root").alias(f"{c}_root"))
        edges = (edges.join(to("a"), "a").join(to("b"), "b").where("a_root <> b_root")
                 .select(F.least("a_root", "b_root").alias("a"), F.greatest("a_root", "b_root").alias("b"))
                 .distinct().checkpoint())
        moved = steps if moved is None else _then(moved, steps).checkpoint()
        round_no += 1
    last = edges.coalesce(1).mapInArrow(_finish, "node long, root long")
    return last.checkpoint() if moved is None else _then(moved, last).checkpoint()


def _then(moved: DataFrame, steps: DataFrame) -> DataFrame:
    """Where each node of `moved` is after the further steps."""
    onward = steps.select(F.col("node").alias("root"), F.col("root").alias("next"))
    return moved.join(onward, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
