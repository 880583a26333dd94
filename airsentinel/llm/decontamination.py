"""Find benchmark items inside documents: MinHash containment search, partitioned by size.

An item counts as contained if at least `THRESHOLD` of its distinct five-word shingles
occur in the document, whatever the document's length. The shingle that is smallest under a
random hash is any of the item's with equal chance, so a document that contains the item has it
with a chance of at least `THRESHOLD`. The items are partitioned by size:

* Of a small item so many of the smallest shingles are kept that no document that contains it can
  lack them all.
* Of a larger one the smallest under each of `MINIMA` hashes are kept. A document that contains
  the item lacks them all with a chance below 1e-12.
* A document is looked up only in partitions whose smallest item it is long enough to contain.

What is found this way is verified by counting the item's shingles in the document exactly.

Words are compared without regard to the case of A to Z. An item of fewer than five words has
them all as its one shingle and is looked up among the document's runs of that length; an item
without words matches nothing, nor does a null or empty text. Each row is searched on its own:
repeated rows get equal results, and repeated items are each reported.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airsentinel.llm.shingles import hash_words, mix
from airsentinel.session import ship_package
from airsentinel.sources.tables import read_table

THRESHOLD = 0.75
#: Characters of items that are searched for at once; more items are searched for in blocks.
BLOCK_CHARS = 20_000_000
#: Hashes whose smallest shingles stand for a large item.
MINIMA = 20
_SEEDS = np.random.default_rng(41).integers(1, 1 << 63, MINIMA, dtype=np.uint64)
_FILTER_BITS = 20
_REST = np.uint64(64 - _FILTER_BITS)


@dataclass
class SizePartition:
    """Items of similar size: the words of their shingles, how many shingles the smallest item
    needs, and the kept hashes, sorted, each with its item."""

    words: int
    least: int
    hashes: np.ndarray
    owner: np.ndarray

    @cached_property
    def beginnings(self) -> np.ndarray:
        """By the first bits of a hash, whether a kept one begins with them."""
        found = np.zeros(1 << _FILTER_BITS, bool)
        found[self.hashes >> _REST] = True
        return found

    def lookup(self, text: np.ndarray, runs: np.ndarray) -> set[tuple[int, int]]:
        """(text, item) where a run of the text is one of the item's kept shingles."""
        near = np.flatnonzero(self.beginnings[runs >> _REST])
        near = near[np.bincount(text)[text[near]] >= self.least] if len(near) else near
        lo, hi = (np.searchsorted(self.hashes, runs[near], side) for side in ("left", "right"))
        return {(text[i], self.owner[k]) for i, a, b in zip(near[hi > lo], lo[hi > lo], hi[hi > lo])
                for k in range(a, b)}


@dataclass
class ItemIndex:
    """Shingle sets of some items, and their partitions by size."""

    ids: list
    sets: list[np.ndarray]
    partitions: list[SizePartition]

    @classmethod
    def build(cls, ids: list, texts: list[str | None], threshold: float = THRESHOLD) -> ItemIndex:
        sets: list[np.ndarray] = []
        words: list[int] = []
        for part in hash_words(texts, lower=True):
            text, runs = part.shingles()
            sets += np.split(runs, np.searchsorted(text, np.arange(1, len(part.index))))
            words += np.minimum(np.diff(part.first), 5).tolist()
        members: dict[tuple[int, int], list[int]] = {}
        for item, shingles in enumerate(sets):
            if len(shingles):
                members.setdefault((words[item], len(shingles).bit_length()), []).append(item)
        partitions = []
        for (size, _), items in sorted(members.items()):
            kept = [signature(sets[item], threshold) for item in items]
            hashes, owner = np.concatenate(kept), np.repeat(items, [len(k) for k in kept])
            order = np.argsort(hashes)
            least = min(needed(len(sets[item]), threshold) for item in items)
            partitions.append(SizePartition(size, least, hashes[order], owner[order]))
        return cls(ids, sets, partitions)

    def search(self, texts: list[str | None], threshold: float = THRESHOLD) -> list[list[tuple[object, float]]]:
        """For each text the items it contains, with the share of their shingles it has."""
        found: list[list[tuple[object, float]]] = [[] for _ in texts]
        for part in hash_words(texts, lower=True):
            hits = []
            for size in sorted({p.words for p in self.partitions}):
                text, runs = part.runs(size)
                pairs = set().union(*(p.lookup(text, runs) for p in self.partitions if p.words == size))
                bounds = np.searchsorted(text, np.arange(len(part.index) + 1)) if pairs else None
                for t, item in pairs:
                    own = self.sets[item]
                    shared = int(np.isin(own, runs[bounds[t]:bounds[t + 1]]).sum())
                    if shared >= needed(len(own), threshold):
                        hits.append((t, item, shared / len(own)))
            for t, item, share in sorted(hits):
                found[part.index[t]].append((self.ids[item], share))
        return found


def signature(shingles: np.ndarray, threshold: float) -> np.ndarray:
    """The shingles of an item, given in order, that documents are searched for."""
    enough = len(shingles) - needed(len(shingles), threshold) + 1
    if enough <= MINIMA:
        return shingles[:enough]
    return np.unique([shingles[mix(shingles ^ seed).argmin()] for seed in _SEEDS])


def needed(size: int, threshold: float) -> int:
    """Shingles that make up the threshold, rounded up."""
    return -int(-(round(threshold * 100) * size) // 100)


def item_indexes(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> Iterator[ItemIndex]:
    """Indexes of all items, each of at most `BLOCK_CHARS` characters of them (or one item)."""
    ids: list = []
    texts: list = []
    size = 0
    for row in items.select(id_col, text_col).where(F.col(text_col).isNotNull()).toLocalIterator():
        if ids and size + len(row[1]) > BLOCK_CHARS:
            yield ItemIndex.build(ids, texts)
            ids, texts, size = [], [], 0
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1])
    if ids:
        yield ItemIndex.build(ids, texts)


def _search(index: Broadcast):
    @F.pandas_udf("array<struct<item:string,share:double>>")
    def search(texts: pd.Series) -> pd.Series:
        hits = index.value.search(texts.astype(object).where(texts.notna(), None).tolist())
        return pd.Series([[{"item": str(i), "share": s} for i, s in h] for h in hits], dtype=object)

    return search


def contained_items(docs: DataFrame, items: DataFrame, text_col: str = "text", found_col: str = "items") -> DataFrame:
    """Add `found_col` to the rows: the items that the text contains, as structs of their id
    (as text) and the share of their shingles; an empty array if it is clean."""
    spark = docs.sparkSession
    ship_package(spark)
    blocks = [_search(spark.sparkContext.broadcast(index))(F.col(text_col)) for index in item_indexes(items)]
    none = F.array().cast("array<struct<item:string,share:double>>")
    return docs.withColumn(found_col, F.concat(none, *blocks))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored documents that contain a benchmark item: which, and the largest share of one."""
    found = contained_items(read_table(spark, tables_dir, "documents").select("doc_id", "text"),
                            read_table(spark, tables_dir, "benchmark"), found_col="found")
    return (found.select("doc_id", "found").where(F.size("found") > 0)
            .select("doc_id", F.array_join("found.item", ",").alias("items"),
                    F.array_max("found.share").alias("containment")))
