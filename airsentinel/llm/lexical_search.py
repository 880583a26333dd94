"""Ranked search: for each item, the documents that score highest by its terms.

Terms are runs of letters and digits (any character outside ASCII counts as a letter), with A to
Z as small letters. A term's weight falls with the documents that have it; in a document it has
an impact that rises with its occurrences and falls with the document's length. A document's
score for an item is the sum of weight x impact over the item's terms, in whole numbers (see
`term_weight` and `impacts`).

The search is one for largest inner products, after the LEMP method. Documents are vectors over
the terms of the items, ordered by their length, and cut into buckets. An item leaves out all
buckets from the one on whose longest vector times its own length is below the score of its
k-th best document so far (Cauchy-Schwarz). Inside a bucket, the product over the item's
strongest terms and the lengths of what is left bound the score of each document; those that can
reach the k-th best are scored in whole numbers. Items first search the longest vectors of the
whole corpus, so that each task starts with good bounds.

Items are taken in blocks of bounded size, which bounds what is broadcast. Rows with the same
item id make up one item, with the terms of all. Null texts have no terms. Documents that repeat
an id each have a rank; equal scores go by id, null ids first. Items without a document that
has a term of weight get no rows.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airsentinel.session import ship_package, work_folder
from airsentinel.sources.tables import read_table

#: The bytes of a term in UTF-8, after `_LOWER`.
TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
#: Characters of the items that are searched for at once.
BLOCK_CHARS = 4_000_000
#: Documents of a bucket, about how many of the longest vectors are searched first (at least one in
#: 10,000), and terms that bound a score.
BUCKET, SEEDS, FOCUS = 1024, 8192, 8
VECTOR = "doc_id {id}, n long, length double, terms binary, counts binary"


def terms(text: str | None) -> list[bytes]:
    return TERM.findall((text or "").encode().translate(_LOWER))


def term_weight(documents: int, having: int) -> int:
    """floor(1000 ln((2N + 2) / (2df + 1)))"""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * having + 1)))


def impacts(counts: np.ndarray, n: np.ndarray, documents: int, all_terms: int) -> np.ndarray:
    """10**9 tf div (1000 tf + 8m), where m = 10 + 90 n N div L grows with the document's terms."""
    m = 10 + 90 * n * documents // max(all_terms, 1)
    return 1_000_000_000 * counts // (1000 * counts + 8 * m)


@dataclass
class Items:
    """Some items as sets of numbered terms, with the terms' weights and the corpus' totals."""

    names: list
    sets: list[np.ndarray]
    weights: np.ndarray
    documents: int = 0
    all_terms: int = 0


@dataclass
class Vectors:
    """Document vectors of a batch: those of document i are terms[first[i]:first[i + 1]]."""

    ids: list
    first: np.ndarray
    owner: np.ndarray
    terms: np.ndarray
    scores: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, items: Items) -> Vectors:
        numbers, counts = (np.frombuffer(b"".join(batch[c].to_pylist()), "<i4").astype(np.int64) for c in ("terms", "counts"))
        sizes = np.array([len(t) // 4 for t in batch["terms"].to_pylist()], np.int64)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        scores = items.weights[numbers] * impacts(counts, batch["n"].to_numpy()[owner], items.documents, items.all_terms)
        # A weight belongs half to the item's vector and half to the document's.
        shares = scores / np.sqrt(np.maximum(items.weights[numbers], 1))
        lengths = np.sqrt(np.bincount(owner, shares * shares, len(sizes)))
        return cls(batch["doc_id"].to_pylist(), np.concatenate([[0], np.cumsum(sizes)]), owner, numbers, scores, lengths)


def _vectors(batches: Iterator[pa.RecordBatch], numbers: dict[bytes, int], kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    """Per document its number of terms, and the items' terms among them with their counts."""
    for batch in batches:
        sizes, found, counts = [], [], []
        for text in batch["text"].to_pylist():
            said = terms(text)
            known = [(numbers[t], c) for t, c in Counter(said).items() if t in numbers]
            sizes.append(len(said))
            found.append(np.array([t for t, _ in known], "<i4").tobytes())
            counts.append(np.array([c for _, c in known], "<i4").tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"].cast(kind), pa.array(sizes, pa.int64()), pa.array(np.zeros(len(sizes))),
             pa.array(found, pa.binary()), pa.array(counts, pa.binary())], ["doc_id", "n", "length", "terms", "counts"])


def _having(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Documents of the task that have each term."""
    counts = np.zeros(size, np.int64)
    for batch in batches:
        counts += np.bincount(np.frombuffer(b"".join(batch["terms"].to_pylist()), "<i4"), minlength=size)
    there = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(counts[there])], ["term", "having"])


def _measure(batches: Iterator[pa.RecordBatch], items: Items) -> Iterator[pa.RecordBatch]:
    """The vectors with their lengths."""
    for batch in batches:
        yield batch.set_column(2, "length", pa.array(Vectors.of(batch, items).lengths))


class Search:
    """The k best documents of each item among the vectors seen so far, longest first."""

    def __init__(self, items: Items, k: int, least: np.ndarray):
        self.items, self.k = items, k
        self.least = least.copy()  # scores that a document must reach
        self.found: list[list[tuple[int, object]]] = [[] for _ in items.names]
        self.open = np.arange(len(items.names))
        self.unit, self.length = [], np.zeros(len(items.names))
        for i, at in enumerate(items.sets):
            share = np.sqrt(items.weights[at])
            self.length[i] = np.sqrt((share * share).sum())
            self.unit.append(share / max(self.length[i], 1e-12))

    def add(self, v: Vectors) -> None:
        for start in range(0, len(v.ids), BUCKET):
            end = min(start + BUCKET, len(v.ids))
            # Vectors come longest first, so what an item leaves out now it leaves out from here on.
            self.open = self.open[self.length[self.open] * v.lengths[start:end].max() * (1 + 1e-9) >= self.least[self.open]]
            if not len(self.open):
                return
            self._bucket(v, start, end)

    def _bucket(self, v: Vectors, start: int, end: int) -> None:
        part = slice(v.first[start], v.first[end])
        order = np.argsort(v.terms[part], kind="stable")
        numbers, owner, scores = (a[part][order] for a in (v.terms, v.owner, v.scores))
        owner, lengths, n = owner - start, v.lengths[start:end], end - start
        postings = np.searchsorted(numbers, np.arange(len(self.items.weights) + 1))
        shares = scores / np.sqrt(np.maximum(self.items.weights[numbers], 1)) / np.maximum(lengths, 1e-12)[owner]
        for i in self.open.tolist():
            at, unit = self.items.sets[i], self.unit[i]
            lists = [slice(postings[t], postings[t + 1]) for t in at]
            could = np.ones(n, bool)
            if self.least[i] > 1:
                product, squares = np.zeros(n), np.zeros(n)
                for q, places in zip(unit[:FOCUS].tolist(), lists):
                    near = shares[places]
                    product[owner[places]] += q * near
                    squares[owner[places]] += near * near
                rest = math.sqrt(max(0.0, 1 - float(unit[:FOCUS] @ unit[:FOCUS])))
                most = product + rest * np.sqrt(np.maximum(0, 1 - squares))
                could = most * lengths * self.length[i] * (1 + 1e-9) >= self.least[i]
                if not could.any():
                    continue
            total = np.zeros(n, np.int64)
            for places in lists:
                total[owner[places]] += scores[places]  # a document is once in a term's list
            good = np.flatnonzero(could & (total >= max(self.least[i], 1)))
            if len(good):
                best = self.found[i] + [(int(total[d]), v.ids[start + d]) for d in good]
                self.found[i] = best = sorted(best, key=_rank)[:self.k]
                if len(best) == self.k:
                    self.least[i] = max(self.least[i], best[-1][0])


def _rank(found: tuple[int, object]) -> tuple:
    score, doc_id = found
    return -score, doc_id is not None, doc_id if doc_id is not None else 0


def _search(batches: Iterator[pa.RecordBatch], items: Items, k: int, least: np.ndarray, kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    search = Search(items, k, least)
    for batch in batches:
        search.add(Vectors.of(batch, items))
    rows = [(i, doc_id, score) for i, found in enumerate(search.found) for score, doc_id in found]
    yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], t) for c, t in enumerate((pa.int32(), kind, pa.int64()))],
                                     ["item", "doc_id", "score"])


def _blocks(items: DataFrame) -> Iterator[dict]:
    """Sets of terms by item id, for as many items at once as `BLOCK_CHARS` characters hold."""
    block, size = {}, 0
    for item_id, text in items.orderBy("item_id").toLocalIterator():
        if size > BLOCK_CHARS and item_id not in block:
            yield block
            block, size = {}, 0
        block.setdefault(item_id, set()).update(terms(text))
        size += len(text or "")
    if block:
        yield block


def _search_block(docs: DataFrame, found: dict, k: int, folder: str) -> DataFrame:
    from pyspark.sql.pandas.types import to_arrow_type

    spark = docs.sparkSession
    kind, id_type = to_arrow_type(docs.schema["doc_id"].dataType), docs.schema["doc_id"].dataType.simpleString()
    schema = VECTOR.format(id=id_type)
    numbers = {t: i for i, t in enumerate(sorted(set().union(*found.values())))}
    docs.mapInArrow(lambda b: _vectors(b, numbers, kind), schema).write.parquet(f"{folder}/vectors")
    vectors = spark.read.schema(schema).parquet(f"{folder}/vectors")

    total = vectors.where("n > 0").agg(F.count(F.lit(1)).alias("documents"), F.sum("n").alias("terms")).first()
    weights = np.zeros(len(numbers), np.int64)
    having = (vectors.select("terms").mapInArrow(lambda b: _having(b, len(numbers)), "term long, having long")
              .groupBy("term").agg(F.sum("having").alias("having")))
    for term, count in having.collect():  # one row for each term of the block
        weights[term] = term_weight(total["documents"], count)
    sets = [np.array(sorted((numbers[t] for t in s), key=lambda t: (-weights[t], t)), np.int64) for s in found.values()]
    items = Items(list(found), [s[weights[s] > 0] for s in sets], weights, total["documents"], total["terms"] or 0)

    measured = vectors.where("n > 0").mapInArrow(lambda b: _measure(b, items), schema).where("length > 0")
    result = "item int, doc_id {}, score long".format(id_type)
    least = np.zeros(len(found), np.int64)
    share = max(0.0, 1 - SEEDS / max(total["documents"], 1))
    cut = measured.agg(F.percentile_approx("length", share).alias("cut")).first()["cut"]
    longest = measured.where(F.col("length") > (cut or 0.0)).sortWithinPartitions(F.desc("length"))
    first = longest.mapInArrow(lambda b: _search(b, items, k, least, kind), result)
    kth = Window.partitionBy("item").orderBy(F.desc("score"))
    for item, score in (first.withColumn("rank", F.row_number().over(kth)).where(F.col("rank") <= k)
                        .where(F.col("rank") == k).select("item", "score").collect()):
        least[item] = score
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    by_length = (measured.repartitionByRange(partitions, F.desc("length"), "doc_id")
                 .sortWithinPartitions(F.desc("length"), "doc_id"))
    return by_length.mapInArrow(lambda b: _search(b, items, k, least, kind), result)


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Per item (item_id, text) its `k` best documents: item_id, rank from 1, doc_id, score."""
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    items = items.select("item_id", "text")
    folder = work_folder(spark, "search")
    best = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
    names = items.select("item_id").schema
    columns = ["item_id", "rank", "doc_id", "score"]
    ranked = spark.createDataFrame([], names).select(
        "item_id", F.lit(0).alias("rank"), F.lit(None).cast(docs.schema["doc_id"].dataType).alias("doc_id"),
        F.lit(0).cast("long").alias("score"))
    for number, found in enumerate(_blocks(items)):
        at = f"{folder}/block-{number}"
        rows = _search_block(docs, found, k, at).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        named = spark.createDataFrame([(i, name) for i, name in enumerate(found)],
                                      f"item int, item_id {names['item_id'].dataType.simpleString()}")
        rows.join(F.broadcast(named), "item").select(columns).write.parquet(f"{at}/ranked")
        ranked = ranked.union(spark.read.parquet(f"{at}/ranked"))
    return ranked


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best stored documents for each benchmark item."""
    return search_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
