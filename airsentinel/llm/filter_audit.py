"""How filters interact: what each removes, alone and behind the others, in every order.

Each document is judged once by five filters, which gives a mask of those that it fails. For a
mask, `step_outcomes` states what happens at every step of every order of the filters (120
orders of 5 steps make 600 steps), packed into one wide integer with a 64-bit field for each
counter. Tasks add up the integers of their documents for each part of the corpus, the sums
of all tasks are added up once more, and the fields of a part's total are its table of
counters. No number of rows that Spark can count makes a field run over into the next one.

Filters, by what fails them: A under 200 words; B fewer than half of the words distinct; C more
than 3% capital letters A to Z; D a character of `#$%&*|`; E the text of a document with a
smaller id. Words are runs of characters other than space, tab, newline, vertical tab, form feed
and carriage return.

A null text counts as empty, a null part as the part "". Texts are compared by their SHA-256
sums. Rows that repeat an id count each, and none is a copy of the other; a row without an id is
neither a copy nor an original. Documents without a label lose nothing good or toxic; of
repeated labels a 1 counts. Without documents there are no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airsentinel.llm.quality import SPACE
from airsentinel.session import ship_package
from airsentinel.sources.tables import read_table

#: Filters by bit position, with what fails them; the last one depends on other documents.
FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct < 50 * n_words",
    "C": "100 * n_capitals > 3 * n_chars",
    "D": "has_symbol",
}
COPY = "E"
NAMES = [*FILTERS, COPY]
ORDERS = ["".join(order) for order in permutations(NAMES)]
COUNTERS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
_SHAPE = (len(ORDERS), len(NAMES), len(COUNTERS))
#: Parts whose sums a task holds at once, 30 kB each.
HELD_PARTS = 1_000


@cache
def step_outcomes(failed: int, good: bool, toxic: bool) -> int:
    """The counters of one document at every step of every order, as fields of one integer."""
    fields = np.zeros(_SHAPE, "<u8")
    for o, order in enumerate(ORDERS):
        there = True
        for step, name in enumerate(order):
            bit = 1 << NAMES.index(name)
            fails = bool(failed & bit)
            removed = there and fails
            there = there and not fails
            fields[o, step] = (there, removed, fails and not removed, failed == bit, removed and good,
                               removed and toxic)
    return int.from_bytes(fields.tobytes(), "little")


def unpack(total: int) -> np.ndarray:
    """The fields of a sum of outcomes: [order, step, counter]."""
    return np.frombuffer(total.to_bytes(8 * int(np.prod(_SHAPE)), "little"), "<u8").reshape(_SHAPE).astype(np.int64)


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One wide integer for each part: the sum over its documents."""
    sums: dict[str, int] = {}

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(sums, pa.string()), pa.array(
            [n.to_bytes(8 * int(np.prod(_SHAPE)), "little") for n in sums.values()], pa.binary())], ["part", "total"])

    for batch in batches:
        found = batch.to_pandas().groupby(["part", "failed", "good", "toxic"])["n"].sum()
        for (part, failed, good, toxic), n in found.items():
            sums[part] = sums.get(part, 0) + int(n) * step_outcomes(int(failed), bool(good), bool(toxic))
        if len(sums) > HELD_PARTS:
            yield rows()
            sums.clear()
    if sums:
        yield rows()


def _report(part: str, total: int) -> pa.RecordBatch:
    fields = unpack(total)
    filters = np.array([[NAMES.index(name) for name in order] for order in ORDERS])
    removed = np.bincount(filters.ravel(), fields[:, :, COUNTERS.index("removed")].ravel(), len(NAMES)).astype(np.int64)
    n = filters.size
    return pa.RecordBatch.from_arrays(
        [pa.array([part] * n), pa.array(np.repeat(ORDERS, len(NAMES)).tolist()),
         pa.array(np.tile(np.arange(1, len(NAMES) + 1, dtype=np.int32), len(ORDERS))),
         *(pa.array(fields[:, :, c].ravel()) for c in range(len(COUNTERS))), pa.array(removed[filters.ravel()])],
        ["part", "filter_order", "step", *COUNTERS, "shapley"])


def _tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counters of each part, from its sums, which arrive one after another."""
    part, total = None, 0
    for batch in batches:
        for name, packed in zip(batch["part"].to_pylist(), batch["total"]):
            if part is not None and name != part:
                yield _report(part, total)
                total = 0
            part = name
            total += int.from_bytes(packed.as_py(), "little")
    if part is not None:
        yield _report(part, total)


def failed_filters(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """Per row: doc_id, part, `failed` (bits of the filters that look at one document alone) and
    `digest`, the sum of the text."""
    words = F.array_remove(F.split("text", SPACE), "")
    measured = (
        docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                    F.coalesce(F.col(text_col), F.lit("")).alias("text"))
        .select("doc_id", "part", "text", words.alias("words"))
        .select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"),
                F.size("words").cast("long").alias("n_words"),
                F.size(F.array_distinct("words")).cast("long").alias("n_distinct"),
                F.regexp_count("text", F.lit("[A-Z]")).cast("long").alias("n_capitals"),
                F.length("text").cast("long").alias("n_chars"),
                F.col("text").rlike(r"[#$%&*|]").alias("has_symbol")))
    bits = sum((F.when(F.expr(test), 1 << i).otherwise(0) for i, test in enumerate(FILTERS.values())), F.lit(0))
    return measured.select("doc_id", "part", "digest", bits.alias("failed"))


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  part_col: str = "lang") -> DataFrame:
    """Per part, order of the filters and step: documents kept after it, removed by it, failing
    it but removed before (redundant), failing nothing else (unique_fails), good and toxic ones
    removed by it, and `shapley`, what its filter removes over all orders.

    `labels` has doc_id, quality and toxic.
    """
    ship_package(docs.sparkSession)
    known = labels.groupBy("doc_id").agg(F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
                                         F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    kinds = ["digest", "part", "failed", "good", "toxic"]
    # Equal texts are counted where they are read; only one row for each text and kind moves on.
    same = (failed_filters(docs, id_col, text_col, part_col).join(known, "doc_id", "left")
            .withColumns({c: F.coalesce(c, F.lit(False)) for c in ("good", "toxic")})
            .groupBy("doc_id", *kinds).agg(F.count(F.lit(1)).alias("n"))
            .groupBy(*kinds).agg(F.sum("n").alias("n"), F.min("doc_id").alias("first"),
                                 F.min_by("n", "doc_id").alias("n_first"),
                                 F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("n_no_id")))
    firsts = same.groupBy("digest").agg(F.min("first").alias("original"))
    originals = F.col("n_no_id") + F.when(F.col("first") == F.col("original"), F.col("n_first")).otherwise(0)
    copy_bit = 1 << NAMES.index(COPY)
    judged = (same.join(firsts, "digest")
              .select("part", "good", "toxic", F.explode(F.array(
                  F.struct("failed", originals.alias("n")),
                  F.struct((F.col("failed") + copy_bit).alias("failed"), (F.col("n") - originals).alias("n")))).alias("kind"))
              .select("part", "kind.failed", "good", "toxic", "kind.n").where("n > 0"))
    counters = ", ".join(f"{name} long" for name in [*COUNTERS, "shapley"])
    return (judged.mapInArrow(_add_up, "part string, total binary")
            .repartition("part").sortWithinPartitions("part")
            .mapInArrow(_tables, f"part string, filter_order string, step int, {counters}"))


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of all stored documents, by language."""
    return audit_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
