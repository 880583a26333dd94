"""Remove every string of `LENGTH` bytes or more that occurs twice in the corpus.

A byte goes if a string of `LENGTH` bytes that covers it also starts anywhere else, in the same
document or another; overlaps count, and strings are judged on the texts as they came in.

The strings of that length, one for each start, are sorted by content only as deep as they
reach, most significant digit first, and each pass takes on only what the one before left in a
group with others:

1. The first digit is the smallest hash of the `GRAM` byte runs in the string. Neighbouring
   strings mostly share it and travel as one stretch.
2. The second is the content of the whole stretch. Stretches that are equal are repeated
   throughout, and one of them stands for all in the last pass.
3. The last is the content of the single string, for stretches that are equal only in part.
   Groups that are left then are exactly the repeated strings.

Digits are 64-bit hashes. Equal stretches and strings within a batch are reported where they are
found and go on as one, and first digits with very many stretches are dealt out by the last, so
no group gathers all copies of a frequent passage.

A null text is empty. Rows may repeat, ids may be null; each row is a document of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airsentinel.llm.packed import RUN_LISTS, RUNS, by_document, row_type, send_runs
from airsentinel.llm.shingles import _VALUES, RunHashes, mix, pieces
from airsentinel.session import ship_package
from airsentinel.sources.tables import read_table

LENGTH, GRAM = 200, 40
#: Different stretches with one first digit, beyond which their strings are dealt out one by one.
MANY = 1_000
_FIELDS = {"ids": "<i8", "text_keys": "<i8", "counts": "<u4", "keys": "<u8", "contents": "<u8",
           "starts": "<u4", "strings": "<u4"}
_ROWS = "target int, " + ", ".join(f"{f} binary" for f in _FIELDS)
#: Runs that are known to repeat, and runs to look at string by string.
KNOWN, ASKED = 0, 1


def stretches(texts: list[bytes]) -> Iterator[tuple[np.ndarray, ...]]:
    """(text, first digit, second digit, start, number of strings) of neighbouring strings
    with the same first digit, for some texts at a time."""
    for part in pieces([len(t) for t in texts]):
        buffer = np.frombuffer(b"\0".join([*(texts[i] for i in part), b""]), np.uint8)
        count, width = len(buffer) - LENGTH + 1, LENGTH - GRAM + 1
        if count <= 0:
            continue
        sizes = np.array([len(texts[i]) + 1 for i in part])
        first, text = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(sizes)), sizes)
        hashes, at = RunHashes(_VALUES[buffer]), np.arange(len(buffer) - GRAM + 1)
        grams, span = hashes.of(at, at + GRAM), 1
        key = grams
        while 2 * span <= width:
            key = np.minimum(key[:-span], key[span:])
            span *= 2
        key = np.minimum(key[:count], key[width - span:][:count])
        inside = np.flatnonzero(np.arange(count) + LENGTH < (first + sizes)[text[:count]])
        if not len(inside):
            continue
        # A new stretch begins where the run that has the smallest hash is another one, so that no two
        # strings of a stretch are equal.
        before, after = inside[:-1], inside[1:]
        new = np.flatnonzero(np.concatenate([[True], (after - before != 1) | (key[after] != key[before])
                                             | (grams[before] == key[before])]))
        start, strings = inside[new], np.diff(new, append=len(inside))
        yield (text[start] + part.start, key[start], hashes.of(start, start + strings + LENGTH - 1),
               start - first[text[start]], strings)


def _rows(target: np.ndarray, doc: np.ndarray, ids: np.ndarray, text_keys: np.ndarray, **fields) -> Iterator[pa.RecordBatch]:
    """One row for each target with all that goes there; each document is named once."""
    order = np.lexsort((fields["starts"], doc, target))
    rows = []
    for own in np.split(order, np.flatnonzero(np.diff(target[order])) + 1):
        if len(own):
            new = np.flatnonzero(np.diff(doc[own], prepend=-1))
            parts = {"ids": ids[doc[own[new]]], "text_keys": text_keys[doc[own[new]]],
                     "counts": np.diff(new, append=len(own)), **{f: v[own] for f, v in fields.items()}}
            rows.append((int(target[own[0]]), *(parts[f].astype(t).tobytes() if f in parts else b""
                                                for f, t in _FIELDS.items())))
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if i else pa.int32())
                                          for i, c in enumerate(zip(*rows))], ["target", *_FIELDS])


def _collapse(content: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(members of groups of equal contents, one of each content)."""
    _, first, back, counts = np.unique(content, return_index=True, return_inverse=True, return_counts=True)
    return np.flatnonzero(counts[back] > 1), first


def _deal(partitions: int, find: Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, ...]]]):
    """Send stretches to the partition of their digit. `find` gives (row, first digit, content,
    start, strings, partition digit). What repeats within the batch is told at once, in
    rows without digits, and goes on once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(find(batch))
            if not found:
                continue
            ids, text_keys = (batch[c].to_numpy(zero_copy_only=False) for c in ("id", "text_key"))
            doc, key, content, start, strings, digit = (np.concatenate(c) for c in zip(*found))
            told, first = _collapse(mix(content) + key)
            if len(told):
                yield from _rows(doc[told] % partitions, doc[told], ids, text_keys, starts=start[told], strings=strings[told])
            yield from _rows((mix(digit[first]) % np.uint64(partitions)).astype(np.int64), doc[first], ids, text_keys,
                             keys=key[first], contents=content[first], starts=start[first], strings=strings[first])
    return run


def _gathered(batches: Iterator[pa.RecordBatch]) -> tuple[dict[str, np.ndarray], dict[str, np.ndarray]]:
    """(stretches to compare, stretches known to repeat) that arrived in a partition."""
    got = [{f: [np.zeros(0, t)] for f, t in _FIELDS.items()} for _ in range(2)]
    for batch in batches:
        for row in batch.to_pylist():
            for f, t in _FIELDS.items():
                got[not row["keys"]][f].append(np.frombuffer(row[f], t))
    out = []
    for fields, digits in zip(got, (("keys", "contents"), ())):
        c = {f: np.concatenate(v) for f, v in fields.items()}
        out.append({"id": np.repeat(c["ids"], c["counts"]), "text_key": np.repeat(c["text_keys"], c["counts"]),
                    **{f: c[f].astype(np.int64) for f in ("starts", "strings")}, **{f: c[f] for f in digits}})
    return out[0], out[1]


def _sent(partitions: int, kind: int, found: list[dict[str, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Stretches as runs of bytes on the way to their documents."""
    joined = {f: np.concatenate([part[f] for part in found]) for f in ("id", "text_key", "starts", "strings")}
    keys = np.concatenate([part["keys"] if kind == ASKED else np.zeros(len(part["id"]), np.uint64) for part in found])
    for rows in send_runs(partitions, {
            "ids": joined["id"], "text_keys": joined["text_key"], "begin": joined["starts"],
            "end": joined["starts"] + joined["strings"] + LENGTH - 1, "keys": keys.view(np.int64)}):
        yield rows.append_column("kind", pa.array([kind] * len(rows), pa.int32()))


def _take(columns: dict[str, np.ndarray], rows: np.ndarray) -> dict[str, np.ndarray]:
    return {name: values[rows] for name, values in columns.items()}


def _second_pass(partitions: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Equal stretches repeat; of different ones with the same first digit one each is asked."""
    here, told = _gathered(batches)
    order = np.lexsort((here["contents"], here["keys"]))
    here = _take(here, order)
    content, key = here["contents"], here["keys"]
    new = np.concatenate([[True], (np.diff(key) != 0) | (np.diff(content) != 0)])[:len(key)]
    group = np.cumsum(new) - 1
    members = np.bincount(group, minlength=1)[group] if len(group) else group
    first = np.flatnonzero(new)
    _, back, kinds = np.unique(key[first], return_inverse=True, return_counts=True)
    ask = _take(here, first[kinds[back] > 1])
    # An even key: few stretches, compared where the key leads. An odd one: dealt out string by string.
    many = (kinds[back] > MANY)[kinds[back] > 1]
    ask["keys"] = (ask["keys"] & ~np.uint64(1)) | many.astype(np.uint64)
    yield from _sent(partitions, KNOWN, [told, _take(here, np.flatnonzero(members > 1))])
    yield from _sent(partitions, ASKED, [ask])


def _strings(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
    """The single strings of the stretches that were asked for."""
    for row, (text, ask, end, keys) in enumerate(zip(*(
            batch[c].to_pylist() for c in ("text", "begin", "end", "key")))):
        hashes = RunHashes(_VALUES[np.frombuffer((text or "").encode(), np.uint8)])
        strings, keys = np.array(end) - ask - LENGTH + 1, np.array(keys, np.int64).view(np.uint64)
        start = np.arange(strings.sum()) + np.repeat(np.array(ask) - (np.cumsum(strings) - strings), strings)
        key, content = np.repeat(keys, strings), hashes.of(start, start + LENGTH)
        yield (np.full(len(start), row), key, content, start, np.ones(len(start), np.int64),
               np.where(key & np.uint64(1), content, key))


def _third_pass(partitions: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Equal strings repeat."""
    here, told = _gathered(batches)
    again, _ = _collapse(mix(here["contents"]) + here["keys"])
    found = [_take(here, again), told]
    joined = []
    for part in found:  # neighbouring strings as one stretch
        part = _take(part, np.lexsort((part["starts"], part["text_key"], part["id"])))
        new = np.flatnonzero(np.concatenate([[True], (np.diff(part["starts"]) != 1) | (np.diff(part["id"]) != 0)
                                             | (np.diff(part["text_key"]) != 0)])[:len(part["id"])])
        sizes = np.diff(new, append=len(part["id"]))
        part = _take(part, new)
        part["strings"] = sizes
        joined.append(part)
    yield from _sent(partitions, KNOWN, joined)


def repeated_runs(docs: DataFrame) -> DataFrame:
    """(id, text_key, begin, end): per document the runs of bytes to remove, which may overlap.
    `docs` has id (long), text and text_key; rows with both alike have the same text."""
    ship_package(docs.sparkSession)
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def in_stretches(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        for text, key, content, start, strings in stretches([(t or "").encode() for t in batch["text"].to_pylist()]):
            yield text, key, content, start, strings, key

    found = f"{row_type(RUNS)}, kind int"
    meet = lambda runs: (runs.select("target", *RUNS).repartitionById(partitions, "target")
                         .mapInArrow(by_document, RUN_LISTS))
    second = (docs.select("id", "text_key", "text").mapInArrow(_deal(partitions, in_stretches), _ROWS)
              .repartitionById(partitions, "target").mapInArrow(partial(_second_pass, partitions), found).checkpoint())
    asked = meet(second.where(F.col("kind") == ASKED))
    third = (docs.select("id", "text_key", "text").join(asked.hint("shuffle_hash"), ["id", "text_key"])
             .mapInArrow(_deal(partitions, _strings), _ROWS)
             .repartitionById(partitions, "target").mapInArrow(partial(_third_pass, partitions), found))
    return meet(second.where(F.col("kind") == KNOWN).union(third)).select("id", "text_key", "begin", "end")


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, begin, end in zip(*(batch[c].to_pylist() for c in ("text", "begin", "end"))):
            data = (text or "").encode()
            if not begin:
                rows.append((len(data), 0, 0, data))
                continue
            depth = np.cumsum(np.bincount(begin, minlength=len(data) + 1) - np.bincount(end, minlength=len(data) + 1))
            gone = depth[:-1] > 0
            spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
            rows.append((len(data), int(gone.sum()), spans, np.frombuffer(data, np.uint8)[~gone].tobytes()))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, zip(*rows))],
                                         ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: doc_id, n_bytes, n_removed, n_spans (removed runs) and `kept`, the other bytes."""
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                       F.coalesce(F.col(id_col).cast("long"), F.lit(-1 << 63)).alias("id"),
                       F.xxhash64(text_col).alias("text_key"))
    return (docs.join(repeated_runs(docs).hint("shuffle_hash"), ["id", "text_key"], "left")
            .select("doc_id", "text", "begin", "end")
            .mapInArrow(_without, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def document_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored documents without repeated strings, as counts and a checksum."""
    kept = remove_repeated_strings(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
