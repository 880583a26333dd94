"""Exchange many small records as arrays: one row for each task and the partition it sends to.

Records that a task sends to one partition travel as columns of packed numbers in a single
row, so rows and their overhead grow with tasks and partitions, not with records. Use with
`DataFrame.repartitionById(partitions, "target")`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from airsentinel.llm.shingles import mix


def row_type(fields: dict[str, str]) -> str:
    """Schema of the rows for the given fields (name to NumPy type)."""
    return ", ".join(["target int", *(f"{name} binary" for name in fields)])


def pack(partitions: int, digit: np.ndarray, fields: dict[str, str], columns: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Rows that take each record to the partition of its digit."""
    target = (mix(digit.astype(np.int64).view(np.uint64)) % np.uint64(partitions)).astype(np.int64)
    order = np.argsort(target, kind="stable")
    target = target[order]
    heads = np.flatnonzero(np.diff(target, prepend=-1))
    sizes = np.diff(heads, append=len(target))
    packed = {name: columns[name][order].astype(kind) for name, kind in fields.items()}
    if len(heads):
        yield pa.RecordBatch.from_arrays(
            [pa.array(target[heads].astype(np.int32)),
             *(pa.array([column[a:a + n].tobytes() for a, n in zip(heads, sizes)], pa.binary())
               for column in packed.values())], ["target", *fields])


def unpack(batches: Iterable[pa.RecordBatch], fields: dict[str, str]) -> dict[str, np.ndarray]:
    """The records that arrived in a partition."""
    got = {name: [np.zeros(0, kind)] for name, kind in fields.items()}
    for batch in batches:
        for name, kind in fields.items():
            got[name] += [np.frombuffer(data, kind) for data in batch[name].to_pylist()]
    return {name: np.concatenate(parts) for name, parts in got.items()}


#: Runs of a document: its id, the key of its text, where the run begins and ends, a number with it.
RUNS = {"ids": "<i8", "text_keys": "<i8", "begin": "<i4", "end": "<i4", "keys": "<i8"}
RUN_LISTS = "id long, text_key long, begin array<int>, end array<int>, key array<long>"


def send_runs(partitions: int, runs: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Send runs to where those of the same document meet."""
    yield from pack(partitions, runs["ids"] ^ runs["text_keys"], RUNS, runs)


def by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each document with all its runs, in order."""
    runs = unpack(batches, RUNS)
    order = np.lexsort((runs["begin"], runs["text_keys"], runs["ids"]))
    runs = {name: values[order] for name, values in runs.items()}
    ids, text_keys = runs["ids"], runs["text_keys"]
    heads = np.flatnonzero(np.concatenate([[True], (np.diff(ids) != 0) | (np.diff(text_keys) != 0)])[:len(ids)])
    cuts = np.append(heads, len(ids))
    for at in range(0, len(heads), 10_000):
        part = cuts[at:at + 10_001]
        offsets = pa.array((part - part[0]).astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[part[:-1]]), pa.array(text_keys[part[:-1]]),
             *(pa.ListArray.from_arrays(offsets, pa.array(runs[f][part[0]:part[-1]])) for f in ("begin", "end", "keys"))],
            ["id", "text_key", "begin", "end", "key"])


