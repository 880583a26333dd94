"""Remove passages that an earlier document already has: FM-index matching in shards.

A window is `WINDOW` consecutive words of one document. Each word that lies in a window whose
words also follow each other in a document with a smaller id is removed; windows are judged on
the texts as they came in.

Windows are dealt to shards by content: by the smallest hash of the runs of `GRAM` words in
them, which equal windows have in common. Neighbouring windows mostly agree on it and travel
as one stretch: a byte for each word and three for each window, a checksum of its words. A shard
leaves out stretches whose key only one document has, indexes each different stretch once and
searches the index backwards for every window; of the matches the smallest document id counts.
A stretch that many documents of a batch have leaves it once, and the later documents are told
at once, so a passage in very many documents doesn't gather in its shard.

A null text has no words. Rows with a null id have no place in the order: nothing is removed
from them or because of them. Rows may repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airsentinel.llm.fm_index import FMIndex
from airsentinel.llm.packed import RUN_LISTS, RUNS, by_document, row_type, send_runs
from airsentinel.llm.shingles import RunHashes, Words, hash_words, mix
from airsentinel.session import ship_package
from airsentinel.sources.tables import read_table

WINDOW, GRAM = 13, 5
#: Symbols of an index, unless stretches of one key take more.
INDEX_SYMBOLS = 400_000
_PARTS = ("ids", "text_keys", "counts", "keys", "starts", "windows", "symbols", "checks")
_TYPES = dict(zip(_PARTS, ("<i8", "<i8", "<u4", "<u4", "<u4", "<u4", "u1", "u1")))


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start and size, one after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def stretches(part: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, key, first word, number of windows) of runs of windows with the same key."""
    n, words = len(part.words), part.words
    if n < WINDOW:
        return (np.zeros(0, np.int64),) * 4
    text = np.repeat(np.arange(len(part.index)), np.diff(part.first))
    at = np.arange(n - GRAM + 1)
    grams = RunHashes(words).of(at, at + GRAM)
    count = n - WINDOW + 1
    key = grams[:count].copy()
    for shift in range(1, WINDOW - GRAM + 1):
        np.minimum(key, grams[shift:shift + count], out=key)
    inside = np.flatnonzero(text[:count] == text[WINDOW - 1:])
    new = np.ones(len(inside), bool)
    new[1:] = (np.diff(inside) != 1) | (key[inside[1:]] != key[inside[:-1]])
    first = np.flatnonzero(new)
    start = inside[first]
    return text[start], key[start], start, np.diff(first, append=len(inside))


def _scatter(partitions: int):
    """Send stretches to the shard of their key, and what is already known about them along."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, text_keys = (batch[c].to_numpy(zero_copy_only=False) for c in ("doc_id", "text_key"))
            found = []
            for part in hash_words(batch["text"].to_pylist()):
                text, key, start, windows = stretches(part)
                sizes = windows + WINDOW - 1
                symbols = (part.words >> np.uint64(56)).astype(np.uint8) % np.uint8(255) + np.uint8(1)
                hashes, at = RunHashes(part.words), spread(start, windows)
                found.append((text + part.index.start, key, start - part.first[text], windows,
                              hashes.of(start, start + sizes), symbols[spread(start, sizes)],
                              hashes.of(at, at + WINDOW).view(np.uint8).reshape(-1, 8)[:, :3]))
            if not found:
                continue
            doc, key, start, windows, content, symbols, checks = (np.concatenate(x) for x in zip(*found))
            sizes = windows + WINDOW - 1
            offset, place = np.cumsum(sizes) - sizes, np.cumsum(windows) - windows
            order = np.lexsort((ids[doc], content))
            heads = np.flatnonzero(np.diff(content[order], prepend=~content[order[:1]]) != 0)
            earliest = np.repeat(ids[doc[order[heads]]], np.diff(heads, append=len(order)))
            later = np.zeros(len(doc), bool)
            later[order] = ids[doc[order]] > earliest
            target = (mix(key) % np.uint64(partitions)).astype(np.int64)
            target[later] = doc[later] % partitions
            rows = []
            order = np.lexsort((doc, later, target))
            for rows_of in np.split(order, np.flatnonzero(np.diff(target[order] * 2 + later[order])) + 1):
                if not len(rows_of):
                    continue
                own = doc[rows_of]
                new = np.flatnonzero(np.diff(own, prepend=-1))
                told = later[rows_of[0]]
                columns = dict(
                    ids=ids[own[new]], text_keys=text_keys[own[new]], counts=np.diff(new, append=len(own)),
                    keys=key[rows_of] >> np.uint64(32) if not told else key[:0], starts=start[rows_of],
                    windows=windows[rows_of],
                    symbols=symbols[spread(offset[rows_of], sizes[rows_of])] if not told else symbols[:0],
                    checks=checks[spread(place[rows_of], windows[rows_of])] if not told else checks[:0])
                rows.append((int(target[rows_of[0]]), *(columns[p].astype(_TYPES[p]).tobytes() for p in _PARTS)))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.binary() if i else pa.int32()) for i, c in enumerate(zip(*rows))], ["target", *_PARTS])
    return run


def earlier_windows(docs: np.ndarray, keys: np.ndarray, windows: np.ndarray, symbols: np.ndarray,
                    checks: np.ndarray) -> np.ndarray:
    """Whether each window of each stretch also starts in a document with a smaller id.

    `docs` and `keys` have one entry for each stretch; `symbols` holds the words of the
    stretches one after the other, `checks` and the result their windows.
    """
    out = np.zeros(windows.sum(), bool)
    if not len(docs):
        return out
    sizes = windows + WINDOW - 1
    offset, place = np.cumsum(sizes) - sizes, np.cumsum(windows) - windows
    content = (RunHashes(mix(symbols.astype(np.uint64) + np.uint64(1))).of(offset, offset + sizes)
               + RunHashes(mix(checks.astype(np.uint64) + np.uint64(1))).of(place, place + windows))
    order = np.lexsort((docs, content, keys))
    heads = np.flatnonzero(np.diff(keys[order], prepend=keys[order[0]] + 1))
    ends = np.append(heads[1:], len(order))
    several = np.minimum.reduceat(docs[order], heads) < np.maximum.reduceat(docs[order], heads)
    order = order[spread(heads[several], (ends - heads)[several])]
    if not len(order):
        return out
    new = np.ones(len(order), bool)
    new[1:] = (content[order[1:]] != content[order[:-1]]) | (keys[order[1:]] != keys[order[:-1]])
    unique, which = order[new], np.cumsum(new) - 1  # the first of equal stretches has the smallest id

    flags = np.zeros(windows[unique].sum(), bool)
    flag_at = np.cumsum(windows[unique]) - windows[unique]
    borders = np.flatnonzero(np.diff(keys[unique], prepend=keys[unique[0]] + 1))
    filled = np.cumsum(sizes[unique] + 1)
    begin = 0
    while begin < len(unique):
        limit = np.searchsorted(filled, (filled[begin - 1] if begin else 0) + INDEX_SYMBOLS)
        after = borders[np.searchsorted(borders, max(limit, begin + 1)):][:1]
        end = int(after[0]) if len(after) else len(unique)
        own = unique[begin:end]
        text = np.zeros((sizes[own] + 1).sum(), np.uint8)
        first = np.cumsum(sizes[own] + 1) - sizes[own] - 1
        text[spread(first, sizes[own])] = symbols[spread(offset[own], sizes[own])]
        index = FMIndex(text)
        patterns = np.lib.stride_tricks.sliding_window_view(text, WINDOW)[spread(first, windows[own])]
        low, high = index.search(patterns, least=2)
        matched = np.flatnonzero(high > low)
        if len(matched):
            ranges, back = np.unique(low[matched], return_inverse=True)
            found = np.zeros(len(ranges), np.int64)
            found[back] = high[matched] - ranges[back]
            at = index.suffixes[spread(ranges, found)]
            unit = np.repeat(np.arange(len(own)), sizes[own] + 1)
            # Of the matches those with the same key and checksum count.
            detail = np.repeat(np.cumsum(np.diff(keys[own], prepend=keys[own[0]]) != 0), sizes[own] + 1) << 24
            starts = spread(first, windows[own])
            detail[starts] |= checks[spread(place[own], windows[own])]
            match = np.repeat(np.arange(len(ranges)) << 43, found) | detail[at]
            order_of = np.lexsort((docs[own[unit[at]]], match))
            kinds, heads = np.unique(match[order_of], return_index=True)
            earliest = docs[own[unit[at[order_of[heads]]]]]
            mine = starts[matched]
            flags[flag_at[begin] + matched] = (
                earliest[np.searchsorted(kinds, back << 43 | detail[mine])] < docs[own[unit[mine]]])
        begin = end

    source = unique[which]
    result = flags[spread(flag_at[which], windows[order])] | np.repeat(docs[order] > docs[source], windows[order])
    out[spread(place[order], windows[order])] = result
    return out


def _match(partitions: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, text_keys, begin, end = _stretches_to_remove(batches)
        yield from send_runs(partitions, {"ids": ids, "text_keys": text_keys, "begin": begin, "end": end,
                                          "keys": np.zeros(len(ids), np.int64)})
    return run


def _stretches_to_remove(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, ...]:
    """(document, text key, first word, end) of stretches to remove, from all that arrived in this shard."""
    got: dict[bool, dict[str, list[np.ndarray]]] = {
        told: {p: [np.zeros(0, _TYPES[p])] for p in _PARTS} for told in (False, True)}
    for batch in batches:
        for row in batch.to_pylist():
            for p in _PARTS:
                got[not row["symbols"]][p].append(np.frombuffer(row[p], _TYPES[p]))
    ids, text_keys, begin, end = [], [], [], []
    for told, columns in got.items():
        c = {p: np.concatenate(v) for p, v in columns.items()}
        doc, text_key = (np.repeat(c[p], c["counts"]) for p in ("ids", "text_keys"))
        starts, windows = c["starts"].astype(np.int64), c["windows"].astype(np.int64)
        if told:
            first, last, unit = starts, starts + windows, np.arange(len(starts))
        else:
            hit = np.flatnonzero(earlier_windows(doc, c["keys"].astype(np.int64), windows, c["symbols"],
                                                 c["checks"].reshape(-1, 3) @ np.array([1, 1 << 8, 1 << 16])))
            unit, word = np.repeat(np.arange(len(starts)), windows)[hit], spread(starts, windows)[hit]
            new = np.ones(len(hit), bool)
            new[1:] = (np.diff(unit) != 0) | (np.diff(word) != 1)
            first, last, unit = word[new], word[np.append(new[1:], True)[:len(word)]] + 1, unit[new]
        ids.append(doc[unit])
        text_keys.append(text_key[unit])
        begin.append(first)
        end.append(last + WINDOW - 1)
    return tuple(map(np.concatenate, (ids, text_keys, begin, end)))


def earlier_passages(docs: DataFrame) -> DataFrame:
    """(id, text_key, begin, end): per document the stretches of words to remove, which
    may overlap. `docs` has doc_id (long), text and text_key, which tells rows of one id apart."""
    ship_package(docs.sparkSession)
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (docs.where("doc_id is not null and text is not null").select("doc_id", "text_key", "text")
            .mapInArrow(_scatter(partitions), "target int, " + ", ".join(f"{p} binary" for p in _PARTS))
            .repartitionById(partitions, "target")
            .mapInArrow(_match(partitions), row_type(RUNS))
            .repartitionById(partitions, "target").mapInArrow(by_document, RUN_LISTS)
            .select("id", "text_key", "begin", "end"))


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, begin, end in zip(*(batch[c].to_pylist() for c in ("text", "begin", "end"))):
            words = (text or "").encode().split()
            total = len(words)
            if begin:
                depth = np.bincount(begin, minlength=total + 1) - np.bincount(end, minlength=total + 1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(depth)[:total] == 0)]
            rows.append((total, total - len(words), b" ".join(words).decode()))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, zip(*rows))],
                                         ["doc_id", "n_words", "n_removed", "kept"])


def remove_earlier_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: doc_id, n_words, n_removed and `kept`, the remaining words joined by a space."""
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                       F.xxhash64(text_col).alias("text_key"))
    return (docs.join(earlier_passages(docs).withColumnRenamed("id", "doc_id").hint("shuffle_hash"), ["doc_id", "text_key"], "left")
            .select("doc_id", "text", "begin", "end")
            .mapInArrow(_without, "doc_id long, n_words long, n_removed long, kept string"))


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored documents without the passages of earlier ones, as counts and a checksum."""
    kept = remove_earlier_passages(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
