"""Groups of near-duplicate documents: a join on the Jaccard similarity of word shingles.

Two documents link when their sets of five-word shingles have a Jaccard similarity of 0.75
or more; a component is what links connect. Equal sets are handled as one. The join has
three steps, of which the first drops most documents:

1. A linked set shares at least three quarters of its shingles, so of any part of the
   shingles chosen by hash it shares all but a quarter of the whole set. Such a part is sent
   to where other sets' equal shingles arrive and counted there.
2. The sets that are left fall into blocks of those that agree in a MinHash key (six values
   each, 100 keys: a pair at the threshold is in different blocks with a chance below 1e-8).
3. Within a block, cut into pages where it is large, signature trees find the links. A node
   holds the OR of its documents' shingle bitmaps and the range of their sizes; a pair of
   nodes is left out when no overlap that these allow can reach the threshold.

A document with fewer than five words has them all as its one shingle; without words, or with
a null text, it has none and links with nothing. Rows may repeat ids; each id counts once,
and rows with a null id take part in no group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airsentinel.llm.components import connected_components, joined
from airsentinel.llm.packed import pack, row_type, unpack
from airsentinel.llm.shingles import Words, hash_words, mix
from airsentinel.session import ensure_checkpoint_dir, ship_package
from airsentinel.sources.tables import read_table

#: Shingles whose hash is in the lower three eighths are compared in the first step.
SENT_BELOW = np.uint64(3 << 61)
KEYS, VALUES = 100, 6
#: Shingles of the documents of a page, and children of a tree node.
PAGE_SHINGLES = 1 << 18
FANOUT = 8
#: Bytes of a page's bitmaps, and pairs of tree nodes that are looked at together.
PAGE_BYTES = 1 << 25
NODE_PAIRS = 1 << 15
#: Parts of a batch's shingles that are sorted one after the other.
SORTED_APART = 4
_COUNTS = {"set_ids": "<i8", "shared": "<u4"}


def _sets(batch: pa.RecordBatch) -> Iterator[tuple[Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(words, text, shingle, set id of each text, set size of each text) for parts of a batch."""
    for part in hash_words(batch["text"].to_pylist(), lower=True, limit=1 << 18):
        text, runs = part.shingles()
        sizes = np.bincount(text, minlength=len(part.index))
        sums = np.zeros(len(runs) + 1, np.uint64)
        np.cumsum(mix(runs + np.uint64(1)), out=sums[1:])
        ends = np.cumsum(sizes)
        yield part, text, runs, mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)).view(np.int64), sizes


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, text, runs, ids, sizes in _sets(batch):
            sent = np.bincount(text[runs < SENT_BELOW], minlength=len(sizes))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(part.index.start, len(part.index)), pa.array(sizes), pa.array(ids),
                 pa.array(sent)], ["doc_id", "n_shingles", "set_id", "n_sent"])


def _scatter(partitions: int):
    """Send each set's chosen shingles to the partition of their hash.

    A shingle that several sets of a batch have is known to be shared: its owners are told
    at once (rows without shingles), and it goes on in one copy, owned by 0. So a shingle
    that very many documents have arrives once from each batch.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for _, text, hashes, ids, _ in _sets(batch):
                chosen = hashes < SENT_BELOW
                runs.append(hashes[chosen])
                owners.append(ids[text[chosen]])
            runs, owners = np.concatenate(runs), np.concatenate(owners)
            target = (mix(runs) % np.uint64(partitions)).astype(np.int32)
            told, rows = [np.zeros(0, np.int64)], []
            for group in range(SORTED_APART):  # so that only a part of the batch is sorted at once
                here = target % SORTED_APART == group
                knowing, packed = _by_target(runs[here], owners[here], partitions)
                told.append(knowing)
                rows += packed
            told, counts = np.unique(np.concatenate(told), return_counts=True)
            if len(told):
                rows.append((int(told[0]) % partitions, b"", told.tobytes(), counts.astype("<u4").tobytes()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    zip(*rows), (pa.int32(), pa.binary(), pa.binary(), pa.binary()))],
                    ["target", "runs", "owners", "counts"])
    return run


def _by_target(runs: np.ndarray, owners: np.ndarray, partitions: int) -> tuple[np.ndarray, list[tuple]]:
    """The owner of each shingle known to be shared, and rows that take the shingles to their partitions."""
    runs, owners, shared = _shared(runs, owners)
    first = shared & np.concatenate([[True], runs[1:] != runs[:-1]])[:len(runs)]
    told = owners[shared]
    runs, owners = (np.concatenate([runs[~shared], runs[first]]),
                    np.concatenate([owners[~shared], np.zeros(first.sum(), np.int64)]))
    target = (mix(runs) % np.uint64(partitions)).astype(np.int64)
    order = np.lexsort((owners, target))
    runs, owners, target = runs[order], owners[order], target[order]
    cuts = np.flatnonzero(np.diff(target)) + 1
    return told, [(int(t[0]), r.tobytes(), *_packed(o)) for t, r, o in
                  zip(np.split(target, cuts), np.split(runs, cuts), np.split(owners, cuts)) if len(t)]


def _packed(owners: np.ndarray) -> tuple[bytes, bytes]:
    new = np.flatnonzero(np.diff(owners, prepend=owners[0] + 1))
    return owners[new].tobytes(), np.diff(new, append=len(owners)).astype("<u4").tobytes()


def _shared(runs: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (shingle, owner) pairs in order, and whether another owner has the shingle."""
    order = np.lexsort((owners, runs))
    runs, owners = runs[order], owners[order]
    same = runs[1:] == runs[:-1]
    keep = np.ones(len(runs), bool)
    keep[1:] = ~(same & (owners[1:] == owners[:-1]))
    runs, owners = runs[keep], owners[keep]
    shared = np.zeros(len(runs), bool)
    same = runs[1:] == runs[:-1]
    shared[1:] |= same
    shared[:-1] |= same
    return runs, owners, shared


def _count_shared(partitions: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of the shingles that arrived here each set shares with another."""
    runs, owners, told, known = ([np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)],
                                 [np.zeros(0, np.int64)])
    for batch in batches:
        for r, o, c in zip(*(batch[name].to_pylist() for name in ("runs", "owners", "counts"))):
            ids, counts = np.frombuffer(o, np.int64), np.frombuffer(c, "<u4").astype(np.int64)
            if r:
                runs.append(np.frombuffer(r, np.uint64))
                owners.append(np.repeat(ids, counts))
            else:
                told.append(ids)
                known.append(counts)
    _, sets, shared = _shared(np.concatenate(runs), np.concatenate(owners))
    ids, counts = np.unique(sets[shared & (sets != 0)], return_counts=True)
    ids, counts = np.concatenate([ids, *told]), np.concatenate([counts, *known])
    yield from pack(partitions, ids, _COUNTS, {"set_ids": ids, "shared": counts})


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each set with the sum of its counts."""
    got = unpack(batches, _COUNTS)
    ids, back = np.unique(got["set_ids"], return_inverse=True)
    yield pa.RecordBatch.from_arrays(
        [pa.array(ids), pa.array(np.bincount(back, got["shared"], len(ids)).astype(np.int64))], ["set_id", "n_shared"])


def _set_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles and MinHash keys of each set."""
    rng = np.random.default_rng(9)
    factors = rng.integers(1, 1 << 62, (KEYS, VALUES), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for batch in batches:
        for _, text, runs, ids, sizes in _sets(batch):
            has = np.flatnonzero(sizes)
            if not len(has):
                continue
            starts = (np.cumsum(sizes) - sizes)[has]
            keys = np.empty((len(has), KEYS), np.uint64)
            for k, row in enumerate(factors):
                key = np.full(len(has), k, np.uint64)
                for factor in row:
                    key = mix(key + np.minimum.reduceat(runs * factor, starts))
                keys[:, k] = key
            offsets = np.concatenate([starts, [len(runs)]]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[has]), pa.ListArray.from_arrays(pa.array(offsets), pa.array(runs.view(np.int64))),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(has) + 1, dtype=np.int32) * KEYS),
                                          pa.array(keys.ravel().view(np.int64)))],
                ["set_id", "shingles", "keys"])


class _Tree:
    """Levels from the leaves up: bitmaps, smallest and largest size of the sets below each node."""

    def __init__(self, members: np.ndarray, bits: np.ndarray, sizes: np.ndarray):
        self.members = members
        self.levels = [(bits[members], sizes[members], sizes[members])]
        while len(self.levels[-1][0]) > 1:
            b, low, high = self.levels[-1]
            at = np.arange(0, len(b), FANOUT)
            self.levels.append((np.bitwise_or.reduceat(b, at, axis=0), np.minimum.reduceat(low, at),
                                np.maximum.reduceat(high, at)))

    def groups(self, group: np.ndarray) -> list[np.ndarray]:
        """By level, the one group that all sets below a node belong to, or -1."""
        levels = [group[self.members]]
        for _ in self.levels[1:]:
            at = np.arange(0, len(levels[-1]), FANOUT)
            low, high = (f.reduceat(levels[-1], at) for f in (np.minimum, np.maximum))
            levels.append(np.where(low == high, low, -1))
        return levels


def tree_links(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all sets that links between `left` and `right` connect, found by a
    walk down both trees.

    Bitmaps have one bit for each shingle that two sets at hand have, so the overlap of two
    leaves is exact. Pairs of nodes below which all sets are connected already are left out,
    so a large group of sets that all link takes no more steps than it needs to connect them.
    """
    sizes = np.array([len(s) for s in sets])
    shingles, numbers, owners = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    place = np.cumsum(owners > 1) - 1
    common = owners[numbers] > 1
    owner, numbers = np.repeat(np.arange(len(sets)), sizes)[common], place[numbers[common]]
    width = max(1, (int((owners > 1).sum()) + 63) // 64)
    bits = np.zeros((len(sets), width * 8), np.uint8)
    np.bitwise_or.at(bits, (owner, numbers >> 3), (1 << (numbers & 7)).astype(np.uint8))
    bits = bits.view(np.uint64)

    # Similar sets lie together when sorted by size and smallest shingle.
    by_size = lambda members: members[np.lexsort(([sets[i][0] for i in members], sizes[members]))]
    left, right = by_size(left), by_size(right)
    trees = _Tree(left, bits, sizes), _Tree(right, bits, sizes)
    group = np.arange(len(sets))
    known = [tree.groups(group) for tree in trees]
    links: list[tuple[int, int]] = []
    depth = max(len(t.levels) for t in trees) - 1
    waiting = [(depth, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while waiting:
        level, a, b = waiting.pop()
        at = [min(level, len(t.levels) - 1) for t in trees]
        (bits_a, low_a, high_a), (bits_b, low_b, high_b) = (t.levels[i] for t, i in zip(trees, at))
        one, other = known[0][at[0]][a], known[1][at[1]][b]
        fits = ((one != other) | (one < 0)) & (4 * high_a[a] >= 3 * low_b[b]) & (4 * high_b[b] >= 3 * low_a[a])
        a, b = a[fits], b[fits]
        kept = [np.zeros(0, bool)]
        rows = max(1, (1 << 20) // width)
        for i in range(0, len(a), rows):
            x, y = a[i:i + rows], b[i:i + rows]
            most = np.bitwise_count(bits_a[x] & bits_b[y]).sum(axis=1, dtype=np.int64)
            kept.append(7 * most >= 3 * (low_a[x] + low_b[y]))
        kept = np.concatenate(kept)
        a, b = a[kept], b[kept]
        if not len(a):
            continue
        if level == 0:
            found = _forest(list(zip(group[left[a]].tolist(), group[right[b]].tolist(), left[a].tolist(), right[b].tolist())))
            if found:
                links += [link for _, _, *link in found]
                nodes, roots = joined(*(np.array(side, np.int64) for side in list(zip(*found))[:2]))
                moved = np.arange(len(sets))
                moved[nodes] = roots
                group = moved[group]
                known = [tree.groups(group) for tree in trees]
            continue
        split = [level - 1 < len(t.levels) - 1 for t in trees]
        a, b = (n[:, None, None] * (FANOUT if s else 1) + np.arange(FANOUT if s else 1).reshape(shape)
                for n, s, shape in ((a, split[0], (-1, 1)), (b, split[1], (1, -1))))
        a, b = (n.ravel() for n in np.broadcast_arrays(a, b))
        inside = (a < len(trees[0].levels[min(level - 1, len(trees[0].levels) - 1)][0])) & (
            b < len(trees[1].levels[min(level - 1, len(trees[1].levels) - 1)][0]))
        a, b = a[inside], b[inside]
        near = np.argsort(-np.abs(a - b), kind="stable")  # the last ones are taken first
        a, b = a[near], b[near]
        waiting += [(level - 1, a[i:i + NODE_PAIRS], b[i:i + NODE_PAIRS]) for i in range(0, len(a), NODE_PAIRS)]
    return [tuple(link) for link in links]


def _forest(links: list[tuple]) -> list[tuple]:
    """Those of the links (one, other, ...) that suffice to connect what all of them connect."""
    parent: dict[int, int] = {}

    def root(i: int) -> int:
        while (up := parent.setdefault(i, i)) != i:
            parent[i] = i = parent[up]
        return i

    out = []
    for link in links:
        a, b = root(link[0]), root(link[1])
        if a != b:
            parent[a] = b
            out.append(link)
    return out


def _page_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within groups of rows of the same (block, low, high), which arrive together."""
    group, held = None, []

    def links() -> pa.RecordBatch:
        ids, pages, sets = zip(*held)
        sets = [np.array(s, np.int64).view(np.uint64) for s in sets]
        pages = np.array(pages)
        low, high = np.flatnonzero(pages == group[1]), np.flatnonzero(pages == group[2])
        found = tree_links(sets, low, high)
        return pa.RecordBatch.from_arrays([pa.array([ids[i] for i, _ in found], pa.int64()),
                                           pa.array([ids[j] for _, j in found], pa.int64())], ["a", "b"])

    for batch in batches:
        for block, low, high, set_id, page, shingles in zip(*(
                batch[c].to_pylist() if c != "shingles" else batch[c]
                for c in ("block", "low", "high", "set_id", "page", "shingles"))):
            if (block, low, high) != group:
                if len(held) > 1:
                    yield links()
                group, held = (block, low, high), []
            held.append((set_id, page, shingles.values.to_numpy()))
    if len(held) > 1:
        yield links()


def shingle_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: doc_id, n_shingles, and component_id, the smallest id that links reach."""
    spark = docs.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    documents = texts.mapInArrow(_documents, "doc_id long, n_shingles long, set_id long, n_sent long").checkpoint()

    shared = (texts.select("text").mapInArrow(_scatter(partitions), "target int, runs binary, owners binary, counts binary")
              .repartitionById(partitions, "target").mapInArrow(partial(_count_shared, partitions), row_type(_COUNTS))
              .repartitionById(partitions, "target").mapInArrow(_add_up, "set_id long, n_shared long"))
    sets = documents.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("n_sent").alias("n_sent"))
    likely = (sets.join(shared, "set_id", "left")
              .where(F.coalesce("n_shared", F.lit(0)) >= F.col("n_sent") - F.floor(F.col("n_shingles") / 4))
              .select("doc_id"))
    keyed = (texts.join(likely, "doc_id", "left_semi").select("text")
             .mapInArrow(_set_keys, "set_id long, shingles array<long>, keys array<long>")
             .dropDuplicates(["set_id"]).checkpoint())

    keys = keyed.select("set_id", F.explode("keys").alias("key"))
    firsts = keys.groupBy("key").agg(F.min("set_id").alias("a"), F.max("set_id").alias("last")).where("a < last")
    blocks = connected_components(keys.join(firsts, "key").select("a", F.col("set_id").alias("b")))
    blocks = blocks.select(F.col("node").alias("set_id"), F.col("root").alias("block"))
    members = keyed.select("set_id", "shingles").join(blocks, "set_id")
    # Pages hold so many shingles, and so many sets, that their bitmaps stay small.
    pages = (members.groupBy("block").agg(F.sum(F.size("shingles")).alias("total"), F.count(F.lit(1)).alias("sets"))
             .select("block", F.ceil(F.greatest(F.col("total") / PAGE_SHINGLES, F.sqrt(
                 F.col("total") * F.col("sets") / (8 * PAGE_BYTES)))).cast("int").alias("n_pages")))
    paged = (members.join(pages, "block").withColumn("page", F.pmod(F.xxhash64("set_id"), "n_pages").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_pages") - 1)))
             .select("block", F.least("page", "other").alias("low"), F.greatest("page", "other").alias("high"),
                     "set_id", "page", "shingles"))
    links = (paged.repartition(partitions, "block", "low", "high").sortWithinPartitions("block", "low", "high")
             .mapInArrow(_page_links, "a long, b long"))
    roots = connected_components(links).select(F.col("node").alias("set_id"), "root")

    grouped = documents.join(roots, "set_id", "left").withColumn("root", F.when(
        F.col("n_shingles") > 0, F.coalesce("root", "set_id")))
    smallest = grouped.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return (grouped.join(smallest, "root", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the stored documents."""
    return shingle_components(read_table(spark, tables_dir, "documents"))
