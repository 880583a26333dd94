"""A compact Hierarchical Temporal Memory (HTM) sequence model for one device, in NumPy.

The model follows the published HTM algorithms:

* spatial pooling (Cui, Ahmad and Hawkins, 2017): each of 2,048 columns watches a random
  80% of the input bits; the 40 columns with the most connected synapses on active bits
  win and learn;
* temporal memory (Hawkins and Ahmad, 2016): four cells per column; distal segments
  predict cells; a column without a predicted cell bursts, and learning grows synapses
  from the previous winner cells;
* raw anomaly score (Ahmad et al., 2017): share of active columns that were not predicted;
* a softmax classifier over measurement buckets (Cui et al., 2016) gives the most probable
  next measurement.

Permanences are small integers (units of 0.0001 in the pooler, 0.01 in the temporal
memory), ties go to the lower index and every random draw comes from one seeded
generator, so a model's results depend only on its own rows. `to_bytes`/`from_bytes`
round-trip the whole model, including the generator, so a stream can stop and resume
with identical results.
"""

from __future__ import annotations

import io
import json
import zlib
from dataclasses import asdict, dataclass
from functools import cached_property, lru_cache

import numpy as np

from airsentinel.model import compiled

try:
    import zstandard
except ImportError:
    zstandard = None

#: Fewer rows than this are not worth moving a model into the process with the compiled steps.
FEW_ROWS = 32

# First byte of a model's byte form: how the arrays after it are compressed.
_ZSTD, _DEFLATE = b"Z", b"D"


def _compress(raw: bytes) -> bytes:
    """Streaming state is rewritten for every device a micro-batch touches, so the codec
    favours speed: zstd at level 3 (zlib at level 1 where zstd is not installed)."""
    if zstandard is not None:
        return _ZSTD + zstandard.ZstdCompressor(level=3).compress(raw)
    return _DEFLATE + zlib.compress(raw, 1)


def _decompress(blob: bytes) -> bytes:
    codec, body = blob[:1], blob[1:]
    if codec == _ZSTD:
        if zstandard is None:
            raise RuntimeError("this model state is zstd-compressed; install zstandard to read it")
        return zstandard.ZstdDecompressor().decompress(body)
    if codec == _DEFLATE:
        return zlib.decompress(body)
    raise ValueError("not a model state")


@dataclass(frozen=True)
class HtmSettings:
    seed: int = 42
    # Encoders: a season ring of 124 bits, then 151 measurement bits (51 set).
    season_bits: int = 124
    season_width: int = 31
    # A ring for the time of day may follow the season's; without bits, a ring is left out.
    day_bits: int = 0
    day_width: int = 21
    measurement_bits: int = 151
    measurement_width: int = 51
    # Spatial pooler.
    columns: int = 2048
    active_columns: int = 40
    potential_pct: float = 0.8
    sp_connected: int = 1000   # 0.1
    sp_increment: int = 1      # 0.0001
    sp_decrement: int = 5      # 0.0005
    sp_max: int = 10000        # 1.0
    # Temporal memory.
    cells_per_column: int = 4
    max_new_synapses: int = 20
    tm_initial: int = 21       # 0.21
    tm_increment: int = 10     # 0.1
    tm_decrement: int = 10     # 0.1
    tm_connected: int = 50     # 0.5
    tm_max: int = 100          # 1.0
    matching_threshold: int = 9
    activation_threshold: int = 12
    max_segments_per_cell: int = 128
    max_synapses_per_segment: int = 32
    # Classifier.
    buckets: int = 101
    learning_rate: float = 0.1
    value_weight: float = 0.3

    @property
    def input_size(self) -> int:
        return self.season_bits + self.day_bits + self.measurement_bits

    @property
    def cells(self) -> int:
        return self.columns * self.cells_per_column


def input_bits(s: HtmSettings, bucket: int, centre: int) -> np.ndarray:
    """Active input bits: the season run around `centre`, then the measurement run."""
    half = s.season_width // 2
    season = np.sort((centre + np.arange(-half, half + 1)) % s.season_bits)
    meas = s.season_bits + bucket + np.arange(s.measurement_width)
    return np.concatenate([season, meas]).astype(np.int64)


@lru_cache(maxsize=4)
def _initial_pooler(s: HtmSettings) -> tuple[np.ndarray, np.ndarray]:
    """Initial pooler permanences (column x input, int16) and potential pools.

    Every device starts from the same pooler, so it is built once per worker process.
    About half of each pool starts connected.
    """
    rng = np.random.default_rng(s.seed)
    n_pot = int(round(s.potential_pct * s.input_size))
    order = np.argsort(rng.random((s.columns, s.input_size)), axis=1)
    potential = np.zeros((s.columns, s.input_size), dtype=bool)
    np.put_along_axis(potential, order[:, :n_pot], True, axis=1)
    perms = rng.integers(s.sp_connected - 500, s.sp_connected + 500,
                         size=(s.columns, s.input_size), dtype=np.int16)
    perms = np.where(potential, perms, 0).astype(np.int16)
    perms.setflags(write=False)
    potential.setflags(write=False)
    return perms, potential


def _connected_below(s: HtmSettings, perm: np.ndarray) -> np.ndarray:
    """Per input bit, and one past the last, each column's connected synapses on the bits before it."""
    below = np.zeros((s.input_size + 1, s.columns), dtype=np.int16)
    np.cumsum((perm >= s.sp_connected).T, axis=0, dtype=np.int16, out=below[1:])
    return below


@lru_cache(maxsize=4)
def _initial_counts(s: HtmSettings) -> np.ndarray:
    below = _connected_below(s, _initial_pooler(s)[0])
    below.setflags(write=False)
    return below


@lru_cache(maxsize=4)
def _highest_permanences(s: HtmSettings) -> np.ndarray:
    """The highest permanence of each column's synapses: 0 on bits outside its pool."""
    highest = np.where(_initial_pooler(s)[1], s.sp_max, 0).astype(np.int16)
    highest.setflags(write=False)
    return highest


def _ring_runs(centre: int, bits: int, width: int, first: int) -> list[tuple[int, int]]:
    """The run around `centre` on a ring whose bits begin at `first`, split in two where it wraps."""
    lo, hi = first + centre - width // 2, first + centre + width // 2 + 1
    if lo < first:
        return [(first, hi), (lo + bits, first + bits)]
    if hi > first + bits:
        return [(lo, first + bits), (first, hi - bits)]
    return [(lo, hi)]


def input_runs(s: HtmSettings, bucket: int, centre: int) -> list[tuple[int, int]]:
    """The active input bits as [start, stop) runs: season, time of day (if encoded), measurement.

    `centre` is the place on the season's ring; with a ring for the time of day, the place on that
    one times the size of the season's is added.
    """
    day, season = divmod(centre, s.season_bits) if s.season_bits else (centre, 0)
    runs = _ring_runs(season, s.season_bits, s.season_width, 0) if s.season_bits else []
    if s.day_bits:
        runs += _ring_runs(day, s.day_bits, s.day_width, s.season_bits)
    start = s.season_bits + s.day_bits + bucket
    return runs + [(start, start + s.measurement_width)]


def _sorted_unique(a: np.ndarray) -> np.ndarray:
    """np.unique for the small arrays of one step, without its general-purpose overhead."""
    a = np.sort(a)
    if a.size > 1:
        a = a[np.concatenate(([True], a[1:] != a[:-1]))]
    return a


def _clamp(a: np.ndarray, highest: np.ndarray) -> None:
    """Bring `a` between 0 and `highest` in place. Bounds of the same shape are several times
    faster than single numbers."""
    np.maximum(a, np.zeros(a.shape, a.dtype), out=a)
    np.minimum(a, highest, out=a)


def _row_counts(flags: np.ndarray) -> np.ndarray:
    """How many flags of each row are set."""
    if flags.shape[1] == 32:
        return np.bitwise_count(np.packbits(flags, axis=None).view(np.uint32))
    return np.count_nonzero(flags, axis=1)


def _distinct(a: np.ndarray) -> np.ndarray:
    """The different values of a sorted array."""
    return a.take(_group_starts(a))


def _group_starts(sorted_keys: np.ndarray) -> np.ndarray:
    """Index of the first entry of each run of equal keys in a sorted array."""
    starts = np.ones(sorted_keys.size, dtype=bool)
    np.not_equal(sorted_keys[1:], sorted_keys[:-1], out=starts[1:])
    return starts.nonzero()[0]


class SpatialPooler:
    """Permanences per column (columns x inputs) for learning, and for overlaps the number of
    connected synapses on the input bits before each bit (inputs + 1 x columns). Encodings set
    a few runs of consecutive bits, so an overlap is a few differences of rows. Learning changes
    the counts only where a permanence crosses the threshold, which becomes rare; until it
    happens, equal inputs have the same winners."""

    def __init__(self, s: HtmSettings):
        self.s = s
        init, _ = _initial_pooler(s)
        self._highest = _highest_permanences(s)
        self._tiebreak = np.arange(s.columns - 1, -1, -1, dtype=np.int32)
        self.perm = init.copy()
        self.below = _initial_counts(s).copy()
        self._winners: dict[tuple, np.ndarray] = {}

    @cached_property
    def below(self) -> np.ndarray:
        # After `load`, only counted when needed: the compiled steps count for themselves.
        return _connected_below(self.s, self.perm)

    def _winning(self, runs: list[tuple[int, int]]) -> np.ndarray:
        s = self.s
        overlap = np.zeros(s.columns, dtype=np.int16)
        for a, b in runs:
            overlap += self.below[b]
            overlap -= self.below[a]
        # Highest overlap wins; ties go to the lower column index.
        rank = overlap.astype(np.int32)
        rank *= s.columns
        rank += self._tiebreak
        best = np.partition(rank, -s.active_columns)[-s.active_columns:]
        return np.sort(s.columns - 1 - best % s.columns).astype(np.int64)

    def compute(self, runs: list[tuple[int, int]]) -> np.ndarray:
        """Winning columns (sorted) for the input bits given as [start, stop) runs."""
        s = self.s
        key = tuple(runs)
        winners = self._winners.get(key)
        if winners is None:
            winners = self._winners[key] = self._winning(runs)
        delta = np.full(s.input_size, -s.sp_decrement, dtype=np.int16)
        for a, b in runs:
            delta[a:b] = s.sp_increment
        sub = self.perm.take(winners, axis=0)
        before = sub >= s.sp_connected
        sub += delta
        # Bits outside a column's pool have 0 as their highest permanence, so they stay there.
        _clamp(sub, self._highest.take(winners, axis=0))
        self.perm[winners] = sub
        after = sub >= s.sp_connected
        before ^= after
        if before.any():
            rows = _distinct(before.reshape(-1).nonzero()[0] // s.input_size)
            self.below[1:, winners.take(rows)] = after.take(rows, axis=0).cumsum(axis=1, dtype=np.int16).T
            self._winners.clear()
        return winners

    def state(self) -> dict:
        init, _ = _initial_pooler(self.s)
        return {"sp_delta": (self.perm - init).astype(np.int16)}

    def load(self, arrays: dict) -> None:
        init, _ = _initial_pooler(self.s)
        self.perm = (init + arrays["sp_delta"]).astype(np.int16)
        self.__dict__.pop("below", None)
        self._winners.clear()


class TemporalMemory:
    """Cells, segments and synapses in flat arrays, and a table of each cell's segments.

    A step needs segment activity only on the cells of its own active columns: whether a
    column was predicted, which segments learn, and the best matching segment of a
    bursting column. So each step counts, for just those segments, their synapses to the
    previous step's active cells. With `track_predictions`, the model also keeps an index
    from presynaptic cell to synapse and finds after each step the active segments of all
    cells, which gives all predicted columns for the next step.

    Synapses are kept in the smallest integers that hold them; an empty slot has the number
    of cells as its presynaptic cell, which is never active, and permanence 0.
    """

    def __init__(self, s: HtmSettings, rng: np.random.Generator, track_predictions: bool = False):
        self.s = s
        self.rng = rng
        self.track = track_predictions
        # Lookup from cell to its index among a step's candidates (-1: none), reset after use.
        self._where = np.full(s.cells + 1, -1, dtype=np.int64)
        # Whether each cell was active in the previous step; the last entry is for empty slots.
        self._live = np.zeros(s.cells + 1, dtype=bool)
        self.nseg = 0
        self._alloc(256)
        self.cell_segments = np.zeros(s.cells, dtype=np.int32)
        self.cell_table = np.full((s.cells, 8), -1, dtype=np.int32)
        self.prev_active = np.zeros(0, dtype=np.int64)
        self.prev_winners = np.zeros(0, dtype=np.int64)
        if self.track:
            self._rebuild_index()
            self._compute_activity(self.prev_active)

    def _build_cell_table(self) -> None:
        """Each cell's segment ids in creation order, one row per cell (-1: empty slot)."""
        n = self.nseg
        width = max(8, int(self.cell_segments.max()) if n else 0)
        table = np.full((self.s.cells, width), -1, dtype=np.int32)
        if n:
            cells = self.seg_cell[:n]
            keys = cells.astype(np.uint16) if self.s.cells <= 1 << 16 else cells
            order = np.argsort(keys, kind="stable")
            by_cell = cells[order]
            slot = np.arange(n) - np.searchsorted(by_cell, by_cell, side="left")
            table[by_cell, slot] = order
        self.cell_table = table

    def _column_activity(self, columns: np.ndarray):
        """Segments with enough synapses to the previous active cells to match or to be active, of
        the cells of `columns` and in their order: ids, counts of potential and of connected
        synapses to those cells, and by synapse whether its cell was active and its permanence."""
        s = self.s
        block = self.cell_table.reshape(s.columns, -1).take(columns, axis=0)
        segs = block[block >= 0]
        # All cell ids are valid; with "wrap", take does not check them first.
        live = self._live.take(self.syn_pre.take(segs, axis=0), mode="wrap")
        near = (_row_counts(live) >= min(s.matching_threshold, s.activation_threshold)).nonzero()[0]
        segs, live = segs.take(near).astype(np.int64), live.take(near, axis=0)
        perm = self.syn_perm.take(segs, axis=0)
        pot = _row_counts(live & (perm > 0)).astype(np.int64)
        return segs, pot, _row_counts(live & (perm >= s.tm_connected)), live, perm

    def predicted(self) -> np.ndarray:
        """Columns predicted for the next step: those with an active segment."""
        if self.track:
            return self.predicted_columns
        s, n = self.s, self.nseg
        act = _row_counts((self.syn_perm[:n] >= s.tm_connected) & self._live.take(self.syn_pre[:n]))
        return _sorted_unique(self.seg_cell[:n][act >= s.activation_threshold] // s.cells_per_column
                              ).astype(np.int64)

    # storage -------------------------------------------------------------------------
    def _alloc(self, cap: int) -> None:
        syn = self.s.max_synapses_per_segment
        old = self.nseg
        seg_cell = np.zeros(cap, dtype=np.int32)
        syn_pre = np.full((cap, syn), self.s.cells, dtype=np.min_scalar_type(self.s.cells))
        syn_perm = np.zeros((cap, syn), dtype=np.min_scalar_type(-self.s.tm_max - self.s.tm_increment))
        syn_used = np.zeros(cap, dtype=np.int32)
        if old:
            seg_cell[:old] = self.seg_cell[:old]
            syn_pre[:old] = self.syn_pre[:old]
            syn_perm[:old] = self.syn_perm[:old]
            syn_used[:old] = self.syn_used[:old]
        self.seg_cell, self.syn_pre, self.syn_perm, self.syn_used = seg_cell, syn_pre, syn_perm, syn_used

    def _rebuild_index(self) -> None:
        flat_pre = self.syn_pre[: self.nseg].reshape(-1)
        ids = np.nonzero(flat_pre < self.s.cells)[0]
        pre = flat_pre[ids]
        # Cell ids fit in 16 bits for the usual sizes, where NumPy's stable sort is a radix sort.
        keys = pre.astype(np.uint16) if self.s.cells <= 1 << 16 else pre
        order = np.argsort(keys, kind="stable")
        self.index_ids = ids[order].astype(np.int64)
        self.index_ptr = np.searchsorted(pre[order], np.arange(self.s.cells + 1)).astype(np.int64)
        self.pending_pre: list[np.ndarray] = []
        self.pending_ids: list[np.ndarray] = []
        self.pending_n = 0

    def _merge_pending(self) -> None:
        """Move the synapses grown since the last merge into the index. Synapses are only
        ever added, so each new one is inserted at the end of its presynaptic cell's range:
        one linear pass instead of re-sorting the whole index."""
        pre = np.concatenate(self.pending_pre)
        ids = np.concatenate(self.pending_ids)
        order = np.argsort(pre, kind="stable")
        pre, ids = pre[order], ids[order]
        self.index_ids = np.insert(self.index_ids, self.index_ptr[pre + 1], ids)
        added = np.bincount(pre, minlength=self.s.cells)
        self.index_ptr[1:] += np.cumsum(added)
        self.pending_pre, self.pending_ids = [], []
        self.pending_n = 0

    def _synapses_of(self, cells: np.ndarray) -> np.ndarray:
        starts = self.index_ptr[cells]
        lens = self.index_ptr[cells + 1] - starts
        total = int(lens.sum())
        if total:
            offsets = np.repeat(starts - np.cumsum(lens) + lens, lens)
            base = self.index_ids[offsets + np.arange(total)]
        else:
            base = np.zeros(0, dtype=np.int64)
        if self.pending_n:
            mask = np.zeros(self.s.cells, dtype=bool)
            mask[cells] = True
            pre = np.concatenate(self.pending_pre)
            ids = np.concatenate(self.pending_ids)
            self.pending_pre, self.pending_ids = [pre], [ids]
            base = np.concatenate([base, ids[mask[pre]]])
        return base

    # activity ------------------------------------------------------------------------
    def _compute_activity(self, active_cells: np.ndarray) -> None:
        """Columns with a segment that the active cells make active."""
        s = self.s
        ids = self._synapses_of(active_cells) if active_cells.size else np.zeros(0, np.int64)
        connected = ids[self.syn_perm.reshape(-1).take(ids) >= s.tm_connected]
        act = np.bincount(connected // s.max_synapses_per_segment)
        predicted = np.zeros(s.columns, dtype=bool)
        predicted[self.seg_cell[np.flatnonzero(act >= s.activation_threshold)] // s.cells_per_column] = True
        self.predicted_columns = np.flatnonzero(predicted)

    # learning ------------------------------------------------------------------------
    def _reinforce(self, segs: np.ndarray, live: np.ndarray, perm: np.ndarray) -> None:
        """Strengthen the synapses to cells that were active and weaken the others."""
        s = self.s
        delta = live.astype(perm.dtype)
        delta *= s.tm_increment + s.tm_decrement
        delta -= s.tm_decrement
        delta += perm
        _clamp(delta, np.full_like(delta, s.tm_max))
        self.syn_perm[segs] = delta

    def _grow(self, segs: np.ndarray, desired: np.ndarray, candidates: np.ndarray) -> None:
        """Grow synapses from a random choice of `candidates` (sorted, unique cells) on each
        segment, up to its desired count, its free slots and the candidates it lacks."""
        if segs.size == 0 or candidates.size == 0:
            return
        s = self.s
        # Only segments that want more synapses and have room for them take part.
        used = self.syn_used.take(segs)
        wants = ((desired > 0) & (used < s.max_synapses_per_segment)).nonzero()[0]
        if wants.size == 0:
            return
        segs, desired, used = segs.take(wants), desired.take(wants), used.take(wants)
        k, m = segs.size, candidates.size
        # Index of each presynaptic cell among the candidates (-1: not one, or an empty slot).
        where = self._where
        where[candidates] = np.arange(m)
        pos = where.take(self.syn_pre.take(segs, axis=0), mode="wrap")
        where[candidates] = -1
        present = pos >= 0
        n = np.minimum(desired, np.minimum(s.max_synapses_per_segment - used, m - _row_counts(present).astype(np.int64)))
        keys = self.rng.random((k, m))
        pos += np.arange(0, k * m, m)[:, None]
        keys.reshape(-1)[pos[present]] = 2.0
        order = keys.argsort(axis=1)
        rows, rank = (np.arange(m) < n[:, None]).nonzero()
        if rows.size == 0:
            return
        chosen = candidates.take(order.reshape(-1).take(rows * m + rank))
        synapses = (segs * s.max_synapses_per_segment + used).take(rows) + rank
        self.syn_pre.reshape(-1)[synapses] = chosen
        self.syn_perm.reshape(-1)[synapses] = s.tm_initial
        self.syn_used[segs] = used + n
        if self.track:
            self.pending_pre.append(chosen.astype(np.int64))
            self.pending_ids.append(synapses)
            self.pending_n += rows.size
            if self.pending_n > 2048:
                self._merge_pending()

    def _new_segments(self, cells: np.ndarray) -> np.ndarray:
        cells = cells[self.cell_segments[cells] < self.s.max_segments_per_cell]
        if cells.size == 0:
            return np.zeros(0, dtype=np.int64)
        need = self.nseg + cells.size
        if need > self.seg_cell.size:
            self._alloc(max(need, 2 * self.seg_cell.size))
        ids = np.arange(self.nseg, need, dtype=np.int64)
        slot = self.cell_segments[cells]
        width = self.cell_table.shape[1]
        if int(slot.max()) >= width:
            wider = np.full((self.s.cells, min(2 * width, self.s.max_segments_per_cell)), -1, dtype=np.int32)
            wider[:, :width] = self.cell_table
            self.cell_table = wider
        self.cell_table[cells, slot] = ids
        self.seg_cell[ids] = cells
        self.cell_segments[cells] += 1
        self.nseg = need
        return ids

    # one step ------------------------------------------------------------------------
    def _burst(self, columns: np.ndarray, segs: np.ndarray, seg_columns: np.ndarray, pot: np.ndarray):
        """For columns that no segment predicted: the places in `segs` of their best matching
        segments, by column, and for columns without one the cells that get a new segment."""
        s = self.s
        cpc = s.cells_per_column
        waiting = np.zeros(s.columns, dtype=bool)
        waiting[columns] = True
        best = (waiting.take(seg_columns) & (pot >= s.matching_threshold)).nonzero()[0]
        if best.size:
            # `segs` comes by column. The most synapses win; ties go to the oldest segment.
            of = seg_columns.take(best)
            rank = pot.take(best) * self.nseg - segs.take(best)
            rank *= best.size
            rank += np.arange(best.size)
            best = best.take(np.maximum.reduceat(rank, _group_starts(of)) % best.size)
            waiting[of] = False
        fresh = columns[waiting.take(columns)]
        if fresh.size:
            fresh = fresh * cpc + self.cell_segments.reshape(-1, cpc).take(fresh, axis=0).argmin(axis=1)
        return best, fresh

    def compute(self, columns: np.ndarray) -> tuple[np.ndarray, float]:
        """Activate `columns` (sorted), learn, and predict. Returns (active cells, score)."""
        s = self.s
        cpc = s.cells_per_column
        segs, pot, act, live, perm = self._column_activity(columns)
        cells = self.seg_cell.take(segs)
        learning = (act >= s.activation_threshold).nonzero()[0]
        active_cells = winners = _distinct(cells.take(learning)).astype(np.int64)
        predicted = _distinct(active_cells // cpc)
        score = (columns.size - predicted.size) / columns.size if columns.size else 0.0

        # Of the active segments, those short of synapses grow in the order of their ids.
        growing = learning[pot.take(learning) < s.max_new_synapses]
        if growing.size > 1:
            growing = growing[segs.take(growing).argsort()]
        fresh = np.zeros(0, dtype=np.int64)
        if predicted.size < columns.size:
            unpredicted = np.ones(s.columns, dtype=bool)
            unpredicted[predicted] = False
            burst = columns[unpredicted.take(columns)]
            best, fresh = self._burst(burst, segs, cells // cpc, pot)
            burst_cells = (burst[:, None] * cpc + np.arange(cpc)).reshape(-1)
            active_cells = np.concatenate([active_cells, burst_cells])
            active_cells.sort()
            winners = np.concatenate([winners, cells.take(best), fresh])
            winners.sort()
            learning, growing = np.concatenate([learning, best]), np.concatenate([growing, best])

        self._reinforce(segs.take(learning), live.take(learning, axis=0), perm.take(learning, axis=0))
        if self.prev_winners.size and (growing.size or fresh.size):
            new = self._new_segments(fresh)
            self._grow(np.concatenate([segs.take(growing), new]),
                       s.max_new_synapses - np.concatenate([pot.take(growing), np.zeros(new.size, dtype=np.int64)]),
                       self.prev_winners)

        self._set_active(active_cells)
        self.prev_winners = winners
        if self.track:
            self._compute_activity(active_cells)
        return active_cells, float(score)

    def _set_active(self, cells: np.ndarray) -> None:
        self._live[self.prev_active] = False
        self._live[cells] = True
        self.prev_active = cells

    def state(self) -> dict:
        n = self.nseg
        pre = self.syn_pre[:n].astype(np.int32)
        return {
            "tm_seg_cell": self.seg_cell[:n], "tm_syn_pre": np.where(pre < self.s.cells, pre, -1),
            "tm_syn_perm": self.syn_perm[:n].astype(np.int16), "tm_syn_used": self.syn_used[:n],
            "tm_prev_active": self.prev_active, "tm_prev_winners": self.prev_winners,
        }

    def load(self, a: dict) -> None:
        n = int(a["tm_seg_cell"].size)
        self.nseg = 0
        self._alloc(max(256, n))
        self.nseg = n
        self.seg_cell[:n] = a["tm_seg_cell"]
        self.syn_pre[:n] = np.where(a["tm_syn_pre"] < 0, self.s.cells, a["tm_syn_pre"])
        self.syn_perm[:n] = a["tm_syn_perm"]
        self.syn_used[:n] = a["tm_syn_used"]
        self.cell_segments = np.bincount(self.seg_cell[:n], minlength=self.s.cells).astype(np.int32)
        self._build_cell_table()
        self._set_active(a["tm_prev_active"].astype(np.int64))
        self.prev_winners = a["tm_prev_winners"].astype(np.int64)
        if self.track:
            self._rebuild_index()
            self._compute_activity(self.prev_active)


class Classifier:
    """Softmax over measurement buckets, trained on the previous step's active cells."""

    def __init__(self, s: HtmSettings):
        self.s = s
        self.weights = np.zeros((s.cells, s.buckets), dtype=np.float32)
        self.values = np.zeros(s.buckets, dtype=np.float64)
        self.seen = np.zeros(s.buckets, dtype=bool)
        self.prev_cells = np.zeros(0, dtype=np.int64)
        self.has_prev = False
        # Weights of prev_cells and their sum: the weights do not change between the step that
        # reads them for its forecast and the next step's update, so both are reused.
        self.prev_weights: np.ndarray | None = None
        self.prev_sum: np.ndarray | None = None

    @staticmethod
    def _softmax(x: np.ndarray) -> np.ndarray:
        e = np.exp(x - x.max())
        return e / e.sum()

    def compute(self, cells: np.ndarray, bucket: int, value: float) -> float:
        s = self.s
        if self.has_prev and self.prev_cells.size:
            if self.prev_sum is None:
                self.prev_weights = self.weights.take(self.prev_cells, axis=0)
                self.prev_sum = self.prev_weights.sum(axis=0, dtype=np.float64)
            p = self._softmax(self.prev_sum)
            err = -p
            err[bucket] += 1.0
            self.prev_weights += (s.learning_rate * err).astype(np.float32)
            self.weights[self.prev_cells] = self.prev_weights
        if self.seen[bucket]:
            self.values[bucket] = (1 - s.value_weight) * self.values[bucket] + s.value_weight * value
        else:
            self.values[bucket] = value
            self.seen[bucket] = True
        self.prev_weights = self.weights.take(cells, axis=0)
        self.prev_sum = self.prev_weights.sum(axis=0, dtype=np.float64)
        self.prev_cells = cells
        self.has_prev = True
        return float(self.values[np.where(self.seen, self.prev_sum, -np.inf).argmax()])

    def state(self) -> dict:
        fired = np.nonzero(self.weights.any(axis=1))[0]
        return {"clf_rows": fired, "clf_weights": self.weights[fired], "clf_values": self.values,
                "clf_seen": self.seen, "clf_prev": self.prev_cells,
                "clf_has_prev": np.array([self.has_prev])}

    def load(self, a: dict) -> None:
        self.weights[:] = 0
        self.weights[a["clf_rows"]] = a["clf_weights"]
        self.values = a["clf_values"].astype(np.float64)
        self.seen = a["clf_seen"].astype(bool)
        self.prev_cells = a["clf_prev"].astype(np.int64)
        self.has_prev = bool(a["clf_has_prev"][0])
        self.prev_sum = None


class HtmModel:
    """One device's model: `step(bucket, centre, value) -> (forecast, raw anomaly)`.

    `track_predictions` keeps every column's prediction up to date after each step, which
    `step_detail` reports; scoring does not need it and runs faster without it. Results
    are the same either way.
    """

    kind = "htm"

    def __init__(self, settings: HtmSettings | None = None, track_predictions: bool = False):
        self.s = settings or HtmSettings()
        self.rng = np.random.default_rng(self.s.seed)
        self.sp = SpatialPooler(self.s)
        self.tm = TemporalMemory(self.s, self.rng, track_predictions)
        self.clf = Classifier(self.s)
        # The process with the compiled steps that has this model's latest state, if any.
        self._away: compiled.CompiledSteps | None = None

    def run(self, buckets: np.ndarray, centres: np.ndarray, values: np.ndarray, stages: int = 0) -> list[np.ndarray]:
        """Steps over many rows: forecasts and raw anomalies.

        With stages 1, also the active columns of all rows, where each row's active cells end and
        the cells; with stages 2, also where its predicted columns end and these columns.
        """
        steps = self._away or self._compiled(len(values))
        if steps is not None:
            if not steps.holds(self):
                steps.load(self, self.s, _initial_pooler(self.s)[0], _highest_permanences(self.s), self._sent())
                self._away = steps
            return steps.run(buckets, centres, values, stages)
        rows = []
        for bucket, centre, value in zip(buckets.tolist(), centres.tolist(), values.tolist()):
            rows.append((*self.step_stages(bucket, centre, value), *([self.tm.predicted()] if stages > 1 else [])))
        forecasts, scores, *found = zip(*rows) if rows else [()] * (4 + (stages > 1))
        out = [np.array(forecasts, np.float64), np.array(scores, np.float64)]
        join = lambda parts: np.concatenate([np.zeros(0, np.int32), *parts]).astype(np.int32)
        if stages:
            out.append(join(found[0]))
            for lists in found[1:]:
                out += [np.cumsum([len(part) for part in lists], dtype=np.int32), join(lists)]
        return out

    def _compiled(self, rows: int) -> compiled.CompiledSteps | None:
        s = self.s
        fits = (not self.tm.track and s.max_synapses_per_segment == 32 and self.tm.syn_perm.dtype == np.int8
                and s.cells < 1 << 16 and s.active_columns * s.cells_per_column < 1 << 10)
        return compiled.steps() if fits and rows >= FEW_ROWS else None

    def _sent(self) -> dict[str, np.ndarray]:
        """The state as the compiled steps take it; without permanences, the pooler is a new one."""
        tm, n, random = self.tm, self.tm.nseg, self.rng.bit_generator.state["state"]
        words = [half for number in (random["state"], random["inc"]) for half in (number >> 64, number & (1 << 64) - 1)]
        clf = self.clf.state()
        fresh = not n and not self.clf.has_prev
        return {"random": np.array([*words, self.clf.has_prev], np.uint64), "perm": self.sp.perm[:0 if fresh else None],
                "seg_cell": tm.seg_cell[:n], "syn_pre": tm.syn_pre[:n], "syn_perm": tm.syn_perm[:n],
                "syn_used": tm.syn_used[:n], "active": tm.prev_active, "winners": tm.prev_winners, **clf}

    def _arrays(self) -> dict[str, np.ndarray]:
        """The state as it is stored; the generator's goes into `rng`."""
        if self._away is None:
            return {**self.sp.state(), **self.tm.state(), **self.clf.state()}
        got = self._away.state()
        high, low, step_high, step_low, has_prev = got["random"].tolist()
        self.rng.bit_generator.state = {**self.rng.bit_generator.state, "state": {
            "state": high << 64 | low, "inc": step_high << 64 | step_low}}
        s, active = self.s, got["active"].astype(np.int64)
        pre = got["syn_pre"].reshape(-1, s.max_synapses_per_segment).astype(np.int32)
        return {
            "sp_delta": got["perm"].reshape(s.columns, s.input_size) - _initial_pooler(s)[0],
            "tm_seg_cell": got["seg_cell"], "tm_syn_pre": np.where(pre < s.cells, pre, -1),
            "tm_syn_perm": got["syn_perm"].reshape(pre.shape).astype(np.int16), "tm_syn_used": got["syn_used"],
            "tm_prev_active": active, "tm_prev_winners": got["winners"].astype(np.int64),
            "clf_rows": got["clf_rows"].astype(np.int64), "clf_weights": got["clf_weights"].reshape(-1, s.buckets),
            "clf_values": got["clf_values"], "clf_seen": got["clf_seen"], "clf_prev": active,
            "clf_has_prev": np.array([bool(has_prev)])}

    def _load(self, arrays: dict[str, np.ndarray]) -> None:
        self.sp.load(arrays)
        self.tm.load(arrays)
        self.clf.load(arrays)

    def settle(self) -> None:
        """Take the state back from the compiled steps."""
        if self._away is not None:
            self._load(self._arrays())
            self._away.release()
            self._away = None

    def pool(self, bucket: int, centre: int) -> np.ndarray:
        """Only the first stage of a step: the active columns, which no later stage acts on."""
        return self.sp.compute(input_runs(self.s, bucket, centre))

    def step_stages(self, bucket: int, centre: int, value: float):
        """One step: (forecast, raw anomaly, active columns, active cells)."""
        self.settle()
        columns = self.pool(bucket, centre)
        cells, score = self.tm.compute(columns)
        forecast = self.clf.compute(cells, bucket, value)
        return forecast, score, columns, cells

    def step(self, bucket: int, centre: int, value: float) -> tuple[float, float]:
        forecast, score, _, _ = self.step_stages(bucket, centre, value)
        return forecast, score

    def step_detail(self, bucket: int, centre: int, value: float) -> tuple[float, float, dict]:
        """One step, also returning the stages' outputs: active columns, active cells and
        the columns predicted for the next step."""
        forecast, score, columns, cells = self.step_stages(bucket, centre, value)
        detail = {"columns": columns, "active_cells": cells, "predicted_columns": self.tm.predicted()}
        return forecast, score, detail

    def to_bytes(self) -> bytes:
        arrays = self._arrays()
        meta = {"settings": asdict(self.s), "rng": self.rng.bit_generator.state}
        arrays["meta"] = np.frombuffer(json.dumps(meta).encode(), dtype=np.uint8)
        buf = io.BytesIO()
        np.savez(buf, **arrays)
        return _compress(buf.getvalue())

    @classmethod
    def from_bytes(cls, blob: bytes, track_predictions: bool = False) -> "HtmModel":
        with np.load(io.BytesIO(_decompress(blob))) as z:
            arrays = {k: z[k] for k in z.files}
        meta = json.loads(arrays.pop("meta").tobytes().decode())
        model = cls(HtmSettings(**meta["settings"]), track_predictions)
        model.rng.bit_generator.state = meta["rng"]
        model._load(arrays)
        return model
