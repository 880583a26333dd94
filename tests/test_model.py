"""The per-device model: invariants, learning, state round trip and output laws."""

import numpy as np
import pytest

from airsentinel.model.base import DeviceScorer, ModelSpec
from airsentinel.model.htm import HtmModel, HtmSettings, input_bits

CYCLE = [0.01, 0.065, 0.03, 0.095]   # far apart: encodings overlap below 0.051


def _bucket(x):
    return int(np.floor((min(max(x, 0.0), 0.1) + 0.0005) / 0.001))


def test_input_pattern_has_82_distinct_bits():
    s = HtmSettings()
    for bucket, centre in [(0, 0), (100, 123), (50, 7)]:
        bits = input_bits(s, bucket, centre)
        assert len(set(bits.tolist())) == 82 and bits.min() >= 0 and bits.max() < 275


def test_forty_active_columns_and_scores_in_range():
    m = HtmModel()
    for i in range(200):
        x = CYCLE[i % len(CYCLE)]
        f, raw, d = m.step_detail(_bucket(x), 10, x)
        assert len(d["columns"]) == 40
        assert 0.0 <= raw <= 1.0 and abs(raw * 40 - round(raw * 40)) < 1e-9


def test_learns_a_cycle_and_flags_a_spike():
    m = HtmModel()
    scores, hits = [], []
    for i in range(600):
        x = CYCLE[i % len(CYCLE)]
        f, raw = m.step(_bucket(x), 10, x)
        scores.append(raw)
        hits.append(abs(f - CYCLE[(i + 1) % len(CYCLE)]) < 1e-9)
    assert np.mean(scores[-100:]) < np.mean(scores[:20])
    assert np.mean(scores[-100:]) < 0.1
    assert np.mean(hits[-100:]) > 0.9
    before = np.mean(scores[-20:])
    _, spike = m.step(_bucket(0.045), 10, 0.045)
    assert spike > before + 0.5


def test_state_round_trip_continues_identically():
    a = HtmModel()
    rng = np.random.default_rng(1)
    xs = np.abs(rng.normal(0.04, 0.02, 300))
    for x in xs[:200]:
        a.step(_bucket(x), 30, float(x))
    b = HtmModel.from_bytes(a.to_bytes())
    for x in xs[200:]:
        assert a.step(_bucket(x), 31, float(x)) == b.step(_bucket(x), 31, float(x))


def _noisy_steps(model, n, seed=3):
    rng = np.random.default_rng(seed)
    for x in np.abs(rng.normal(0.05, 0.03, n)):
        model.step(_bucket(float(x)), int(rng.integers(0, 124)), float(x))


def test_synapse_index_matches_a_full_scan():
    """The presynaptic index, kept up to date by merges, lists exactly the synapses a full
    scan of the segment table finds for each cell."""
    m = HtmModel(track_predictions=True)
    _noisy_steps(m, 400)
    tm = m.tm
    assert tm.index_ids.size > 2048          # several merges have happened
    flat = tm.syn_pre[: tm.nseg].reshape(-1)
    for cell in range(0, tm.s.cells, 7):
        want = np.flatnonzero(flat == cell)
        got = np.sort(tm._synapses_of(np.array([cell], dtype=np.int64)))
        assert np.array_equal(got, want), cell


@pytest.mark.parametrize("reload", [False, True])
def test_pooler_counts_match_its_permanences(reload):
    """Overlaps come from running counts of connected synapses, which learning keeps up to date."""
    m = HtmModel()
    _noisy_steps(m, 400)
    if reload:
        m = HtmModel.from_bytes(m.to_bytes())
    connected = (m.sp.perm >= m.s.sp_connected).T
    assert np.array_equal(m.sp.below[1:], np.cumsum(connected, axis=0)) and not m.sp.below[0].any()
    bits = np.zeros(m.s.input_size, dtype=bool)
    runs = [(3, 34), (150, 201)]
    for a, b in runs:
        bits[a:b] = True
    overlap = connected[bits].sum(axis=0)
    best = np.argsort(-overlap, kind="stable")[: m.s.active_columns]
    assert np.array_equal(m.sp.compute(runs), np.sort(best))


@pytest.mark.parametrize("reload", [False, True])
def test_cell_table_matches_a_full_scan(reload):
    m = HtmModel()
    _noisy_steps(m, 300)
    if reload:
        m = HtmModel.from_bytes(m.to_bytes())
    tm = m.tm
    owners = tm.seg_cell[: tm.nseg]
    for cell in range(tm.s.cells):
        listed = tm.cell_table[cell, : tm.cell_segments[cell]]
        assert np.array_equal(listed, np.flatnonzero(owners == cell)), cell
    unused = np.arange(tm.cell_table.shape[1])[None, :] >= tm.cell_segments[:, None]
    assert (tm.cell_table[unused] == -1).all()


def test_tracked_and_lazy_models_agree_step_by_step():
    """Tracking every prediction and evaluating only the active columns' segments give the
    same forecasts, scores, active cells, predicted columns and state."""
    lazy, tracked = HtmModel(), HtmModel(track_predictions=True)
    rng = np.random.default_rng(5)
    for i, x in enumerate(np.abs(rng.normal(0.05, 0.03, 300))):
        args = (_bucket(float(x)), int(rng.integers(0, 124)), float(x))
        f1, r1, d1 = lazy.step_detail(*args)
        f2, r2, d2 = tracked.step_detail(*args)
        assert (f1, r1) == (f2, r2), i
        assert np.array_equal(d1["active_cells"], d2["active_cells"]), i
        assert np.array_equal(d1["predicted_columns"], d2["predicted_columns"]), i
    assert lazy.to_bytes() == tracked.to_bytes()


def test_classifier_reuses_the_sum_it_would_recompute():
    m = HtmModel()
    _noisy_steps(m, 150)
    clf = m.clf
    fresh = clf.weights[clf.prev_cells].sum(axis=0, dtype=np.float64)
    assert np.array_equal(clf.prev_sum, fresh)


@pytest.mark.parametrize("codec", ["zstd", "zlib"])
def test_state_codecs_round_trip(monkeypatch, codec):
    import airsentinel.model.htm as htm
    if codec == "zlib":
        monkeypatch.setattr(htm, "zstandard", None)
    a = HtmModel()
    _noisy_steps(a, 120)
    blob = a.to_bytes()
    assert blob[:1] == (b"Z" if codec == "zstd" else b"D")
    b = HtmModel.from_bytes(blob)
    rng = np.random.default_rng(9)
    for x in np.abs(rng.normal(0.05, 0.03, 40)):
        assert a.step(_bucket(float(x)), 60, float(x)) == b.step(_bucket(float(x)), 60, float(x))


def test_model_state_rejects_unknown_bytes():
    with pytest.raises(ValueError):
        HtmModel.from_bytes(b"X" + b"\0" * 16)     # bytes made up for the test, no real state


@pytest.mark.parametrize("kind", ["htm", "last_value"])
def test_output_laws(kind):
    spec = ModelSpec(kind=kind)
    scorer = DeviceScorer(spec, "d")
    xs = [0.016, 0.020, 0.021, 0.096, 0.030, 0.05, 0.07]
    out = [scorer.score(_bucket(x), 5, x) for x in xs]
    pred, err, anom, nxt = map(list, zip(*out))
    assert pred[0] == 0.0 and all(pred[t] == nxt[t - 1] for t in range(1, len(xs)))
    assert err[:2] == [0.0, 0.0] and anom[:2] == [0.0, 0.0]
    assert all(err[t] == abs(pred[t - 1] - xs[t - 1]) for t in range(2, len(xs)))


def test_last_value_worked_example():
    scorer = DeviceScorer(ModelSpec(kind="last_value"), "d")
    xs = [0.016, 0.020, 0.021, 0.096, 0.030]
    out = [scorer.score(_bucket(x), 0, x) for x in xs]
    expected = [(0.0, 0.0, 0.0, 0.016), (0.016, 0.0, 0.0, 0.020), (0.020, 0.004, 0.01, 0.021),
                (0.021, 0.001, 0.75, 0.096), (0.096, 0.075, 0.66, 0.030)]
    assert np.allclose(out, expected, atol=1e-9)
    aligned = DeviceScorer(ModelSpec(kind="last_value", error_mode="aligned"), "d")
    errs = [aligned.score(_bucket(x), 0, x)[1] for x in xs]
    assert np.allclose(errs, [0.0, 0.0, 0.001, 0.075, 0.066])


def test_scorer_state_keeps_device_and_kind():
    s = DeviceScorer(ModelSpec(kind="last_value"), "dev-1")
    s.score(10, 0, 0.01)
    back = DeviceScorer.from_bytes(ModelSpec(kind="last_value"), s.to_bytes())
    assert back.device_id == "dev-1" and back.rows == 1
    with pytest.raises(ValueError):
        DeviceScorer.from_bytes(ModelSpec(kind="htm"), s.to_bytes())


def test_burst_learns_on_the_best_matching_segment():
    memory = HtmModel().tm
    memory.nseg = 10
    # Column 3 has two equally good segments, column 5 one that matches too little, column 8 none.
    segs, columns = np.array([7, 4, 6, 2]), np.array([3, 3, 3, 5])
    memory.cell_segments[[20, 32, 33]] = 1
    best, fresh = memory._burst(np.array([3, 5, 8]), segs, columns, np.array([12, 12, 9, 8]))
    assert best.tolist() == [1] and fresh.tolist() == [21, 34]
