"""The compiled model steps give what the NumPy steps give, to the bit of the stored state."""

import numpy as np
import pytest

from airsentinel.model import compiled
from airsentinel.model.base import DeviceScorer, ModelSpec
from airsentinel.model.htm import HtmModel, HtmSettings


@pytest.fixture(scope="module")
def process(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("classes"))
    assert compiled.compile_steps(folder)
    steps = compiled.CompiledSteps(folder)
    yield steps
    steps.process.stdin.close()
    assert steps.process.wait(10) == 0


def _rows(n, seed=4):
    rng = np.random.default_rng(seed)
    values = np.abs(0.05 + 0.03 * np.sin(np.arange(n) / 3) + rng.normal(0, 0.01, n))
    return np.floor((np.minimum(values, 0.1) + 0.0005) / 0.001).astype(int), np.arange(n) // 20 % 124, values


def _part(rows, a, b):
    return [column[a:b] for column in rows]


@pytest.mark.parametrize("settings", [
    HtmSettings(), HtmSettings(season_bits=0), HtmSettings(day_bits=64),
    HtmSettings(tm_max=107, tm_increment=20, tm_decrement=3, tm_connected=107)])
def test_same_results_and_state_as_numpy(process, monkeypatch, settings):
    rows = _rows(900)
    monkeypatch.setattr(compiled, "steps", lambda: None)
    plain = HtmModel(settings)
    want = plain.run(*rows, stages=2)
    monkeypatch.setattr(compiled, "steps", lambda: process)
    fast = HtmModel(settings)
    parts = [fast.run(*_part(rows, a, a + 300), stages=2) for a in (0, 300, 600)]
    assert process.holds(fast)
    for k in (0, 1, 2, 4, 6):
        assert np.array_equal(want[k], np.concatenate([part[k] for part in parts])), k
    assert fast.to_bytes() == plain.to_bytes()
    assert fast.step(7, 9, 0.007) == plain.step(7, 9, 0.007) and not process.holds(fast)


def test_models_take_turns_and_resume_from_bytes(process, monkeypatch):
    rows = _rows(400)
    monkeypatch.setattr(compiled, "steps", lambda: None)
    want = HtmModel().run(*rows)
    monkeypatch.setattr(compiled, "steps", lambda: process)
    a, b = HtmModel(), HtmModel()
    got = []
    for at in (0, 100, 200):
        got.append(a.run(*_part(rows, at, at + 100))[0])
        assert np.array_equal(b.run(*_part(rows, at, at + 100))[0], got[-1])
    got.append(HtmModel.from_bytes(a.to_bytes()).run(*_part(rows, 300, 400))[0])
    assert np.array_equal(np.concatenate(got), want[0])


def test_a_saved_model_goes_on_without_counting_synapses_twice(process, monkeypatch):
    rows = _rows(80)
    monkeypatch.setattr(compiled, "steps", lambda: process)
    first = HtmModel()
    first.run(*_part(rows, 0, 40))
    resumed = HtmModel.from_bytes(first.to_bytes())
    resumed.run(*_part(rows, 40, 80))
    assert "below" not in vars(resumed.sp)
    first.run(*_part(rows, 40, 80))
    assert resumed.step(7, 9, 0.007) == first.step(7, 9, 0.007)


@pytest.mark.parametrize("spec", [ModelSpec(), ModelSpec("last_value"), ModelSpec("last_value", error_mode="aligned")])
def test_many_rows_score_as_one_by_one(spec):
    rows = _rows(40)
    one, many = DeviceScorer(spec, "d"), DeviceScorer(spec, "d")
    want = [one.score(int(b), int(c), float(x)) for b, c, x in zip(*rows)]
    got = np.concatenate([many.score_rows(*_part(rows, a, b)) for a, b in ((0, 1), (1, 1), (1, 25), (25, 40))], axis=1)
    assert want == list(map(tuple, got.T)) and one.to_bytes() == many.to_bytes()


def test_workers_get_the_compiled_steps(spark):
    from airsentinel.session import ship_package

    ship_package(spark)
    found = spark.range(1).mapInArrow(_has_steps, "found boolean").collect()
    assert found[0].found


def _has_steps(batches):
    import pyarrow as pa

    list(batches)
    yield pa.RecordBatch.from_pydict({"found": [compiled.steps() is not None]})
