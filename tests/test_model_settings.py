"""Encoder settings compared side by side agree with scoring each on its own."""

from collections import defaultdict

import pytest

from airsentinel.model.htm import HtmSettings, input_bits, input_runs
from airsentinel.plans import batch


def bits(runs):
    return sorted(b for start, stop in runs for b in range(start, stop))


def test_rings_that_are_left_out_or_added():
    plain = HtmSettings()
    for centre in (0, 3, 60, 123):
        season = bits(input_runs(plain, 7, centre))
        assert season == sorted(input_bits(plain, 7, centre).tolist())
        assert bits(input_runs(HtmSettings(season_bits=0), 7, 0)) == [b - 124 for b in season if b >= 124]
        for day in (0, 30, 52):
            both = bits(input_runs(HtmSettings(day_bits=53), 7, centre + 124 * day))
            assert [b for b in both if b < 124] == [b for b in season if b < 124]
            assert [b - 53 for b in both if b >= 177] == [b for b in season if b >= 124]
            assert [b - 124 for b in both if 124 <= b < 177] == sorted((day + k) % 53 for k in range(-10, 11))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_default_agrees_with_scored_history(spark, data_root, folder, scratch):
    tables = f"{scratch}/tables"
    spark.read.parquet(f"{data_root}/{folder}/readings.parquet").where("seq < 3000").write.parquet(f"{tables}/readings.parquet")
    rows = defaultdict(list)
    for r in batch.score_history(spark, tables).orderBy("seq").collect():
        rows[r.device_id, r.parameter_code].append(abs(r.prediction - r.measurement))
    got = defaultdict(dict)
    for r in batch.compare_model_settings(spark, tables).collect():
        got[r.parameter_code][r.setting] = r
    assert set(got) == {p for _, p in rows}
    for parameter, settings in got.items():
        assert set(settings) == {"default", "no_season", "time_of_day", "fitted_range"}
        mine = [errors for (_, p), errors in rows.items() if p == parameter]
        compared = [e for errors in mine for e in errors[2:]]
        assert {(r.readings, r.compared) for r in settings.values()} == {(sum(map(len, mine)), len(compared))}
        if compared:
            assert settings["default"].mean_abs_error == pytest.approx(sum(compared) / len(compared))
        order = sorted(settings.values(), key=lambda r: (r.mean_abs_error or 0, r.setting))
        assert [r.rank for r in order] == [1, 2, 3, 4]


def test_measurement_encoder_takes_its_range(spark, data_root):
    tables = f"{data_root}/sf0.001"
    wide = batch.encode_measurement(spark, tables, low=0.0, high=10.0, resolution=0.5, width=5).collect()
    assert max(r.bucket for r in wide) <= 20 and {len(r.bits) for r in wide} == {5}
    assert all(r.bits[0] == r.bucket for r in wide)
