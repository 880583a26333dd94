"""Measurement ranges fitted to each parameter, and how well known faults are found."""

import math

import pytest
from pyspark.sql import functions as F

from airsentinel.operators.monitor import detection_quality
from airsentinel.plans import batch


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_scores_follow_their_laws(spark, data_root, folder):
    got = batch.score_with_fitted_ranges(spark, f"{data_root}/{folder}").where("seq < 4000").orderBy("device_id", "seq").collect()
    plain = {r.seq: r for r in batch.score_with_model(spark, f"{data_root}/{folder}").where("seq < 4000").collect()}
    assert {r.seq for r in got} == set(plain)
    before = None
    for r in got:
        first = before is None or before.device_id != r.device_id
        assert r.measurement == plain[r.seq].measurement and r.prediction == (0.0 if first else before.prediction_next)
        before = r


def test_detection_quality_counts(spark):
    rows = [("a", True, 0.7), ("a", True, 0.69), ("a", False, 1.0), ("a", False, 0.0), ("a", False, 0.0), ("b", False, 0.1)]
    got = detection_quality(spark.createDataFrame(rows, "device_id string, planted boolean, anomaly double"))
    assert sorted(map(tuple, got.collect())) == [("a", 2, 1, 3, 1), ("b", 0, 0, 1, 0)]
    assert detection_quality(got.select("device_id", F.lit(True).alias("planted"), F.lit(0.1).alias("anomaly")).where("false")).count() == 0
