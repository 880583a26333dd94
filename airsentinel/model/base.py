"""Per-device scoring state shared by batch and streaming runs.

A `DeviceScorer` wraps one device's model and turns the model's raw forecast and raw
anomaly into the four output columns, one row at a time:

* prediction_next = the forecast after row t;
* prediction = 0.0 at t = 0, else the previous row's prediction_next;
* error = 0.0 during warm-up, else |prediction - measurement| of the previous row (the
  lagged form; `error_mode="aligned"` uses the row itself);
* anomaly = 0.0 during warm-up, else the model's raw score.

Its byte form carries the row count, the carried values and the model, so a stream
resumes exactly where it stopped.
"""

from __future__ import annotations

import json
import struct
from dataclasses import dataclass

import numpy as np

from airsentinel.model.htm import HtmModel, HtmSettings
from airsentinel.model.last_value import LastValueModel
from airsentinel.schema import WARMUP_ROWS

_MODELS = {"htm": HtmModel, "last_value": LastValueModel}


@dataclass(frozen=True)
class ModelSpec:
    """Which model to run per device, and how its outputs are reported.

    `ranges` holds (parameter code, lowest, highest measurement) for parameters whose values
    do not lie between 0 and 0.1; a stream must keep them from one restart to the next.
    """

    kind: str = "htm"
    warmup: int = WARMUP_ROWS
    error_mode: str = "lagged"
    settings: HtmSettings | None = None
    ranges: tuple[tuple[str, float, float], ...] = ()

    def create(self, track_predictions: bool = False):
        """A fresh model; `track_predictions` (HTM only) keeps all predicted columns."""
        if self.kind == "htm":
            return HtmModel(self.settings, track_predictions)
        return _MODELS[self.kind]()

    def load(self, blob: bytes):
        return _MODELS[self.kind].from_bytes(blob)


class DeviceScorer:
    def __init__(self, spec: ModelSpec, device_id: str):
        self.spec = spec
        self.device_id = device_id
        self.model = spec.create()
        self.rows = 0
        self.last_forecast = 0.0
        self.last_prediction = 0.0
        self.last_value = 0.0

    def score(self, bucket: int, centre: int, value: float) -> tuple[float, float, float, float]:
        """Score one reading; returns (prediction, error, anomaly, prediction_next)."""
        forecast, raw = self.model.step(bucket, centre, value)
        t = self.rows
        prediction = self.last_forecast if t > 0 else 0.0
        if t < self.spec.warmup:
            error, anomaly = 0.0, 0.0
        elif self.spec.error_mode == "aligned":
            error, anomaly = abs(prediction - value), raw
        else:
            error, anomaly = abs(self.last_prediction - self.last_value), raw
        self.rows = t + 1
        self.last_forecast = forecast
        self.last_prediction = prediction
        self.last_value = value
        return prediction, error, anomaly, forecast

    def score_rows(self, buckets: np.ndarray, centres: np.ndarray, values: np.ndarray) -> np.ndarray:
        """`score` for many readings in order: a row of the result for each of its four values."""
        values = np.asarray(values, np.float64)
        n = len(values)
        if n == 0:
            return np.zeros((4, 0))
        # A column with nulls in other rows arrives as floats.
        forecast, raw = self.model.run(np.asarray(buckets, np.int64), np.asarray(centres, np.int64), values)[:2]
        prediction = np.concatenate([[self.last_forecast], forecast[:-1]])
        if self.spec.error_mode == "aligned":
            error = np.abs(prediction - values)
        else:
            error = np.abs(np.concatenate([[self.last_prediction - self.last_value], prediction[:-1] - values[:-1]]))
        warmup = max(0, self.spec.warmup - self.rows)
        out = np.stack([prediction, error, raw, forecast])
        out[1:3, :warmup] = 0.0
        self.rows += n
        self.last_forecast, self.last_prediction, self.last_value = float(forecast[-1]), float(prediction[-1]), float(values[-1])
        return out

    def to_bytes(self) -> bytes:
        head = json.dumps({
            "device_id": self.device_id, "kind": self.spec.kind, "rows": self.rows,
            "last_forecast": self.last_forecast, "last_prediction": self.last_prediction,
            "last_value": self.last_value,
        }).encode()
        return struct.pack(">I", len(head)) + head + self.model.to_bytes()

    @classmethod
    def from_bytes(cls, spec: ModelSpec, blob: bytes) -> "DeviceScorer":
        (n,) = struct.unpack(">I", blob[:4])
        head = json.loads(blob[4:4 + n].decode())
        scorer = cls.__new__(cls)
        scorer.spec = spec
        scorer.device_id = head["device_id"]
        if head["kind"] != spec.kind:
            raise ValueError(f"state holds a {head['kind']} model, not {spec.kind}")
        scorer.model = spec.load(blob[4 + n:])
        scorer.rows = head["rows"]
        scorer.last_forecast = head["last_forecast"]
        scorer.last_prediction = head["last_prediction"]
        scorer.last_value = head["last_value"]
        return scorer
