"""The model's steps compiled: HtmSteps.java in a Java process beside a Python worker.

A step of the model is some hundred operations on small arrays, so most of its time in NumPy
is their fixed cost, and a device's readings cannot be shared among tasks. Java is on every
executor; `ship_package` compiles the class once and sends it along. Each worker starts one
process when it first needs it, talks to it through pipes, and takes it along when it ends.
Where there is no compiler or no Java, the NumPy steps run instead.

Results are those of the NumPy steps. Only the exponential function may differ in its last bit,
as it does between processors, which can change the last bit of a classifier weight.
"""

from __future__ import annotations

import os
import shutil
import subprocess
import weakref
import zipfile

import numpy as np

CLASS_FILE = "airsentinel/model/HtmSteps.class"
#: A model's state on its way to and from the process.
_STATE = {"random": "<u8", "perm": "<i2", "seg_cell": "<i4", "syn_pre": "<u2", "syn_perm": "i1", "syn_used": "<i4",
          "active": "<i4", "winners": "<i4", "clf_rows": "<i4", "clf_weights": "<f4", "clf_values": "<f8", "clf_seen": "?"}
_SETTINGS = ("season_bits season_width day_bits day_width measurement_width input_size columns active_columns sp_connected "
             "sp_increment sp_decrement cells_per_column cells max_new_synapses tm_initial tm_increment tm_decrement "
             "tm_connected tm_max matching_threshold activation_threshold max_segments_per_cell buckets").split()


def _program(name: str) -> str | None:
    home = os.environ.get("JAVA_HOME")
    return (home and shutil.which(os.path.join(home, "bin", name))) or shutil.which(name)


def compile_steps(folder: str) -> bool:
    """Compile the class into `folder`; False without a compiler."""
    compiler, source = _program("javac"), os.path.join(os.path.dirname(os.path.abspath(__file__)), "HtmSteps.java")
    return bool(compiler) and subprocess.run(
        [compiler, "--release", "17", "-d", folder, source], capture_output=True).returncode == 0


class CompiledSteps:
    """A process that holds one model at a time."""

    def __init__(self, classes: str):
        self.process = subprocess.Popen(
            [_program("java"), "-Xmx1g", "-XX:+UseSerialGC", "-cp", classes, "airsentinel.model.HtmSteps"],
            stdin=subprocess.PIPE, stdout=subprocess.PIPE)
        self.settings = None
        self._model = lambda: None

    def _send(self, request: bytes, *arrays: np.ndarray) -> None:
        pipe = self.process.stdin
        pipe.write(request)
        for array in arrays:
            pipe.write(array.nbytes.to_bytes(4, "little"))
            pipe.write(array.tobytes())
        pipe.flush()

    def _receive(self, kind: str) -> np.ndarray:
        size = int.from_bytes(self.process.stdout.read(4), "little")
        data = self.process.stdout.read(size)
        if len(data) < size or self.process.poll() is not None:
            raise RuntimeError("the process with the compiled model steps has ended")
        return np.frombuffer(data, kind)

    def holds(self, model) -> bool:
        return self._model() is model

    def load(self, model, settings, first_perm: np.ndarray, highest: np.ndarray, state: dict[str, np.ndarray]) -> None:
        """Take over `model`; the one held before gets its state back, if it is still in use."""
        before = self._model()
        if before is not None:
            before.settle()
        if settings != self.settings:
            self._send(b"S", np.array([getattr(settings, name) for name in _SETTINGS], "<i4"),
                       np.array([settings.learning_rate, settings.value_weight], "<f8"), first_perm, highest)
            self.settings = settings
        self._send(b"L", *(np.asarray(state[name]).astype(kind) for name, kind in _STATE.items()))
        self._model = weakref.ref(model)

    def state(self) -> dict[str, np.ndarray]:
        self._send(b"D")
        return {name: self._receive(kind) for name, kind in _STATE.items()}

    def release(self) -> None:
        self._model = lambda: None

    def run(self, buckets: np.ndarray, centres: np.ndarray, values: np.ndarray, stages: int) -> list[np.ndarray]:
        """Forecasts and scores; with stages 1 also all columns, where each row's cells end and the
        cells; with stages 2 also where its predicted columns end and these."""
        self._send(b"R" + bytes([stages]), buckets.astype("<i4"), centres.astype("<i4"), values.astype("<f8"))
        return [self._receive(kind) for kind in ("<f8", "<f8", "<i4", "<i4", "<i4", "<i4", "<i4")[:(2, 5, 7)[stages]]]


_STARTED: dict[int, CompiledSteps | None] = {}


def steps() -> CompiledSteps | None:
    """This worker's process, started at the first call; None where the class or Java is missing."""
    worker = os.getpid()
    running = _STARTED.get(worker)
    if worker not in _STARTED or (running and running.process.poll() is not None):
        classes = _shipped_classes()
        _STARTED[worker] = CompiledSteps(classes) if classes and _program("java") else None
    return _STARTED[worker]


def _shipped_classes() -> str | None:
    from pyspark import SparkFiles

    try:
        archive = SparkFiles.get("airsentinel.zip")
        with zipfile.ZipFile(archive) as files:
            return archive if CLASS_FILE in files.namelist() else None
    except (AssertionError, AttributeError, OSError, TypeError):  # no session, or nothing shipped
        return None
