"""Scans and windows of whole blocks, without a session."""

import os
import subprocess
import sys

import numpy as np
from pyspark import cloudpickle

from tickframe.operators import smoothing


def test_scan_equals_the_recurrence_over_many_stretches():
    rng = np.random.default_rng(3)
    moved = rng.random(5000) < 0.9
    step, value = 7 + np.cumsum(moved), np.where(moved, rng.normal(size=5000), 0.0)
    for decay in (1 / 3, 0.9, 0.995):
        total, want = 2.5, []
        for goes, v in zip(moved, value, strict=True):
            total = total * (decay if goes else 1.0) + v
            want.append(total)
        assert np.allclose(smoothing._scan(decay, 7, step, value, 2.5), want, rtol=1e-10, atol=1e-12)


def test_extremes_equal_plain_windows():
    x = np.random.default_rng(4).normal(size=300)
    x[40] = np.nan
    found = smoothing._extreme(np.minimum, x, (1, 10, 30, 200, 500))
    for n, own in found.items():
        want = [x[i - n + 1 : i + 1].min() if i >= n - 1 else np.nan for i in range(len(x))]
        assert np.array_equal(own, want, equal_nan=True), n


def test_executors_need_not_have_the_package(tmp_path):
    (tmp_path / "scans").write_bytes(cloudpickle.dumps(smoothing._scans))
    load = "from pyspark import cloudpickle; cloudpickle.loads(open('scans', 'rb').read())"
    alone = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    subprocess.run([sys.executable, "-c", load], cwd=tmp_path, env=alone, check=True)
