"""The command-line job runner."""

from __future__ import annotations

import os
import tempfile

from tests.conftest import data_dir
from trafficlens.__main__ import main


def test_a_job_writes_its_result(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "result")
    assert main(["traffic_summary", data_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1
