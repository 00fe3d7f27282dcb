"""The README's first steps, in a new process without any Spark settings."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

CODE = """
import sys
from tillroll import jobs
from tillroll.session import build_session
spark = build_session("local[2]")
print("months", jobs.monthly_sales(spark, sys.argv[1]).count())
"""


def test_a_plain_install_runs_a_job(sf_small, tmp_path):
    root = str(Path(__file__).parents[1])
    env = {k: v for k, v in os.environ.items() if not k.startswith(("SPARK_", "PYSPARK_"))}
    env |= {"PYTHONPATH": root, "SPARK_CONF_DIR": str(tmp_path)}
    done = subprocess.run([sys.executable, "-c", CODE, sf_small], env=env, cwd=tmp_path, capture_output=True, text=True, timeout=300)
    assert "months 72" in done.stdout, done.stderr[-2000:]
