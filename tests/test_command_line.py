"""The command line runs a SQL statement over the cleaned table in its own process."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

from conftest import data_dir

ROOT = Path(__file__).resolve().parents[1]


def test_sql_command(scratch):
    env = {**os.environ, "PYTHONPATH": str(ROOT)}
    out = subprocess.run(
        [sys.executable, "-m", "sightline", "sql", "--master", "local[2]", "--source", data_dir("sf0.001"),
         "--query", "SELECT Location_Type, COUNT(*) AS n FROM bird_observations GROUP BY Location_Type"],
        cwd=scratch, env=env, capture_output=True, text=True, timeout=600,
    )
    assert out.returncode == 0, out.stderr[-2000:]
    assert "Forest" in out.stdout and "Grassland" in out.stdout
