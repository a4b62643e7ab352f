"""The command-line runner lists the jobs and writes a job's result."""

from __future__ import annotations

import subprocess
import sys
import tempfile
from pathlib import Path

import pyarrow.parquet as pq

ROOT = Path(__file__).resolve().parent.parent


def test_list_and_run(sf0001):
    listed = subprocess.run([sys.executable, "-m", "slotwise", "--list"], cwd=ROOT, capture_output=True, text=True,
                            check=True, timeout=120)
    names = listed.stdout.split()
    assert "publish_free_slots" in names and "intake_booking_requests" in names
    out = Path(tempfile.mkdtemp(prefix="run-")) / "calendar"
    subprocess.run([sys.executable, "-m", "slotwise", "booking_calendar", sf0001, str(out), "--master", "local[2]"],
                   cwd=ROOT, capture_output=True, text=True, check=True, timeout=300)
    table = pq.read_table(out)
    assert table.num_rows > 0 and table.schema.names[:2] == ["business_id", "booking_date"]
