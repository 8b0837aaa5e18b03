"""Tests for cleanup of the shared checkpoint directory on application exit."""

import subprocess
import sys
from pathlib import Path

APPLICATION_SCRIPT = """
import sys
from starmart.session import get_session, spool
from starmart.sources.warehouse import Warehouse

spark = get_session({"spark.master": "local[1]", "spark.checkpoint.dir": sys.argv[1]})
print(Warehouse(spark).store("zone/things", spool(spark.range(5))).count())
spark.stop()
"""


def test_application_exit_removes_only_its_intermediate_tables(tmp_path):
    unrelated_file = tmp_path / "temporary-notes.txt"
    unrelated_file.write_text("written by another application")

    # The JVM inherits the output pipes, so subprocess.run blocks until the JVM has also exited.
    command = [sys.executable, "-c", APPLICATION_SCRIPT, str(tmp_path)]
    result = subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
    )

    assert result.stdout.split()[-1:] == ["5"], result.stderr
    assert list(tmp_path.rglob("temporary-*")) == [unrelated_file]
    assert ["things" in file.parts for file in tmp_path.rglob("*.parquet")] == [True]
