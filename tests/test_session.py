"""The shared folder when `spark.checkpoint.dir` is unset, as in a bare local session."""

import os
import subprocess
import sys
from pathlib import Path

ROOT = Path(__file__).resolve().parents[1]

SCRIPT = """
from pyspark.sql import SparkSession
from daycarbon.session import new_run_folder, shared_folder
spark = (SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false")
         .getOrCreate())
assert spark.conf.get("spark.checkpoint.dir", None) is None
first = shared_folder(spark)
assert shared_folder(spark) == first
run = new_run_folder(spark, "check")
spark.range(3).write.parquet(run)
assert spark.read.parquet(run).count() == 3
print("FOLDER", first)
"""


def test_local_session_without_checkpoint_setting_gets_one_folder(tmp_path):
    conf_dir = tmp_path / "conf"
    conf_dir.mkdir()
    env = {**os.environ, "SPARK_CONF_DIR": str(conf_dir), "PYTHONPATH": str(ROOT)}
    out = subprocess.run([sys.executable, "-c", SCRIPT], env=env, capture_output=True, text=True,
                         timeout=300)
    assert out.returncode == 0, out.stderr[-2000:]
    assert "FOLDER" in out.stdout
