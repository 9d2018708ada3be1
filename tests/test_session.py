"""Without spark.checkpoint.dir, a local session still gets a checkpoint folder of its own."""

from __future__ import annotations

import os
import subprocess
import sys

import keyfold
from keyfold import session

SCRIPT = """
from pyspark.sql import SparkSession
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false").getOrCreate())
assert spark.conf.get("spark.checkpoint.dir", None) is None
from keyfold.session import checkpoint_root, cut_lineage
root = checkpoint_root(spark)
assert root and checkpoint_root(spark) == root
assert cut_lineage(spark.range(10)).count() == 10
print("ok")
"""


def test_local_session_without_checkpoint_setting(tmp_path):
    env = dict(os.environ)
    env["SPARK_CONF_DIR"] = str(tmp_path)
    env["PYTHONPATH"] = os.path.dirname(os.path.dirname(os.path.abspath(keyfold.__file__)))
    out = subprocess.run([sys.executable, "-c", SCRIPT], env=env, capture_output=True, text=True,
                         timeout=300)
    assert out.returncode == 0, out.stderr[-2000:]
    assert out.stdout.strip().endswith("ok")


def test_temporary_scratch_is_removed(spark):
    kept = session.stored(spark.range(3), "kept")
    with session.temporary_scratch(spark):
        inner = session.stored(spark.range(4), "inner")
        count, files = inner.count(), inner.inputFiles()
    assert count == 4 and kept.count() == 3
    assert files and not any(os.path.exists(f.removeprefix("file://")) for f in files)
