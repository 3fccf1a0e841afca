"""Working folders when the session names no checkpoint folder (local mode)."""

import os
import subprocess
import sys
import tempfile

SCRIPT = """
import sys
sys.path.insert(0, {repo!r})
from pyspark.sql import SparkSession
from panecraft.session import checkpoint_root, cut_lineage, new_run_dir
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
assert spark.conf.get("spark.checkpoint.dir", None) is None
root = checkpoint_root(spark)
assert root and new_run_dir(spark, "job").startswith(root.rstrip("/"))
assert cut_lineage(spark.range(10)).count() == 10
print("ok")
"""


def test_local_fallback_without_checkpoint_setting():
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, SPARK_CONF_DIR=tempfile.mkdtemp(prefix="no-spark-defaults-"))
    out = subprocess.run([sys.executable, "-c", SCRIPT.format(repo=repo)], env=env, capture_output=True,
                         text=True, timeout=600)
    assert out.stdout.strip().endswith("ok"), out.stderr[-2000:]
