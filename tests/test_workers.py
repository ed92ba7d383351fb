"""Python code that runs on executors works when workers cannot import the package."""

import os
import subprocess
import sys
import tempfile

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
from wavelens.functions.tdist import t975
spark = (SparkSession.builder.master("local[2]")
         .config("spark.ui.enabled", "false").getOrCreate())
rows = spark.range(1, 4).select(t975("id").alias("t")).collect()
print(round(rows[0]["t"], 6), round(rows[2]["t"], 6))
spark.stop()
"""


def test_t_quantile_udf_runs_outside_the_package_folder():
    # The driver puts the package on its own path only; the worker processes
    # start in an unrelated folder with no PYTHONPATH pointing at it.
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    elsewhere = tempfile.mkdtemp(prefix="wavelens-cwd-")
    out = subprocess.run(
        [sys.executable, "-c", SCRIPT, ROOT], cwd=elsewhere, env=env,
        capture_output=True, text=True, timeout=300,
    )
    assert out.returncode == 0, out.stderr[-2000:]
    assert out.stdout.split()[-2:] == ["12.706205", "3.182446"]
