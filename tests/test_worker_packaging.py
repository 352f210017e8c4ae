"""Pandas-backed operators run on executors that cannot import this package."""

import os
import subprocess
import sys
import textwrap
from pathlib import Path

ROOT = Path(__file__).resolve().parents[1]

SCRIPT = textwrap.dedent("""
    import sys
    sys.path.insert(0, {root!r})
    from pyspark.sql import SparkSession
    spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
             .config("spark.sql.shuffle.partitions", "4").getOrCreate())
    from cirrus.plans import analytics
    print(analytics.run_smoothed_temperature(spark, {tables!r}).count(),
          analytics.run_condition_steady_state(spark, {tables!r}).count())
""")


def test_pandas_tasks_do_not_need_the_package_on_workers(tmp_path):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    script = tmp_path / "run.py"
    script.write_text(SCRIPT.format(root=str(ROOT), tables=tables))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, str(script)], cwd=tmp_path, env=env,
                          capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    smoothed, steady = map(int, done.stdout.split()[-2:])
    assert smoothed > 0 and steady > 0
