"""Python that runs inside tasks must not need the package installed on executors.

The models' NumPy functions are shipped to Python workers by value; this runs
them from a process whose workers cannot import the package at all.
"""

import os
import subprocess
import sys
import textwrap

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = textwrap.dedent(
    """
    import sys
    sys.path.insert(0, {repo!r})
    from pyspark.sql import SparkSession
    spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
             .config("spark.sql.shuffle.partitions", "4").getOrCreate())
    spark.sparkContext.setLogLevel("ERROR")
    spark.sparkContext.setCheckpointDir({ckpt!r})
    from telemetry_spark.models import isolation_forest, kmeans, pipeline
    from telemetry_spark.tables import load_tables
    data = pipeline.session_data(load_tables(spark, {store!r}))
    n = isolation_forest.anomaly_scores(data.z).count()
    m = kmeans.session_clusters(data.z).count()
    print("ROWS", n, m)
    """
)


def test_models_run_where_executors_cannot_import_the_package(sf0001, tmp_path):
    script = tmp_path / "run.py"
    script.write_text(SCRIPT.format(repo=REPO, ckpt=str(tmp_path / "ckpt"), store=sf0001))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run(
        [sys.executable, str(script)], cwd=str(tmp_path), env=env, capture_output=True, text=True, timeout=600
    )
    assert done.returncode == 0, done.stderr[-3000:]
    rows = next(line for line in done.stdout.splitlines() if line.startswith("ROWS"))
    n, m = map(int, rows.split()[1:])
    assert n == m and n > 0
