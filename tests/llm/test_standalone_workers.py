"""Test that every corpus job runs with the library only on the driver and leaves the session config unchanged."""

import os
import subprocess
import sys
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq

import corpus_pipeline

APPLICATION_SCRIPT = """
import sys
from concurrent.futures import ThreadPoolExecutor
from importlib.util import find_spec

library, data_dir = sys.argv[1:]
sys.path.insert(0, library)

from pyspark.sql import SparkSession

import corpus_pipeline
from rollbook.catalog import jobs

plain = {"spark.ui.enabled": "false", "spark.driver.memory": "4g", "spark.checkpoint.dir": f"{data_dir}/shared"}
small = {"spark.sql.shuffle.partitions": 2, "spark.default.parallelism": 2, "spark.sql.codegen.wholeStage": "false"}
spark = SparkSession.builder.master("local[6]").config(map=plain | small).getOrCreate()
assert spark.sparkContext.parallelize([0]).map(lambda _: find_spec("corpus_pipeline")).collect() == [None]

settings = spark.conf.getAll
with ThreadPoolExecutor(4) as pool:
    assert all(pool.map(lambda job: job(spark, data_dir).collect(), [corpus_pipeline.run, *jobs("llm").values()]))
assert spark.conf.getAll == settings
"""


def test_jobs_run_without_library_installed_on_workers(small_dir, tmp_path):
    for name in ("documents", "labels", "embeddings"):
        table = pq.read_table(f"{small_dir}/{name}.parquet")
        if name == "embeddings":
            table = table.drop_columns("embedding").append_column(
                "embedding", pc.list_slice(table["embedding"], 0, 4)
            )
        pq.write_table(table, tmp_path / f"{name}.parquet")
    command = [
        sys.executable,
        "-c",
        APPLICATION_SCRIPT,
        Path(corpus_pipeline.__file__).parent,
        tmp_path,
    ]
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    result = subprocess.run(
        command,
        cwd=tmp_path,
        env=environment,
        capture_output=True,
        text=True,
        timeout=900,
    )
    assert result.returncode == 0, result.stderr[-3000:]
