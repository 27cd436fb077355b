"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

What is written there outlives any executor, so it is safe to cut lineage on it.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from rollbook.storage.files import Location, resolve_location
from rollbook.storage.task_files import generate_unique_name

_enclosing_scope: ContextVar[Location | None] = ContextVar(
    "enclosing_scope", default=None
)


def get_scratch_root(spark: SparkSession) -> Location:
    """Return the folder of the enclosing ``scratch_scope``, falling back to the application's scratch folder."""
    return (
        _enclosing_scope.get()
        or _get_shared_folder(spark) / f"rollbook-{spark.sparkContext.applicationId}"
    )


def new_scratch_folder(spark: SparkSession, prefix: str) -> Location:
    """Return a unique scratch folder path. Inside ``scratch_scope``, the folder is deleted when the scope exits."""
    return get_scratch_root(spark) / f"{prefix}-{generate_unique_name()}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new scratch folder for a trial run."""
    return output_dir or new_scratch_folder(spark, "output").uri


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Location]:
    """Create a temporary folder for all scratch data written in the block, and delete it on exit.

    DataFrames materialized inside the block must not be used after it exits.
    """
    with get_scratch_root(spark).temporary_folder() as folder:
        token = _enclosing_scope.set(folder)
        try:
            yield folder
        finally:
            _enclosing_scope.reset(token)


def materialize(
    df: DataFrame, prefix: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write ``df`` to scratch space as Parquet and read it back, so that it is computed only once.

    Unlike caching, this holds no executor memory. Downstream reads get column pruning, and the planner sees the
    actual size before choosing a join strategy. The result is bound to the ``spark`` session, if given.
    """
    spark = spark or df.sparkSession
    uri = new_scratch_folder(spark, prefix).uri
    df.write.parquet(uri)
    return spark.read.schema(df.schema).parquet(uri)


def _get_shared_folder(spark: SparkSession) -> Location:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return resolve_location(spark, checkpoint_dir)
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return resolve_location(spark, _get_local_temp_folder())


@cache
def _get_local_temp_folder() -> str:
    return Path(tempfile.mkdtemp(prefix="rollbook-")).as_uri()
