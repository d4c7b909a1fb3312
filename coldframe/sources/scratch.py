"""Intermediate results, kept in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from coldframe.sources.files import Location

_scope: ContextVar[Location | None] = ContextVar("scratch_scope", default=None)


def _get_checkpoint_dir(spark: SparkSession) -> Location:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return Location(spark, checkpoint_dir)
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="coldframe-"))
    return Location(spark, sc.getCheckpointDir())


def new_scratch_location(spark: SparkSession) -> Location:
    """Return a unique scratch location."""
    return (
        _scope.get() or _get_checkpoint_dir(spark)
    ) / f"coldframe-{uuid.uuid4().hex}"


def materialize(df: DataFrame, location: Location | None = None) -> DataFrame:
    """Write the DataFrame to Parquet and read it back. Unlike a cache, the result survives executor loss."""
    location = location or new_scratch_location(df.sparkSession)
    df.write.parquet(location.path)
    return df.sparkSession.read.schema(df.schema).parquet(location.pattern)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch folder within the block and delete it on exit."""
    scratch_dir = new_scratch_location(spark)
    token = _scope.set(scratch_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        scratch_dir.remove()
