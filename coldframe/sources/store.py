"""The file-based table store, plus readers for external inputs."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldframe.domain import TrailingWindow
from coldframe.functions.timestamps import in_window
from coldframe.session import configure, run_concurrently
from coldframe.sources.catalog import STORE_TABLES, TableSpec
from coldframe.sources.files import Location
from coldframe.sources.scratch import new_scratch_location
from coldframe.sources.table import Table


class Store:
    """A folder of tables, each made up of an optional export ``<path>/name.parquet`` and commits in ``<path>/name/``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        base: Store | None = None,
        without: Collection[TableSpec] = (),
    ):
        self.spark = configure(spark)
        self.location = Location(spark, str(path))
        self._base = base
        self._without = without

    def branch(
        self, path: str | None = None, without: Collection[TableSpec] = ()
    ) -> Store:
        """Create a store at ``path``, or in scratch space, that inherits this store's tables but never modifies them."""
        return Store(
            self.spark, path or new_scratch_location(self.spark).path, self, without
        )

    @property
    def origin(self) -> Location:
        """The location of the root store this one was branched from, or its own location if it is not a branch."""
        return self._base.origin if self._base else self.location

    def table(self, spec: TableSpec) -> Table:
        base_table = (
            self._base.table(spec) if self._base and spec not in self._without else None
        )
        return Table(self.location / spec.name, spec, base_table)

    def read(self, spec: TableSpec, window: TrailingWindow | None = None) -> DataFrame:
        """Read a table. If ``window`` is given, filter to that time range and prune the other daily partitions."""
        if window is None:
            return self.table(spec).read()
        return self.table(spec).read(window.days).filter(in_window(spec.day_of, window))

    def read_if_present(self, spec: TableSpec) -> DataFrame | None:
        table = self.table(spec)
        return table.read() if table.exists() else None

    def replace_all(self, results: Mapping[TableSpec, DataFrame]) -> list[DataFrame]:
        """Overwrite several tables concurrently and return the written DataFrames in input order."""
        return run_concurrently(
            self.spark,
            *[partial(self.table(spec).replace, df) for spec, df in results.items()],
        )

    def present_tables(
        self, specs: Collection[TableSpec] = STORE_TABLES.values()
    ) -> dict[str, DataFrame]:
        """Read the tables in ``specs`` that exist, keyed by name. Defaults to all ten store tables."""
        return {
            spec.name: self.read(spec) for spec in specs if self.table(spec).exists()
        }


def read_input(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a Parquet file or folder with its declared schema."""
    return configure(spark).read.schema(spec.ddl).parquet(path)


def stream_input(
    spark: SparkSession, path: str, spec: TableSpec, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a folder with their declared schema. ``path`` may also be a single file."""
    reader = spark.readStream.schema(spec.ddl).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if Location(spark, path).is_file():
        # The file stream source only accepts folders and globs, so turn the file name into a glob.
        folder, separator, file_name = path.rpartition("/")
        path = f"{folder}{separator}{{{file_name}}}"
    return reader.parquet(path)


def read_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read hand-written CSV files as one (file, received_at, body) row per file, since each has its own header."""
    files_df = spark.read.text(folder, wholetext=True, pathGlobFilter="*.csv")
    return files_df.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.ltrim("value", F.lit("\N{BYTE ORDER MARK}")).alias("body"),
    )
