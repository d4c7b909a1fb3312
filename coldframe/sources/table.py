"""A versioned store table, made up of its initial rows and subsequent commits."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import replace
from datetime import datetime, timezone
from itertools import count
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coldframe.functions.timestamps import utc_date
from coldframe.sources.catalog import TableSpec
from coldframe.sources.commits import (
    COMMIT,
    Version,
    describe_folder,
    get_latest_version,
    generate_folder_name,
    publish,
)
from coldframe.sources.files import Location

DAY_FOLDER = "day"
WITHDRAWN = "withdrawn"

_LANES_PER_DAY = 32
_DAYS_PER_TASK = 16
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
_FOLD_AT = 8
_FILE_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreNullFields": "false",
}

_writer_conf_lock = Lock()
_saved_writer_conf: dict[SparkSession, list[str]] = {}


class MissingTableError(FileNotFoundError):
    pass


class Table:
    """A table whose initial rows come from ``base`` if given, or else from the optional export ``<location>.parquet``.

    Each write is atomic and returns the written rows, read back from storage.
    """

    def __init__(self, location: Location, spec: TableSpec, base: Table | None = None):
        self.spark = location.spark
        self.location = location
        self.spec = spec
        self._base = base
        self._export = Location(self.spark, f"{location.path}.parquet")

    def exists(self) -> bool:
        return self._has_initial_rows() or self.version().number > 0

    def version(self) -> Version:
        return get_latest_version(self.location)

    def state(self) -> tuple:
        """Return a fingerprint that changes whenever the table's data may have changed."""
        initial_state = (
            self._base.state()
            if self._base
            else self._export.exists() and self._export.modified_at()
        )
        return initial_state, self.version().number

    def days(self) -> list[str]:
        """Return the sorted ISO dates of the daily partitions, including those inherited from the base table."""
        version = self.version()
        base_days = (
            self._base.days() if self._base and version.keeps_initial_rows else []
        )
        return sorted({*map(_partition_day, version.folders), *base_days})

    def read(
        self, days: Collection[str] | None = None, skip_until: int = 0
    ) -> DataFrame:
        """Read the current snapshot. If ``days`` (ISO dates) is given, other partitions are pruned before listing.

        ``skip_until`` skips this table's own commits up to and including that number. Both options are optimizations
        rather than row filters: an export is unpartitioned and is returned in full.
        """
        version = self.version()
        initial = (
            self._read_initial_rows(days)
            if version.keeps_initial_rows and self._has_initial_rows()
            else None
        )
        if version.number:
            folders = _folders_after_commit(version, skip_until)
            return self._read(
                [
                    folder
                    for folder in folders
                    if days is None or _partition_day(folder) in days
                ],
                initial,
            )
        if initial is None:
            raise MissingTableError(
                f"table {self.spec.name} not found at {self.location.path}"
            )
        return initial

    def read_or_empty(self) -> DataFrame:
        return (
            self.read()
            if self.exists()
            else self.spark.createDataFrame([], self.spec.ddl).limit(0)
        )

    def read_after(self, commit_number: int) -> DataFrame | None:
        """Return the current rows written or rewritten after the given commit, or None if there are none."""
        newer_folders = _folders_after_commit(self.version(), commit_number)
        return self._read(newer_folders) if newer_folders else None

    def append(self, df: DataFrame, mark: int | None = None) -> DataFrame:
        return self._add(df, "append", mark)

    def append_copy(self, df: DataFrame) -> DataFrame:
        """Bulk-append rows already stored elsewhere. Scans their timestamps first, which may avoid a shuffle."""
        return self._add(df, "append", None, self._grouped_by_day(df))

    def replace(self, df: DataFrame, mark: int | None = None) -> DataFrame:
        return self._write(df, "replace", mark, self.version().folders)

    def upsert(self, df: DataFrame, mark: int | None = None) -> DataFrame:
        """Insert or update rows by key. A row with ``WITHDRAWN`` set to true is a tombstone that deletes its key."""
        if not self.spec.key:
            raise ValueError(f"table {self.spec.name} has no key to upsert by")
        return self._add(df, "upsert", mark)

    def drop_before(self, cutoff: datetime) -> None:
        """Drop rows older than ``cutoff``. Once all rows are partitioned by day, only the cutoff day is rewritten."""
        is_retained = F.col(self.spec.day_of) >= cutoff
        version = self.version()
        if version.keeps_initial_rows and self._has_initial_rows():
            retained_df = self.read().filter(is_retained)
            self._write(
                retained_df,
                "replace",
                None,
                version.folders,
                self._grouped_by_day(retained_df),
            )
        else:
            day = cutoff.astimezone(timezone.utc).date().isoformat()
            self._write(
                self.read([day]).filter(is_retained),
                "trim",
                None,
                [f for f in version.folders if _partition_day(f) <= day],
            )

    def compact(self) -> None:
        """Rewrite the table as a single commit to make reads cheaper."""
        self.replace(self.read())

    def obsolete_folders(self) -> list[str]:
        """List folders that the current version no longer references. Deleting them is left to the store's operator."""
        version = self.version()
        unreferenced = set(self._list(f"{COMMIT}=*")) - set(version.folders)
        return sorted(
            (self.location / folder).path
            for folder in unreferenced
            if describe_folder(folder)[0] <= version.number
        )

    def _has_initial_rows(self) -> bool:
        return self._base.exists() if self._base else self._export.exists()

    def _read_initial_rows(self, days: Collection[str] | None) -> DataFrame:
        if self._base:
            return self._base.read(days)
        return self.spark.read.schema(self.spec.ddl).parquet(self._export.pattern)

    def _list(self, commit_glob: str) -> list[str]:
        paths = self.location.glob(
            f"{commit_glob}/{DAY_FOLDER}=*" if self.spec.day_of else commit_glob
        )
        return [path[path.rindex(f"{COMMIT}=") :] for path in paths]

    def _newest(
        self, folders: Sequence[str], initial: DataFrame | None = None, ddl: str = ""
    ) -> DataFrame:
        """Read the folders. For a keyed table, deduplicate to the latest row per key, even if it is a tombstone."""
        reader = self.spark.read.format(self.spec.format).options(
            basePath=self.location.path, **_FILE_OPTIONS
        )
        if ddl := self.spec.ddl or ddl:
            reader = reader.schema(
                f"{ddl}, {WITHDRAWN} boolean, `{COMMIT}` string, `{DAY_FOLDER}` date"
            )
        df = reader.load([(self.location / folder).pattern for folder in folders])
        if initial is not None:
            df = df.unionByName(initial, allowMissingColumns=True)
        if self.spec.key and (
            len(set(map(describe_folder, folders))) > 1 or initial is not None
        ):
            dedup_window = Window.partitionBy(*self.spec.key).orderBy(F.desc(COMMIT))
            df = df.withColumn("_age", F.row_number().over(dedup_window)).filter(
                "_age = 1"
            )
        return df.drop("_age", COMMIT, DAY_FOLDER)

    def _read(
        self, folders: Sequence[str], initial: DataFrame | None = None, ddl: str = ""
    ) -> DataFrame:
        df = self._newest(folders, initial, ddl)
        return (df.filter(f"{WITHDRAWN} IS NOT TRUE") if self.spec.key else df).drop(
            WITHDRAWN
        )

    def _grouped_by_day(self, df: DataFrame) -> bool:
        """Return whether the input tasks span few enough days to write daily partitions without a shuffle."""
        if not self.spec.day_of:
            return False
        files_df = df.select(
            F.spark_partition_id().alias("task"),
            utc_date(self.spec.day_of).alias("day"),
        ).distinct()
        n_files, n_tasks, n_days = files_df.selectExpr(
            "count(*)", "count(DISTINCT task)", "count(DISTINCT day)"
        ).first()
        return n_files <= _DAYS_PER_TASK * n_tasks + n_days

    def _add(
        self, df: DataFrame, kind: str, mark: int | None, skip_shuffle: bool = False
    ) -> DataFrame:
        """Write, then run tiered compaction: merge a day's eight folders at one level into one at the next level.

        A day with 2,880 micro-batches stays under thirty folders, and each row is rewritten at most three times.
        """
        written_df = self._write(df, kind, mark, (), skip_shuffle)
        for level in count():
            candidates = [
                folder
                for folder in self.version().folders
                if _compaction_level(folder) <= level
            ]
            day_counts = Counter(
                _partition_day(folder)
                for folder in candidates
                if _compaction_level(folder) == level
            )
            to_compact = [
                folder
                for folder in candidates
                if day_counts[_partition_day(folder)] >= _FOLD_AT
            ]
            if not to_compact:
                return written_df
            self._write(self._newest(to_compact), f"fold{level + 1}", None, to_compact)

    def _write(
        self,
        df: DataFrame,
        kind: str,
        mark: int | None,
        superseded: Collection[str] = (),
        skip_shuffle: bool = False,
    ) -> DataFrame:
        writer = df.write
        if skip_shuffle:
            dated_df = df.withColumn(DAY_FOLDER, utc_date(self.spec.day_of))
            writer = dated_df.write.partitionBy(DAY_FOLDER).option(
                "parquet.compression", "zstd"
            )
        elif self.spec.day_of:
            # Salt each day into a fixed number of buckets, so large days are written in parallel and small days
            # produce few files. The rebalance hint splits any partitions that are still too large.
            salt = F.pmod(F.hash(self.spec.day_of), F.lit(_LANES_PER_DAY))
            salted_df = df.withColumns(
                {DAY_FOLDER: utc_date(self.spec.day_of), "_lane": salt}
            )
            salted_df = salted_df.hint("rebalance", DAY_FOLDER, "_lane").drop("_lane")
            writer = salted_df.sortWithinPartitions(
                DAY_FOLDER, self.spec.day_of
            ).write.partitionBy(DAY_FOLDER)
        old = self.version()
        commit_folder = generate_folder_name(self.location, old.number + 1, kind)
        with (
            _enable_concurrent_writers(df.sparkSession)
            if skip_shuffle
            else nullcontext()
        ):
            writer.format(self.spec.format).options(**_FILE_OPTIONS).save(
                (self.location / commit_folder).path
            )

        written_folders = self._list(commit_folder)
        folders = sorted({*old.folders, *written_folders}.difference(superseded))
        new = Version(
            old.number + 1,
            folders,
            old.keeps_initial_rows and kind != "replace",
            old.mark,
            old.marked,
        )
        publish(
            self.location,
            commit_folder,
            new if mark is None else replace(new, mark=mark, marked=new.number),
        )
        return self._read(written_folders, ddl=df.schema.toDDL())


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Let each write task keep one file open per day. With a single writer, Spark sorts all rows first and spills.

    Bulk appends may run concurrently. The last one to finish restores the original setting.
    """
    with _writer_conf_lock:
        saved_values = _saved_writer_conf.setdefault(spark, [])
        saved_values.append(spark.conf.get(_OPEN_FILES))
        spark.conf.set(_OPEN_FILES, _DAYS_PER_TASK)
    try:
        yield
    finally:
        with _writer_conf_lock:
            spark.conf.set(_OPEN_FILES, saved_values.pop())
            if not saved_values:
                del _saved_writer_conf[spark]


def _folders_after_commit(version: Version, commit_number: int) -> list[str]:
    return [
        folder
        for folder in version.folders
        if describe_folder(folder)[0] > commit_number
    ]


def _compaction_level(folder: str) -> float:
    """Return the folder's compaction level, or infinity for replace and trim output, which is never auto-compacted."""
    kind = describe_folder(folder)[1]
    if kind.startswith("fold"):
        return int(kind.removeprefix("fold"))
    return 0 if kind in ("append", "upsert") else math.inf


def _partition_day(folder: str) -> str:
    """Return the folder's partition date, or an empty string if the table is unpartitioned."""
    return folder.partition(f"/{DAY_FOLDER}=")[2]


def get_distinct_days(df: DataFrame, day_col: Column) -> list[str]:
    """Collect the distinct non-null days as ISO date strings, the format ``Table.read`` expects."""
    return [
        day
        for (day,) in df.select(day_col.cast("string")).dropna().distinct().collect()
    ]
