"""Read and write store tables over JDBC. The caller always supplies the URL, credentials and other options."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldframe.domain import TrailingWindow
from coldframe.functions.timestamps import in_window
from coldframe.operators.integrity import conform_to_schema
from coldframe.sources.catalog import TableSpec


@dataclass(frozen=True)
class Database:
    """A JDBC source and sink. ``connections`` is the maximum number of concurrent connections."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    def read(
        self,
        spark: SparkSession,
        spec: TableSpec,
        window: TrailingWindow | None = None,
        after_id: int | None = None,
    ) -> DataFrame:
        """Read the table in parallel, partitioned by ``id`` range, and conform it to its declared schema.

        The optional ``window`` (time range) and ``after_id`` (``id > after_id``) filters are pushed down to the source.
        """

        def load(table: str, **partition_options: object) -> DataFrame:
            options = {"fetchsize": 10_000, **self.options, **partition_options}
            return (
                spark.read.format("jdbc")
                .options(url=self.url, dbtable=table, **options)
                .load()
            )

        row_filter, bounds_filter = F.lit(True), "1 = 1"
        if after_id is not None:
            row_filter = F.col("id") > after_id
            bounds_filter = f"id > {after_id:d}"
        if window is not None:
            if not spec.day_of:
                raise ValueError(f"table {spec.name} has no time to cut a window by")
            row_filter &= in_window(spec.day_of, window)
            bounds_filter += (
                f" AND {spec.day_of} >= {{ts '{window.start:%Y-%m-%d %H:%M:%S}'}}"
            )
        # The bounds only balance the partitions and do not filter rows: the first and last ranges are open-ended.
        bounds_query = f"SELECT MIN(id) AS lowest, MAX(id) AS highest FROM {spec.name} WHERE {bounds_filter}"
        min_id, max_id = load(f"({bounds_query}) bounds").first()
        df = load(
            spec.name,
            partitionColumn="id",
            lowerBound=int(min_id or 0),
            upperBound=int(max_id or 0) + 1,
            numPartitions=self.connections,
        )
        return conform_to_schema(df.filter(row_filter), spec)

    def append(self, df: DataFrame, spec: TableSpec) -> None:
        """Insert the declared columns of ``df``. Each task commits its own transaction, so the write is not atomic."""
        writer = (
            df.select(*spec.columns)
            .write.format("jdbc")
            .mode("append")
            .options(**self.options)
        )
        writer.options(
            url=self.url, dbtable=spec.name, numPartitions=self.connections
        ).save()
