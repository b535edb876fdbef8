"""Deduplication for at-least-once sources, with no limit on how late a redelivery can arrive."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import files
from tickloom.functions.clock import utc_date
from tickloom.sinks.partitions import dynamic_overwrite_writer, save_parquet
from tickloom.workspace import cached

_DATE_COLUMN = "delivery_date"
_INCREMENT_COLUMN = "increment"


class DeduplicationLedger:
    """Tracks the ``id_column`` values already processed, in Parquet rather than in the state store.

    A redelivered row must be an exact duplicate. Each micro-batch then only needs to be checked against the IDs in
    its own date partitions and its own range of ``time_column``.
    """

    def __init__(
        self, spark: SparkSession, path: str, id_column: str, time_column: str
    ) -> None:
        self._spark, self._path = spark, path
        self._id, self._time = id_column, time_column

    @contextmanager
    def first_deliveries(self, batch_id: int, df: DataFrame) -> Iterator[DataFrame]:
        """Yield the distinct rows not seen in earlier micro-batches, and record them if the ``with`` block succeeds."""
        with cached(self._unseen(batch_id, df)) as new_df:
            yield new_df
            partition_cols = {
                _DATE_COLUMN: utc_date(self._time),
                _INCREMENT_COLUMN: F.lit(batch_id),
            }
            entries_df = new_df.select(self._id, self._time).withColumns(partition_cols)
            save_parquet(
                entries_df.sparkSession,
                dynamic_overwrite_writer(entries_df, *partition_cols),
                self._path,
            )

    def _unseen(self, batch_id: int, df: DataFrame) -> DataFrame:
        time_us = F.unix_micros(self._time)
        dates, min_us, max_us = df.agg(
            F.collect_set(utc_date(self._time)), F.min(time_us), F.max(time_us)
        ).first()
        partitions = {f"{_DATE_COLUMN}={date}" for date in dates}.intersection(
            files.list_folder(self._spark, self._path)
        )
        if not partitions:
            return df.distinct()
        processed_df = (
            self._spark.read.schema(df.select(self._id, self._time).schema)
            .option("basePath", self._path)
            .parquet(*(f"{self._path}/{name}" for name in partitions))
            .filter(F.col(_INCREMENT_COLUMN) < batch_id)
            .filter(
                F.col(self._time).between(
                    F.timestamp_micros(F.lit(min_us)), F.timestamp_micros(F.lit(max_us))
                )
            )
        )
        return df.distinct().join(processed_df, self._id, "left_anti")
