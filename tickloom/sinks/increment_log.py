"""An append-only Parquet table with idempotent writes keyed by increment number."""

import json
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tickloom import files
from tickloom.sinks.partitions import dynamic_overwrite_writer, save_parquet

_INCREMENT_COLUMN = "increment"


@dataclass(frozen=True)
class IncrementLog:
    """A log partitioned by increment, so retrying a failed increment overwrites its own partition."""

    spark: SparkSession
    path: str

    def append(
        self, increment: int, df: DataFrame, *partition_by: str
    ) -> DataFrame | None:
        """Write ``df`` and return the stored rows, or None if it was empty."""
        self.declare(df.schema)
        increment_df = df.withColumn(_INCREMENT_COLUMN, F.lit(increment))
        save_parquet(
            df.sparkSession,
            dynamic_overwrite_writer(increment_df, _INCREMENT_COLUMN, *partition_by),
            self.path,
        )
        return self.of([increment]) if self._has_rows(increment) else None

    def declare(self, schema: StructType) -> None:
        """Save the schema if none is stored yet, so the log can be read while empty."""
        if not files.exists(self.spark, self._schema_file):
            files.write_text_atomically(self.spark, self._schema_file, schema.json())

    def read(self, before: int | None = None) -> DataFrame:
        """Read all rows, optionally limited to increments earlier than ``before``."""
        schema = self._schema()
        df = self.spark.read.schema(
            StructType([*schema, StructField(_INCREMENT_COLUMN, LongType())])
        ).parquet(self.path)
        if before is not None:
            df = df.filter(F.col(_INCREMENT_COLUMN) < before)
        return df.select(*schema.fieldNames())

    def newest(self, before: int) -> DataFrame | None:
        """Read the latest non-empty increment earlier than ``before``, or return None if there is none."""
        increment = next(filter(self._has_rows, reversed(range(before))), None)
        return None if increment is None else self.of([increment])

    def of(self, increments: Iterable[int]) -> DataFrame:
        """Read the given increments without listing other partitions."""
        partition_paths = map(self._folder, filter(self._has_rows, increments))
        return self.spark.read.schema(self._schema()).parquet(*partition_paths)

    def _has_rows(self, increment: int) -> bool:
        return files.exists(self.spark, self._folder(increment))

    def _folder(self, increment: int) -> str:
        return f"{self.path}/{_INCREMENT_COLUMN}={increment}"

    def _schema(self) -> StructType:
        return StructType.fromJson(
            json.loads(files.read_text(self.spark, self._schema_file))
        )

    @property
    def _schema_file(self) -> str:
        return f"{self.path}/_schema.json"
