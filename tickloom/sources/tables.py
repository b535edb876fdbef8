"""Market table definitions and schemas. Each is stored in a data folder as ``NAME.parquet``, a file or a folder."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tickloom import files
from tickloom.session import core_count

# Below this much Parquet per core there are too few row groups to parallelize JSON parsing across all cores.
_THIN_BYTES_PER_CORE = 32 * 2**20
# By default a file stream silently ignores files more than a week older than its newest file.
_UNLIMITED_FILE_AGE = "4000000d"


@dataclass(frozen=True, eq=False)
class Table:
    """A Parquet table definition. ``columns`` maps names to types, and ``arrival`` names the arrival time column."""

    name: str
    columns: Mapping[str, str]
    arrival: str | None = None
    holds_json: bool = False

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def only(self, *names: str) -> "Table":
        """Project the table to the given columns and its arrival time, for jobs that would otherwise copy them all."""
        return replace(
            self, columns={name: self.columns[name] for name in (*names, self.arrival)}
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with this schema that the optimizer recognizes as empty."""
        return spark.createDataFrame([], self.schema).limit(0)

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from a data folder as a batch DataFrame."""
        return self.load(spark, self.path(data_dir))

    def load(
        self,
        spark: SparkSession,
        path: str,
        streaming: bool = False,
        batch_bytes: int | None = None,
    ) -> DataFrame:
        """Load the table from ``path``. With ``streaming``, also pick up files that arrive later."""
        reader = file_stream(spark, batch_bytes) if streaming else spark.read
        is_unbounded = streaming and not files.is_file(spark, path)
        source_path = _to_glob_pattern(path) if streaming and not is_unbounded else path
        df = (
            reader.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(source_path)
        )
        num_cores = core_count(spark)
        if (
            self.holds_json
            and not is_unbounded
            and files.get_size_bytes(spark, path) < num_cores * _THIN_BYTES_PER_CORE
        ):
            return df.repartition(num_cores)
        return df


def file_stream(
    spark: SparkSession, batch_bytes: int | None = None
) -> DataStreamReader:
    """Return a stream reader for new files of any age, oldest first, with about ``batch_bytes`` per micro-batch."""
    reader = spark.readStream.option("maxFileAge", _UNLIMITED_FILE_AGE)
    return reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader


def _to_glob_pattern(path: str) -> str:
    """Return a glob that matches only this file, since a file stream accepts only folders and globs."""
    folder, slash, name = path.rpartition("/")
    return f"{folder}{slash}{{{name}}}"


_BAR_COLUMNS = {
    "open": "double",
    "high": "double",
    "low": "double",
    "close": "double",
    "volume": "double",
}

FEED_LINES = Table(
    "feed_lines",
    {
        "file_name": "string",
        "line_no": "int",
        "arrived_at": "timestamp",
        "line_text": "string",
    },
    arrival="arrived_at",
    holds_json=True,
)
TOPIC_MESSAGES = Table(
    "topic_messages",
    {
        "message_id": "bigint",
        "shard": "int",
        "published_at": "timestamp",
        "message_key": "string",
        "payload": "binary",
    },
    arrival="published_at",
    holds_json=True,
)
TICKS = Table(
    "ticks",
    {
        "tick_id": "bigint",
        "symbol": "string",
        "ts": "timestamp",
        **_BAR_COLUMNS,
        "received_at": "timestamp",
    },
    arrival="received_at",
)
TICK_REVISIONS = Table(
    "tick_revisions",
    {
        "revision_id": "bigint",
        "tick_id": "bigint",
        "kind": "string",
        "revised_at": "timestamp",
        **_BAR_COLUMNS,
    },
    arrival="revised_at",
)
WATCHLIST_ENTRIES = Table(
    "watchlist_entries",
    {
        "entry_id": "bigint",
        "watchlist_id": "bigint",
        "symbol": "string",
        "added_at": "timestamp",
        "removed_at": "timestamp",
        "target_price": "double",
    },
)
LISTINGS = Table(
    "listings",
    {
        "symbol": "string",
        "company_name": "string",
        "sector": "string",
        "industry": "string",
        "venue": "string",
    },
)
SHARE_SPLITS = Table(
    "share_splits",
    {"symbol": "string", "ex_date": "date", "new_shares": "int", "old_shares": "int"},
)

ALL_TABLES = (
    FEED_LINES,
    TOPIC_MESSAGES,
    TICKS,
    TICK_REVISIONS,
    WATCHLIST_ENTRIES,
    LISTINGS,
    SHARE_SPLITS,
)
