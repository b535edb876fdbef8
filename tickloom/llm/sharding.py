"""A two-pass external shuffle into shards of equal row counts, with built-in expressions only.

The first pass scatters records by a seeded hash into buckets that fit in memory. The second gives each bucket a
Fisher-Yates shuffle. The buckets in a row are then a uniform permutation, which is cut into shards.
"""

import math

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.llm.expressions import (
    collapse_duplicates,
    indices,
    let,
    expand_duplicates,
)
from tickloom.workspace import materialize

BUCKET_BYTES = 4 * 2**20
MIN_BUCKETS = 256

_BUCKETS_PER_BLOCK = 4096


def shuffle_into_shards(
    records: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Add each record's ``shard``, from 0, and its ``slot`` there, gapless from 0. Shards differ by at most one row.

    The order depends on the records' values, ``seed`` and ``bucket_bytes``, and not on partitions or retries. Every
    row appears once, whatever is null, empty or long in it. Repeated rows get slots of their own, and if they would
    crowd a bucket they are scattered one by one. An empty table gives no rows. All columns pass through, except that
    an earlier ``shard`` or ``slot`` is replaced.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    keyed = records.drop("shard", "slot").select(F.struct("*").alias("record"))
    keyed = keyed.withColumn("key", F.xxhash64(F.lit(seed), _serialize_record()))
    census, totals = _compute_key_stats(keyed)
    if totals.most_repeated_bytes > bucket_bytes:
        keyed = expand_duplicates(collapse_duplicates(keyed)).select(
            "record", F.xxhash64("key", "copy").alias("key")
        )
        census, totals = _compute_key_stats(keyed)

    bucket = F.pmod(
        "key", F.lit(max(MIN_BUCKETS, math.ceil(totals.bytes / bucket_bytes)))
    ).alias("bucket")
    by_key = F.array_sort(
        F.collect_list(F.struct("key", "record")),
        lambda one, other: _compare(one.key, other.key),
    )
    buckets = (
        keyed.select("*", bucket)
        .repartition("bucket")
        .groupBy("bucket")
        .agg(by_key.alias("records"))
    )
    order = fisher_yates(F.size("records"), F.xxhash64(F.lit(seed), "bucket"))
    shuffled = buckets.join(_bucket_offsets(census, bucket), "bucket").select(
        "offset",
        F.posexplode(F.transform(order, lambda at: F.col("records")[at].record)).alias(
            "place", "record"
        ),
    )

    position = F.col("offset") + F.col("place")
    count = F.lit(max(totals.rows, 1)).cast("long")
    shard = F.call_function("div", position * shards, count)
    first_position = F.call_function("div", shard * count + (shards - 1), F.lit(shards))
    return shuffled.select(
        "record.*",
        shard.cast("int").alias("shard"),
        (position - first_position).alias("slot"),
    )


def write_shards(
    records: DataFrame,
    folder: str,
    shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write :func:`shuffle_into_shards` to the new ``folder`` as ``shard=N`` Parquet folders, and return what is there.

    The task that shuffles a bucket writes it, so records cross the network once. Each file is in order of ``slot``.
    """
    shuffled = shuffle_into_shards(records, shards, seed, bucket_bytes)
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )
    return records.sparkSession.read.schema(shuffled.schema).parquet(folder)


def swap_index(seed: Column, step: Column) -> Column:
    """The place, from 0 to ``step``, that a step of the shuffle swaps with place ``step``."""
    return F.pmod(F.xxhash64(seed, step), step + 1).cast("int")


def fisher_yates(count: Column, seed: Column) -> Column:
    """The numbers below ``count`` after swapping place ``step`` with its :func:`draw`, from the last step down to 0.

    Arrays cannot be changed in place, so the swaps are traced instead, in O(n log n). What a step finds at a place was
    put there by the nearest higher step that drew the place, and that step took it from its own place. Following such
    links back ends at a place that nothing had touched, which still held its own number.
    """

    def visits_of(step: Column) -> Column:
        drawn = F.struct(
            swap_index(seed, step).alias("place"),
            step.alias("step"),
            F.lit(False).alias("own"),
        )
        return F.array(
            drawn,
            F.struct(step.alias("place"), step.alias("step"), F.lit(True).alias("own")),
        )

    def link(visits: Column) -> Column:
        def to_filler(this: Column, at: Column) -> Column:
            higher = F.get(visits, at + 1)
            filler = F.when(higher.place == this.place, higher.step)
            return F.struct(
                this.own, this.step, this.place.alias("place"), filler.alias("filler")
            )

        return F.sort_array(F.transform(visits, to_filler))

    def follow(links: Column) -> Column:
        fillers = F.transform(
            F.slice(links, count + 1, count),
            lambda own: F.coalesce(own.filler, own.place),
        )
        doublings = indices(F.ceil(F.log2(count)).cast("int"))
        origins = F.aggregate(
            doublings,
            fillers,
            lambda jumps, _: F.transform(jumps, lambda to: F.get(jumps, to)),
        )
        drawn = F.slice(links, 1, count)
        return let(
            origins,
            lambda origin: F.transform(
                drawn, lambda at: F.coalesce(origin[at.filler], at.place)
            ),
        )

    return let(
        let(F.sort_array(F.flatten(F.transform(indices(count), visits_of))), link),
        follow,
    )


def _compare(one: Column, other: Column) -> Column:
    return F.when(one < other, -1).when(one > other, 1).otherwise(0)


def _serialize_record() -> Column:
    """A record as text, by which columns of any type can be hashed and weighed."""
    return F.to_json(
        "record", {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    )


def _compute_key_stats(keyed: DataFrame) -> tuple[DataFrame, Row]:
    """The ``rows`` of each key, and the totals over all keys."""
    census = materialize(
        keyed.groupBy("key").agg(
            F.count("*").alias("rows"),
            F.sum(F.octet_length(_serialize_record())).alias("bytes"),
        )
    )
    totals = census.agg(
        F.sum("rows").alias("rows"),
        F.sum("bytes").alias("bytes"),
        F.max(F.when(F.col("rows") > 1, F.col("bytes"))).alias("most_repeated_bytes"),
    )
    return census, totals.fillna(0).first()


def _bucket_offsets(census: DataFrame, bucket: Column) -> DataFrame:
    """The number of records before each bucket, summed in two levels so that no task sees all buckets."""

    def rows_before(window: WindowSpec) -> Column:
        return F.sum("rows").over(window) - F.col("rows")

    counts = census.groupBy(bucket).agg(F.sum("rows").alias("rows"))
    counts = counts.withColumn("block", F.floor(F.col("bucket") / _BUCKETS_PER_BLOCK))
    blocks = counts.groupBy("block").agg(F.sum("rows").alias("rows"))
    blocks = blocks.select(
        "block", rows_before(Window.orderBy("block")).alias("block_offset")
    )
    offset = F.col("block_offset") + rows_before(
        Window.partitionBy("block").orderBy("bucket")
    )
    return counts.join(blocks, "block").select("bucket", offset.alias("offset"))
