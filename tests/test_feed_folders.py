"""Tests that feed directories are listed and read in Spark tasks, with results matching Spark's built-in text reader."""

import gc
import os
import time

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from tests.building import at, write_feed_file, epoch_ms_at, quote
from tests.comparing import assert_rows_equal
from tests.test_feed_reports import read_reported_volumes
from tickloom.session import core_count, scoped_settings
from tickloom.sources.feed import read_feed
from tickloom.streaming.reports import watch_feed
from tickloom.streaming.run import Mode, Run, late_or_early_input_log


@pytest.fixture
def feed(tmp_path):
    (tmp_path / "feed").mkdir()
    return tmp_path / "feed"


@pytest.fixture
def many_names(spark):
    """Return enough feed file names to far outnumber a job's intermediate files."""
    return [
        f"c{number % 5}/d{number % 3}/{number}.json"
        for number in range(200 * max(core_count(spark), 8))
    ]


def count_indexed_files(spark):
    """Return the cumulative number of files Spark has added to its in-memory file indexes."""
    return (
        spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics.METRIC_FILES_DISCOVERED().getCount()
    )


def test_reads_arrival_times_without_indexing_all_files_in_memory(
    spark, feed, many_names
):
    for index, name in enumerate(many_names):
        write_feed_file(feed, name, at(), "[]")
        os.utime(feed / name, ns=((epoch_ms_at(0) + index) * 1_000_000 + 999_000,) * 2)
    indexed_before = count_indexed_files(spark)
    arrivals = read_feed(spark, str(feed)).select(
        "file_name", F.unix_millis("arrived_at")
    )
    assert_rows_equal(
        arrivals,
        [(name, epoch_ms_at(0) + index) for index, name in enumerate(many_names)],
    )
    assert count_indexed_files(spark) - indexed_before < len(many_names) / 4


@pytest.mark.parametrize("numbered", [True, False])
def test_reads_lines_without_indexing_all_files_in_memory(
    spark, feed, many_names, numbered
):
    for name in many_names:
        write_feed_file(feed, name, at(), f"{name} 1", f"{name} 2")
    indexed_before = count_indexed_files(spark)
    expected = [
        (name, line_no if numbered else None, f"{name} {line_no}")
        for name in many_names
        for line_no in (1, 2)
    ]
    assert_rows_equal(
        read_feed(spark, str(feed), numbered=numbered).drop("arrived_at"), expected
    )
    assert count_indexed_files(spark) - indexed_before < len(many_names) / 4


def assert_matches_spark_reader(spark, feed, file_count):
    """Assert that a local read of the directory matches a read through ViewFs, which only Spark's reader can open."""

    def read_lines(path):
        lines = read_feed(spark, path).withColumn("line_text", F.hex("line_text"))
        return lines.orderBy("file_name", "line_no").collect()

    mount_table = f"store{abs(hash(feed))}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./in", feed.parent.as_uri()
    )
    expected = read_lines(f"viewfs://{mount_table}/in/feed")
    assert len({row.file_name for row in expected}) == file_count
    assert read_lines(str(feed)) == expected


@pytest.mark.parametrize("split_bytes", ["4", "7b", "1m"])
def test_edge_case_files_match_spark_reader_at_any_split_size(spark, feed, split_bytes):
    # The invalid UTF-8 is synthetic test data.
    contents = [
        b"a\r\nbb\rccc\n\n\r\r\n" * 5,
        b"\xef\xbb\xbfmarked\n\xef\xbb\xbfkept",
        b"\n",
        b"\xff\xc3\n\x00",
    ]
    contents += ["one\u2028\x0b\x0c\x85line".encode(), b"\xef\xbb\xbf", b""]
    for index, content in enumerate(contents):
        (feed / f"{index}.json").write_bytes(content)
    for name in (
        ".draft",
        "_draft",
        "_held/1.json",
        "c/.held/1.json",
        "c/1.json._COPYING_",
        "_day=1/a/b/seen.json",
    ):
        write_feed_file(feed, name, at(), "[]")
    (feed / "linked").symlink_to(feed / "_day=1")
    (feed / "dangling").symlink_to(feed / "nothing")
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        assert_matches_spark_reader(spark, feed, file_count=7)


def test_reads_compressed_files(spark, feed):
    codecs = ["gzip", "bzip2", "deflate", "lz4", "snappy", "none"]
    repeat_count = F.when(F.col("id") == 50, 300_000).otherwise(F.col("id")).cast("int")
    lines = spark.range(100, numPartitions=1).select(
        F.repeat(F.col("id").cast("string"), repeat_count)
    )
    for codec in codecs:
        lines.write.text(str(feed / codec), compression=codec)
        lines.limit(0).write.text(str(feed / f"empty-{codec}"), compression=codec)
    codec_by_suffix = {
        "gzip": "gzip",
        "GZ": "gzip",
        "zst": "zstd",
        "Zstd": "zstd",
        "ZST": "zstd",
    }
    for suffix, codec in codec_by_suffix.items():
        (feed / f"twice.{suffix}").write_bytes(
            pa.compress(b"one\ntwo\n", codec, asbytes=True) * 2
        )
    (feed / "empty.gz").touch()
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "20k"}):
        assert_matches_spark_reader(
            spark, feed, file_count=len(codecs) + len(codec_by_suffix)
        )


def unmounted(spark, feed):
    """Expose the directory through ViewFs, which only Spark's readers can open, and return its URI."""
    mount_table = f"unmounted{abs(hash(feed))}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./in", feed.parent.as_uri()
    )
    return f"viewfs://{mount_table}/in/feed"


@pytest.mark.parametrize("numbered", [True, False])
def test_unmounted_directory_is_listed_in_bounded_batches(
    spark, feed, monkeypatch, numbered
):
    names = [
        "top.json",
        "[a]*.json",
        "{b}/1.json",
        "c 1/é+%.json",
        "_day=1/1.json",
        "deep/er/1.json",
        "deep/er/2.json",
    ]
    names += [f"deep/{index}.json" for index in range(6)]
    for minute, name in enumerate(
        [*names, ".draft", "_held/1.json", "deep/.held/1.json", "deep/1.json._COPYING_"]
    ):
        write_feed_file(
            feed, name, at(minute), *(f"{name} {line_no}" for line_no in (1, 2, 3))
        )
    file_counts, read_text = [], DataFrameReader.text

    def read_text_spy(*args, **kwargs):
        text_df = read_text(*args, **kwargs)
        file_counts.append(len(text_df.inputFiles()))
        return text_df

    monkeypatch.setattr(DataFrameReader, "text", read_text_spy)
    with scoped_settings(
        spark,
        {"spark.tickloom.listedFiles": 5, "spark.sql.files.maxPartitionBytes": 25},
    ):
        lines = read_feed(spark, unmounted(spark, feed), numbered=numbered)
    expected = [
        (name, line_no if numbered else None, epoch_ms_at(minute), f"{name} {line_no}")
        for minute, name in enumerate(names)
        for line_no in (1, 2, 3)
    ]
    assert_rows_equal(
        lines.withColumn("arrived_at", F.unix_millis("arrived_at")), expected
    )
    assert max(file_counts) <= 5
    assert sum(file_counts) == len(names)


@pytest.fixture
def no_automatic_collection():
    """Disable automatic garbage collection to mimic old-generation reference cycles, which Python rarely collects."""
    gc.disable()
    yield
    gc.enable()


@pytest.mark.parametrize("numbered", [True, False])
def test_file_batches_are_garbage_collected_after_reading(
    spark, feed, monkeypatch, no_automatic_collection, numbered
):
    names = [f"c{index}/1.json" for index in range(3)]
    for name in names:
        write_feed_file(feed, name, at(), name)
    batch_refs = []
    retained_counts = []
    read_text = DataFrameReader.text

    def count_retained_batches():
        deadline = time.time() + 10
        while (
            count := sum(not ref.refersTo(None) for ref in batch_refs)
        ) and time.time() < deadline:
            time.sleep(0.3)
            spark._jvm.System.gc()
        return count

    def read_text_spy(*args, **kwargs):
        retained_counts.append(count_retained_batches())
        text_df = read_text(*args, **kwargs)
        batch_refs.append(spark._jvm.java.lang.ref.WeakReference(text_df._jdf))
        return text_df

    monkeypatch.setattr(DataFrameReader, "text", read_text_spy)
    with scoped_settings(spark, {"spark.tickloom.listedFiles": 1}):
        lines = read_feed(spark, unmounted(spark, feed), numbered=numbered)
    assert [*retained_counts, count_retained_batches()] == [0, 0, 0, 0]
    assert_rows_equal(
        lines.drop("arrived_at"),
        [(name, 1 if numbered else None, name) for name in names],
    )


def test_unmounted_directory_with_only_hidden_files_returns_no_lines(spark, feed):
    for name in ("_1.json", "_2.json", "_held/3.json"):
        write_feed_file(feed, name, at(), "[]")
    with scoped_settings(spark, {"spark.tickloom.listedFiles": 2}):
        assert read_feed(spark, unmounted(spark, feed)).isEmpty()


def start_volume_stream(spark, feed, mode, **settings):
    run_config = Run(
        mode, poll_seconds=1, wait_seconds=0, state_partitions=1, **settings
    )
    return watch_feed(
        spark, "highest_volume", str(feed), str(feed.parent / "output"), run_config
    )


def test_stream_does_not_index_all_files_in_memory(spark, feed, many_names):
    for name in many_names:
        write_feed_file(feed, name, at(1), [quote("A", volume=1)])
    indexed_before = count_indexed_files(spark)
    start_volume_stream(spark, feed, Mode.FINISH).wait()
    assert read_reported_volumes(feed.parent / "output") == {
        epoch_ms_at(5): len(many_names),
        epoch_ms_at(10): len(many_names),
    }
    assert count_indexed_files(spark) - indexed_before < len(many_names) / 4


@pytest.mark.parametrize("catches_up_first", [True, False])
def test_files_are_processed_exactly_once_across_run_modes(
    spark, feed, catches_up_first
):
    output = feed.parent / "output"
    write_feed_file(feed, "1.json", at(1), [quote("A", volume=1)])
    if catches_up_first:
        start_volume_stream(spark, feed, Mode.CATCH_UP).wait()
    query = start_volume_stream(spark, feed, Mode.LIVE).query
    deadline = time.time() + 180
    try:
        write_feed_file(feed, "new/2.json", at(6), [quote("A", volume=10)])
        while (
            query.isActive
            and time.time() < deadline
            and not (output / f"window_end_ms={epoch_ms_at(5)}").exists()
        ):
            time.sleep(0.2)
    finally:
        query.stop()
    assert read_reported_volumes(output) == {epoch_ms_at(5): 1}
    start_volume_stream(spark, feed, Mode.FINISH).wait()
    assert read_reported_volumes(output) == {
        epoch_ms_at(5): 1,
        epoch_ms_at(10): 11,
        epoch_ms_at(15): 10,
    }
    assert late_or_early_input_log(spark, str(output)).read().isEmpty()


def test_failed_job_resumes_after_malformed_files_are_fixed_or_deleted(spark, feed):
    for name in ("mended.json", "withdrawn.json"):
        write_feed_file(feed, name, at(1), "a made-up error page")
    with pytest.raises(StreamingQueryException, match="line_no=1"):
        start_volume_stream(spark, feed, Mode.FINISH).wait()
    write_feed_file(
        feed, "mended.json", at(1), [quote("A", volume=1)], [quote("A", volume=10)]
    )
    (feed / "withdrawn.json").unlink()
    start_volume_stream(spark, feed, Mode.FINISH).wait()
    assert read_reported_volumes(feed.parent / "output") == {
        epoch_ms_at(5): 11,
        epoch_ms_at(10): 11,
    }
