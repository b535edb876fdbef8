"""Extract the main text of web pages using wrappers induced from pages of the same host."""

from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.wrappers import extract_articles
from tickloom.session import shuffle_partitions

PAGES_PER_COHORT = 24
PAGES_PER_SALT_BUCKET = 240
# Bounds the broadcast table of salted hosts. The bucket size grows as needed to stay within this limit.
MAX_SALTED_HOSTS = 200_000

_HOST_PATTERN = r"^\s*(?:[a-z]*:?//)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"
_MAX_COHORT_CHARS = 8 * 2**20
_ROWS_PER_CHUNK = 256
_RESULT_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "text": pa.string()}
)


def extract_main_text(
    pages: DataFrame,
    cohort_pages: int = PAGES_PER_COHORT,
    lane_pages: int = PAGES_PER_SALT_BUCKET,
) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and main ``text``, with boilerplate removed and one block per line.

    A host's pages are sorted in a deterministic pseudo-random order and split into cohorts of about ``cohort_pages``.
    Each cohort induces its own wrapper, so every page is aligned, and is parsed and shuffled only once. Hosts with more
    than ``lane_pages`` pages are salted across tasks by page id and URL, or by input position if more rows share an id
    and URL than fit in one salt bucket. Only in that case can input partitioning affect the cohorts.

    Returns one row per input row, and pages are not truncated. Null or empty ``html`` produces an empty text. Pages
    without a parsable ``url`` are treated as one host. A page whose cohort has no other distinct page is extracted
    using its own markup and text weight. Ties between regions go to the first. Other columns are ignored.
    """
    keyed = pages.select(
        F.col("page_id").cast("long"),
        "url",
        "html",
        F.xxhash64(extract_host(F.col("url"))).alias("host"),
    )
    lane_pages = max(lane_pages, keyed.count() // MAX_SALTED_HOSTS + 1)
    page_counts = keyed.groupBy("host", "page_id", "url").count()
    host_salts = page_counts.groupBy("host").agg(
        F.ceil(F.sum("count") / lane_pages).alias("lanes"),
        (F.max("count") > lane_pages).alias("has_many_copies"),
    )
    page_hash = F.xxhash64("page_id", "url")
    salt_key = F.when(
        F.col("has_many_copies"), F.xxhash64(F.monotonically_increasing_id())
    ).otherwise(page_hash)
    salted = keyed.join(
        F.broadcast(host_salts.filter("lanes > 1")), "host", "left"
    ).select(
        "page_id",
        "url",
        "html",
        F.xxhash64("host", F.pmod(salt_key, "lanes")).alias("lane"),
    )

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for _, bucket in groupby(_iter_rows(batches), key=lambda page: page["lane"]):
            for cohort in _iter_cohorts(bucket, cohort_pages):
                texts = extract_articles([page.pop("html") for page in cohort])
                buffer += [page | {"text": text} for page, text in zip(cohort, texts)]
                if len(buffer) >= _ROWS_PER_CHUNK:
                    yield pa.RecordBatch.from_pylist(buffer, _RESULT_SCHEMA)
                    buffer = []
        yield pa.RecordBatch.from_pylist(buffer, _RESULT_SCHEMA)

    partitioned = salted.repartition(shuffle_partitions(pages.sparkSession), "lane")
    return partitioned.sortWithinPartitions("lane", page_hash, "html").mapInArrow(
        extract_partition, "page_id long, url string, text string"
    )


def extract_host(url: Column) -> Column:
    """Return the URL's lowercase host, without user info, port or a leading ``www.``."""
    return F.regexp_extract(F.lower(F.coalesce(url, F.lit(""))), _HOST_PATTERN, 1)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_CHUNK):
            yield from batch.slice(start, _ROWS_PER_CHUNK).to_pylist()


def _iter_cohorts(pages: Iterable[dict], cohort_size: int) -> Iterator[list[dict]]:
    """Split pages into cohorts by page and character count, merging any remainder into the last cohort."""
    pending, current, char_count = [], [], 0
    for page in pages:
        current.append(page)
        char_count += len(page["html"] or "")
        if len(current) >= cohort_size or char_count >= _MAX_COHORT_CHARS:
            if pending:
                yield pending
            pending, current, char_count = current, [], 0
    yield pending + current
