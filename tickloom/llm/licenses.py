"""Detect license text in documents: retrieve candidate templates with MinHash LSH, then verify by exact containment.

Texts are split into sliding windows that overlap enough for every shingle to fit entirely within one. Windows and
template shingles are compared as sets of word n-grams. If a window contains a shingle, their Jaccard similarity is at
least ``n-grams per shingle / n-grams per window``. This lower bound is known before any document is read, so the
number of bands can be chosen to guarantee the target recall. Only built-in expressions and joins are used.

A band can collide only if the n-gram that produced its MinHash also occurs in a template. A Bloom filter of template
n-grams therefore avoids computing or joining most bands without changing the retrieved candidates.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.expressions import (
    document_key,
    indices,
    let,
    with_struct_fields,
    extract_words,
)
from tickloom.llm.skew import plan_document_salts, plan_text_salts
from tickloom.operators.lanes import plan_salts
from tickloom.workspace import materialize

MAX_GRAM_WORDS = 3
# Narrow tables are broadcast up to this row count. Larger ones use a salted join.
MAX_BROADCAST_ROWS = 500_000
# Maximum number of 64-bit Bloom filter rows, regardless of template count. Saturation only affects performance.
FILTER_ROWS = 2**19


@dataclass(frozen=True)
class LSHConfig:
    """MinHash LSH settings.

    Windows start every ``stride`` words. A matching template is retrieved with probability at least ``recall``.
    """

    shingle_words: int = 5
    stride: int = 4
    rows_per_band: int = 1
    recall: float = 0.9999

    def window_grams(self, gram_words: int) -> int:
        return self.shingle_words + self.stride - gram_words

    def bands_for(self, template_words: int, gram_words: int) -> int:
        """Return the minimum band count that meets ``recall``, using a union bound over the template's shingles."""
        num_shingles = max(1, template_words - self.shingle_words + 1)
        similarity = (
            min(template_words, self.shingle_words) - gram_words + 1
        ) / self.window_grams(gram_words)
        if similarity == 1:
            return 1
        return math.ceil(
            math.log(
                (1 - self.recall) / num_shingles, 1 - similarity**self.rows_per_band
            )
        )


def scan_licenses(
    documents: DataFrame,
    templates: DataFrame,
    min_containment: float = 0.8,
    banding: LSHConfig = LSHConfig(),
) -> DataFrame:
    """Return document-template pairs where the document has at least ``min_containment`` of the template's shingles.

    ``templates`` has ``license``, ``template`` and ``text`` columns. Words are lowercased runs of letters and digits,
    and a template shorter than a shingle is treated as one shingle. The result has ``doc_id``, ``license``,
    ``template``, the exact ``containment``, and the matched span from ``start_word`` to ``end_word`` (exclusive).

    Null or empty document and template texts match nothing, and empty input returns no rows. Texts are not truncated.
    All matching templates are returned, including those exactly at the threshold. Duplicate documents produce duplicate
    rows, templates are deduplicated, and null ids and names are preserved. Other columns are ignored.
    """
    templates = materialize(_shingle_templates(templates, banding.shingle_words))
    size_stats = (
        templates.groupBy("n_words")
        .agg(F.sum(F.size("shingles")).alias("shingles"))
        .collect()
    )
    gram_words = min(
        [MAX_GRAM_WORDS, banding.shingle_words, *(row.n_words for row in size_stats)]
    )
    num_bands = max(
        [1, *(banding.bands_for(row.n_words, gram_words) for row in size_stats)]
    )
    num_shingles = sum(row.shingles for row in size_stats)

    texts = documents.select(document_key().alias("document"), "text")
    shingles = _explode_template_shingles(templates)
    windows = _windows(
        texts,
        materialize(_build_bloom_filter(shingles, gram_words)),
        banding,
        gram_words,
    )
    index = _build_template_bands(shingles, banding, gram_words, num_bands)
    retrieved = materialize(
        _find_band_collisions(
            _build_window_bands(windows, banding, gram_words, num_bands),
            index,
            num_shingles * num_bands,
        )
        .groupBy("document", "template_id", "n_shingles")
        .agg(F.size(F.collect_set("shingle_no")).alias("n_retrieved"))
        .filter(F.col("n_retrieved") / F.col("n_shingles") >= min_containment)
        .select("document", "template_id")
    )
    if retrieved.count() <= MAX_BROADCAST_ROWS:
        candidates = texts.join(F.broadcast(retrieved), "document")
    else:
        candidates = plan_document_salts(documents).join(texts, retrieved)
    if num_shingles <= MAX_BROADCAST_ROWS:
        pairs = candidates.join(F.broadcast(templates), "template_id")
    else:
        candidates = materialize(candidates)
        pairs = plan_text_salts(candidates, "template_id").join(candidates, templates)
    return _verify_candidates(pairs, min_containment)


def _find_band_collisions(
    window_bands: DataFrame, index: DataFrame, num_index_rows: int
) -> DataFrame:
    if num_index_rows <= MAX_BROADCAST_ROWS:
        return window_bands.join(F.broadcast(index), "band_hash")
    distinct_bands = materialize(window_bands.distinct())
    return plan_salts(distinct_bands, ["band_hash"]).join(
        distinct_bands, index, "document"
    )


def _tokenize() -> Column:
    return extract_words(F.lower("text"), r"[\p{L}\p{N}]+")


def _build_shingles(words: Column, length: Column) -> Column:
    return F.transform(
        indices(F.size(words) - length + 1),
        lambda i: F.concat_ws(" ", F.slice(words, i + 1, length)),
    )


def _shingle_templates(templates: DataFrame, shingle_words: int) -> DataFrame:
    def build_fields(words: Column) -> Column:
        length = F.least(F.size(words), F.lit(shingle_words))
        shingles = F.array_distinct(_build_shingles(words, length))
        return F.struct(
            F.size(words).alias("n_words"),
            length.alias("shingle_words"),
            shingles.alias("shingles"),
        )

    shingled = with_struct_fields(
        templates.select("license", "template", "text").distinct(),
        let(_tokenize(), build_fields),
    )
    return (
        shingled.filter("n_words > 0")
        .drop("text")
        .withColumn("template_id", F.monotonically_increasing_id())
    )


def _band_hash(banding: LSHConfig, min_hash: Callable[[Column], Column]) -> Column:
    """Combine the MinHashes of the row's ``band`` into one hash. ``min_hash`` computes the MinHash for a seed."""
    seeds = (
        F.col("band") * banding.rows_per_band + row
        for row in range(banding.rows_per_band)
    )
    return F.xxhash64(*map(min_hash, seeds)).alias("band_hash")


def _ngram_hash(start: Column, gram_words: int) -> Column:
    return F.xxhash64(*(F.get("words", start + offset) for offset in range(gram_words)))


def _explode_template_shingles(templates: DataFrame) -> DataFrame:
    words = F.posexplode(F.transform("shingles", lambda shingle: F.split(shingle, " ")))
    return templates.select(
        "template_id",
        F.size("shingles").alias("n_shingles"),
        words.alias("shingle_no", "words"),
    )


def _shingle_ngram_hashes(gram_words: int) -> Column:
    return F.transform(
        indices(F.size("words") - (gram_words - 1)),
        lambda start: _ngram_hash(start, gram_words),
    )


def _build_template_bands(
    shingles: DataFrame, banding: LSHConfig, gram_words: int, num_bands: int
) -> DataFrame:
    def min_hash(seed: Column) -> Column:
        return F.array_min(F.transform("grams", lambda ngram: F.xxhash64(seed, ngram)))

    return (
        shingles.withColumn("grams", _shingle_ngram_hashes(gram_words))
        .withColumn("band", F.explode(indices(F.lit(num_bands))))
        .select(
            "template_id", "n_shingles", "shingle_no", _band_hash(banding, min_hash)
        )
    )


def _bloom_filter_position(ngram_hash: Column) -> tuple[Column, Column]:
    """Return the Bloom filter row and bit mask for an n-gram hash."""
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), ngram_hash.bitwiseAND(63).cast("int")
    )
    return F.pmod(F.shiftright(ngram_hash, 6), F.lit(FILTER_ROWS)), mask


def _build_bloom_filter(shingles: DataFrame, gram_words: int) -> DataFrame:
    row, mask = _bloom_filter_position(F.col("gram"))
    ngrams = shingles.select(F.explode(_shingle_ngram_hashes(gram_words)).alias("gram"))
    return ngrams.groupBy(row.alias("filter_row")).agg(F.bit_or(mask).alias("bits"))


def _windows(
    texts: DataFrame, bloom_filter: DataFrame, banding: LSHConfig, gram_words: int
) -> DataFrame:
    """Return the windows that may share an n-gram with a template.

    ``gram_N`` holds each n-gram's hash, and ``known_N`` indicates whether it passed the Bloom filter.
    """
    starts = F.sequence(
        F.lit(0),
        F.greatest(F.size("words") - gram_words, F.lit(0)),
        F.lit(banding.stride),
    )
    offsets = range(banding.window_grams(gram_words))
    windows = (
        texts.select("document", _tokenize().alias("words"))
        .withColumn("start", F.explode(starts))
        .select(
            "document",
            *(
                _ngram_hash(F.col("start") + i, gram_words).alias(f"gram_{i}")
                for i in offsets
            ),
        )
    )
    for i in offsets:
        row, mask = _bloom_filter_position(F.col(f"gram_{i}"))
        joined = windows.join(
            F.broadcast(bloom_filter), row == F.col("filter_row"), "left"
        )
        windows = joined.withColumn(
            f"known_{i}", F.col("bits").bitwiseAND(mask) != 0
        ).drop("filter_row", "bits")
    return windows.filter(F.greatest(F.lit(False), *(f"known_{i}" for i in offsets)))


def _build_window_bands(
    windows: DataFrame, banding: LSHConfig, gram_words: int, num_bands: int
) -> DataFrame:
    """Return one row per window and band that can collide with a template band.

    Avoids higher-order functions so that the exploded rows are only loop variables in whole-stage codegen.
    """
    offsets = range(banding.window_grams(gram_words))

    def min_hash(seed: Column) -> Column:
        return F.least(F.lit(None), *(F.xxhash64(seed, f"gram_{i}") for i in offsets))

    first_seed = F.col("band") * banding.rows_per_band
    known_hashes = (
        F.when(F.col(f"known_{i}"), F.xxhash64(first_seed, f"gram_{i}"))
        for i in offsets
    )
    return (
        windows.withColumn("band", F.explode(indices(F.lit(num_bands))))
        .filter(F.least(F.lit(None), *known_hashes) == min_hash(first_seed))
        .select("document", _band_hash(banding, min_hash))
    )


def _verify_candidates(candidates: DataFrame, min_containment: float) -> DataFrame:
    length = F.col("shingle_words")

    def compute_overlap(doc_shingles: Column) -> Column:
        # array_intersect preserves the order of its first argument, so element 0 is the first match in that order.
        matched = F.array_intersect(doc_shingles, "shingles")
        reversed_shingles = F.reverse(doc_shingles)
        pos_from_end = F.array_position(
            reversed_shingles,
            F.get(F.array_intersect(reversed_shingles, "shingles"), 0),
        )
        return F.struct(
            (F.size(matched) / F.size("shingles")).alias("containment"),
            (F.array_position(doc_shingles, F.get(matched, 0)) - 1).alias("start_word"),
            (F.size(doc_shingles) - pos_from_end + length).alias("end_word"),
        )

    return (
        with_struct_fields(
            candidates,
            let(
                let(_tokenize(), lambda words: _build_shingles(words, length)),
                compute_overlap,
            ),
        )
        .filter(F.col("containment") >= min_containment)
        .select(
            "document.doc_id",
            "license",
            "template",
            "containment",
            "start_word",
            "end_word",
        )
    )
