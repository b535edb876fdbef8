"""Small corpora and helpers for the text operator tests. All texts, addresses and numbers in these tests are synthetic."""

import random
import re

from tests.building import make_df
from tickloom.llm.tables import BENCHMARK, DOCUMENTS

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Ünï İ cödé 𝒳 日本語。\x00 end",
    "x" * 50_000,
]
# Column names the operators use internally, which input columns could collide with.
CONFLICTING_COLUMN_NAMES = "row document record key bucket lane item piece spans matches found copies root kept".split()


def make_prose(seed, num_words=80):
    """Generate text from random words, with ten words per sentence and five sentences per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("bdgklmnprstaeiou", k=rng.randint(3, 8)))
        for _ in range(num_words)
    ]
    separators = [
        ".\n" if i % 50 == 49 else ". " if i % 10 == 9 else " "
        for i in range(num_words - 1)
    ] + ["."]
    return "".join(word + separator for word, separator in zip(words, separators))


def documents(spark, rows):
    """Build a documents DataFrame from (doc_id, text) pairs or plain texts, which use their zero-based index as ID."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return make_df(
        spark, DOCUMENTS, [{"doc_id": doc_id, "text": text} for doc_id, text in pairs]
    ).repartition(3)


def benchmark(spark, items):
    return make_df(
        spark,
        BENCHMARK,
        [{"item_id": item_id, "text": text} for item_id, text in items],
    )


def with_conflicting_columns(df):
    column_exprs = [f"'mine' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES]
    return df.selectExpr("*", *column_exprs, "map('a', 1) AS `odd.name`")


def preserves_conflicting_columns(rows):
    return all(
        row[name] == "mine" and row["odd.name"] == {"a": 1}
        for row in rows
        for name in CONFLICTING_COLUMN_NAMES
    )


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan, excluding AQE's initial plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def uses_only_efficient_operators(df):
    return not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_executed_plan(df)
    )
