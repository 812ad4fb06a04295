"""Helpers for building small synthetic test corpora from random words."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_dataframe

# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "doc",
    "key",
    "digest",
    "count",
    "position",
    "words",
    "removed",
    "bundle",
    "class",
    "a.b",
)


def random_words(seed: object, count: int, vocabulary: int = 50_000) -> list[str]:
    """Generate random alphabetic words, deterministic for a given seed."""
    rng = random.Random(str(seed))
    digits_to_letters = str.maketrans("0123456789", "aeiouklmnr")
    return [
        f"w{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(count)
    ]


def text_of(seed: object, count: int) -> str:
    return " ".join(random_words(seed, count))


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with the rows spread across multiple partitions."""
    return make_dataframe(spark, rows, schema).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset of tuples for order-independent comparison."""
    collected_rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in collected_rows
    )


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\n"),
    (None, None),
    (None, text_of("no id", 30)),
    (903, text_of("repeated", 30)),
    (903, text_of("repeated", 30)),
    (903, text_of("reused id", 30)),
    (904, "naïve 日本語 😀 a b \x00 ÉCOLE " * 6),
    (905, "x" * 100_000),
    (-(2**63), text_of("long", 30_000)),
]
