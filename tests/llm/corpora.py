"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.samples import table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "\n\n",
    "one",
    "ONE",
    "no\xa0break here\x1fat\x85all",
    "ΟΔΟΣ İi ß 𝐀𝐁 日本語 é ́ ﻿\0",
    "x" * 70_000,
]

# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMNS = (
    "score size key row count value component removed dropped spans words start ids part copies"
    " target share epochs seed label metadata edits item_ids hood lines node vector block _salt a.b"
    " split hash"
).split()


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a multi-partition documents DataFrame, padding missing trailing columns with nulls."""
    padded = [(*row, *[None] * (5 - len(row))) for row in rows]
    return table(spark, DOCUMENT_SCHEMA, padded).repartition(3)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def build_rows_with_edge_cases(texts: list[str | None]) -> list[tuple]:
    """Assign IDs to the texts and edge cases, then append a duplicate row and a null-ID row."""
    rows = [
        (3 * index - 7, text) for index, text in enumerate([*texts, *EDGE_CASE_TEXTS])
    ]
    return [*rows, rows[0], (None, rows[0][1])]


def map_results_to_rows(rows: list[tuple], results: dict[int, tuple]) -> list[tuple]:
    """Return ``(doc_id, *result)`` for each row with a non-null ID."""
    return [(row[0], *results[row[0]]) for row in rows if row[0] is not None]


def by_id(rows: list[tuple]) -> dict[int, str]:
    return dict(sorted((row[0], row[1] or "") for row in rows if row[0] is not None))


def generate_words(
    rng: random.Random, count: int, syllables: str = "ba de ki lo mu na po ré su ti"
):
    parts = syllables.split()
    return ["".join(rng.choices(parts, k=rng.randint(2, 5))) for _ in range(count)]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))
