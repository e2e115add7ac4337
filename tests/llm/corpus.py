"""Helpers for building small test corpora. All texts are synthetic."""

import hashlib
import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from wardline.sources.tables import small_table

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "n_words",
        "score",
        "spans",
        "ids",
        "digest",
        "doc",
        "found",
        "guess",
        "lang_pred",
    ),
    *(
        "bucket",
        "variant",
        "component_id",
        "n_shingles",
        "place",
        "matches",
        "host",
        "n",
    ),
)

# Null and empty texts, null ids, a duplicate row, and a duplicate id with different texts.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n"),
    (None, "a row without an id"),
    (None, None),
    (9004, "the same row twice"),
    (9004, "the same row twice"),
    (9005, "one id"),
    (9005, "and two texts"),
    (-7, "Ünïcödé\u00a0no-break 😀 \x00 İ ſ \u212a"),
]


def create_documents_df(
    spark, rows: Iterable[Sequence], schema="doc_id long, text string"
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns to expose column name collisions."""
    df = small_table(spark, rows, schema).repartition(3)
    return df.withColumns({name: lit("other") for name in CONFLICTING_COLUMN_NAMES})


def generate_text(n_words: int, seed: int, n_different: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(n_different)}" for _ in range(n_words))


def stored(data_dir: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        Path(data_dir, f"{table}.parquet"), columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def bare_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
