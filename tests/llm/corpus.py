"""Synthetic documents for testing the corpus operators."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.sources.literals import literal_table

# Syllables of three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi tu ne ra po si".split(),
    "bb": "sch ung ber ver eit zug pfl ich".split(),
    "cc": "да ни ко ст ру вы же ло".split(),
}

# Names the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """
    key row count shard block digest shingles fingerprint root content group draw rank range host path pattern mentions
    kind value secrets score lang_pred languages n_tokens n_bytes n_replaced copies target weight phrase item words
""".split()


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def edge_case_documents() -> list[tuple]:
    """Return ``(doc_id, text)`` rows covering nulls, empty and very long texts, and duplicate IDs and rows."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n "),
        (9004, "?! 12"),
        (9005, "Solo"),
        (9006, "ÉCOLE École 😀 straße 中文 tail"),
        (9007, generate_text(9007, 60_000)),
        (9008, generate_text(9008, 30)),
        (9008, generate_text(9008, 30)),
        (9008, generate_text(9009, 30)),
        (None, generate_text(9010, 30)),
        (None, None),
    ]


def make_documents(
    spark: SparkSession, rows: Sequence[tuple], **extra_columns: str
) -> DataFrame:
    return literal_table(
        spark, {"doc_id": "bigint", "text": "string", **extra_columns}, rows
    )


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    """Add any ``CONFLICTING_COLUMN_NAMES`` missing from ``rows``, plus a column with a dot in its name."""
    return rows.withColumns(
        {
            name: F.lit("own")
            for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]
            if name not in rows.columns
        }
    )


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())
