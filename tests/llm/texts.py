"""Synthetic text generators and DataFrame helpers for the corpus tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ka lo mi ne ru sta ven dor pli qua zet hum bra fi os ul".split()

# Column names that the operators use internally.
CLASHING_NAMES = """key row label score size group shard slot copies fingerprint start data count rank root weight
    offset block col pos""".split()


def generate_text(seed: int, num_words: int, syllables: list[str] = SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def replace_words(text: str, interval: int, seed: int = 0) -> str:
    """Replace one in every ``interval`` words with a placeholder token."""
    return " ".join(
        f"x{seed}x{i}" if (i + seed) % interval == 0 else word
        for i, word in enumerate(text.split(), 1)
    )


def documents(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    return spark.createDataFrame(list(rows), schema)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CLASHING_NAMES})


def make_edge_case_rows(long_text_words: int = 120_000) -> list[tuple]:
    """Return rows covering null and duplicate IDs; null, empty, blank, very long and duplicate texts; and a duplicate row."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n"),
        (9004, "😀 ½ İß ǅ \x00"),
        (9005, generate_text(9005, long_text_words)),
        (9006, "z" * 3 * long_text_words),
        (9007, generate_text(9007, 60)),
        (9007, generate_text(9007, 60)),
        (9008, generate_text(9007, 60)),
        (9009, generate_text(9009, 60)),
        (9009, generate_text(9010, 60)),
        (None, generate_text(9011, 60)),
        (None, None),
    ]


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
