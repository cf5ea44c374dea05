"""Helpers for building small synthetic test corpora."""

import os
import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ka lo mi re su ta ven dor il ash ob un é ßi ño".split()


def generate_words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(count: int, seed: int) -> str:
    return " ".join(generate_words(count, seed))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def make_corpus(
    spark: SparkSession, records: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and any columns in the ``extra_schema`` DDL string."""
    return spark.createDataFrame(
        list(records), f"doc_id long, text string{extra_schema and ', '}{extra_schema}"
    ).coalesce(3)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add placeholder columns to test name collisions with columns that an operator uses."""
    return df.withColumns({name: F.lit("mine") for name in names})


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
