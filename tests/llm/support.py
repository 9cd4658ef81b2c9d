"""Synthetic texts and shared helpers for the training-data operator tests."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = ["ka", "lo", "mi", "né", "su", "tor", "vü", "an", "el", "Xi", "po", "re"]

# Synthetic edge cases: texts that are empty, whitespace-only, full of unusual characters, or very long.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\v\f\r",
    "one",
    "it's  they'll   go\x1c \x85 x\r\n\r\n  y   ",
    "\x00nul 日本語のテキスト 🙂🙂 é 12,345.60 <|endoftext|> a's'd",
    "x" * 70_000,
    "ab " * 30_000,
]


def generate_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(rng: random.Random, n_words: int) -> str:
    return " ".join(generate_words(rng, n_words))


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, rows: Iterable[tuple], **extra_columns) -> DataFrame:
    docs = spark.createDataFrame(list(rows), "doc_id LONG, text STRING")
    return docs.withColumns({name: lit(value) for name, value in extra_columns.items()})


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    component_ids, edges = {node: node for node in ids}, list(edges)
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
