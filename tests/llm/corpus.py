"""Helpers for building small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from scoutlake.session import create_local_df

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu".split()
_FUNCTION_WORDS = "the of and to in is".split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "node component key id start end position queue shard digest cells path turns candidate count label".split()


def generate_text(seed: int, num_words: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(num_words)
    )


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Build a DataFrame of texts with their index as ``doc_id``, plus columns that test for name collisions."""
    return with_conflicting_columns(
        create_local_df(spark, enumerate(texts), "doc_id bigint, text string")
    )


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.selectExpr(
        "*",
        *(
            f"'mine' AS `{name}`"
            for name in (*CONFLICTING_COLUMNS, *extra_columns)
            if name not in df.columns
        ),
    )


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return [
        value
        for _, value in sorted(
            df.select("doc_id", column).collect(), key=lambda row: row[0]
        )
    ]


def brute_force_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component (naive reference implementation)."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
