"""Helpers for building small test corpora. All text is generated from random syllables."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlake.llm import queries
from laborlake.sources.landed import table_path
from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
SYLLABLES = "ba de fi go hu ka lé mi nö pu ra se ti vo zu".split()
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "size",
    "count",
    "spans",
    "words",
    "score",
    "copies",
    "class_id",
    "kept",
    "_rank",
    "a.b",
)


def generate_text(seed: int, word_count: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(word_count)
    )


def replace_random_words(
    text: str, seed: int, edit_count: int, replacements: Iterable[str] = ()
) -> str:
    """Replace ``edit_count`` random words, by default with words unique to the seed and position."""
    rng = random.Random(seed)
    words = text.split()
    replacements = list(replacements)
    for position in rng.sample(range(len(words)), edit_count):
        words[position] = (
            rng.choice(replacements) if replacements else f"w{seed}x{position}"
        )
    return " ".join(words)


def make_corpus_df(
    spark: SparkSession, texts: Iterable[str | None], extra_rows: Iterable[tuple] = ()
) -> DataFrame:
    """Build a multi-partition DataFrame of ``texts`` with IDs starting at 0, plus ``extra_rows`` unchanged."""
    rows = [(doc_id, text, "web") for doc_id, text in enumerate(texts)]
    return make_df(spark, DOCUMENTS_SCHEMA, [*rows, *extra_rows]).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.create_map(F.lit(1), F.lit(name)).alias(name)
            for name in CONFLICTING_COLUMNS
        ),
    )


def preserves_conflicting_columns(df: DataFrame) -> bool:
    return all(
        row[name] == {1: name} for row in df.collect() for name in CONFLICTING_COLUMNS
    )


def evaluate_sql_definition(folder: str, name: str) -> list[dict]:
    """Run one of the SQL definitions stored alongside the corpus queries in DuckDB and return its rows."""
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "embeddings"):
            connection.register(table, pq.read_table(table_path(folder, table)))
        statement = Path(queries.__file__).with_name(f"{name}.sql").read_text()
        return connection.sql(statement).to_arrow_table().to_pylist()
