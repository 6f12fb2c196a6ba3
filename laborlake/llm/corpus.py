"""Shared corpus helpers for text handling, deduplication, deterministic sampling and row numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborlake.operators.ranking import first_per_id, with_row_number
from laborlake.session import get_shuffle_partitions
from laborlake.sources.scratch import written

_FOLDS = 5


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text gives an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(r"\S+"), 0)


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 20% holdout set used for evaluation. False for a null id."""
    return (F.crc32(F.col(id_col).cast("string")) % _FOLDS).eqNullSafe(0)


def uniform_draw(*key_cols: Column | str) -> Column:
    """Hash the key columns to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*key_cols), 12) + 0.5) / (1 << 52)


def wrap_rows(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` and nest the full row in a ``row`` struct to avoid name collisions with temporary columns."""
    return df.select(*columns, F.struct("*").alias("row"))


def unwrap_rows(df: DataFrame, **new_columns: Column) -> DataFrame:
    """Expand the ``row`` struct into top-level columns, adding or replacing those in ``new_columns``."""
    row = F.col("row")
    for name, value in new_columns.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")


def deduplicate_by_doc_id(documents: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row whose text sorts last. Rows with a null id are dropped."""
    order = [F.desc_nulls_last("row.text"), F.to_json("row")]
    return unwrap_rows(first_per_id(wrap_rows(documents, "doc_id"), "doc_id", order))


def join_on_doc_id(
    documents: DataFrame, metadata: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join narrow metadata rows to documents on ``doc_id``.

    The metadata grows with the corpus, so it is never broadcast. A shuffle hash join avoids sorting the text.
    """
    return documents.join(metadata.hint("shuffle_hash"), "doc_id", how)


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Sample at most ``max_documents`` rows of ``labels`` (unique by ``doc_id``) and attach the document ``text``.

    Rows are sampled by a hash of the id. The bounded sample can be broadcast, which avoids shuffling the text.
    """
    matched_labels = written(
        join_on_doc_id(labels, documents.select("doc_id").distinct())
    )
    # Pre-filter so that each task doesn't send a full sample's worth of rows to the global limit.
    candidates = matched_labels.where(
        uniform_draw("doc_id") * matched_labels.count() < 2 * max_documents
    )
    sampled_labels = candidates.orderBy(uniform_draw("doc_id")).limit(max_documents)
    return documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )


def with_shuffled_row_number(
    df: DataFrame,
    key_col: str,
    id_col: str,
    output_col: str,
    ties: Sequence[Column] = (),
) -> DataFrame:
    """Add a zero-based row number within each key, ordered by a hash of ``id_col`` and then by ``ties``.

    Hash ranges are numbered in parallel to handle skewed keys. The result does not depend on the
    number of ranges.
    """
    range_bits = get_shuffle_partitions(df.sparkSession).bit_length()
    hashed = df.withColumn("_draw", F.xxhash64(id_col)).withColumn(
        "_range", F.shiftright("_draw", 64 - range_bits)
    )
    numbered = with_row_number(
        hashed, [key_col], ["_range"], ["_draw", *ties], output_col
    )
    return numbered.withColumn(output_col, F.col(output_col) - 1).drop(
        "_draw", "_range"
    )
