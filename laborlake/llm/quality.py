"""Quality filtering based on text statistics and on similarity to trusted text relative to the raw corpus.

Word unigrams and bigrams are hashed into buckets, and each corpus is modelled as a multinomial over them (Xie,
Santurkar, Ma and Liang, "Data selection via importance resampling", 2023). A text's score is the mean log
ratio of the two probabilities over its n-grams. All logic uses DataFrame expressions. Fitting shuffles
only the bucket counts, and scoring requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborlake.functions.arrays import with_value
from laborlake.llm.corpus import null_to_empty, words
from laborlake.sources.scratch import written

# Prime multipliers for combining 32-bit word hashes, small enough to avoid overflow.
_PAIR_FACTOR = 402_653_189
_TRIPLE_FACTOR = 201_326_611
_POSITION_BITS = 31


class QualityRules(NamedTuple):
    """Thresholds for keeping a text. A score of 0 means it is equally likely in trusted text and the raw corpus."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_score: float = -0.1


def _hash_word(word: Column | str) -> Column:
    return F.hash(word).cast("long")


def _drop_first(items: Column | str) -> Column:
    return F.slice(items, 2, F.size(items))


def _ngram_buckets(
    word_hash: Column, next_hash: Column, buckets: int
) -> tuple[Column, Column]:
    """Return a word's unigram and bigram buckets. The last word is paired with an end-of-text marker."""
    bigram_hash = F.shiftright(word_hash * _PAIR_FACTOR + F.zeroifnull(next_hash), 8)
    return F.pmod(word_hash, buckets), F.pmod(bigram_hash, buckets)


def _count_ngrams_by_bucket(
    documents: DataFrame, buckets: int, count_col: str
) -> DataFrame:
    tokenized = documents.select(words("text").alias("word"))
    bigrams = tokenized.select(
        F.inline(F.arrays_zip("word", _drop_first("word").alias("next")))
    )
    next_hash = F.when(F.col("next").isNotNull(), _hash_word("next"))
    ngrams = bigrams.select(
        F.explode(
            F.array(*_ngram_buckets(_hash_word("word"), next_hash, buckets))
        ).alias("bucket")
    )
    return ngrams.groupBy("bucket").agg(F.count("*").alias(count_col))


def fit_log_ratios(
    corpus: DataFrame, trusted: DataFrame, buckets: int = 1 << 16, prior: float = 10.0
) -> DataFrame:
    """Compute the ``log_ratio`` of each ``bucket``'s probability in ``trusted`` to its probability in ``corpus``.

    Both multinomials get the same additive smoothing, equivalent to ``prior`` trusted n-grams per bucket.
    Log ratios therefore shrink towards 0 with less trusted text, and are 0 when there is none.
    Duplicate rows are all counted. Null texts and other columns are ignored.
    """
    counts = written(
        corpus.sparkSession.range(buckets)
        .toDF("bucket")
        .join(_count_ngrams_by_bucket(corpus, buckets, "in_corpus"), "bucket", "full")
        .join(_count_ngrams_by_bucket(trusted, buckets, "in_trusted"), "bucket", "full")
        .fillna(0)
    )
    scale = counts.agg(
        F.sum("in_trusted") / F.greatest(F.sum("in_corpus"), F.lit(1))
    ).scalar()
    ratio = (F.col("in_trusted") + prior) / (F.col("in_corpus") * scale + prior)
    return counts.select("bucket", F.round(F.ln(ratio), 4).alias("log_ratio"))


def _compute_quality_score(hashes: Column, log_ratios: DataFrame) -> Column:
    # The model has one value per bucket regardless of corpus size. Inline it as a constant array to avoid a join.
    sorted_ratios = F.sort_array(F.collect_list(F.struct("bucket", "log_ratio")))[
        "log_ratio"
    ]
    buckets, ratios_json = log_ratios.agg(
        F.count("*"), F.to_json(sorted_ratios)
    ).first()
    lookup = F.from_json(F.lit(ratios_json), "array<double>")

    def score_word(word_hash: Column, next_hash: Column) -> Column:
        unigram_bucket, bigram_bucket = _ngram_buckets(word_hash, next_hash, buckets)
        return lookup[unigram_bucket] + lookup[bigram_bucket]

    total = F.aggregate(
        F.zip_with(hashes, _drop_first(hashes), score_word),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    return total / F.greatest(2 * F.size(hashes), F.lit(1))


def _count_repeated_lines(text: Column) -> Column:
    nonblank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return with_value(
        nonblank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def _filter_items_with_duplicate_keys(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the items whose key occurs more than once. Sorting the items must also sort their keys."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return (key(item) == key(F.get(sorted_items, i - 1))) | (
                key(item) == key(F.get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return with_value(F.sort_array(items), keep_duplicates)


def _count_repeated_words(text_words: Column, hashes: Column) -> Column:
    """Count the words covered by trigrams that occur more than once.

    Each trigram's hash and offset are packed into one integer for sorting. Only trigrams with a duplicate hash
    are compared as text.
    """

    def pack_trigram(first_hash: Column, start: Column) -> Column:
        trigram_hash = (
            first_hash * _TRIPLE_FACTOR
            + hashes[start + 1] * _PAIR_FACTOR
            + hashes[start + 2]
        )
        return F.zeroifnull(F.shiftleft(trigram_hash, _POSITION_BITS) + start)

    def unpack_trigram(packed: Column) -> Column:
        start = F.pmod(packed, 1 << _POSITION_BITS).cast("int")
        trigram = F.concat_ws(" ", *(text_words[start + offset] for offset in range(3)))
        return F.struct(trigram.alias("text"), start.alias("start"))

    packed_trigrams = F.transform(
        F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0))), pack_trigram
    )
    candidates = _filter_items_with_duplicate_keys(
        packed_trigrams, lambda packed: F.shiftright(packed, _POSITION_BITS)
    )
    starts = _filter_items_with_duplicate_keys(
        F.transform(candidates, unpack_trigram), lambda x: x["text"]
    )["start"]
    return F.size(
        F.array_distinct(
            F.flatten(
                F.transform(starts, lambda start: F.array(start, start + 1, start + 2))
            )
        )
    )


def evaluate_quality(
    documents: DataFrame, log_ratios: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, full-text statistics, ``base_failed``, ``kept`` and ``score`` for each row.

    The statistics are ``n_words``; ``word_chars``, the code points in those words; ``n_symbols``, the count of
    ``#*$%&|<>``; ``n_dup_lines``, the non-blank lines that duplicate an earlier line; and ``n_repeat_words``, the
    words in trigrams that occur more than once. ``base_failed`` flags texts that are too short or too repetitive.
    A text is kept if it passes both checks and its score under :func:`fit_log_ratios` meets the minimum.
    Null and empty texts get all zeros and fail. Duplicate rows and null ids are evaluated like any other row.
    Runtime is roughly linear in text length. Other columns are ignored, and empty input returns no rows.
    """
    text = F.col("text")
    text_words = F.col("words")
    hashes = F.col("hashes")
    tokenized = documents.select(
        "doc_id", null_to_empty("text").alias("text"), words("text").alias("words")
    )
    tokenized = tokenized.withColumn("hashes", F.transform(text_words, _hash_word))
    statistics = {
        "n_words": F.size(text_words),
        "word_chars": F.length(F.array_join(text_words, "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": _count_repeated_lines(text),
        "n_repeat_words": _count_repeated_words(text_words, hashes),
    }
    scored = tokenized.select(
        "doc_id",
        *(value.cast("long").alias(name) for name, value in statistics.items()),
        _compute_quality_score(hashes, log_ratios).alias("score"),
    )
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < rules.min_words) | too_repetitive
    is_kept = ~base_failed & (F.col("score") >= rules.min_score)
    return scored.select(
        "doc_id",
        *statistics,
        base_failed.alias("base_failed"),
        is_kept.alias("kept"),
        "score",
    )
