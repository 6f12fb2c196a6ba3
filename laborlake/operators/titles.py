"""Match posted job titles to the occupations in a taxonomy.

The highest-scoring occupation is selected, with ties broken by earliest taxonomy position. Scores range from 0 to 100:

* ``sorted_words``: longest common subsequence of the sorted, lowercased words, normalized by mean length.
* ``given_order``: the same metric without sorting the words.
* ``trigrams``: shared within-word character trigrams, normalized by mean trigram count.
* Any custom :data:`~laborlake.functions.title_scorers.Scorer`, which receives the sorted words.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType

from laborlake.functions import title_similarity
from laborlake.functions.histograms import round_to_hundredths
from laborlake.functions.text import null_if_empty
from laborlake.functions.title_scorers import Scorer, lcs_score
from laborlake.functions.title_similarity import TitleIndex, TrigramIndex
from laborlake.functions.tokens import sorted_words, split_on_whitespace
from laborlake.operators.joins import repartition_by_key
from laborlake.operators.tiles import TILE_KEY, tile_for_cross_join
from laborlake.schemas import build_schema
from laborlake.session import broadcast_object, get_shuffle_partitions
from laborlake.sources.scratch import checkpoint_eagerly, written

# Serialize the scoring module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(title_similarity)

SORTED_WORDS, GIVEN_ORDER, TRIGRAMS = SCORERS = (
    "sorted_words",
    "given_order",
    "trigrams",
)

# Maximum number of occupations per task. A taxonomy up to this size is broadcast.
OCCUPATIONS_PER_TASK = 50_000
_TITLES_PER_TILE = 200_000
# Maximum tile size for custom scorers, which can't use an index and must score every pair.
_PAIRS_PER_TILE = 20_000_000

_MATCH_SCHEMA = build_schema(
    title_pos=LongType(), mapped_onet_title=StringType(), score=DoubleType()
)
_IndexType = type[TitleIndex | TrigramIndex]


def normalize_taxonomy_titles(taxonomy: DataFrame) -> DataFrame:
    """Drop taxonomy rows with a null or empty title and lowercase the remaining titles. Duplicates are kept."""
    return taxonomy.where(F.col("title") != "").select(
        "title_pos",
        F.lower("title").alias("title"),
        null_if_empty("job_family").alias("job_family"),
    )


def _words(title_col: str, scorer: str | Scorer) -> Column:
    return (
        F.array_join(split_on_whitespace(title_col), " ")
        if scorer == GIVEN_ORDER
        else sorted_words(title_col)
    )


def _prepare_occupations(
    taxonomy: DataFrame, scorer: str | Scorer = SORTED_WORDS
) -> DataFrame:
    return normalize_taxonomy_titles(taxonomy).select(
        "title_pos", "title", _words("title", scorer).alias("occupation_words")
    )


def _distinct_titles(
    postings: DataFrame, scorer: str | Scorer = SORTED_WORDS
) -> DataFrame:
    return (
        postings.select("job_title")
        .dropna()
        .distinct()
        .withColumn("words", _words("job_title", scorer))
    )


def _best_per_title(matches: DataFrame, title_col: str = "job_title") -> DataFrame:
    best_match = F.max_by(
        F.struct(*_MATCH_SCHEMA.names), F.struct("score", F.bitwise_not("title_pos"))
    )
    return (
        matches.groupBy(title_col)
        .agg(best_match.alias("best"))
        .select(title_col, "best.*")
    )


def _search_broadcast(
    titles: DataFrame, occupations: Sequence[Row], tolerance: float, kind: _IndexType
) -> DataFrame:
    if not occupations:
        return titles.withColumn("best", F.lit(None).cast(_MATCH_SCHEMA)).select(
            "job_title", "best.*"
        )
    positions, names, candidates = zip(*sorted(occupations))
    get_broadcast_value = broadcast_object(
        titles.sparkSession, (pa.array(positions), pa.array(names), kind(candidates))
    )

    def find_nearest_occupation(words: pa.Array) -> pa.Array:
        *labels, index = get_broadcast_value()
        best_indices, scores = index.best_matches(words.to_pylist(), tolerance)
        return pa.StructArray.from_arrays(
            [*(label.take(best_indices) for label in labels), pa.array(scores)],
            _MATCH_SCHEMA.names,
        )

    best_match = F.arrow_udf(
        find_nearest_occupation, _MATCH_SCHEMA
    ).asNondeterministic()("words")
    return (
        repartition_by_key(titles, "words")
        .withColumn("best", best_match)
        .select("job_title", "best.*")
    )


def _search_tiled(
    titles: DataFrame,
    occupations: DataFrame,
    occupations_per_task: int,
    tolerance: float,
    kind: _IndexType,
) -> DataFrame:
    """Index and search each tile independently, then keep the best match per title."""
    titles = checkpoint_eagerly(titles)
    num_shards = max(1, math.ceil(titles.count() / _TITLES_PER_TILE))
    num_blocks = math.ceil(occupations.count() / occupations_per_task)

    def search_tile(title_shard: pa.Table, block: pa.Table) -> pa.Table:
        block = block.sort_by("title_pos")
        title_shard = title_shard if block.num_rows else title_shard.slice(0, 0)
        index = kind(block["occupation_words"].to_pylist() or [""])
        best_indices, scores = index.best_matches(
            title_shard["words"].to_pylist(), tolerance
        )
        columns = [
            title_shard["job_title"],
            block["title_pos"].take(best_indices),
            block["title"].take(best_indices),
            scores,
        ]
        return pa.table(columns, names=["job_title", *_MATCH_SCHEMA.names])

    tiled_dfs = tile_for_cross_join(
        titles, "words", num_shards, occupations, "title_pos", num_blocks
    )
    title_tiles, occupation_tiles = (df.groupBy(*TILE_KEY) for df in tiled_dfs)
    result_schema = (
        "job_title string, title_pos bigint, mapped_onet_title string, score double"
    )
    return _best_per_title(
        title_tiles.cogroup(occupation_tiles).applyInArrow(search_tile, result_schema)
    )


def _search(
    titles: DataFrame,
    occupations: DataFrame,
    occupations_per_task: int,
    tolerance: float = 0,
    kind: _IndexType = TitleIndex,
) -> DataFrame:
    occupation_rows = occupations.take(occupations_per_task + 1)
    if len(occupation_rows) <= occupations_per_task:
        return _search_broadcast(titles, occupation_rows, tolerance, kind)
    return _search_tiled(titles, occupations, occupations_per_task, tolerance, kind)


def _search_by_scorer(
    titles: DataFrame,
    occupations: DataFrame,
    scorer: Scorer,
    occupations_per_task: int,
    threshold: float,
) -> DataFrame:
    """Score each distinct normalized title against the full taxonomy. Candidate pairs are never shuffled."""
    titles = checkpoint_eagerly(titles)
    normalized_titles = titles.select("words").distinct()
    num_occupations = max(occupations.count(), 1)
    num_blocks = math.ceil(num_occupations / occupations_per_task)
    # Tiles are hash-partitioned, so use several per task to balance the load.
    num_tiles = max(
        titles.count() * num_occupations / _PAIRS_PER_TILE,
        8 * get_shuffle_partitions(titles.sparkSession),
    )
    num_shards = math.ceil(num_tiles / num_blocks)
    title_tiles, occupation_tiles = tile_for_cross_join(
        normalized_titles, "words", num_shards, occupations, "title_pos", num_blocks
    )

    score = F.nanvl(
        scorer(F.col("words"), F.col("occupation_words")).cast("double"),
        F.lit(-math.inf),
    )
    pairs = title_tiles.join(occupation_tiles.hint("shuffle_hash"), TILE_KEY)
    scored = pairs.select(
        "words",
        "title_pos",
        F.col("title").alias("mapped_onet_title"),
        score.alias("score"),
    )
    best_matches = _best_per_title(
        scored.where(F.col("score") >= threshold) if threshold > 0 else scored, "words"
    )
    return titles.join(
        best_matches.where(F.col("score") > -math.inf), "words", "left"
    ).drop("words")


def find_best_occupations(
    postings: DataFrame,
    taxonomy: DataFrame,
    scorer: str | Scorer = SORTED_WORDS,
    occupations_per_task: int = OCCUPATIONS_PER_TASK,
    threshold: float = 0,
) -> DataFrame:
    """Return the best occupation and its unrounded ``score`` for each distinct ``job_title``, using exact search.

    Titles are deduplicated before the search, and each task emits only its best matches. A best
    match that scores below ``threshold`` may be returned as null.
    """
    if not callable(scorer) and scorer not in SCORERS:
        raise ValueError(
            f"the scorer must be a function of two columns or one of {SCORERS}, not {scorer!r}"
        )
    titles = _distinct_titles(postings, scorer)
    occupations = _prepare_occupations(taxonomy, scorer)
    if callable(scorer):
        return _search_by_scorer(
            titles, occupations, scorer, occupations_per_task, threshold
        )
    return _search(
        titles,
        occupations,
        occupations_per_task,
        kind=TrigramIndex if scorer == TRIGRAMS else TitleIndex,
    )


def apply_match_threshold(matches: DataFrame, threshold: float) -> DataFrame:
    """Return matches with a rounded ``onet_score``, nulling those whose unrounded score is below ``threshold``."""
    meets_threshold = F.col("score") >= threshold
    return matches.select(
        "job_title",
        F.when(meets_threshold, F.col("title_pos")).alias("title_pos"),
        F.when(meets_threshold, F.col("mapped_onet_title")).alias("mapped_onet_title"),
        F.when(meets_threshold, round_to_hundredths(F.col("score"))).alias(
            "onet_score"
        ),
    )


def match_titles(
    postings: DataFrame,
    taxonomy: DataFrame,
    threshold: float = 0,
    scorer: str | Scorer = SORTED_WORDS,
    occupations_per_task: int = OCCUPATIONS_PER_TASK,
) -> DataFrame:
    """Match each distinct ``job_title`` to its best occupation by exact search, or to null if below ``threshold``."""
    return apply_match_threshold(
        find_best_occupations(
            postings, taxonomy, scorer, occupations_per_task, threshold
        ),
        threshold,
    )


def build_scorer_report(
    postings: DataFrame, taxonomy: DataFrame, threshold_step: int = 10
) -> DataFrame:
    """Count matched postings, and matches that agree with the stored occupation, per scorer and threshold."""
    labelled = postings.select(
        "job_title", F.col("mapped_onet_title").alias("stored")
    ).dropna()
    counts = written(labelled.groupBy("job_title", "stored").count())

    def count_postings_where(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("count"))))

    def build_threshold_metrics(threshold: int) -> Column:
        is_matched = F.col("score") >= threshold
        return F.struct(
            F.lit(threshold).alias("threshold"),
            count_postings_where(F.lit(True)).alias("postings"),
            count_postings_where(is_matched).alias("matched"),
            count_postings_where(
                is_matched & (F.col("stored") == F.col("mapped_onet_title"))
            ).alias("agreeing"),
        )

    def build_scorer_curve(scorer: str) -> DataFrame:
        scored = counts.join(
            find_best_occupations(counts, taxonomy, scorer), "job_title"
        )
        points = scored.agg(
            F.array(*map(build_threshold_metrics, range(0, 101, threshold_step))).alias(
                "points"
            )
        )
        return points.select(F.lit(scorer).alias("scorer"), F.inline("points"))

    rate_columns = {
        "coverage": F.try_divide("matched", "postings"),
        "agreement": F.try_divide("agreeing", "matched"),
    }
    return reduce(DataFrame.union, map(build_scorer_curve, SCORERS)).withColumns(
        rate_columns
    )


def match_titles_approximately(
    postings: DataFrame,
    taxonomy: DataFrame,
    max_loss: float = 5,
    occupations_per_task: int = OCCUPATIONS_PER_TASK,
) -> DataFrame:
    """Like :func:`match_titles`, but stop each search once its match is provably within ``max_loss`` of the best.

    The bound holds for every title and any taxonomy. Each reported score is the pair's actual score, not an estimate.
    """
    # Leave a margin because both scores are later rounded to two decimal places.
    tolerance = max(max_loss - 0.02, 0)
    matches = _search(
        _distinct_titles(postings),
        _prepare_occupations(taxonomy),
        occupations_per_task,
        tolerance,
    )
    return apply_match_threshold(matches, threshold=0)


def audit_matches(postings: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Compare each stored title-occupation pair with the title's best match in the current taxonomy.

    ``score`` is the pair's recomputed score, and ``shortfall`` is ``best_score`` minus ``score``. The shortfall is
    negative when the stored occupation has been removed from the taxonomy and no remaining one scores as high.
    """
    stored_matches = postings.select(
        "job_title", F.col("mapped_onet_title").alias("occupation")
    ).dropna()
    pairs = written(
        stored_matches.groupBy("job_title", "occupation").agg(
            F.count("*").alias("postings")
        )
    )
    best_matches = (
        find_best_occupations(pairs, taxonomy)
        .drop("title_pos")
        .toDF("job_title", "best_occupation", "best_score")
    )
    pair_score = lcs_score(F.col("words"), F.col("occupation_words")).alias("score")
    normalized_pairs = repartition_by_key(pairs, "job_title").withColumns(
        {
            "words": sorted_words("job_title"),
            "occupation_words": sorted_words("occupation"),
        }
    )
    audited = normalized_pairs.select(*pairs.columns, pair_score).join(
        best_matches, "job_title"
    )
    return audited.withColumn("shortfall", F.col("best_score") - F.col("score"))
