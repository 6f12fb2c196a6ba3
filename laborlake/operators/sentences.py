"""Split job descriptions into sentences and identify those that state requirements or tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborlake.functions.text import strip
from laborlake.functions.tokens import sentences, tokens
from laborlake.operators.joins import look_up_words
from laborlake.operators.language import get_word_list

# Words that indicate a requirement sentence.
TRIGGER_WORDS = (
    "proficient",
    "experience",
    "skills",
    "required",
    "knowledge",
    "expertise",
    "purpose",
    "ability",
    "qualifications",
    "role",
    "responsible",
    "duties",
    "looking",
    "seeking",
    "task",
    "candidate",
)
TRIGGER_SIMILARITY = 0.75
VECTOR_SIZE = 64

SENTENCE_KEY = ["record_id", "sentence_no"]
# A task sentence must have an action verb within this many leading tokens.
OPENING_TOKENS = 2


def tokenize_sentences(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode each description into one row per sentence, numbered from 0, with its ``tokens`` array."""
    sentence_cols = F.posexplode(sentences("job_description")).alias(
        "sentence_no", "sentence"
    )
    exploded = records.select("record_id", *passthrough_cols, sentence_cols)
    return exploded.withColumns(
        {"sentence": strip("sentence"), "tokens": tokens("sentence")}
    )


def _dot(left: Column, right: Column) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )


def find_nearest_triggers(
    word_vectors: DataFrame, triggers: Sequence[str] = TRIGGER_WORDS
) -> DataFrame:
    """Return the nearest ``trigger_word`` and its cosine ``similarity`` for each word with a valid vector.

    Scoring the vocabulary once avoids scoring every token of every text. The trigger vectors (at most
    one per trigger) are attached to each row through a scalar subquery.
    """
    vector = F.col("vector").cast("array<double>")
    with_norms = word_vectors.where(F.size("vector") == VECTOR_SIZE).select(
        "token", vector.alias("vector"), F.sqrt(_dot(vector, vector)).alias("norm")
    )
    valid_vectors = with_norms.where(
        (F.col("norm") > 0) & (F.col("norm") < float("inf"))
    )
    seeds = valid_vectors.where(F.col("token").isin(list(triggers))).agg(
        F.collect_list(F.struct("token", "vector", "norm"))
    )

    def negated_similarity(seed: Column) -> Column:
        cosine = _dot(F.col("vector"), seed["vector"]) / (F.col("norm") * seed["norm"])
        return F.struct((-cosine).alias("negated"), seed["token"].alias("trigger_word"))

    nearest = F.array_min(F.transform("seeds", negated_similarity))
    scored = valid_vectors.withColumn("seeds", seeds.scalar()).select(
        "token", F.inline(F.array(nearest))
    )
    return scored.select(
        "token", "trigger_word", (-F.col("negated")).alias("similarity")
    )


def build_trigger_vocabulary(
    word_vectors: DataFrame,
    triggers: Sequence[str] = TRIGGER_WORDS,
    threshold: float = TRIGGER_SIMILARITY,
) -> DataFrame:
    """Return the words whose cosine similarity to a trigger word is at least ``threshold``."""
    return find_nearest_triggers(word_vectors, triggers).where(
        F.col("similarity") >= threshold
    )


def extract_requirement_sentences(
    records: DataFrame, word_vectors: DataFrame
) -> DataFrame:
    """Return the sentences that contain a trigger vocabulary word, with the first match and the match count."""
    words = tokenize_sentences(records).select(
        *SENTENCE_KEY, F.posexplode_outer("tokens").alias("position", "token")
    )
    matches_by_sentence = look_up_words(
        words, build_trigger_vocabulary(word_vectors), "token"
    ).groupBy(*SENTENCE_KEY)
    return matches_by_sentence.agg(
        *(
            F.min_by(name, "position").alias(name)
            for name in ("token", "trigger_word", "similarity")
        ),
        F.count("*").cast("int").alias("qualifying_tokens"),
    )


def with_task_verb(tagged_sentences: DataFrame) -> DataFrame:
    """Flag POS-tagged sentences that start with an action verb, adding ``is_task``, ``verb`` and ``verb_position``."""

    def is_action_verb(index: int) -> Column:
        token = F.get("tokens", index)
        return (token["pos"] == "VERB") & (
            token["dep"].isin("ROOT", "conj") | (token["tag"] == "VBG")
        )

    verb_position = F.coalesce(
        *(F.when(is_action_verb(index), index) for index in range(OPENING_TOKENS))
    )
    return tagged_sentences.withColumn("verb_position", verb_position).withColumns(
        {
            "is_task": F.col("verb_position").isNotNull(),
            "verb": F.get("tokens", "verb_position")["text"],
        }
    )


def build_sentence_cues(triggers: DataFrame, word_lists: DataFrame) -> DataFrame:
    """Build the cue words that select candidate sentences: triggers match ``anywhere``, verbs only at the start."""
    verbs = get_word_list(word_lists, "verb").select("term", F.lit(False))
    return triggers.select(
        F.col("token").alias("word"), F.lit(True).alias("anywhere")
    ).union(verbs)


def extract_candidate_sentences(
    records: DataFrame, cues: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Extract requirement and task sentences, with their ``tokens``, from descriptions without POS tags."""
    words = tokenize_sentences(records, *passthrough_cols).withColumn(
        "word", F.explode(F.array_distinct("tokens"))
    )
    is_leading_token = F.array_contains(
        F.slice("tokens", 1, OPENING_TOKENS), F.col("word")
    )
    cue_matches = look_up_words(
        words, cues, "word", "left_semi", [F.col("anywhere") | is_leading_token]
    )
    return cue_matches.select(*SENTENCE_KEY, *passthrough_cols, "tokens").distinct()
