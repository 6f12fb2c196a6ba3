"""Predefined queries using the corpus operators. Each takes a session and a folder of ``<name>.parquet`` tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlake.llm import (
    chat,
    divergence,
    impact_search,
    licenses,
    mixing,
    near_duplicates,
    quality,
    repeats,
    sharding,
    toxicity,
    urls,
)
from laborlake.llm.corpus import is_held_out, sample_labelled_documents, null_to_empty
from laborlake.llm.license_templates import MENTIONS
from laborlake.llm.packing import pack_pieces
from laborlake.llm.queries import digests
from laborlake.llm.tokenization import tokenize_documents
from laborlake.sources.landed import table_path

URL_RULES = [
    (urls.ALLOW, "org", "/"),
    (urls.BLOCK, "example.org", "/es/"),
    (urls.BLOCK, "example.org", "/en/1"),
    (urls.ALLOW, "com", "/fr/"),
    (urls.BLOCK, "com", "/de/"),
]
SOURCE_WEIGHTS = (1, 2, 3)
SHARD_WEIGHTS = (1.0,) * 8
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages``, ``embeddings`` or ``conversations`` table."""
    return spark.read.parquet(table_path(folder, name))


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labels, excluding the held-out set."""
    return read(spark, folder, "labels").where(~is_held_out())


def default_tokenizer() -> str:
    """Return the path to the byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out of training."""
    documents = read(spark, folder, "documents")
    model = toxicity.fit_toxicity_model(documents, read_training_labels(spark, folder))
    score = toxicity.toxicity_score("text", model)
    scored = documents.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's licences and their text coverage. The base columns count plain mentions only."""
    mention_names = [template.name for template in MENTIONS]
    scans = licenses.scan_licenses(read(spark, folder, "documents"))
    return scans.withColumn(
        "base", F.filter("matches", lambda match: match["template"].isin(mention_names))
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        F.array_join(licenses.labels_of(F.col("base")), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        F.col("coverage").alias("score"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document duplicates earlier text (100+ byte matches), with a digest of the rest."""
    spans = F.col("repeated_spans")
    removed_bytes = F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return repeats.mark_repeats(
        read(spark, folder, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        F.octet_length(null_to_empty("text")).cast("long").alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size(spans).cast("long").alias("n_spans"),
        F.sha2(repeats.bytes_outside_spans("text", spans), 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, with the matching rule."""
    rules = spark.range(1).select(
        F.inline(F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES)))
    )
    return urls.apply_url_rules(
        read(spark, folder, "pages"), rules.toDF("verdict", "host", "path")
    ).drop("url")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    pieces = tokenize_documents(
        read(spark, folder, "documents"),
        default_tokenizer(),
        END_OF_DOCUMENT,
        SEQUENCE_TOKENS,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"),
        SEQUENCE_TOKENS,
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of eight shards, and report its shard if a ninth were added."""
    content = null_to_empty("text").cast("binary")
    records = read(spark, folder, "documents").select(
        "doc_id",
        (F.length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    grown_shard = sharding.shard_for_key("doc_id", (*SHARD_WEIGHTS, 1.0))
    return sharding.assign_shards(records, SHARD_WEIGHTS).withColumn(
        "grown_shard", grown_shard
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest neighbours by inner product for every hundredth embedding, excluding itself."""
    vectors = impact_search.quantize_embeddings(read(spark, folder, "embeddings"))
    return impact_search.search(
        impact_search.build_index(vectors), vectors.where("vec_id % 100 = 0")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the word count each document contributes to a mix whose source weights cycle through 1, 2 and 3."""
    plan = mixing.plan_mix(
        read(spark, folder, "documents"), mixing.cyclic_weights(SOURCE_WEIGHTS)
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster, identified by the cluster's minimum id."""
    return near_duplicates.cluster_near_duplicates(read(spark, folder, "documents"))


def quality_verdicts(
    spark: SparkSession, folder: str, max_trusted: int = 20_000
) -> DataFrame:
    """Evaluate whether each document passes the quality filter.

    The trusted set is at most ``max_trusted`` documents labelled as good quality. The raw corpus is all documents.
    """
    documents = read(spark, folder, "documents").select("doc_id", "text")
    trusted_ids = (
        read_training_labels(spark, folder)
        .where("quality = 1")
        .select("doc_id")
        .distinct()
    )
    log_ratios = quality.fit_log_ratios(
        documents, sample_labelled_documents(documents, trusted_ids, max_trusted)
    )
    return quality.evaluate_quality(documents, log_ratios)


def periodic_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's number of periodic word runs, its longest run, and a digest of the collapsed text."""
    return digests.compute_run_digests(read(spark, folder, "documents"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Report each source's divergence from every other source and its ten most distinctive terms, per language."""
    profiles = divergence.term_profiles(read(spark, folder, "documents"))

    def format_section(name: str, df: DataFrame, item_col: str) -> DataFrame:
        return df.select(
            "lang",
            "source",
            F.lit(name).alias("part"),
            F.col(item_col).alias("item"),
            "value",
            "rank",
        )

    pairs = divergence.pair_divergences(profiles)
    terms = divergence.distinctive_terms(profiles)
    return format_section("pair", pairs, "other").union(
        format_section("term", terms, "term")
    )


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Format each conversation as token ids, with a loss mask that selects the assistant's turns."""
    return chat.format_conversations(
        read(spark, folder, "conversations"), default_tokenizer()
    )
