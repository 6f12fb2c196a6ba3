"""URL allowlists and blocklists, matched with an equi-join instead of testing every rule against every URL.

A rule is an expression: a host followed by a path prefix, such as ``example.org/es/``. Each URL is expanded
into the expressions it could match, which are joined to the rules on the first four bytes of their SHA-256
digests. The full digests then confirm the match.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborlake.llm.corpus import null_to_empty
from laborlake.operators.joins import salted_look_up
from laborlake.sources.scratch import written

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def _ascii_lower(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z. Empty if absent."""
    return _ascii_lower(F.regexp_extract(null_to_empty(url), _HOST_AND_PATH, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``, without normalizing it."""
    return F.regexp_extract(null_to_empty(url), _HOST_AND_PATH, 2)


def _with_digest(
    expressions_df: DataFrame, digest_col: str, prefix_bytes: int
) -> DataFrame:
    hashed_df = expressions_df.withColumn(
        digest_col, F.unhex(F.sha2("expression", 256))
    )
    return hashed_df.withColumn(
        "prefix",
        F.conv(F.hex(F.substring(digest_col, 1, prefix_bytes)), 16, 10).cast("long"),
    )


def _compile_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    host = _ascii_lower("host")
    path = null_to_empty("path")
    is_valid = (
        F.col("verdict").isin(ALLOW, BLOCK)
        & host.rlike(r"\A[^/]+\z")
        & path.rlike(r"\A(/|\z)")
    )
    expressions_df = rules.where(is_valid).select(
        F.concat(host, path).alias("expression"),
        F.size(F.split(host, r"\.")).alias("host_labels"),
        F.length(path).alias("path_length"),
        "verdict",
    )
    return written(_with_digest(expressions_df.distinct(), "rule_digest", prefix_bytes))


def _build_lookup_expressions(
    host_label_counts: list[int], path_lengths: list[int]
) -> Column:
    """Combine each ``host`` suffix with each ``path`` prefix, using only lengths that occur in the rules."""
    label_counts, lengths = (
        F.lit(sorted(sizes)).cast("array<int>")
        for sizes in (host_label_counts, path_lengths)
    )
    suffixes = F.transform(
        label_counts,
        lambda count: F.call_function(
            "substring_index", F.col("host"), F.lit("."), -count
        ),
    )
    prefixes = F.transform(
        F.filter(lengths, lambda size: size <= F.length("path")),
        lambda size: F.left("path", size),
    )
    return F.flatten(
        F.transform(
            F.array_distinct(suffixes),
            lambda host: F.transform(prefixes, lambda path: F.concat(host, path)),
        )
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    id_col: str = "page_id",
    prefix_bytes: int = 4,
) -> DataFrame:
    """Return the ``host``, ``path``, best matching ``rule`` and ``verdict`` for each page id and ``url``.

    A rule has a ``verdict``, ``host`` and ``path``. It matches URLs on that host or any subdomain whose path starts
    with the rule's path. The longest match takes precedence; ties go to the longer host, then to ``block``.
    If no rule matches, ``rule`` is null and the verdict is ``default``. This includes null URLs and URLs without
    ``://``. Rows are deduplicated by id and URL, and null ids are kept.
    URLs may have any length, other columns are ignored, and empty input returns no rows.

    A rule with a null path matches every path. Rules are ignored if they lack a host or a known verdict, or if
    their path doesn't start at the first ``/``. Rule lists too large to broadcast use a salted join.
    """
    compiled_rules_df = _compile_rules(rules, prefix_bytes)
    # Safe to collect: the size of each set is bounded by the length of the longest rule.
    rule_sizes = compiled_rules_df.agg(
        F.collect_set("host_labels"), F.collect_set("path_length")
    ).first()
    urls_df = pages.select(
        F.col(id_col).alias("id"),
        "url",
        url_host("url").alias("host"),
        url_path("url").alias("path"),
    )
    expressions_df = urls_df.select(
        "id",
        "url",
        F.explode_outer(_build_lookup_expressions(*rule_sizes)).alias("expression"),
    )
    matches_df = salted_look_up(
        _with_digest(expressions_df, "digest", prefix_bytes).drop("expression"),
        compiled_rules_df,
        ["prefix"],
        also=[F.col("digest") == F.col("rule_digest")],
    )
    precedence = F.struct(
        F.length("expression"), -F.col("path_length"), "verdict", "expression"
    )
    best_match_df = matches_df.groupBy("id", "url").agg(
        F.max(precedence).alias("winner")
    )
    return best_match_df.select(
        F.col("id").alias(id_col),
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        F.col("winner.expression").alias("rule"),
        F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
        "url",
    )
