"""Find each posting's most similar postings from other employers in the same country.

Similarity is the Jaccard index of the hard skills and must be at least 0.5, so two similar
postings share at least half of each one's skills. The search is exact, but avoids comparing all
postings that have a skill in common:

* Postings with the same country and skills are deduplicated into one profile, which is searched once.
* A short profile is indexed by each subset of at least half its skills. Of all postings that share a subset,
  those with the fewest skills are the most similar to any other, so a shortlist per subset is enough for an
  exact search among short profiles. Subsets are generated inside a task, which receives all profiles that can
  share the same prefix (their two rarest shared skills). Oversized batches shuffle their subsets instead.
* Long profiles have too many subsets. The remaining steps process only long profiles and the short ones that can
  share a prefix with one. These are sorted by several MinHash signatures, in which similar profiles tend to
  share many leading hashes, and each long profile is compared with its neighbours in each sort order (Bawa,
  Condie and Ganesan, "LSH Forest", 2005). This gives each profile a similarity threshold (``bar``) that any
  missed partner must exceed.
* Missed partners are found by prefix filtering on the two rarest shared skills. Hot prefixes are extended with
  a third skill, and so on up to the minimum overlap. Groups that can't exceed a profile's threshold, or that
  contain only its own employer, are pruned. This step is therefore quadratic only among profiles that share
  their five rarest skills without being close to each other.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from laborlake.functions import subset_search
from laborlake.functions.subset_search import find_best_partners
from laborlake.operators.graph import symmetrize_edges
from laborlake.operators.joins import broadcast_if_small, look_up, repartition_by_key
from laborlake.operators.ranking import first_per_key, top_per_key
from laborlake.session import get_shuffle_partitions
from laborlake.sources.scratch import written, materialize_result

# Pickle the per-batch search by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(subset_search)

MIN_SKILLS = 3
MAX_SHORT_PROFILE_SIZE = 8
# Profiles up to this size are also treated as short, provided they are rare.
_SHORT_PROFILE_SIZE_CAP = 16
# Target and maximum subsets per batch. A batch over the maximum is shuffled instead of processed in one task.
_SUBSETS_PER_BATCH = 100_000
_MOST_SUBSETS = 600_000
_BATCHES_PER_TASK = 16

# MinHash search for long profiles: number of sort orders, hashes per signature, and neighbours on each side.
_ORDERS, _DEPTH, _NEIGHBOURS = 24, 6, 4
_NEIGHBOUR_BLOCK_SIZE = 10_000
# A prefix is extended by one skill if it would otherwise produce more than this many pairs per extended row.
_PAIRS_PER_ROW = 2

_PARTNER_COLUMNS = ["similar_row_id", "partner_company"]
_SUBSET_KEY = ["subset_hash", "subset_check"]
_PREFIX_KEY = ["country", "rarest"]
_GROUP_KEY = [*_PREFIX_KEY, "partner_size", "partner_reach"]


def _shortlist_partners(
    partners: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Keep enough top partners per key that ``limit`` remain after excluding any one employer."""
    order_by = [*order_by, "similar_row_id"]
    top_per_employer = top_per_key(
        partners, [*key, "partner_company"], order_by, limit, "place"
    )
    return top_per_key(top_per_employer, key, order_by, 2 * limit, "place")


def _explode_prefix_pairs(profiles: DataFrame, min_overlap: Column) -> DataFrame:
    """Emit a row per possible ``first`` and ``second`` of ``min_overlap`` shared skills, with the suffix in ``rest``."""
    skills = F.col("hard_skills")
    last_index = (F.col("size") - min_overlap + 1).cast("int")
    second_positions = profiles.withColumn(
        "second_at", F.explode(F.sequence(F.lit(1), last_index))
    )
    pairs = second_positions.withColumn(
        "first", F.explode(F.slice(skills, 1, F.col("second_at")))
    )
    suffix = F.slice(skills, F.col("second_at") + 2, F.col("size"))
    return pairs.withColumns(
        {"second": F.get(skills, "second_at"), "rest": suffix}
    ).drop("second_at", "hard_skills")


def _explode_subsets(entries: DataFrame, max_short_size: int) -> DataFrame:
    """Expand :func:`_explode_prefix_pairs` rows into all subsets of at least half the skills, with a 128-bit key."""
    rows = entries.withColumn(
        "mask", F.explode(F.sequence(F.lit(0), F.expr("shiftleft(1, size(rest)) - 1")))
    )
    selected_skills = [
        F.when(F.getbit("mask", F.lit(bit)) == 1, F.get("rest", bit))
        for bit in range(max_short_size - 2)
    ]
    keys = {
        name: F.xxhash64(F.lit(name), "first", "second", *selected_skills)
        for name in _SUBSET_KEY
    }
    subsets = rows.withColumn("shared", F.bit_count("mask") + 2)
    return subsets.where(2 * F.col("shared") >= F.col("size")).withColumns(keys)


def _jaccard(overlap: Column) -> Column:
    return overlap / (F.col("size") + F.col("partner_size") - overlap)


def _has_different_employer(employer_col: str) -> Column:
    """Check whether ``employer_col`` can differ from the profile's employer. Null means multiple employers."""
    return F.coalesce(F.col("employer") != F.col(employer_col), F.lit(True))


def _search_large_groups(
    entries: DataFrame, max_short_size: int, limit: int
) -> DataFrame:
    """Run a join-based :func:`~laborlake.functions.subset_search.find_best_partners` for any number of entries."""
    subsets = _explode_subsets(entries, max_short_size)
    candidates = subsets.select(
        *_SUBSET_KEY, *_PARTNER_COLUMNS, F.col("size").alias("partner_size")
    )
    probes = subsets.where("asks").select(*_SUBSET_KEY, "profile", "size", "shared")
    matches = look_up(
        probes,
        _shortlist_partners(candidates, _SUBSET_KEY, ["partner_size"], limit).hint(
            "merge"
        ),
        _SUBSET_KEY,
        "inner",
    )
    return matches.select(
        "profile", *_PARTNER_COLUMNS, _jaccard(F.col("shared")).alias("similarity")
    ).where("similarity >= 0.5")


def _match_short_profiles(
    profiles: DataFrame,
    partners: DataFrame,
    max_short_size: int,
    limit: int,
    batches: int,
) -> DataFrame:
    """Find the best short partners of each short profile. The result may contain duplicate pairs.

    A partner shortlisted for a subset is also shortlisted for the pair's full intersection, unless enough others
    outrank it. So for any pair that can reach the result, the maximum ``similarity`` is exact.
    """
    flags = (F.col("place") == 1).alias("asks"), F.col("employer").isNotNull().alias(
        "sole"
    )
    short_profiles = repartition_by_key(
        profiles.where(F.col("size") <= max_short_size), "profile"
    ).join(partners, "profile")
    short_profiles = written(
        short_profiles.select(
            "profile", "size", "hard_skills", *_PARTNER_COLUMNS, *flags
        )
    )
    batch_id = F.pmod(F.xxhash64("first", "second"), F.lit(batches))
    entries = _explode_prefix_pairs(
        short_profiles, F.ceil(F.col("size") / 2)
    ).withColumn("batch", batch_id)
    batch_sizes = entries.groupBy("batch").agg(
        F.sum(F.pow(2, F.size("rest"))).alias("subsets")
    )
    oversized = [
        row.batch
        for row in batch_sizes.where(F.col("subsets") > _MOST_SUBSETS).collect()
    ]

    grouped = _repartition_by_key(
        entries.where(~F.col("batch").isin(oversized)), "batch", batches
    ).groupBy("batch")
    schema = short_profiles.select(
        "profile", *_PARTNER_COLUMNS, F.lit(0.0).alias("similarity")
    ).schema.toNullable()
    matches = grouped.applyInArrow(lambda rows: find_best_partners(rows, limit), schema)
    return (
        matches.union(
            _search_large_groups(
                entries.where(F.col("batch").isin(oversized)), max_short_size, limit
            )
        )
        if oversized
        else matches
    )


def _repartition_by_key(rows: DataFrame, key: str, batches: int) -> DataFrame:
    """Repartition by key, scaling the partition count with ``batches`` so that each task can sort in memory."""
    return rows.repartition(
        max(get_shuffle_partitions(rows.sparkSession), batches // _BATCHES_PER_TASK),
        key,
    )


def find_neighbour_candidates(
    profiles: DataFrame, max_short_size: int, employer_col: str = "profile"
) -> DataFrame:
    """Find a bounded number of candidate (``profile``, ``other``) pairs per profile, with at least one side long.

    Profiles with the same ``employer_col`` aren't paired; a run of them is compared with the profiles on either side.
    """

    def min_hash(depth: int) -> Column:
        return F.array_min(
            F.transform(
                "hashes", lambda skill: F.hash(F.col("order") * _DEPTH + depth, skill)
            )
        )

    hashes = F.transform("hard_skills", lambda skill: F.hash(skill)).alias("hashes")
    entries = profiles.where(2 * F.col("size") > max_short_size)
    entries = entries.select(
        "profile", "country", "size", hashes, F.col(employer_col).alias("employer")
    )
    signatures = entries.withColumn(
        "order", F.explode(F.sequence(F.lit(1), F.lit(_ORDERS)))
    )
    signatures = written(
        signatures.withColumn("signature", F.array(*map(min_hash, range(_DEPTH))))
    )
    sort_key = ["order", "country", "signature", "profile"]
    # Unlike hash buckets, blocks of sorted rows stay bounded in size however skewed the data is.
    sorted_rows = (
        signatures.repartitionByRange(*sort_key)
        .sortWithinPartitions(*sort_key)
        .drop("signature")
    )
    indexed = written(sorted_rows.withColumn("place", F.monotonically_increasing_id()))
    indexed = indexed.withColumn(
        "stretch", F.expr(f"place div {_NEIGHBOUR_BLOCK_SIZE}")
    )
    asc_window, desc_window = (
        Window.partitionBy("stretch").orderBy(direction("place"))
        for direction in (F.asc, F.desc)
    )
    entry = F.struct("profile", "country", "size", "hashes", "employer")

    def entry_before_run(window: WindowSpec) -> Column:
        boundary_entry = F.when(
            F.lag("employer").over(window) == F.col("employer"), None
        ).otherwise(F.lag(entry).over(window))
        return F.last(boundary_entry, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )

    following = F.collect_list(entry).over(asc_window.rowsBetween(1, _NEIGHBOURS))
    neighbours = indexed.withColumn(
        "near",
        F.concat(
            following,
            F.array(entry_before_run(asc_window), entry_before_run(desc_window)),
        ),
    )
    pairs = neighbours.withColumn("next", F.explode("near"))
    pairs = pairs.withColumns(
        {"other": F.col("next.profile"), "partner_size": F.col("next.size")}
    )
    return (
        pairs.where(
            (F.col("country") == F.col("next.country"))
            & (F.greatest("size", "partner_size") > max_short_size)
        )
        .where(
            _has_different_employer("next.employer")
            & (_jaccard(F.size(F.array_intersect("hashes", "next.hashes"))) >= 0.5)
        )
        .select("profile", "size", "other", "partner_size")
        .union(
            profiles.where(F.col("size") > max_short_size).select(
                "profile", "size", "profile", "size"
            )
        )
        .distinct()
    )


def _parity_bits(half: int) -> Column:
    """Build a 64-bit fingerprint in which each skill flips at most one bit.

    The Hamming distance of two fingerprints is a lower bound on the number of differing skills.
    """
    skill_hash = "xxhash64(skill)"
    return F.bit_xor(
        F.expr(
            f"IF(getbit({skill_hash}, 6) = {half}, shiftleft(1L, int({skill_hash} & 63)), 0L)"
        )
    )


def _sort_skills_by_frequency(profiles: DataFrame, max_short_size: int) -> DataFrame:
    """Return the profiles that can match a long one, with ``skills`` sorted rarest first and parity ``bits``."""
    profile_skills = profiles.where(2 * F.col("size") > max_short_size).withColumn(
        "skill", F.explode("hard_skills")
    )
    return (
        look_up(
            profile_skills,
            broadcast_if_small(written(profile_skills.groupBy("skill").count())),
            ["skill"],
        )
        .groupBy("profile", "country", "size", "employer", "bar")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "skill")))["skill"].alias(
                "skills"
            ),
            F.struct(_parity_bits(0).alias("low"), _parity_bits(1).alias("high")).alias(
                "bits"
            ),
        )
    )


def _min_overlap(max_short_size: int) -> Column:
    """Return the minimum overlap of a similar pair that includes a long profile: a third of their combined size."""
    min_partner_size = F.when(
        F.col("size") > max_short_size, F.col("size") / 2
    ).otherwise(max_short_size + 1)
    return F.ceil((F.col("size") + min_partner_size) / 3).cast("int")


def _exceeds_threshold(overlap: Column, threshold_col: str = "bar") -> Column:
    return (_jaccard(overlap) >= 0.5) & (_jaccard(overlap) > F.col(threshold_col))


def _extend_prefixes(entries: DataFrame, depth: int, max_short_size: int) -> DataFrame:
    """Extend prefixes of ``depth`` skills by each possible next shared skill. Each skipped skill lowers ``reach``."""
    exploded = entries.withColumn(
        "reach", F.explode(F.sequence(_min_overlap(max_short_size), "reach"))
    )
    return exploded.withColumn(
        "rarest",
        F.xxhash64("rarest", F.get("skills", F.col("size") - F.col("reach") + depth)),
    )


def _build_prefix_index(profiles: DataFrame, max_short_size: int) -> DataFrame:
    """Index each profile by every prefix that can be the ``rarest`` skills it shares with a similar profile.

    ``reach`` is the maximum overlap for that prefix: the prefix itself plus all more frequent skills.
    """
    sorted_profiles = written(_sort_skills_by_frequency(profiles, max_short_size))
    entries = sorted_profiles.withColumns({"rarest": F.lit(0), "reach": F.col("size")})
    entries = written(
        _extend_prefixes(
            _extend_prefixes(entries, 0, max_short_size), 1, max_short_size
        ).drop("skills")
    )
    pair_count = F.count_if(F.col("reach") / F.col("size") > F.col("bar")).cast(
        "double"
    ) * F.count("*")
    extended_row_count = F.sum(F.col("reach") - _min_overlap(max_short_size) + 1)
    index = entries.limit(0)
    for depth in range(2, max_short_size // 2 + 1):
        prefix_stats = entries.groupBy(*_PREFIX_KEY).agg(
            (pair_count > _PAIRS_PER_ROW * extended_row_count).alias("is_crowded"),
            F.min("size").alias("least_size"),
            F.min("bar").alias("least_bar"),
        )
        hot_prefixes = broadcast_if_small(written(prefix_stats.where("is_crowded")))
        if hot_prefixes.isEmpty():
            break
        index = index.union(look_up(entries, hot_prefixes, _PREFIX_KEY, "left_anti"))
        hot_entries = look_up(entries, hot_prefixes, _PREFIX_KEY, "inner").join(
            sorted_profiles.select("profile", "skills"), "profile"
        )
        extended = _extend_prefixes(hot_entries, depth, max_short_size).withColumn(
            "partner_size", F.greatest("least_size", "reach")
        )
        entries = written(
            extended.where(_exceeds_threshold(F.col("reach"), "least_bar")).select(
                *entries.columns
            )
        )
    return index.union(entries)


def join_profiles_on_prefix(profiles: DataFrame, max_short_size: int) -> DataFrame:
    """Join each ``profile`` to every ``other`` whose group might exceed its threshold, once per shared prefix."""
    index = _build_prefix_index(profiles, max_short_size)
    partner_cols = (
        F.col(name).alias(f"partner_{name}")
        for name in ("size", "reach", "bits", "employer")
    )
    candidates = index.select(
        *_PREFIX_KEY, F.col("profile").alias("other"), *partner_cols
    )
    # Put each group's most frequent employer in its own subgroup, which that employer's profiles can then skip.
    top_employers = candidates.groupBy(*_GROUP_KEY).agg(
        F.mode("partner_employer", True).alias("main")
    )
    subgroup = F.when(F.col("partner_employer") == F.col("main"), F.col("main"))
    candidates = written(
        look_up(candidates, top_employers, _GROUP_KEY)
        .withColumn("part", subgroup)
        .drop("main")
    )
    probes = index.where(F.col("reach") / F.col("size") > F.col("bar"))
    probe_groups = (
        look_up(
            probes,
            candidates.select(*_GROUP_KEY, "part").distinct(),
            _PREFIX_KEY,
            "inner",
        )
        .where(
            (F.greatest("size", "partner_size") > max_short_size)
            & _has_different_employer("part")
        )
        .where(_exceeds_threshold(F.least("reach", "partner_reach")))
    )
    return look_up(
        probe_groups, candidates.hint("merge"), [*_GROUP_KEY, "part"], "inner"
    )


def find_candidate_pairs(profiles: DataFrame, max_short_size: int) -> DataFrame:
    """Pair each ``profile`` with every ``other`` whose similarity can exceed ``bar``, with at least one side long.

    ``employer`` is null for a profile with multiple employers. Profiles with the same ``employer`` aren't paired.
    """
    hamming_distance = sum(
        F.bit_count(F.expr(f"bits.{half} ^ partner_bits.{half}"))
        for half in ("low", "high")
    )
    return (
        join_profiles_on_prefix(profiles, max_short_size)
        .where(
            _has_different_employer("partner_employer")
            & _exceeds_threshold(
                (F.col("size") + F.col("partner_size") - hamming_distance) / 2
            )
        )
        .select("profile", "size", "other", "partner_size")
        .distinct()
    )


def _filter_similar_pairs(candidates: DataFrame, profiles: DataFrame) -> DataFrame:
    skills = profiles.select("profile", "hard_skills")
    pairs = candidates.join(skills, "profile").join(
        skills.toDF("other", "other_skills"), "other"
    )
    scored = pairs.withColumn(
        "similarity", _jaccard(F.size(F.array_intersect("hard_skills", "other_skills")))
    )
    return scored.where(F.col("similarity") >= 0.5).select(
        "profile", "other", "similarity"
    )


def _join_partners(similar_pairs: DataFrame, partners: DataFrame) -> DataFrame:
    joined = similar_pairs.join(partners.withColumnRenamed("profile", "other"), "other")
    return joined.select("profile", *_PARTNER_COLUMNS, "similarity")


def _collect_top_partners(found: DataFrame, limit: int, batches: int) -> DataFrame:
    """Collect each profile's top partners into ``best``, from a bounded number of matches per profile."""
    pairs = _repartition_by_key(found, "profile", batches).groupBy(
        "profile", *_PARTNER_COLUMNS
    )
    return (
        _shortlist_partners(
            pairs.agg(F.max("similarity").alias("similarity")),
            ["profile"],
            [F.desc("similarity")],
            limit,
        )
        .groupBy("profile")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("place", *_PARTNER_COLUMNS, "similarity"))
            ).alias("best")
        )
    )


def _with_best_partners(
    members: DataFrame, shortlists: DataFrame, limit: int
) -> DataFrame:
    """Add each posting's ``best`` partners from other employers, or null if its profile has no shortlist."""
    other_employer_partners = F.filter(
        "best", lambda partner: partner["partner_company"] != F.col("company")
    )
    return look_up(members, shortlists, ["profile"]).withColumn(
        "best", F.slice(other_employer_partners, 1, limit)
    )


def _find_long_match_candidates(profiles: DataFrame, max_short_size: int) -> DataFrame:
    """Return the keys of long profiles, and of short profiles whose size and prefix allow a match with one."""
    entries = _explode_prefix_pairs(
        profiles.where(2 * F.col("size") > max_short_size), _min_overlap(max_short_size)
    )
    long_prefixes = (
        entries.where(F.col("size") > max_short_size)
        .groupBy("first", "second")
        .agg(F.min("size").alias("least_size"))
    )
    candidates = look_up(
        entries,
        long_prefixes,
        ["first", "second"],
        "left_semi",
        [2 * F.col("size") >= F.col("least_size")],
    )
    return candidates.select("profile").distinct()


def _with_long_partners(
    shortlists: DataFrame,
    members: DataFrame,
    profiles: DataFrame,
    partners: DataFrame,
    max_short_size: int,
    limit: int,
) -> DataFrame:
    """Extend the short-profile ``shortlists`` with the pairs that include a long profile."""
    candidate_keys = broadcast_if_small(
        written(_find_long_match_candidates(profiles, max_short_size))
    )
    unaffected = shortlists.join(candidate_keys, "profile", "left_anti")
    shortlists, members, partners = (
        df.join(candidate_keys, "profile", "left_semi")
        for df in (shortlists, members, partners)
    )
    profiles = written(profiles.join(candidate_keys, "profile", "left_semi"))

    def merge_shortlists(existing: DataFrame, similar_pairs: DataFrame) -> DataFrame:
        new_partners = _shortlist_partners(
            _join_partners(similar_pairs, partners),
            ["profile"],
            [F.desc("similarity")],
            limit,
        )
        return _collect_top_partners(
            existing.select("profile", F.inline("best")).unionByName(new_partners),
            limit,
            batches=1,
        )

    neighbours = written(
        _filter_similar_pairs(
            find_neighbour_candidates(profiles, max_short_size, "employer"), profiles
        )
    )
    neighbours = symmetrize_edges(
        neighbours, "profile", "other", "similarity"
    ).distinct()
    shortlists = written(
        merge_shortlists(
            shortlists,
            neighbours.withColumnsRenamed({"source": "profile", "target": "other"}),
        )
    )

    # A posting with fewer than `limit` partners gets a threshold of zero, so any similar posting qualifies.
    cutoff = F.coalesce(F.get("best", limit - 1)["similarity"], F.lit(0.0))
    thresholds = written(
        _with_best_partners(members, shortlists, limit)
        .groupBy("profile")
        .agg(F.min(cutoff).alias("bar"))
    )
    missed_pairs = _filter_similar_pairs(
        find_candidate_pairs(profiles.join(thresholds, "profile"), max_short_size),
        profiles,
    )
    return unaffected.union(merge_shortlists(shortlists, missed_pairs))


def _members(postings: DataFrame) -> DataFrame:
    """Return each posting's ``row_id`` and ``profile``, with a numeric ``company`` ID."""
    company_names = postings.select("company_name").dropna().distinct()
    company_ids = broadcast_if_small(
        written(company_names.withColumn("company", F.monotonically_increasing_id()))
    )
    return look_up(postings, company_ids, ["company_name"], "inner").select(
        "row_id", "company", "profile"
    )


def _build_profiles(postings: DataFrame, partners: DataFrame) -> DataFrame:
    """Build one row per profile, with its sole ``employer`` or null. Skills become per-country IDs, rarest first."""
    skill = F.explode("hard_skills")
    counts = written(
        postings.withColumn("skill", skill).groupBy("country", "skill").count()
    )
    ranks = counts.orderBy("count", "country", "skill").withColumn(
        "rank", F.monotonically_increasing_id()
    )
    profile_skills = first_per_key(postings, ["profile"], ["row_id"]).withColumn(
        "skill", skill
    )
    ranked_skills = look_up(
        profile_skills, broadcast_if_small(written(ranks)), ["country", "skill"]
    )
    grouped = ranked_skills.groupBy("profile", "country", "size")
    min_company = F.min("partner_company")
    max_company = F.max("partner_company")
    employers = partners.groupBy("profile").agg(
        F.when(min_company == max_company, min_company).alias("employer")
    )
    return grouped.agg(F.sort_array(F.collect_list("rank")).alias("hard_skills")).join(
        employers, "profile"
    )


def _subset_count(size_counts: Mapping[int, int], max_short_size: int) -> int:
    return sum(
        count << size for size, count in size_counts.items() if size <= max_short_size
    )


def _choose_short_profile_size(size_counts: Mapping[int, int]) -> int:
    """Return the largest size cutoff that averages at most ``2 ** MAX_SHORT_PROFILE_SIZE`` subsets per profile."""
    budget = sum(size_counts.values()) << MAX_SHORT_PROFILE_SIZE
    candidate_sizes = range(MAX_SHORT_PROFILE_SIZE, _SHORT_PROFILE_SIZE_CAP + 1)
    return max(
        size for size in candidate_sizes if _subset_count(size_counts, size) <= budget
    )


def similar_postings(
    postings: DataFrame, limit: int = 5, longest_short: int | None = None
) -> DataFrame:
    """Return each posting's ``limit`` most similar postings. Ties at the cutoff are broken arbitrarily.

    ``longest_short`` affects only performance and tie-breaking. By default it is derived from the profile sizes.
    """

    def search() -> DataFrame:
        profile_key = F.unhex(F.md5(F.concat_ws(",", "country", "hard_skills")))
        keyed_postings = written(
            postings.select("row_id", "company_name", "country", "hard_skills")
            .withColumns({"size": F.size("hard_skills"), "profile": profile_key})
            .where(F.col("size") >= MIN_SKILLS)
        )
        members = written(_members(keyed_postings))
        partners = written(
            _shortlist_partners(
                members.toDF(*_PARTNER_COLUMNS, "profile"), ["profile"], [], limit
            )
        )
        profiles = written(_build_profiles(keyed_postings, partners))
        size_counts = dict(profiles.groupBy("size").count().collect())
        max_short_size = (
            _choose_short_profile_size(size_counts)
            if longest_short is None
            else longest_short
        )
        batches = _subset_count(size_counts, max_short_size) // _SUBSETS_PER_BATCH + 1

        shortlists = _collect_top_partners(
            _match_short_profiles(profiles, partners, max_short_size, limit, batches),
            limit,
            batches,
        )
        if max(size_counts, default=0) > max_short_size:
            shortlists = _with_long_partners(
                written(shortlists), members, profiles, partners, max_short_size, limit
            )
        top_matches = _with_best_partners(members, shortlists, limit).select(
            "row_id", F.inline("best")
        )
        return top_matches.select("row_id", "similar_row_id", "similarity")

    return materialize_result(postings.sparkSession, search)
