"""Enrichment lookup tables, prepared once per job from a folder of landed tables."""

from __future__ import annotations

import dataclasses
import json
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from laborlake.functions.title_scorers import Scorer, scorer_name
from laborlake.operators import salaries, sentences, skills, titles
from laborlake.operators.joins import broadcast_if_small
from laborlake.session import run_concurrently
from laborlake.sources.landed import get_table_fingerprint, read_table
from laborlake.sources.scratch import written

# Landed input tables for each lookup.
_LOOKUP_INPUTS = {
    "prices": ("salary_responses", "ppp_responses"),
    "skills": ("skill_dictionary", "word_vectors", "word_lists"),
}


@dataclasses.dataclass(frozen=True)
class Pricing:
    """Salary enrichment settings: the purchasing power parity (PPP) country, local pay share and title matching.

    ``scorer`` is the name of a built-in scorer, or any function that maps two title columns to a similarity score.
    """

    country: str = salaries.LOCAL_COUNTRY
    pay_share: float = salaries.LOCAL_PAY_SHARE
    match_threshold: float = 0.0
    scorer: str | Scorer = titles.SORTED_WORDS


@dataclasses.dataclass(frozen=True)
class SkillRules:
    """Skill extraction settings: requirement trigger words, their similarity threshold and blocked skill names."""

    trigger_words: Sequence[str] = sentences.TRIGGER_WORDS
    trigger_similarity: float = sentences.TRIGGER_SIMILARITY
    blocked_names: Sequence[str] = skills.BLOCKED_NAMES


class Lookups:
    """Taxonomy, salary and skill lookup tables. Lookups are prepared lazily and cached."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        pricing: Pricing = Pricing(),
        rules: SkillRules = SkillRules(),
    ):
        self._spark = spark
        self._folder = folder
        self._pricing = pricing
        self._rules = rules
        self._prepared_from: dict[str, list] = {}

    @property
    def settings(self) -> dict[str, str]:
        """The salary config and skill rules serialized as JSON, so later runs can detect config changes."""
        country, *numeric_settings, scorer = vars(self._pricing).values()
        pricing = [country, *map(float, numeric_settings), scorer_name(scorer)]
        return {
            "pricing": json.dumps(pricing),
            "rules": json.dumps(dataclasses.asdict(self._rules)),
        }

    def _read(self, table_name: str) -> DataFrame:
        return read_table(self._spark, self._folder, table_name)

    @cached_property
    def prices(self) -> DataFrame:
        """The current salary lookup table."""
        response_dfs = map(self._read, _LOOKUP_INPUTS["prices"])
        salary_df = salaries.build_salary_lookup(
            *response_dfs, self._pricing.country, self._pricing.pay_share
        )
        return broadcast_if_small(written(salary_df))

    @cached_property
    def skills(self) -> skills.SkillLookups:
        """The cue words and phrase index used for skill extraction."""
        return skills.SkillLookups.prepare(
            *map(self._read, _LOOKUP_INPUTS["skills"]),
            **dataclasses.asdict(self._rules),
        )

    def prepare(self) -> None:
        """Eagerly prepare all lookups in parallel. Later calls refresh the lookups whose input files have changed."""
        for lookup_name, input_tables in _LOOKUP_INPUTS.items():
            fingerprints = [
                get_table_fingerprint(self._spark, self._folder, table)
                for table in input_tables
            ]
            if self._prepared_from.get(lookup_name) != fingerprints:
                vars(self).pop(lookup_name, None)
            self._prepared_from[lookup_name] = fingerprints
        run_concurrently(self._spark, [lambda: self.prices, lambda: self.skills])

    def add_salaries(self, postings_df: DataFrame) -> DataFrame:
        """Add the salary columns of each posting's matched occupation."""
        taxonomy_df = self._read("occupation_titles")
        pricing = self._pricing
        return salaries.with_salaries(
            postings_df,
            taxonomy_df,
            self.prices,
            pricing.match_threshold,
            pricing.scorer,
        )

    def add_skills(self, records_df: DataFrame) -> DataFrame:
        """Filter to English records and add their extracted skill lists."""
        return skills.enrich_english_records(records_df, self.skills)
