"""Command-line interface: ``python -m laborlake <job> ...``."""

from __future__ import annotations

import argparse
import dataclasses
import datetime
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from laborlake.functions.page_fields import DEFAULT_SITE, Site
from laborlake.functions.title_scorers import Scorer
from laborlake.operators.language import get_word_list
from laborlake.operators.search import search_postings
from laborlake.operators.titles import SCORERS
from laborlake.plans import (
    backfill,
    daily,
    enrich,
    feeds,
    guides,
    handoff,
    ingest,
    page_ingest,
    raw_table,
    rematch,
    scrape,
    sql_warehouse,
    star_merge,
    star_schema,
    validation,
)
from laborlake.plans.lookups import Lookups, Pricing, SkillRules
from laborlake.queries import (
    jobs,
    market,
    models,
    pages,
    salaries,
    skills,
    text,
    warehouse,
)
from laborlake.session import build_session
from laborlake.sources.dataset import publish_table
from laborlake.sources.landed import read_distinct, read_table
from laborlake.streaming import crawl, gathering, postings
from laborlake.streaming.runner import Pace, StreamJob

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (pages, text, salaries, skills, warehouse, market, models, jobs)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

_STREAMS = {
    "pages": postings.start_page_load,
    "batches": postings.start_batch_upsert,
    "skill-demand": postings.start_skill_demand,
    "new-links": crawl.start_link_register,
    "link-fetches": crawl.start_link_fetch_match,
    "fetch-health": crawl.start_fetch_health,
}


def _daily(
    spark: SparkSession,
    landed: str,
    root: str,
    date: datetime.date,
    site: Site,
    quota: int | None,
    pricing: Pricing,
    rules: SkillRules,
    lookups: str | None,
) -> None:
    """Run scrape, enrich and build on the pages that have landed since the last run."""
    completed_steps = daily.run_daily(
        spark, landed, daily.Warehouse(root), date, site, quota, pricing, rules, lookups
    )
    print("ran:", ", ".join(completed_steps) or "nothing")


def _scrape(
    spark: SparkSession,
    landed: str,
    target: str,
    site: Site,
    quota: int | None,
    pricing: Pricing,
) -> None:
    """Parse landed pages into records with salary estimates and write them as JSON Lines."""
    scrape.run_scrape(spark, landed, target, site, quota, pricing)


def _enrich(
    spark: SparkSession,
    landed: str,
    raw: str,
    records: str | None,
    date: datetime.date,
    pricing: Pricing,
    rules: SkillRules,
) -> None:
    """Add skills to the English records and load them into the raw table."""
    if records:
        lookups = Lookups(spark, landed, pricing, rules)
        loaded_batches = enrich.enrich_scraped(
            handoff.read_records(spark, records), lookups, raw, date
        )
    else:
        loaded_batches = enrich.run_enrich(spark, landed, raw, pricing, rules)
    print("loaded batches:", ", ".join(loaded_batches) or "none")


def _backfill(spark: SparkSession, landed: str, raw: str, rules: SkillRules) -> None:
    """Re-extract skills for all English rows in the raw table."""
    backfill.run_backfill(spark, landed, raw, rules)
    print(
        "changed rows:",
        backfill.read_report(spark, raw).where("gained != '' OR lost != ''").count(),
    )


def _rematch(spark: SparkSession, landed: str, raw: str, pricing: Pricing) -> None:
    """Rematch all titles in the raw table and recompute their salary estimates."""
    rematch.run_rematch(spark, landed, raw, pricing)
    rematch.read_report(spark, raw).groupBy("outcome").count().orderBy("outcome").show()


def _guides(spark: SparkSession, raw: str, target: str) -> None:
    """Publish a JSON document for each occupation."""
    guides.run_guides(spark, raw, target)


def _sql(spark: SparkSession, root: str, statement: str, namespace: str) -> None:
    """Register the warehouse tables in the catalog and show the result of a SQL statement."""
    sql_warehouse.register_tables(spark, namespace, root)
    spark.sql(statement).show(truncate=False)


def _compact(spark: SparkSession, raw: str, buckets: int | None) -> None:
    """Compact the raw table's small files, or change its bucket count."""
    raw_table.compact(spark, raw, buckets and raw_table.link_buckets(buckets))


def _expire(spark: SparkSession, root: str, keep: int, publish: str | None) -> None:
    """Expire old warehouse versions and list the orphan files that can then be deleted."""
    orphan_files = daily.expire_history(spark, daily.Warehouse(root), keep)
    orphan_files = (
        publish_table(publish, "unneeded_files", orphan_files)
        if publish
        else orphan_files
    )
    print(
        "unneeded: {} files, {} bytes".format(
            *orphan_files.selectExpr("count(*)", "nvl(sum(size_bytes), 0)").first()
        )
    )


def _feeds(
    spark: SparkSession,
    landed: str,
    target: str,
    markets: list[feeds.Market],
    days: list[datetime.date] | None,
) -> None:
    """Publish each market's daily feeds of matching postings, with salary estimates for that market."""
    feeds.run_feeds(spark, landed, target, markets, days)


def _search(
    spark: SparkSession,
    landed: str,
    place: str,
    date: datetime.date,
    publish: str | None,
) -> None:
    """Find postings in a location that match a search term, from the 24 hours before the given date."""
    terms = get_word_list(read_table(spark, landed, "word_lists"), "search")
    midnight = datetime.time()
    records = read_table(spark, landed, "posting_records")
    results = search_postings(
        records, terms, place, datetime.datetime.combine(date, midnight)
    )
    (publish_table(publish, "search", results) if publish else results).show()


def _build(
    spark: SparkSession,
    raw: str,
    target: str,
    date: datetime.date,
    views: Sequence[str],
    max_failing_share: float,
) -> None:
    """Build, validate and publish the star schema."""
    star_schema.run_build(spark, raw, target, date, views, max_failing_share)
    star_schema.read_check_report(spark, target).show(
        len(star_schema.CHECKS), truncate=False
    )


def _merge(spark: SparkSession, target: str) -> None:
    """Merge the raw table's new loads into a published star schema."""
    print("merged" if star_merge.run_merge(spark, target) else "already up to date")


def _import(spark: SparkSession, source: str, raw: str, buckets: int | None) -> None:
    """Initialize the raw table from a Parquet table of postings."""
    raw_table.import_postings(
        spark.read.parquet(source), raw, buckets and raw_table.link_buckets(buckets)
    )


def _load(spark: SparkSession, landed: str, raw: str) -> None:
    """Load the enriched batches that aren't in the raw table yet."""
    loaded_batches = raw_table.load_batches(
        read_table(spark, landed, "posting_batches"), raw
    )
    print("loaded batches:", ", ".join(loaded_batches) or "none")


def _ingest(spark: SparkSession, landed: str, target: str) -> None:
    """Archive landed pages by day and quarantine failed fetches."""
    ingest.run_ingest(spark, landed, target)


def _pages(spark: SparkSession, pages: str, log: str, target: str, site: Site) -> None:
    """Parse landed HTML posting pages into a table of postings."""
    page_ingest.run_page_ingest(spark, pages, log, target, site)


def _validate(spark: SparkSession, landed: str, target: str) -> None:
    """Split the enriched batches into accepted and quarantined rows."""
    batches, taxonomy = (
        read_distinct(spark, landed, name)
        for name in ("posting_batches", "occupation_titles")
    )
    validation.run_validation(batches, taxonomy, target)


def _stream(
    spark: SparkSession,
    stream: str,
    landed: str,
    target: str,
    site: Site,
    interval: str | None,
    batch_bytes: int | None,
    pace: Pace,
    pricing: Pricing,
    rules: SkillRules,
) -> None:
    """Run a streaming job, resuming from its checkpoint."""
    start_stream = _STREAMS[stream]
    available_kwargs = {"site": site, "lookups": Lookups(spark, landed, pricing, rules)}
    kwargs = {
        name: value
        for name, value in available_kwargs.items()
        if name in inspect.signature(start_stream).parameters
    }
    job = StreamJob(landed, target, interval, batch_bytes, pace)
    gathering.run_to_end(spark, job, start_stream(spark, job, **kwargs))


def _query(spark: SparkSession, query: str, landed: str, publish: str | None) -> None:
    """Show the first rows of a predefined query, optionally publishing the full result."""
    results = QUERIES[query](spark, landed)
    (publish_table(publish, query, results) if publish else results).show()


def _scorer(name: str) -> str | Scorer:
    if name in SCORERS:
        return name
    try:
        return pkgutil.resolve_name(name)
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(
            f"neither one of {SCORERS} nor MODULE:FUNCTION ({error})"
        ) from error


def _minutes(number: str) -> datetime.timedelta:
    return datetime.timedelta(minutes=float(number))


def _market(description: str) -> feeds.Market:
    country, place, pay_share, threshold, *scorer = description.split(",")
    return feeds.Market(
        place,
        Pricing(country, float(pay_share), float(threshold), *map(_scorer, scorer)),
    )


_COMMANDS = (
    *(_daily, _scrape, _enrich, _build, _merge, _backfill, _rematch, _feeds, _guides),
    *(
        _import,
        _load,
        _ingest,
        _pages,
        _validate,
        _stream,
        _search,
        _query,
        _sql,
        _compact,
        _expire,
    ),
)
# Dataclass parameters, exposed as one CLI option per field.
_SETTINGS = {"pricing": Pricing, "rules": SkillRules, "pace": Pace}

# The argparse name and options for each command parameter.
_ARGUMENTS = {
    "landed": ("landed", {"help": "folder of the landed tables"}),
    "root": (
        "root",
        {"help": "folder of the hand-off, the raw table and the star schema"},
    ),
    "raw": ("raw", {"help": "location of the raw table"}),
    "source": ("source", {"help": "Parquet file or folder to copy"}),
    "target": ("target", {"help": "location to publish to"}),
    "stream": ("stream", {"choices": _STREAMS}),
    "query": (
        "query",
        {"choices": QUERIES, "metavar": "query", "help": ", ".join(QUERIES)},
    ),
    "date": (
        "--date",
        {
            "type": datetime.date.fromisoformat,
            "help": "date of the run; by default today in UTC",
        },
    ),
    "site": (
        "--site",
        {
            "type": Site,
            "default": DEFAULT_SITE,
            "help": "address that relative links start from",
        },
    ),
    "quota": (
        "--quota",
        {"type": int, "help": "postings to take from each crawl run; by default all"},
    ),
    "records": (
        "--records",
        {"help": "hand-off of the scrape job; by default the landed posting_records"},
    ),
    "views": (
        "--views",
        {
            "nargs": "*",
            "default": [star_schema.STAGING],
            "help": "models to publish as views",
        },
    ),
    "interval": (
        "--interval",
        {"help": "keep running, e.g. '5 minutes'; by default stop when all is read"},
    ),
    "batch_bytes": (
        "--batch-bytes",
        {"type": int, "help": "most bytes of files per micro-batch; by default all"},
    ),
    "place": (
        "--place",
        {"required": True, "help": "text that the location must contain"},
    ),
    "markets": (
        "markets",
        {
            "nargs": "+",
            "type": _market,
            "help": "COUNTRY,PLACE,PAY_SHARE,THRESHOLD[,SCORER]",
        },
    ),
    "days": (
        "--days",
        {
            "nargs": "+",
            "type": datetime.date.fromisoformat,
            "help": "days to publish; by default all",
        },
    ),
    "country": (
        "--country",
        {"help": "code of the country whose purchasing power converts pay"},
    ),
    "pay_share": (
        "--pay-share",
        {
            "type": float,
            "help": "local pay as a share of what purchasing power makes it",
        },
    ),
    "match_threshold": (
        "--match-threshold",
        {"type": float, "help": "least score, to 100, of a matched title"},
    ),
    "scorer": (
        "--scorer",
        {
            "type": _scorer,
            "help": f"{', '.join(SCORERS)}, or your own as MODULE:FUNCTION",
        },
    ),
    "trigger_words": (
        "--trigger-words",
        {"nargs": "*", "help": "words that announce a requirement"},
    ),
    "trigger_similarity": (
        "--trigger-similarity",
        {"type": float, "help": "least cosine to a trigger word"},
    ),
    "blocked_names": (
        "--blocked-names",
        {"nargs": "*", "help": "skill names that never count"},
    ),
    "lookups": (
        "--lookups",
        {
            "help": "folder of the taxonomy, answers and dictionaries; by default the pages'"
        },
    ),
    "pages": ("pages", {"help": "folder of HTML files"}),
    "log": (
        "log",
        {"help": "Parquet table with each file's path in that folder and its fetch"},
    ),
    "statement": (
        "statement",
        {"help": "SQL, e.g. 'SELECT count(*) FROM jobs.fact_job_postings'"},
    ),
    "namespace": (
        "--namespace",
        {"default": "jobs", "help": "namespace of the tables' names; by default jobs"},
    ),
    "buckets": (
        "--buckets",
        {
            "type": int,
            "help": "buckets of the raw table; a new one gets one for each core",
        },
    ),
    "keep": (
        "--keep",
        {"type": int, "default": 14, "help": "newest versions to keep; by default 14"},
    ),
    "share": (
        "--merge-share",
        {
            "type": float,
            "dest": "share",
            "help": "merge at this share of the table's rows",
        },
    ),
    "max_wait": (
        "--merge-minutes",
        {
            "type": _minutes,
            "dest": "max_wait",
            "help": "or when rows have waited so long",
        },
    ),
    "max_failing_share": (
        "--max-failing-share",
        {
            "type": float,
            "default": 1.0,
            "help": "publish nothing if more of a model's rows fail a row-wise check",
        },
    ),
    "publish": ("--publish", {"help": "location to publish the result to"}),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="laborlake", description="Jobs of the job-market warehouse."
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine with so many cores",
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for handler in _COMMANDS:
        subparser = subparsers.add_parser(
            handler.__name__.removeprefix("_"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for parameter in list(inspect.signature(handler).parameters)[1:]:
            defaults = (
                dataclasses.asdict(_SETTINGS[parameter]())
                if parameter in _SETTINGS
                else {}
            )
            subparser.set_defaults(**defaults)
            for name, options in map(_ARGUMENTS.get, defaults or [parameter]):
                subparser.add_argument(name, **options)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    arguments = vars(_build_parser().parse_args(argv))
    if "date" in arguments and arguments["date"] is None:
        arguments["date"] = datetime.datetime.now(datetime.UTC).date()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("laborlake").setLevel(logging.INFO)
    handler = arguments.pop("run")
    local_cores = arguments.pop("local")
    for parameter, config_cls in _SETTINGS.items():
        if parameter in inspect.signature(handler).parameters:
            arguments[parameter] = config_cls(
                *(arguments.pop(field.name) for field in dataclasses.fields(config_cls))
            )
    handler(build_session(local_cores), **arguments)
