"""Command-line entry point: ``python -m laborlake.llm <query> <folder> <output>``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from laborlake.llm import queries
from laborlake.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.toxicity_scores,
        queries.license_report,
        queries.url_verdicts,
        queries.quality_verdicts,
        queries.duplicate_classes,
        queries.repeated_passages,
        queries.source_mix,
        queries.packed_pieces,
        queries.document_shards,
        queries.nearest_vectors,
        queries.periodic_run_report,
        queries.source_divergence,
        queries.formatted_chats,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one of the predefined queries and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="laborlake.llm", description="Jobs that prepare a training corpus."
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine with so many cores",
    )
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("folder", help="folder of the input tables")
    parser.add_argument("output", help="Parquet folder to create")
    args = parser.parse_args(argv)
    QUERIES[args.query](build_session(args.local), args.folder).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
