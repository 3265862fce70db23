"""Run one corpus operator on a data folder and store its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from weirflow.llm import queries
from weirflow.session import build_session

_QUERIES = (
    queries.document_languages,
    queries.rule_verdicts,
    queries.quality_scores,
    queries.language_model_scores,
    queries.url_verdicts,
    queries.similar_documents,
    queries.repeated_passages,
    queries.embedding_duplicates,
    queries.source_mixture,
    queries.packed_documents,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line. The output directory must not already exist."""
    parser = argparse.ArgumentParser(prog="python -m weirflow.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        command = commands.add_parser(
            query.__name__.replace("_", "-"),
            help=query.__doc__,
            description=query.__doc__,
        )
        command.add_argument("--data-dir", required=True, metavar="FOLDER")
        command.add_argument("--output", required=True, metavar="FOLDER")
        command.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"weirflow {args.query.__name__}"
    )
    args.query(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
