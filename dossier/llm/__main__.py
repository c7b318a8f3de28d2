"""Run a predefined corpus query from the command line: ``python -m dossier.llm QUERY DATA_DIR OUTPUT``."""

import argparse
from collections.abc import Sequence

from dossier.llm import queries
from dossier.session import build_session

QUERIES = (
    queries.document_languages,
    queries.exact_copies,
    queries.quality_scores,
    queries.benchmark_contamination,
    queries.repeated_passages,
    queries.training_sequences,
    queries.token_round_trip,
    queries.toxicity_scores,
    queries.near_copy_groups,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="python -m dossier.llm", description="Prepare a text corpus, on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.splitlines()[0]
        )
        subparser.add_argument(
            "data_dir",
            help="folder with documents.parquet, labels.parquet and benchmark.parquet",
        )
        subparser.add_argument("output", help="new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
