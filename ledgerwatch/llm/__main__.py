"""Apply one corpus operator to a directory of tables and write the result as Parquet."""

from __future__ import annotations

import argparse

from ledgerwatch.llm import queries
from ledgerwatch.session import get_session

COMMANDS = (
    queries.languages,
    queries.pages_without_boilerplate,
    queries.exact_copies,
    queries.near_copies,
    queries.embedding_duplicates,
    queries.document_licenses,
    queries.personal_data,
    queries.fluency_scores,
    queries.source_mix,
    queries.token_round_trips,
    queries.infilling_examples,
    queries.nearest_embeddings,
    queries.benchmark_matches,
)


def main() -> None:
    parser = argparse.ArgumentParser("ledgerwatch.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for query in COMMANDS:
        summary = query.__doc__.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(query.__name__, help=summary)
        subparser.add_argument("input", help="folder of the tables to read")
        subparser.add_argument("output", help="new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args()
    args.query(get_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
