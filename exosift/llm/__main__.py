"""Run one corpus query from the command line: ``python -m exosift.llm --help``."""

import argparse
from collections.abc import Sequence

from exosift.llm import queries
from exosift.session import build_session

_COMMANDS = {
    "quality": queries.document_quality,
    "toxicity": queries.document_toxicity,
    "pseudonymise": queries.pseudonymised_documents,
    "dedup-lines": queries.documents_without_repeated_lines,
    "dedup-passages": queries.documents_without_repeated_passages,
    "dedup-documents": queries.near_duplicate_documents,
    "dedup-embeddings": queries.near_duplicate_embeddings,
    "search": queries.nearest_embeddings,
    "mix": queries.source_mix,
    "pack": queries.packed_pieces,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query on a data directory and write the result as Parquet."""
    parser = argparse.ArgumentParser(
        "exosift.llm", description="Prepare a corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, query in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="folder of <table>.parquet inputs"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
