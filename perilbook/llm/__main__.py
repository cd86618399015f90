"""``python -m perilbook.llm QUERY CORPUS RESULT``: run one query and write its rows as Parquet."""

import argparse
from collections.abc import Sequence

from perilbook.llm import queries
from perilbook.session import build_session

QUERIES = (
    queries.document_languages,
    queries.toxicity_scores,
    queries.document_licenses,
    queries.personal_data_spans,
    queries.page_texts,
    queries.repaired_conversations,
    queries.simhash_groups,
    queries.embedding_groups,
    queries.embedding_neighbours,
    queries.infilling_digests,
    queries.token_counts,
    queries.sentencepiece_digests,
    queries.packed_sequences,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line."""
    parser = argparse.ArgumentParser(
        prog="perilbook.llm", description="Training data jobs."
    )
    subparsers = parser.add_subparsers(metavar="QUERY", required=True)
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument("corpus", help="the folder of tables")
        subparser.add_argument("result", help="a new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = build_session(f"perilbook.llm {args.query.__name__}")
    args.query(spark, args.corpus).write.parquet(args.result)


if __name__ == "__main__":
    main()
