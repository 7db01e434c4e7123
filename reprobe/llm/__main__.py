"""Run one corpus query over a data folder, and write its result to a new Parquet folder."""

import argparse
from collections.abc import Sequence

from reprobe.llm import queries
from reprobe.session import job_session
from reprobe.sources import files
from reprobe.sources.workspace import scratch_space

QUERIES = (
    queries.quality_verdicts,
    queries.license_matches,
    queries.personal_data,
    queries.toxicity_scores,
    queries.language_model_scores,
    queries.text_duplicates,
    queries.vector_duplicates,
    queries.source_mix,
    queries.sampled_segmentations,
    queries.shard_assignment,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query. Exit early with status 2 if the data is missing or output exists."""
    parser = argparse.ArgumentParser(prog="python -m reprobe.llm", description=__doc__)
    subparsers = parser.add_subparsers(metavar="QUERY", required=True)
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument(
            "data", help="folder with the tables documents, labels and embeddings"
        )
        subparser.add_argument("output", help="folder to create")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    with job_session({}) as spark, scratch_space(spark):
        if not files.exists(spark, args.data):
            parser.error(f"there is no folder {args.data}")
        if files.exists(spark, args.output):
            parser.error(f"{args.output} already exists")
        args.query(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
