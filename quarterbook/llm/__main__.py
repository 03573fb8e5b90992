"""Run one corpus operator on a folder of tables and publish its result."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from quarterbook.jobs import publishing
from quarterbook.llm import queries
from quarterbook.session import build_session

COMMANDS = (
    queries.personal_data_spans,
    queries.quality_votes,
    queries.class_model_scores,
    queries.bpe_round_trip,
    queries.repeated_passages,
    queries.license_notices,
    queries.quality_scores,
    queries.near_copies,
    queries.source_mix,
    queries.exact_copies,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Write the result as the Parquet folder ``table`` in a new version of OUTPUT, and print its path."""
    parser = argparse.ArgumentParser(
        prog="python -m quarterbook.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in COMMANDS:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument("data", metavar="DATA")
        subparser.add_argument("output", metavar="OUTPUT")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = spark or build_session()
    with publishing(spark, args.output) as path:
        args.query(spark, args.data).write.parquet(f"{path}/table")
    print(f"{path}/table")


if __name__ == "__main__":
    main()
