"""Command-line interface for the batch jobs, streaming jobs and named queries."""

import logging
from collections.abc import Sequence

from adtally.cli.arguments import build_parser
from adtally.cli.locations import LocationResolver
from adtally.scratch import scratch_scope
from adtally.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate so that the process exits with a non-zero status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("adtally").setLevel(logging.INFO)
    spark = build_session(args.master)
    with scratch_scope(spark):
        args.command(LocationResolver(spark, args.connections), args)
