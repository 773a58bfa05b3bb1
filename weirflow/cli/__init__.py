"""Command-line interface. Run `weirflow COMMAND --help` to list a command's options."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from weirflow.cli import commands
from weirflow.cli.arguments import build_parser
from weirflow.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command in the given Spark session, creating one if needed."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("weirflow").setLevel(options.log_level)
    if options.command is commands.jobs:
        commands.jobs()
    else:
        options.command(spark or build_session(), options)
