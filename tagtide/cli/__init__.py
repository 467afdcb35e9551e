"""Find what is trending in a stream of tweets: run one of the batch or streaming jobs."""

import argparse
import logging
from collections.abc import Sequence

from tagtide.cli import batch, live
from tagtide.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="tagtide", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for command in (*live.COMMANDS, *batch.COMMANDS):
        command.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tagtide").setLevel(logging.INFO)
    args.run(build_session(), args)
