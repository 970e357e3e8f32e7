"""Command-line interface: `python -m tickertone MODE --data FOLDER --output FOLDER`."""

import argparse
import datetime
import logging
from collections.abc import Sequence

from tickertone.defaults import EMBEDDING_DIMENSION, SEED, SEQUENCE_LENGTH
from tickertone.functions.text import TOKENIZERS_BY_UNIT
from tickertone.modes import INPUT_FORMATS, MODES, run
from tickertone.runtime import build_session
from tickertone.sources.files import NEGATIVE_FILE, POSITIVE_FILE


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected mode, log its counts, and show the first rows of the result."""
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tickertone").setLevel(logging.INFO)
    options = vars(_build_parser().parse_args(argv))
    run(build_session(), **options).show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickertone",
        description="Stock-forum posts to daily sentiment indices. @FILE reads arguments from a file, one per line.",
        epilog="modes:\n"
        + "\n".join(f"  {name:12}{mode.__doc__}" for name, mode in MODES.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
        fromfile_prefix_chars="@",
    )
    add = parser.add_argument
    add("mode", type=str.lower, choices=MODES)
    add(
        "--data",
        dest="data_dir",
        required=True,
        metavar="FOLDER",
        help="where the inputs are",
    )
    add(
        "--output",
        dest="output_dir",
        required=True,
        metavar="FOLDER",
        help="where the stores are kept",
    )
    add(
        "--model",
        dest="model_dir",
        metavar="FOLDER",
        help="where the model is kept (default: the output folder)",
    )
    add(
        "--version",
        default="",
        metavar="NAME",
        help="the version of the results that rescore writes and others use",
    )
    add(
        "--input-format",
        choices=INPUT_FORMATS,
        default="parquet",
        help="Parquet tables, or CSV and text files",
    )
    add(
        "--positive-file",
        metavar="NAME",
        help=f"the input's file of bullish texts (default: {POSITIVE_FILE})",
    )
    add(
        "--negative-file",
        metavar="NAME",
        help=f"the input's file of bearish texts (default: {NEGATIVE_FILE})",
    )
    add(
        "--dictionary",
        dest="dictionary_file",
        metavar="FILE",
        help="segment by these lines of word and frequency",
    )
    add(
        "--seed",
        type=int,
        default=SEED,
        help="for shuffles and random vectors (default: %(default)s)",
    )
    add(
        "--no-history",
        dest="use_history",
        action="store_false",
        help="ignore the input's scored posts",
    )
    add(
        "--no-input-posts",
        dest="use_input_posts",
        action="store_false",
        help="score only what ingest has stored",
    )
    add(
        "--no-dictionary",
        dest="use_dictionary",
        action="store_false",
        help="cut Chinese into single characters",
    )
    add(
        "--day",
        type=datetime.date.fromisoformat,
        help="analyze: the crawl date (default: the latest)",
    )
    add(
        "--token-unit",
        choices=TOKENIZERS_BY_UNIT,
        default="word",
        help="how texts are read when they are scored",
    )
    add(
        "--repair-years",
        action="store_true",
        help="move posts dated after their crawl back a year",
    )
    add(
        "--find-new-words",
        action="store_true",
        help="let segmentation form words that the dictionary lacks",
    )
    add("--all-days", action="store_true", help="index: keep days without a quote")
    add(
        "--sentence",
        dest="sentences",
        action="append",
        default=[],
        help="predict: a sentence; may be repeated",
    )
    add(
        "--sequence-length",
        type=int,
        default=SEQUENCE_LENGTH,
        help="prepare: ids per sentence (default: %(default)s)",
    )
    add(
        "--vector-size",
        type=int,
        default=EMBEDDING_DIMENSION,
        help="prepare: values per token (default: %(default)s)",
    )
    return parser
