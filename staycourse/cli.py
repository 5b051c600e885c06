"""Command-line interface for running any query or job by name."""

import argparse
import inspect
import sys
from collections.abc import Mapping, Sequence
from datetime import date
from decimal import Decimal

from staycourse.catalog import Query, discover_queries
from staycourse.modeling.risk_model import ModelNotFoundError
from staycourse.modeling.search import FULL_SEARCH
from staycourse.session import build_session
from staycourse.sources.csv_files import write_csv
from staycourse.sources.tables import write_table
from staycourse.sources.workspace import releasing_stages
from staycourse.streaming.runtime import Pace

# Maps each optional query parameter to its CLI flag and argparse settings.
OPTIONS = {
    "out_dir": (
        "--out-dir",
        {
            "help": "folder for the job's files (default: a new one in spark.checkpoint.dir)"
        },
    ),
    "model_dir": (
        "--model-dir",
        {"help": "folder of a saved model (default: train a baseline forest first)"},
    ),
    "run_date": (
        "--run-date",
        {"type": date.fromisoformat, "help": "date of the run, as yyyy-mm-dd"},
    ),
    "day": (
        "--day",
        {"type": date.fromisoformat, "help": "day to list (default: the log's latest)"},
    ),
    "threshold": ("--threshold", {"type": Decimal, "help": "alert threshold"}),
    "ages": (
        "--ages",
        {"nargs": 2, "type": int, "help": "lowest and highest age to keep"},
    ),
    "regions": ("--regions", {"nargs": "*", "help": "regions to keep"}),
    "hiv_statuses": ("--hiv-statuses", {"nargs": "*", "help": "HIV statuses to keep"}),
    "start_years": (
        "--start-years",
        {"nargs": "*", "type": int, "help": "years of treatment start to keep"},
    ),
    "development_regions": ("--regions", {"nargs": "+", "help": "regions to train in"}),
    "n_candidates": (
        "--candidates",
        {"type": int, "default": FULL_SEARCH, "help": "forest settings to try"},
    ),
    "max_depth": (
        "--max-depth",
        {"type": int, "help": "depth of the forest's trees (default: fully grown)"},
    ),
    "min_leaf": (
        "--min-leaf",
        {"type": int, "help": "fewest rows in a leaf (default: 1)"},
    ),
    "max_training_rows": (
        "--max-training-rows",
        {"type": int, "help": "most labelled rows that one fit sees"},
    ),
    "database": (
        "--database",
        {
            "help": "catalog database to publish lasting views in (default: session views)"
        },
    ),
    "pace": (
        "--every",
        {
            "type": Pace,
            "help": "keep running at an interval like '1 minute' (default: catch up)",
        },
    ),
}
WRITERS = {"parquet": write_table, "csv": write_csv}
MAX_DISPLAY_ROWS = 50


def build_parser(
    package: str = "staycourse",
    queries: Mapping[str, Query] | None = None,
    options: Mapping[str, tuple] = OPTIONS,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog=package, description=sys.modules[package].__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in (queries or discover_queries()).items():
        description = inspect.getdoc(query).replace("%", " percent")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--save-to",
            help="store the result in this folder instead of showing its first rows",
        )
        subparser.add_argument(
            "--format",
            choices=WRITERS,
            default="parquet",
            help="format of the stored result",
        )
        for parameter in inspect.signature(query).parameters.values():
            if parameter.default is not parameter.empty:
                option, settings = options[parameter.name]
                subparser.add_argument(
                    option,
                    dest=parameter.name,
                    **{"default": argparse.SUPPRESS} | settings
                )
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    args = vars((parser or build_parser()).parse_args(argv))
    query = args.pop("query")
    save_to = args.pop("save_to")
    writer = WRITERS[args.pop("format")]
    spark = build_session()
    with releasing_stages(spark):
        try:
            result_df = query(spark, **args)
        except ModelNotFoundError as exc:
            raise SystemExit(str(exc)) from None
        if save_to:
            writer(result_df, save_to, query.__name__)
        else:
            result_df.show(MAX_DISPLAY_ROWS, truncate=False)
