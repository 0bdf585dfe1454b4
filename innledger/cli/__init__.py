"""CLI with one subcommand per job, run via ``python -m innledger`` or ``spark-submit``."""

import logging
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from datetime import date, datetime

from innledger import schemas
from innledger.cli import commands
from innledger.plans.catalog import named_queries
from innledger.pricing.demand import Horizon
from innledger.session import build_session

_MAX_DISPLAY_ROWS = 50

_OPTIONS = {
    "--lake": {"required": True, "help": "URI of the lake's root folder"},
    "--format": {"default": "parquet", "choices": ["parquet", "orc", "csv", "json"]},
    "--landing": {
        "required": True,
        "help": "URI of the folder with the delivered CSV files",
    },
    "--tables-are-folders": {
        "action": "store_true",
        "help": "take a file's table from its top folder instead of its name",
    },
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "the ingestion date to stamp (default: now, in UTC)",
    },
    "--by-line-no": {
        "dest": "order",
        "action": "store_const",
        "const": schemas.EXPORT_ORDER,
        "default": schemas.LANDING_ORDER,
        "help": "let the line_no column, not the order of landing, decide which row is first",
    },
    "--null-words": {
        "nargs": "+",
        "default": (),
        "metavar": "WORD",
        "help": "texts that stand for a missing value, besides the empty field",
    },
    "--date-format": {
        "help": "a pattern such as dd/MM/yyyy to read dates by, besides yyyy-MM-dd"
    },
    "--max-failed-pct": {
        "type": float,
        "default": 100.0,
        "help": "fail if a larger percentage of a table's rows breaks one rule",
    },
    "--start-over": {"action": "store_true", "help": "do not resume an unfinished run"},
    "--write-empty": {
        "action": "store_true",
        "help": "let an empty KPI replace the earlier one",
    },
    "--changes": {
        "required": True,
        "help": "URI of a Parquet batch of the reservation feed",
    },
    "--trees": {"type": int},
    "--max-depth": {"type": int},
    "--min-leaf-rows": {"type": int},
    "--seed": {"type": int},
    "--partitions": {
        "type": int,
        "help": "tasks that draw the rows (default: by their number)",
    },
    "--log-target": {
        "action": "store_true",
        "help": "learn the logarithm of the price",
    },
    "--numeric": {"nargs": "+", "metavar": "FEATURE"},
    "--categorical": {"nargs": "*", "metavar": "FEATURE"},
    "--as-of": {
        "type": date.fromisoformat,
        "help": "the first night to price (default: today)",
    },
    "--nights": {
        "type": int,
        "default": Horizon.nights,
        "help": "how many nights to price",
    },
    "--experiments": {
        "help": "URI of the logged price offers, to learn elasticities from"
    },
    "stream": {"choices": commands.STREAMS},
    "--source": {
        "required": True,
        "help": "the landing folder for 'bronze'; else a folder with one Parquet feed per table",
    },
    "--every": {
        "help": "keep running, with a batch every '1 minute' or so (default: catch up)"
    },
    "query": {"choices": sorted(named_queries()), "metavar": "NAME"},
    "--data": {
        "required": True,
        "help": "URI of the folder with the raw <table>.parquet",
    },
    "--output": {
        "help": "a new folder for the whole result as Parquet (default: show its top)"
    },
}

_LAKE_OPTIONS = ("--lake", "--format")
_LANDING_OPTIONS = ("--landing", "--tables-are-folders")
_LOAD_OPTIONS = (*_LANDING_OPTIONS, *_LAKE_OPTIONS, "--run-time")
_READ_OPTIONS = ("--by-line-no", "--null-words", "--date-format")
_FOREST_OPTIONS = (
    "--trees",
    "--max-depth",
    "--min-leaf-rows",
    "--seed",
    "--partitions",
)
_TRAINING_OPTIONS = (
    *_LAKE_OPTIONS,
    *_FOREST_OPTIONS,
    "--log-target",
    "--numeric",
    "--categorical",
)
_FORECAST_OPTIONS = ("--as-of", "--nights", "--experiments")
_COMMANDS: dict[str, tuple[Callable, tuple[str, ...]]] = {
    "audit": (commands.audit_landing, (*_LANDING_OPTIONS, "--output")),
    "bronze": (commands.load_bronze, _LOAD_OPTIONS),
    "silver": (commands.refresh_silver, (*_LAKE_OPTIONS, *_READ_OPTIONS)),
    "gold": (commands.publish_gold, (*_LAKE_OPTIONS, "--write-empty")),
    "refresh": (commands.refresh_all, (*_LOAD_OPTIONS, *_READ_OPTIONS, "--start-over")),
    "trace": (commands.trace_records, (*_LANDING_OPTIONS, *_LAKE_OPTIONS)),
    "check": (
        commands.check_quality,
        (*_LAKE_OPTIONS, *_READ_OPTIONS, "--max-failed-pct"),
    ),
    "report": (commands.publish_reports, (*_LAKE_OPTIONS, *_READ_OPTIONS)),
    "merge": (commands.merge_changes, (*_LAKE_OPTIONS, "--changes")),
    "add-customers": (commands.add_customers, _LOAD_OPTIONS),
    "profile": (commands.profile_prices, _LAKE_OPTIONS),
    "train": (commands.train_forest, _TRAINING_OPTIONS),
    "tune": (commands.tune_forest, _TRAINING_OPTIONS),
    "compare": (commands.compare_forests, _TRAINING_OPTIONS),
    "predict": (commands.predict_prices, _LAKE_OPTIONS),
    "export": (commands.export_forest, _LAKE_OPTIONS),
    "price": (
        commands.quote_prices,
        (*_LAKE_OPTIONS, "--by-line-no", *_FORECAST_OPTIONS),
    ),
    "stream": (
        commands.run_stream,
        ("stream", "--source", *_LAKE_OPTIONS, "--every", "--by-line-no"),
    ),
    "queries": (commands.list_queries, ()),
    "query": (commands.run_query, ("query", "--data", "--output")),
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="innledger", description="Hotel booking analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, output=None)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("innledger").setLevel(logging.INFO)
    report = args.run(build_session(), args)
    if args.output:
        report.write.parquet(args.output)
    elif report is not None:
        report.show(_MAX_DISPLAY_ROWS, truncate=False)
