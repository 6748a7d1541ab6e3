"""Run a job of the vehicle market data mart."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from motormart.periods import HISTORY_START, RunPeriods, to_date_key
from motormart.plans import bootstrap, ingest, loads, maintenance, onboarding, refresh
from motormart.queries import (
    analytics,
    files,
    register,
    series,
    sheets,
    streams,
    warehouse,
)
from motormart.register.extract import extract_closed_months
from motormart.session import build_session
from motormart.sources.database import Database
from motormart.sources.inputs import Inputs, MissingInputError
from motormart.storage.store import FORMATS, MissingTableError, Store
from motormart.streaming import (
    commodities,
    deliveries,
    indicators,
    registrations,
    reports,
)
from motormart.streaming.folding import StreamSettings
from motormart.warehouse.exports import ExportError, Exports, ExportStyle
from motormart.warehouse.integrity import IntegrityError

JOBS = {
    "bootstrap": bootstrap.bootstrap,
    "adopt": bootstrap.adopt_facts,
    "refresh": refresh.refresh,
    "load-series": loads.load_macro_series,
    "add-unseen": loads.add_unseen_macro_figures,
    "load-files": loads.load_delivered_files,
    "load-registrations": loads.load_registrations,
    "load-database": loads.load_register_database,
    "onboard": onboarding.onboard,
    "backfill-reports": loads.backfill_reports,
    "correct": maintenance.correct,
    "repair-flags": maintenance.repair_flags,
    "rollback": maintenance.roll_back,
    "export": maintenance.export_warehouse,
    "publish": maintenance.publish_sources,
    "extract-register": extract_closed_months,
    "convert-csv": ingest.convert_series_files,
    "unpack-workbooks": ingest.unpack_workbooks,
    "harvest-dataflows": ingest.harvest_dataflows,
    "harvest-constraints": ingest.harvest_constraints,
    "failed-requests": ingest.list_failed_requests,
    "flatten-catalog": ingest.build_search_table,
    "stream-indicators": indicators.refresh_indicators,
    "stream-registrations": registrations.count_registrations,
    "stream-reports": reports.load_report_workbooks,
    "stream-prices": commodities.track_latest_prices,
    "stream-deliveries": deliveries.monitor_deliveries,
}
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (register, series, sheets, files, warehouse, analytics, streams)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

_VARIANTS = {
    "series": refresh.SERIES_VARIANT,
    "crosstabs": refresh.CROSSTAB_VARIANT,
    "files": refresh.FILE_VARIANT,
}
_DATE_ARG_KWARGS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
# Maps each job parameter name to its command-line options.
_OPTIONS = {
    "inputs": {"--inputs": {"required": True, "help": "folder of the input tables"}},
    "warehouse": {
        "--warehouse": {"required": True, "help": "location of the star schema"}
    },
    "exports": {
        "--exports": {"required": True, "help": "location of the dashboard's exports"}
    },
    "store": {"--output": {"required": True, "help": "location in which to publish"}},
    "database": {
        "--database": {
            "type": Path,
            "required": True,
            "help": "JSON file with the JDBC url and options",
        }
    },
    "register_database": {
        "--register-database": {
            "type": Path,
            "help": "JSON file with the register's JDBC url",
        }
    },
    "inbox": {
        "--inbox": {
            "help": "folder of delivered files, as <area>/<file_kind>/<subject>/<file_name>"
        }
    },
    "schema": {
        "--schema": {
            "default": "motormart",
            "help": "catalog schema of the views (default: %(default)s)",
        }
    },
    "seeds": {
        "--seed": {
            "nargs": 3,
            "action": "append",
            "required": True,
            "metavar": ("NUMBER", "CODE", "NAME"),
        }
    },
    "before_rollback": {
        "--before-rollback": {
            "action": "store_true",
            "help": "the files predate the last rollback",
        }
    },
    "source": {
        "--table": {
            "dest": "source",
            "required": True,
            "help": "the table in the database",
        }
    },
    "periods": {
        "--run-date": {
            **_DATE_ARG_KWARGS,
            "required": True,
            "help": "the months before this day's are closed",
        },
        "--start": {
            **_DATE_ARG_KWARGS,
            "default": HISTORY_START,
            "help": "first day to recount (default: %(default)s)",
        },
    },
    "last_run": {
        "--last-run": {
            **_DATE_ARG_KWARGS,
            "help": "recount only the days touched since this date",
        }
    },
    "cutoff": {
        "--cutoff": {**_DATE_ARG_KWARGS, "required": True, "help": "last day to keep"}
    },
    "variant": {
        "--macro-from": {
            "choices": _VARIANTS,
            "default": "series",
            "help": "default: %(default)s",
        }
    },
    "style": {
        "--format": {
            "choices": FORMATS,
            "default": "parquet",
            "help": "default: %(default)s",
        },
        "--typed": {
            "action": "store_true",
            "help": "keep column types instead of writing text",
        },
        "--null-text": {"help": "write this word for a null in a text column"},
    },
    "sheets": {
        "--sheet": {
            "action": "append",
            "help": "name, or position from 0, of a sheet to open; repeatable",
        }
    },
    "skip_rows": {
        "--skip-rows": {
            "type": int,
            "default": 0,
            "help": "rows to leave out at the top of each sheet",
        }
    },
    "settings": {
        "--every": {
            "help": "keep running at this interval, such as '5 minutes', instead of stopping when caught up"
        },
        "--files-per-batch": {"type": int, "help": "most input files in one batch"},
        "--rows-per-part": {
            "type": int,
            "default": StreamSettings.rows_per_part,
            "help": "default: %(default)s",
        },
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job or query named on the command line, and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s: %(message)s")
    spark = build_session(f"motormart {args.command}")
    try:
        if args.command == "query":
            _run_query(spark, args)
        else:
            job = JOBS[args.command]
            if streaming_query := job(
                **{
                    name: _resolve_argument(name, spark, args)
                    for name in _get_job_parameters(job)
                }
            ):
                streaming_query.awaitTermination()
    except (MissingInputError, MissingTableError, IntegrityError, ExportError) as error:
        logging.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="motormart", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        description = _get_help_text(job)
        job_parser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in _get_job_parameters(job):
            for flag, arg_kwargs in _OPTIONS[parameter].items():
                job_parser.add_argument(flag, **arg_kwargs)
    query_parser = subparsers.add_parser(
        "query",
        help="Show or publish the result of a ready-made query.",
        epilog="queries:\n"
        + "\n".join(
            f"  {name}\n      {_get_help_text(query)}"
            for name, query in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    query_parser.add_argument(
        "--inputs", required=True, help="folder of the input tables"
    )
    query_parser.add_argument(
        "--output",
        help="publish the whole result here instead of showing its first rows",
    )
    return parser


def _get_help_text(function: Callable) -> str:
    return inspect.getdoc(function).replace("``", "")


def _get_job_parameters(job: Callable) -> list[str]:
    return [name for name in inspect.signature(job).parameters if name in _OPTIONS]


def _resolve_argument(
    name: str, spark: SparkSession, args: argparse.Namespace
) -> object:
    match name:
        case "inputs":
            return Inputs(spark, args.inputs)
        case "warehouse":
            return Store(spark, args.warehouse)
        case "exports":
            return Exports(spark, args.exports)
        case "store":
            return Store(spark, args.output)
        case "database" | "register_database":
            return getattr(args, name) and Database(
                **json.loads(getattr(args, name).read_text())
            )
        case "seeds":
            return [
                onboarding.Seed(int(number), code, label)
                for number, code, label in args.seed
            ]
        case "periods":
            return RunPeriods(args.run_date, args.start)
        case "cutoff":
            return to_date_key(args.cutoff)
        case "variant":
            return _VARIANTS[args.macro_from]
        case "style":
            return ExportStyle(args.format, not args.typed, args.null_text)
        case "sheets":
            return args.sheet and [
                int(sheet) if sheet.isdecimal() else sheet for sheet in args.sheet
            ]
        case "settings":
            return StreamSettings(args.files_per_batch, args.every, args.rows_per_part)
        case _:
            return getattr(args, name)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    result = QUERIES[args.name](spark, args.inputs)
    if args.output:
        Store(spark, args.output).publish({args.name: result})
    else:
        result.show(truncate=False)
