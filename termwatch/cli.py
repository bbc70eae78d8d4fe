"""Command-line interface for running pipeline stages from a configuration file, or a built-in job by name."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from termwatch.features.families import FAMILIES
from termwatch.plans import (
    features,
    ingest,
    modelling,
    preparation,
    quality,
    reports,
    stages,
    streams,
)
from termwatch.session import build_session, scratch_scope
from termwatch.stages import transfer, workflow
from termwatch.stages.config import Config
from termwatch.stages.importing import SET_AREAS, import_sets
from termwatch.stages.record import Outputs

_MAX_DISPLAY_ROWS = 100
_POOLED_COMMANDS = {
    "train-pooled": transfer.train_pooled,
    "score": transfer.score_input,
}


def get_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the built-in jobs, keyed by name."""
    return {
        name: job
        for module in (
            features,
            stages,
            ingest,
            quality,
            reports,
            preparation,
            modelling,
            streams,
        )
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(job).parameters) == ["spark", "data_dir"]
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="termwatch", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    run_parser = subparsers.add_parser(
        "run", help="run the stages that are unfinished or out of date"
    )
    run_parser.add_argument("config", help="a TOML file")
    run_parser.add_argument(
        "--until",
        choices=list(workflow.STAGES),
        default="train",
        help="the last stage to run",
    )
    for name in workflow.STAGES:
        subparsers.add_parser(name, help=f"run the {name} stage alone").add_argument(
            "config", help="a TOML file"
        )
    for name, command in _POOLED_COMMANDS.items():
        summary = inspect.getdoc(command).partition(".")[0]
        subparsers.add_parser(name, help=summary).add_argument(
            "config", help="a TOML file"
        )
    import_parser = subparsers.add_parser(
        "import-sets", help="take over CSV sets that another pipeline has saved"
    )
    import_parser.add_argument("config", help="a TOML file")
    import_parser.add_argument("family", choices=list(FAMILIES))
    import_parser.add_argument("folder", help="the folder of CSV sets")
    import_parser.add_argument(
        "--area",
        choices=SET_AREAS,
        default="features",
        help="what kind of sets they are",
    )
    subparsers.add_parser("jobs", help="list the ready-made jobs")
    job_parser = subparsers.add_parser("job", help="run one ready-made job")
    job_parser.add_argument("name", choices=list(get_jobs()), metavar="name")
    job_parser.add_argument("data_dir", help="the folder of source tables")
    job_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it the first rows are shown",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in get_jobs().items():
            print(f"{name:31} {inspect.getdoc(job)}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("termwatch").setLevel(logging.INFO)
    spark = build_session()
    if args.command == "job":
        with scratch_scope(spark):
            result = get_jobs()[args.name](spark, args.data_dir)
            if args.output:
                result.write.parquet(args.output)
            else:
                result.show(_MAX_DISPLAY_ROWS, truncate=40)
        return
    if args.command in _POOLED_COMMANDS:
        result = _POOLED_COMMANDS[args.command](spark, Config.from_toml(args.config))
    elif args.command == "import-sets":
        imported = import_sets(
            spark, Config.from_toml(args.config), args.family, args.folder, args.area
        )
        result = imported.column_report().orderBy("set_name", "finding", "header")
    elif args.command == "run":
        config = Config.from_toml(args.config)
        workflow.run(spark, config, args.until)
        result = Outputs(spark, config).report(args.until).orderBy("family", "cohort")
    else:
        result = workflow.STAGES[args.command](
            spark, Config.from_toml(args.config)
        ).orderBy("family", "cohort")
    result.show(_MAX_DISPLAY_ROWS, truncate=40)
