"""Command-line entry point: ``python -m debutcast JOB DATA_DIR [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from debutcast.jobs import JOBS, get_job_options
from debutcast.session import build_session


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable[..., DataFrame]] = JOBS,
) -> None:
    """Run one job, then show its result and/or save it as a catalog table."""
    options = vars(_build_parser(jobs).parse_args(argv))
    job_name, master, num_rows, order_by, table = (
        options.pop(name) for name in ("job", "master", "show", "order_by", "save_as")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("debutcast").setLevel(logging.INFO)
    spark = build_session(master)
    result = jobs[job_name](spark, **options)
    if table:
        result.write.mode("overwrite").saveAsTable(table)
        result = spark.table(table)
    if num_rows:
        result.orderBy(order_by or result.columns).show(num_rows, truncate=40)


def _build_parser(
    jobs: Mapping[str, Callable[..., DataFrame]],
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(
        prog="debutcast", description="Run one job on a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "data_dir", help="the folder of the input tables, or database:NAME"
        )
        type_hints = typing.get_type_hints(job)
        for parameter in get_job_options(job):
            required = parameter.default is inspect.Parameter.empty
            arg_type = (
                typing.get_args(type_hints[parameter.name])
                or [type_hints[parameter.name]]
            )[0]
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **(
                    {"action": argparse.BooleanOptionalAction}
                    if arg_type is bool
                    else {"type": arg_type}
                ),
                required=required,
                default=None if required else parameter.default,
                help="required" if required else "default: %(default)s",
            )
        subparser.add_argument(
            "--master", help="the Spark master, if not given to spark-submit"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print; default: 20",
        )
        subparser.add_argument(
            "--order-by",
            nargs="+",
            metavar="COLUMN",
            help="sort what is printed; default: all columns",
        )
        subparser.add_argument(
            "--save-as",
            metavar="TABLE",
            help="also overwrite this catalog table with the result",
        )
    return parser


if __name__ == "__main__":
    main()
