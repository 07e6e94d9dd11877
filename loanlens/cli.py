"""Command-line interface: ``python -m loanlens JOB SOURCE [OUTPUT] [options]``.

A job's keyword arguments become its options, and its docstring becomes its help text.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import get_args

from loanlens.catalog import discover_jobs
from loanlens.session import build_session
from loanlens.sources import storage
from loanlens.sources.releases import publish_table
from loanlens.streaming.feeds import TriggerConfig


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. Exceptions propagate so that the process exits with a non-zero status."""
    options = vars(_build_parser().parse_args(argv))
    job_name = options.pop("job")
    result_path = options.pop("result")
    n_rows = options.pop("show")
    spark_conf = dict(setting.split("=", 1) for setting in options.pop("conf"))
    if "every" in options:
        options["pace"] = TriggerConfig(
            *(options.pop(key) for key in ("every", "max_files", "max_bytes"))
        )

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("loanlens").setLevel(logging.INFO)
    spark = build_session(f"loanlens {job_name}", spark_conf)
    for target in filter(None, (options.get("output"), result_path)):
        if storage.contains(spark, target, options["source"]):
            raise ValueError(f"writing to {target} would replace the input")

    result_df = discover_jobs()[job_name](spark, **options)
    if result_path:
        result_df = publish_table(result_df, result_path, job_name)
    if n_rows:
        result_df.show(n_rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "loanlens", description="Loan book analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "source", help="a folder of tables, or the one table that is read"
        )
        _add_job_options(subparser, job)
        subparser.add_argument(
            "--result", metavar="PATH", help="publish the result as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=50, metavar="N", help="rows to print"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        flag = "--" + name.replace("_", "-")
        default = parameter.default
        if name == "output":
            parser.add_argument("output", help="the folder that the job writes to")
        elif name == "pace":
            parser.add_argument(
                "--every", help="keep running, with a batch per interval"
            )
            parser.add_argument(
                "--max-files", type=int, help="the most files in one batch"
            )
            parser.add_argument(
                "--max-bytes", type=int, help="the most bytes in one batch"
            )
        elif isinstance(default, tuple):
            (element_type,) = get_args(parameter.annotation)
            parser.add_argument(flag, type=element_type, nargs="+", default=default)
        else:
            parser.add_argument(
                flag, type=type(default), default=default, help=f"({default})"
            )
