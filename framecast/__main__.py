"""Command-line entry point: ``python -m framecast JOB DATA_DIR [--out DIR]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from framecast.jobs import get_all_jobs
from framecast.session import get_session
from framecast.sources.csv_files import write_csv

# Keyword-only job parameters of these types are exposed as CLI options.
OPTION_TYPES = {int: int, int | None: int, str: str, str | None: str}


def build_parser(jobs: dict[str, Callable]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="framecast", description="Demand planning on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(jobs.items()):
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.add_argument("data_dir", help="the folder of raw tables")
        signature = inspect.signature(job)
        for parameter in signature.parameters.values():
            arg_kwargs = {
                "required": parameter.default is parameter.empty,
                "default": argparse.SUPPRESS,
            }
            if parameter.name == "out_dir":
                subparser.add_argument(
                    "--out",
                    dest="out_dir",
                    help="the folder for stored outputs",
                    **arg_kwargs
                )
            elif (
                parameter.kind is parameter.KEYWORD_ONLY
                and parameter.annotation in OPTION_TYPES
            ):
                flag = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(
                    flag, type=OPTION_TYPES[parameter.annotation], **arg_kwargs
                )
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--save",
                help="a new folder for the result, instead of showing its start",
            )
            subparser.add_argument(
                "--csv", action="store_true", help="save as CSV instead of Parquet"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and show or save its result."""
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("framecast").setLevel(logging.INFO)
    jobs = get_all_jobs()
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    save_path = options.pop("save", None)
    as_csv = options.pop("csv", False)
    result = job(get_session(), **options)
    if save_path and as_csv:
        write_csv(result, save_path)
    elif save_path:
        result.write.parquet(save_path)
    elif isinstance(result, DataFrame):
        result.show()


if __name__ == "__main__":
    main()
