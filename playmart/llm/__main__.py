"""Run a corpus job on a folder of Parquet tables, or convert a folder of ARC files to WARC."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from playmart.llm.archives import convert_archives, read_files
from playmart.registry import jobs_in
from playmart.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    jobs = jobs_in(["playmart.llm.jobs"])
    jobs = {
        name: job
        for name, job in jobs.items()
        if _required_parameters(job) == ["spark", "data_dir"]
    }
    parser = argparse.ArgumentParser(prog="python -m playmart.llm", description=__doc__)
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; by default that of spark-submit",
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="JOB")
    for job in (*jobs.values(), convert_archives):
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.add_argument("--data", required=True, help="folder with the input")
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.name in jobs:
        jobs[args.name](spark, args.data).write.parquet(args.output)
    else:
        manifest = convert_archives(read_files(spark, args.data), args.output)
        manifest.write.parquet(f"{args.output}/_manifest")
        manifest.selectExpr(
            "count(*) AS files",
            "count_if(skipped_bytes > 0 OR error IS NOT NULL) AS damaged",
        ).show()


def _required_parameters(job) -> list[str]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]


if __name__ == "__main__":
    main()
