"""CLI entry point: ``python -m tillmark list`` and ``python -m tillmark run JOB DATA_DIR``."""

import argparse
import inspect
from collections.abc import Sequence

from tillmark.catalog import discover_jobs, writes_tables
from tillmark.session import build_session
from tillmark.sources.formats import FORMAT_OPTIONS, write_files


def main(argv: Sequence[str] | None = None) -> None:
    jobs = discover_jobs()
    parser = argparse.ArgumentParser(
        prog="tillmark", description="Shop analytics jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job", choices=jobs, metavar="JOB")
    run_parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="folder that holds <table>.parquet"
    )
    run_parser.add_argument(
        "--out-dir", help="where the job keeps its tables; reuse it to resume"
    )
    run_parser.add_argument(
        "--keep-open", action="store_true", help="let a stream take later rows too"
    )
    run_parser.add_argument(
        "--save", help="new folder for the result, instead of printing a few rows"
    )
    run_parser.add_argument(
        "--format", choices=FORMAT_OPTIONS, default="parquet", help="used by --save"
    )
    run_parser.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
        return

    job = jobs[args.job]
    if args.out_dir and not writes_tables(job):
        parser.error(f"{args.job} keeps no tables; use --save for its result")
    job_kwargs = {"out_dir": args.out_dir} if args.out_dir else {}
    if args.keep_open and "close" in inspect.signature(job).parameters:
        job_kwargs["close"] = False
    result_df = job(build_session(args.master), args.data_dir, **job_kwargs)
    if args.save:
        write_files(result_df, args.save, args.format)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
