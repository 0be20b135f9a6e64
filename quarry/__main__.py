"""Run one job and write its result: ``python -m quarry run <job> <base_dir> <out_dir>``.

``python -m quarry list`` prints the job names.
"""

from __future__ import annotations

import argparse
import sys

from quarry.jobs import JOBS
from quarry.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m quarry")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="print the job names")
    run = sub.add_parser("run", help="run a job and write its result as Parquet")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("base_dir", help="folder holding <table>.parquet inputs")
    run.add_argument("out_dir", help="new folder for the result")
    run.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    spark = build_session(master=args.master, app=f"quarry-{args.job}")
    JOBS[args.job](spark, args.base_dir).write.mode("errorifexists").parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
