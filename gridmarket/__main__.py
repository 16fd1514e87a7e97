"""Run one job from the command line.

    python -m gridmarket JOB DATA_FOLDER [--master local[8]] [--show 20] [--out PATH]

The job's result is shown, or written as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse
import logging
import sys

from gridmarket.jobs import JOBS
from gridmarket.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="gridmarket", description="Run one electricity-market job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_folder", help="folder holding <table>.parquet")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from the environment")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    parser.add_argument("--out", default=None, help="write the result as Parquet here")
    parser.add_argument("--csv", default=None, help="path of the one CSV that an export job writes")
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("gridmarket").setLevel(logging.INFO)  # exports report their record count and path
    spark = build_session(master=args.master)
    result = JOBS[args.job](spark, args.data_folder, **({"out_path": args.csv} if args.csv else {}))
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
