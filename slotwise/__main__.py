"""Run one job from the command line and write its result as Parquet.

    python -m slotwise JOB DATA_DIR OUT_DIR [--master local[8]]
    python -m slotwise --list
"""

from __future__ import annotations

import argparse

from slotwise.plans.registry import JOBS
from slotwise.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="slotwise", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("out_dir", nargs="?", help="folder to write the result to (must not exist)")
    parser.add_argument("--master", default=None, help="Spark master; omit to use the cluster's setting")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args()
    if args.list or not args.job:
        for name in sorted(JOBS):
            print(name)
        return
    if not (args.data_dir and args.out_dir):
        parser.error("job, data_dir and out_dir are required")
    spark = build_session(f"slotwise-{args.job}", master=args.master)
    JOBS[args.job](spark, args.data_dir).write.mode("errorifexists").parquet(args.out_dir)


if __name__ == "__main__":
    main()
