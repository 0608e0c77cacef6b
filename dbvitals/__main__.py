"""Command line: run one job over a folder of exported tables.

    python -m dbvitals <job> <folder> [--output PATH] [--master URL] [--rows N]

Without ``--output`` the first rows are printed; with it the result is written as
Parquet to PATH. ``python -m dbvitals --list`` names every job.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from dbvitals import jobs
from dbvitals.session import build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m dbvitals", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, e.g. run_diagnostics")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet exports")
    parser.add_argument("--output", help="write the result as Parquet here instead of printing")
    parser.add_argument("--master", help="Spark master URL; default: the environment's")
    parser.add_argument("--rows", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    names = job_names()
    if args.list:
        print("\n".join(names))
        return 0
    if args.job not in names or not args.folder:
        parser.error(f"choose a job from --list and give a folder (got {args.job!r})")
    spark = build_session(f"dbvitals-{args.job}", master=args.master)
    result = getattr(jobs, args.job)(spark, args.folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
