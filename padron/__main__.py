"""Run one of the register's jobs and write its result as Parquet.

    python -m padron list
    python -m padron run ownership_profile --tables /data/register --out /data/out/profile

The output folder must not exist unless ``--overwrite`` is given. Spark settings come from the
usual places (``spark-submit --conf``, ``spark-defaults.conf``).
"""

from __future__ import annotations

import argparse
import sys

from padron.jobs import JOBS
from padron.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="padron", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--tables", required=True, help="folder holding the register's Parquet tables")
    run.add_argument("--out", required=True, help="folder to write the result to, as Parquet")
    run.add_argument("--overwrite", action="store_true", help="replace an existing output folder")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    spark = build_session(f"padron-{args.job}")
    result = JOBS[args.job](spark, args.tables)
    result.write.mode("overwrite" if args.overwrite else "errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
