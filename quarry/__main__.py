"""Run one registered job from the command line and print its rows.

    python -m quarry NAME TABLES_DIR [--master local[8]] [--rows 20] [--out PATH]

With ``--out`` the result is written as Parquet instead of printed.
"""

from __future__ import annotations

import argparse

from quarry.plans.catalog import QUERIES
from quarry.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m quarry", description="Run a registered quarry job.")
    parser.add_argument("name", choices=sorted(QUERIES))
    parser.add_argument("tables_dir")
    parser.add_argument("--master", default=None)
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--out", default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = QUERIES[args.name](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=80)


if __name__ == "__main__":
    main()
