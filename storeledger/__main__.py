"""Run one query over a folder of tables and store its result.

    python -m storeledger QUERY TABLES_DIR OUTPUT_PATH [--master local[8]]

QUERY is any name listed by ``python -m storeledger --list``. The result is
written as Parquet to OUTPUT_PATH, replacing what is there.
"""

from __future__ import annotations

import argparse

from storeledger.plans import jobs, reports
from storeledger.session import build_session
from storeledger.streaming import jobs as streams


def runners() -> dict:
    found = {}
    for module in (reports, jobs, streams):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ \
                    and not name.startswith("_"):
                found[name] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="storeledger", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true", help="list the query names")
    args = parser.parse_args()
    available = runners()
    if args.list or not args.query:
        print("\n".join(sorted(available)))
        return
    spark = build_session(args.master)
    available[args.query](spark, args.tables_dir).write.mode("overwrite").parquet(args.output)
    spark.stop()


if __name__ == "__main__":
    main()
