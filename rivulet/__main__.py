"""Run one job from the command line and store its result.

    python -m rivulet <job> <root> <output> [--format parquet|json|csv]
    python -m rivulet --list

``root`` holds the landed tables (``raw_app_logs.parquet``, ``binlog_feed.parquet``,
``collector_hits.parquet``); ``output`` receives the job's result and must not exist yet. The session comes from
``spark-submit`` or is built with the recommended settings.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from rivulet.plans import cdc, collector, logs, streams, warehouse
from rivulet.session import configure


def jobs() -> dict:
    """Every job: public functions of the plan modules taking ``(spark, root)``."""
    found = {}
    for module in (logs, collector, cdc, streams, warehouse):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                if list(inspect.signature(fn).parameters) == ["spark", "root"]:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m rivulet", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list:
        for name in sorted(table):
            print(name)
        return 0
    if not (args.job and args.root and args.output) or args.job not in table:
        parser.print_usage()
        return 2
    spark = configure(SparkSession.builder).appName(f"rivulet {args.job}").getOrCreate()
    table[args.job](spark, args.root).write.format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
