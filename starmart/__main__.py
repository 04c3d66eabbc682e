"""Run one warehouse job from the command line.

    python -m starmart list
    python -m starmart <job> <warehouse_root> [--output PATH] [--format parquet|json|csv] [--show N]
    python -m starmart load <folder of order files> --into <warehouse_root>

``<job>`` is any ``run_<job>`` entry point of ``starmart.plans``; the result is
written to ``--output`` (a new folder) or, without it, the first rows are shown.
``load`` adds the orders of a folder to a warehouse and shows a status per table.
"""

from __future__ import annotations

import argparse
import sys

from starmart.plans import (analytics, audits, builders, cube, generators, inventory, landed_history, landing, loads,
                            order_loads, recommendations, reports, similar_names, stockouts)
from starmart.sources import order_files
from starmart.warehouse import Warehouse

MODULES = [reports, audits, inventory, landing, builders, generators, loads, analytics, stockouts, cube,
           landed_history, order_files, order_loads, recommendations, similar_names]


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for attr in dir(module):
            if attr.startswith("run_"):
                found[attr[4:]] = getattr(module, attr)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m starmart", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("warehouse", nargs="?", help="warehouse folder holding <table>.parquet")
    parser.add_argument("--into", help="warehouse folder that 'load' adds to")
    parser.add_argument("--output", help="folder to write the result to (must not exist)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]")
    args = parser.parse_args(argv)

    available = jobs()
    if args.job == "list":
        print("\n".join(sorted(available)))
        return 0
    if args.job == "load" and args.warehouse and args.into:
        available["load"] = lambda spark, folder: order_loads.load_order_files(
            spark, order_files.files_of_folder(spark, folder), Warehouse(spark, args.into))
    if args.job not in available or not args.warehouse:
        parser.error(f"unknown job {args.job!r} or missing warehouse; try 'list'")

    from pyspark.sql import SparkSession

    if args.master:
        from starmart.session import local_session

        cores = args.master[len("local["):-1] if args.master.startswith("local[") else "8"
        spark = local_session(cores=int(cores) if cores.isdigit() else 8)
    else:
        spark = SparkSession.builder.appName(f"starmart-{args.job}").getOrCreate()
    result = available[args.job](spark, args.warehouse)
    if args.output:
        writer = result.write
        if args.format == "json":
            writer.option("ignoreNullFields", False).json(args.output)
        elif args.format == "csv":
            writer.option("header", True).csv(args.output)
        else:
            writer.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
