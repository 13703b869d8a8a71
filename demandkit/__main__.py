"""Run one job from the command line.

    python -m demandkit best_sellers /data/pos                 # print the report
    python -m demandkit publish_marts /data/pos                # nightly rebuild
    python -m demandkit item_pnl /data/pos --out /data/reports/item_pnl
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from demandkit.plans import analytics, clearance, forecasting, reports, reviews, storage


def jobs() -> dict:
    found = {}
    for module in (reports, analytics, clearance, forecasting, reviews, storage):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                found[name] = fn
    return found


def main() -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="demandkit", description="Run one demand analytics job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("folder", help="folder holding pos_lines.parquet, item_catalog.parquet, ...")
    parser.add_argument("--out", help="write the result as Parquet to this new folder instead of printing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    args = parser.parse_args()
    spark = SparkSession.builder.appName(f"demandkit-{args.job}").getOrCreate()
    result = available[args.job](spark, args.folder)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
