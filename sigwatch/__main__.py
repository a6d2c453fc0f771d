"""Command line: run one named job over a folder of tables.

    python -m sigwatch clients.client_signal_summary /data/signals --show 20
    python -m sigwatch stores.reconcile_warehouse_audited /data/signals --out /data/reports/reconcile

The job is ``module.function`` under ``sigwatch.plans``; every job there takes
a Spark session and the folder of tables.  Results are shown or written as
Parquet.
"""

from __future__ import annotations

import argparse
import importlib

from sigwatch.session import local_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sigwatch", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function under sigwatch.plans, e.g. approvals.signal_ledger")
    parser.add_argument("folder", help="folder holding the tables as NAME.parquet")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    parser.add_argument("--cores", type=int, default=8, help="local cores when no cluster session exists")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"sigwatch.plans.{module_name}"), function_name)
    spark = local_session(args.cores)
    result = job(spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
