"""Command line: run one job over a folder of delivered tables.

    python -m starloom run_batch /data/deliveries
    python -m starloom replay_batch /data/deliveries --batch-id 2024-06-15_06-30
    python -m starloom backfill_silver_orders /data/deliveries --root /data/warehouse
    python -m starloom run_batch /data/landing --landed --strict --root /data/warehouse
    python -m starloom daily_revenue /data/deliveries --out /data/reports/daily_revenue
    python -m starloom --list

Without ``--out`` the first rows are printed; with it the result is written as
Parquet (replacing that folder).  Jobs that write tables keep them in the folder named by
``--root``, where later runs find them; without it, each run has a fresh folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from starloom import jobs
from starloom.session import configure


def available() -> dict:
    """Every public job: functions of jobs taking (spark, tables_dir[, ...])."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        sig = inspect.signature(fn)
        params = list(sig.parameters.values())
        rest_optional = all(q.default is not inspect.Parameter.empty for q in params[2:])
        returns = str(sig.return_annotation)
        if [q.name for q in params[:2]] == ["spark", "tables_dir"] and rest_optional \
                and "dict" not in returns and returns != "str":
            out[name] = fn
    return out


def main(argv=None) -> int:
    """Parses the command line and runs one job."""
    registry = available()
    p = argparse.ArgumentParser(prog="starloom", description="Run a starloom job.")
    p.add_argument("job", nargs="?", help="job name, see --list")
    p.add_argument("tables_dir", nargs="?", help="folder holding the delivered tables")
    p.add_argument("--batch-id", help="batch to process, for jobs that take one")
    p.add_argument("--root", help="folder that keeps the tables of jobs that write")
    p.add_argument("--landed", action="store_true", help="the folder holds landed CSV files, not tables")
    p.add_argument("--strict", action="store_true", help="refuse a batch with malformed numbers")
    p.add_argument("--out", help="write the result as Parquet to this folder")
    p.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    p.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = p.parse_args(argv)
    if args.list:
        for name, fn in sorted(registry.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:30s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry or not args.tables_dir:
        p.error("give a job name from --list and the tables folder")
    options = {n: getattr(args, n) for n in ("batch_id", "root", "landed", "strict") if getattr(args, n)}
    unknown = options.keys() - inspect.signature(registry[args.job]).parameters.keys()
    if unknown:
        p.error(f"{args.job} does not take {', '.join(sorted(unknown))}")
    spark = configure(SparkSession.builder.appName(f"starloom-{args.job}")).getOrCreate()
    df = registry[args.job](spark, args.tables_dir, **options)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
