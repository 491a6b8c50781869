"""Run one job from the command line.

    python -m gridmill JOB DATA_DIR [--out PATH] [--show N]

Writes the job's result as Parquet to PATH, or prints N rows. Spark settings (master,
``spark.checkpoint.dir``, memory) come from ``spark-submit`` or the environment as usual.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from gridmill import jobs, reports
from gridmill.streaming import runs as streams


def available() -> dict:
    found = {}
    for module in (jobs, reports, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if not name.startswith("_") and fn.__module__ == module.__name__ and params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    table = available()
    parser = argparse.ArgumentParser(prog="gridmill", description="Run one gridmill job over a folder of landed tables.")
    parser.add_argument("job", choices=sorted(table))
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"gridmill-{args.job}").getOrCreate()
    result = table[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
