"""Run one batch job and write its result.

    zip -r tickerlake.zip tickerlake
    spark-submit --py-files tickerlake.zip --conf tickerlake.as_of=2024-12-31 \\
        tickerlake/__main__.py all_stocks_overview \\
        --tables s3a://bucket/tables --out s3a://bucket/out/overview

or, on one machine, ``python -m tickerlake all_stocks_overview --tables ... --out ...``.

The result is written as Parquet (or JSON Lines with --format json), in
overwrite mode.  Job parameters come from the tickerlake.* session settings
described in tickerlake.jobs.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tickerlake import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__
        and not name.startswith(("_", "param_"))
        and list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]
        and not name.endswith("_of")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tickerlake", description="Run a tickerlake batch job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    parser.add_argument("--out", required=True, help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json"])
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tickerlake-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.tables)
    result.write.mode("overwrite").format(args.format).save(args.out)


if __name__ == "__main__":
    main()
