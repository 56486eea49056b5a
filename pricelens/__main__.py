"""Command line: ``python -m pricelens JOB --input PATH [options]``.

Examples::

    python -m pricelens car_avg_price --input 'ads/*.csv.gz' --output reports/car_avg_price
    python -m pricelens stock_monthly_avg_close --input quotes/ --output reports/monthly
    python -m pricelens quote_upsert --input landed/quote_lines --table tables/quotes
    python -m pricelens report --name ticker_monthly_ohlc --input landed/ --output reports/ohlc

The Spark session comes from ``spark-submit`` (master, memory, and the
shared ``spark.checkpoint.dir``).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from pricelens.plans import reports


def main(argv=None) -> None:
    jobs = {name[4:]: fn for name, fn in inspect.getmembers(reports, inspect.isfunction) if name.startswith("run_")}
    parser = argparse.ArgumentParser(prog="pricelens")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("--input", required=True, help="file, folder or glob of lines, or a Parquet table")
    parser.add_argument("--output", help="report prefix ('.csv' is added) or output folder")
    parser.add_argument("--table", help="output table path (ingest and merge jobs)")
    parser.add_argument("--quarantine", help="quarantine or left-out table path")
    parser.add_argument("--rejected", help="folder for rejected blank and header lines")
    parser.add_argument("--format", choices=["text", "parquet"], help="input format")
    parser.add_argument("--year", help="only lines starting with this year")
    parser.add_argument("--buckets", type=int, help="bucket count of a merged table (a few hundred MB each)")
    parser.add_argument("--name", help="job name for 'report' (any table-bound job)")
    parser.add_argument("--kind", help="kind of lists to count in a landed table: make_price or month_mean")
    parser.add_argument("--skip-unreadable", action="store_true", help="skip unreadable prices instead of failing")
    args = parser.parse_args(argv)

    fn = jobs[args.job]
    params = inspect.signature(fn).parameters
    given = {
        "input_path": args.input,
        "output_prefix": args.output,
        "output_dir": args.output,
        "table_path": args.table,
        "quarantine_path": args.quarantine,
        "left_out_path": args.quarantine,
        "rejected_path": args.rejected,
        "fmt": args.format,
        "year": args.year,
        "num_buckets": args.buckets,
        "name": args.name,
        "kind": args.kind,
        "valid_only": args.skip_unreadable or None,
    }
    kwargs = {k: v for k, v in given.items() if k in params and v is not None}
    spark = SparkSession.builder.appName(f"pricelens-{args.job}").getOrCreate()
    result = fn(spark, **kwargs)
    if result is not None:
        print(result)


if __name__ == "__main__":
    main()
