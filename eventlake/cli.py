"""Command line: run the daily load, a backfill, or any job over stored tables.

    python -m eventlake.cli daily-load --input LINES --general-activity PATH \\
        --active-users PATH --rejects PATH --date 2022-04-02 [--strict]
    python -m eventlake.cli backfill --input LINES ... --start 2022-04-01 --end 2022-04-30
    python -m eventlake.cli job busiest_day --root TABLES [--show 20] [--output PATH]
    python -m eventlake.cli stream-load --landing FOLDER --general-activity PATH \
        --active-users PATH --rejects PATH --checkpoint PATH [--once]

LINES is a Parquet table of shard lines or a folder of hourly
'YYYY-MM-DD-H.json.gz' files.  Submit with spark-submit on a cluster, and set
spark.checkpoint.dir to a shared folder there.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from eventlake import jobs
from eventlake.plans.load import Targets, backfill, run_daily_load
from eventlake.session import build_session


def _lines(spark: SparkSession, path: str, fmt: str | None, start: dt.date, end: dt.date):
    from eventlake.sinks.lake import lake_lines

    fmt = fmt or ("table" if path.rstrip("/").endswith(".parquet") else "shards")
    if fmt == "table":
        return spark.read.parquet(path).select("line_id", "shard", "line")
    if fmt == "lake":
        return lake_lines(spark, path, start, end)
    return spark.read.option("pathGlobFilter", "*.json.gz").option("lineSep", "\n").text(path).select(
        F.lit(None).cast("long").alias("line_id"), F.col("_metadata.file_name").alias("shard"), F.col("value").alias("line")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="eventlake")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("daily-load", "backfill"):
        p = sub.add_parser(name)
        p.add_argument("--input", required=True)
        p.add_argument("--general-activity", required=True)
        p.add_argument("--active-users", required=True)
        p.add_argument("--rejects", required=True)
        p.add_argument("--strict", action="store_true")
        p.add_argument("--input-format", choices=["table", "shards", "lake"])
        p.add_argument("--mode", choices=["replace", "append"], default="replace")
        p.add_argument("--format", default="parquet", help="file format of the tables, such as parquet or orc")
        if name == "daily-load":
            p.add_argument("--date", required=True, type=dt.date.fromisoformat)
        else:
            p.add_argument("--start", required=True, type=dt.date.fromisoformat)
            p.add_argument("--end", required=True, type=dt.date.fromisoformat)
    p = sub.add_parser("stream-load")
    p.add_argument("--landing", required=True)
    p.add_argument("--general-activity", required=True)
    p.add_argument("--active-users", required=True)
    p.add_argument("--rejects", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--interval", default="10 minutes")
    p.add_argument("--once", action="store_true", help="process what has landed, then stop")
    p = sub.add_parser("job")
    p.add_argument("name")
    p.add_argument("--root", required=True)
    p.add_argument("--show", type=int, default=20)
    p.add_argument("--width", type=int, default=0, help="shorten shown values to this many characters (0: whole)")
    p.add_argument("--output")
    args = parser.parse_args(argv)

    spark = build_session("eventlake")
    if args.command == "daily-load":
        run_daily_load(
            spark, args.input, args.general_activity, args.active_users, args.rejects, args.date,
            strict=args.strict, input_format=args.input_format, mode=args.mode, fmt=args.format,
        ).groupBy("load_date").count().show()
    elif args.command == "backfill":
        targets = Targets(args.general_activity, args.active_users, args.rejects, args.format)
        backfill(_lines(spark, args.input, args.input_format, args.start, args.end), targets, args.start, args.end,
                 strict=args.strict, mode=args.mode).agg(
            F.countDistinct("load_date").alias("load_dates"), F.count("*").alias("count_rows"), F.sum("count").alias("events")
        ).show()
    elif args.command == "stream-load":
        from eventlake.sources.lines import read_shard_files
        from eventlake.streaming import start_incremental_load, stream_shard_files

        def stored():
            return read_shard_files(spark, args.landing).withColumn("line_id", F.lit(None).cast("long"))

        query = start_incremental_load(
            stream_shard_files(spark, args.landing),
            stored,
            Targets(args.general_activity, args.active_users, args.rejects),
            args.checkpoint,
            available_now=args.once,
            interval=args.interval,
        )
        query.awaitTermination()
    else:
        job = getattr(jobs, args.name, None)
        if job is None or args.name.startswith("_") or getattr(job, "__module__", "") != jobs.__name__:
            raise SystemExit(f"unknown job {args.name}")
        df = job(spark, args.root)
        if args.output:
            df.write.mode("overwrite").parquet(args.output)
        else:
            df.show(args.show, truncate=args.width or False)


if __name__ == "__main__":
    main()
