"""Run one job: ``python -m pricelens JOB DATA_DIR [--output PATH] [--show N]``.

Some jobs take more: ``--saved-raw`` names a saved raw listings CSV to replay, and
``--keyword``, ``--currency``, ``--rendered-host`` and ``--format`` set up
``custom_market_run`` for another market.

Works the same under ``spark-submit``; the session comes from the
environment (master, checkpoint folder and other settings).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from pricelens import jobs
from pricelens.plans.market import RunSettings


def job_names() -> list[str]:
    """Public functions of ``pricelens.jobs`` that need only ``(spark, data_dir)``."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        needed = [p.name for p in inspect.signature(fn).parameters.values() if p.default is p.empty]
        if needed == ["spark", "data_dir"]:
            names.append(name)
    return sorted(names)


def job_options(args: argparse.Namespace) -> dict[str, object]:
    """The job's own arguments, from the options that were given."""
    extra = {"saved_raw": args.saved_raw} if args.saved_raw else {}
    chosen = {
        "keyword": args.keyword,
        "currency": args.currency and tuple(args.currency),
        "rendered_hosts": args.rendered_host and tuple(args.rendered_host),
        "fmt": args.format,
    }
    chosen = {name: value for name, value in chosen.items() if value}
    return extra | ({"settings": RunSettings(**chosen)} if chosen else {})


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pricelens", description="Run one pricelens job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir", help="folder holding the collection's parquet tables")
    parser.add_argument("--output", help="write the result as parquet here instead of showing it")
    parser.add_argument("--out-dir", help="folder whose subfolder JOB gets the tables that the job itself writes")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--saved-raw", help="saved raw listings CSV that the job replays")
    parser.add_argument("--keyword", help="product keyword to look for in pages")
    parser.add_argument("--currency", nargs="+", help="what stands before an amount, such as a sign and an ISO code")
    parser.add_argument("--rendered-host", nargs="+", help="hosts whose pages are read from their rendered text")
    parser.add_argument("--format", choices=("parquet", "csv"), help="format of the tables that the job writes")
    args = parser.parse_args(argv)
    extra = job_options(args)
    unknown = set(extra) - set(inspect.signature(getattr(jobs, args.job)).parameters)
    if unknown:
        parser.error(f"{args.job} takes no such option")
    spark = SparkSession.builder.appName(f"pricelens-{args.job}").getOrCreate()
    if args.out_dir:
        spark.conf.set("spark.pricelens.output.dir", args.out_dir)
    result = getattr(jobs, args.job)(spark, args.data_dir, **extra)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
