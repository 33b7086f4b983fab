"""Run one job from the command line.

    python -m quarry wordcount.top_words /data/tables --show 20
    python -m quarry clustering.kmeans_fit /data/tables --output /data/out/centroids

JOB names a function in ``quarry.plans`` as ``<module>.<function>``; FOLDER
holds the input tables as ``<name>.parquet``.  The result is shown, or
written as Parquet (or JSON/CSV) to ``--output``.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from quarry.session import build_session


def resolve(job: str):
    """The job function named ``<module>.<function>`` in ``quarry.plans``."""
    module, _, name = job.partition(".")
    if not module or not name or name.startswith("_"):
        raise SystemExit(f"JOB must look like <module>.<function>, got {job!r}")
    fn = getattr(importlib.import_module(f"quarry.plans.{module}"), name, None)
    if not callable(fn):
        raise SystemExit(f"no job {job!r}")
    return fn


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job and show or write its result."""
    ap = argparse.ArgumentParser(prog="python -m quarry", description="Run a quarry job over a folder of tables.")
    ap.add_argument("job", help="<module>.<function> in quarry.plans, e.g. wordcount.top_words")
    ap.add_argument("folder", help="folder holding the input tables as <name>.parquet")
    ap.add_argument("--output", help="write the result here instead of showing it")
    ap.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    ap.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    ap.add_argument("--master", help="Spark master, e.g. local[*]; default: from the environment")
    args = ap.parse_args(argv)
    job = resolve(args.job)
    spark = build_session(master=args.master)
    result = job(spark, args.folder)
    if args.output:
        result.write.format(args.format).save(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
