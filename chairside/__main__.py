"""Run one job over a folder of exports and write its result.

    python -m chairside <job> <tables folder> <output folder> [--format parquet|json|csv]

<job> is the name of a ``run_<job>`` entry point in ``chairside.plans``,
``chairside.sources`` or ``chairside.streaming`` (for example revenue_monthly,
booking_status_apply, stream_ratings). The output folder must not exist yet.
"""

from __future__ import annotations

import argparse
import importlib
import pkgutil

import chairside.plans
import chairside.sources
import chairside.streaming
from chairside.session import build_session


def find_job(name: str):
    for package in (chairside.plans, chairside.sources, chairside.streaming):
        for info in pkgutil.iter_modules(package.__path__):
            module = importlib.import_module(f"{package.__name__}.{info.name}")
            job = getattr(module, f"run_{name}", None)
            if job is not None:
                return job
    raise SystemExit(f"no job named {name}")


def main() -> None:
    parser = argparse.ArgumentParser(prog="chairside", description=__doc__.split("\n")[0])
    parser.add_argument("job")
    parser.add_argument("tables")
    parser.add_argument("output")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    args = parser.parse_args()
    spark = build_session(f"chairside-{args.job}")
    result = find_job(args.job)(spark, args.tables)
    writer = result.write.mode("errorifexists").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.save(args.output)
    spark.stop()


if __name__ == "__main__":
    main()
