"""Command line: run one job over a folder of tables and write its result as Parquet.

    python -m airsentinel <job> <tables_dir> <output_dir> [--master local[8]]

`<job>` is any job of `airsentinel.plans.batch` or `airsentinel.plans.streams`
(for example score_history, reject_bad_rows, detect_anomalies_stream).
"""

from __future__ import annotations

import argparse

from airsentinel.plans import batch, streams
from airsentinel.session import build_session


def find_job(name: str):
    for module in (batch, streams):
        job = getattr(module, name, None)
        if callable(job) and getattr(job, "__module__", "") == module.__name__ and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="airsentinel", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("output_dir")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = build_session(args.master)
    job(spark, args.tables_dir).write.mode("errorifexists").parquet(args.output_dir)


if __name__ == "__main__":
    main()
