"""Command line: run one job over a data folder and write its result as Parquet.

    python -m homestat plans.reports.top_regions_by_demand DATA_DIR OUTPUT_PATH [--master local[8]]

A job is a function of the package that takes a session and a data folder. The
intermediate tables of the run are removed after the result is written.
"""

from __future__ import annotations

import argparse
import importlib

from homestat.session import build_session, drop_written_tables


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="homestat", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="module and function, below the package")
    parser.add_argument("data_dir")
    parser.add_argument("output")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    module, _, name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"homestat.{module}"), name)
    spark = build_session(master=args.master)
    job(spark, args.data_dir).write.mode("overwrite").parquet(args.output)
    drop_written_tables(spark)


if __name__ == "__main__":
    main()
