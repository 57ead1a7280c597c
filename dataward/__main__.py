"""Run one job from the command line.

    python -m dataward <module>:<function> <data_dir> [--show N | --out PATH]

``<module>`` is a module of ``dataward.plans`` (or ``streaming.<name>`` for a
streaming job) and ``<function>`` one of its jobs taking ``(spark, data_dir)``.
The result is printed (``--show``) or written as Parquet to a new folder
(``--out``).
"""

from __future__ import annotations

import argparse
import importlib

from dataward.session import build_session


def resolve(job: str):
    """The job function named ``<module>:<function>``."""
    module, _, function = job.partition(":")
    package = "dataward" if module.startswith("streaming.") else "dataward.plans"
    return getattr(importlib.import_module(f"{package}.{module}"), function)


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the job and show or write its result."""
    parser = argparse.ArgumentParser(prog="python -m dataward", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="<module>:<function>, e.g. trips:trip_range_average")
    parser.add_argument("data_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--out", help="write the result as Parquet to this new folder instead")
    parser.add_argument("--master", help="Spark master, e.g. local[8] (default: from the environment)")
    args = parser.parse_args(argv)
    spark = build_session("dataward", master=args.master)
    result = resolve(args.job)(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
