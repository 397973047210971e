"""Run one job over a table folder and write its result.

Usage: ``python -m bazaar.plans.run JOB TABLES OUT [--format parquet|csv|json] [--set NAME=VALUE ...]``

``TABLES`` holds ``<table>.parquet`` files; the result is written to ``OUT``.
``--set`` passes an option of the job, such as ``search=kettle``, ``start=2024-01-01``,
or, for a change job, ``out=FOLDER`` for the changed tables.
Run it with spark-submit on a cluster; set ``spark.checkpoint.dir`` to a
shared folder for the jobs that work in rounds.
"""

from __future__ import annotations

import argparse
import inspect

from bazaar.plans import jobs
from bazaar.session import build_session

JOBS = {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables")
    parser.add_argument("out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", dest="options")
    args = parser.parse_args(argv)
    options = dict(option.split("=", 1) for option in args.options)
    spark = build_session()
    df = JOBS[args.job](spark, args.tables, **options)
    writer = df.write.mode("errorifexists").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.save(args.out)


if __name__ == "__main__":
    main()
