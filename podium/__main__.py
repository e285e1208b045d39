"""Run one job from the command line.

    python -m podium medal_table /data/results --out /data/reports/medal_table
    python -m podium athlete_career /data/results --set athlete_id=8002
    python -m podium refresh_model /data/results --out /data/model
    python -m podium list                      # names of the jobs

``--out`` is the folder where jobs that write keep their tables; other jobs write their
result there as Parquet. Earlier output is replaced. Without it the first rows are printed,
with the number of all rows.
"""

from __future__ import annotations

import argparse
import inspect

from podium import jobs
from podium.session import build_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m podium", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("folder", nargs="?", help="folder holding the stored tables and the delivery")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a value the job takes")
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see 'python -m podium list'")
    job = getattr(jobs, args.job)
    takes = inspect.signature(job).parameters
    values = dict(pair.split("=", 1) for pair in args.set)
    if unknown := set(values) - set(takes):
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")
    values = {k: int(v) if k.endswith("_id") else v for k, v in values.items()}
    if args.out and "out" in takes:
        values["out"] = args.out
    result = job(build_session(f"podium-{args.job}"), args.folder, **values)
    if args.out and "out" not in takes:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
        print(f"{result.count()} rows in all")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
