"""Run one job from the command line and write its result as Parquet.

    python -m reviewlake top_rated_products /data/tables --out /data/results/top
    python -m reviewlake search_users /data/tables --out /tmp/found --param term=ad
    python -m reviewlake --list
"""

from __future__ import annotations

import argparse
import json

from reviewlake.plans import jobs, run_job
from reviewlake.session import build_session


def _value(text: str):
    try:
        return json.loads(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="reviewlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out", help="folder for the result (Parquet); printed if omitted")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                        help="job parameter, e.g. term=ad or k=10")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(jobs())))
        return
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(master=args.master)
    result = run_job(spark, args.job, args.tables_dir, **{k: _value(v) for k, v in params.items()})
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=60)


if __name__ == "__main__":
    main()
