"""Command line: run one packaged job on a ledger folder.

    python -m vatledger JOB LEDGER_PATH --out FOLDER [--set name=value ...]

The whole result is written to the folder as parquet.
"""

from __future__ import annotations

import argparse
import inspect

from vatledger import jobs
from vatledger.operators.scope import Scope
from vatledger.session import build_session
from vatledger.streaming import jobs as stream_jobs


def available() -> dict:
    found = {}
    for module in (jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "path"] and not name.startswith("_"):
                found[name] = fn
    return found


def parse_value(fn, name: str, text: str):
    default = inspect.signature(fn).parameters[name].default
    if isinstance(default, Scope):
        company, from_date, to_date = (text.split(",") + ["", "", ""])[:3]
        return Scope(company or None, from_date or None, to_date or None)
    if isinstance(default, bool):
        return text.lower() in ("1", "true", "yes")
    if isinstance(default, int):
        return int(text)
    if isinstance(default, float):
        return float(text)
    return text


def main(argv: list[str] | None = None) -> None:
    found = available()
    parser = argparse.ArgumentParser(prog="python -m vatledger", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=sorted(found))
    parser.add_argument("path", help="folder holding <table>.parquet for every ledger table")
    parser.add_argument("--out", required=True, help="write the result here as parquet")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE",
                        help="job parameter; a scope is company,from_date,to_date")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    fn = found[args.job]
    params = {}
    for item in args.set:
        name, _, text = item.partition("=")
        params[name] = parse_value(fn, name, text)
    spark = build_session(master=args.master)
    result = fn(spark, args.path, **params)
    result.write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
