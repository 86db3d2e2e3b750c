"""Run one job over a folder of tables and write its result as Parquet.

    spark-submit tubelake/cli.py top_viewed_videos /data/tables /data/out/top_viewed

Jobs are the functions of :mod:`tubelake.jobs`; extra ``name=value`` arguments
are passed to the job as parameters (numbers are converted).
"""

from __future__ import annotations

import argparse

from tubelake.jobs import analytics, harvest, reports, streams, warehouse
from tubelake.session import build_session

MODULES = [reports, harvest, warehouse, analytics, streams]


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return {"true": True, "false": False}.get(text.lower(), text)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("output")
    parser.add_argument("params", nargs="*", help="name=value parameters of the job")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.params)
    spark = build_session(app_name=f"tubelake-{args.job}")
    job = find_job(args.job)
    job(spark, args.data_dir, **{k: _value(v) for k, v in params.items()}).write.mode(
        "errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
