"""Run one job from the command line.

    spark-submit --py-files fieldops.zip fieldops/__main__.py collection_kpis /data --start 2025-01-01 \
        --department Dakar --out /shared/kpis
    python -m fieldops dwell_distribution /data            # local session, prints the result

Options after the data folder are passed to the job as keyword arguments (`--as-of` becomes
`as_of`), as numbers where the job's default is one. With `--out`, the result is written there as Parquet; otherwise it is shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from fieldops import jobs
from fieldops.session import build_session


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fieldops", description="Run one fieldops job.")
    parser.add_argument("job", choices=sorted(available_jobs()))
    parser.add_argument("data_dir")
    parser.add_argument("--master", default=None, help="Spark master; omit under spark-submit")
    parser.add_argument("--out", default=None, help="write the result here as Parquet")
    parser.add_argument("--rows", type=int, default=50, help="rows to show when not writing")
    args, extra = parser.parse_known_args(argv)
    params = {}
    key = None
    for token in extra:
        if token.startswith("--"):
            key = token[2:].replace("-", "_")
            params[key] = True
        elif key is not None:
            params[key] = token
            key = None
    for name, parameter in inspect.signature(available_jobs()[args.job]).parameters.items():
        if name in params and type(parameter.default) in (int, float):
            params[name] = type(parameter.default)(params[name])
    spark = build_session(args.master)
    result = available_jobs()[args.job](spark, args.data_dir, **params)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
