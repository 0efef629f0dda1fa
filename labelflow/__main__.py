"""Run one named job over a folder of lab tables and write its result.

    python -m labelflow JOB TABLES_DIR OUT_DIR [--format parquet|csv|json] [--master URL]

``python -m labelflow --list`` prints the job names.  The result is written
with Spark's writers (CSV with a header); nothing is collected.
"""

from __future__ import annotations

import argparse
import inspect
import sys


def job_names() -> list[str]:
    from labelflow.plans import jobs
    def runnable(f) -> bool:
        params = list(inspect.signature(f).parameters.values())
        return ([p.name for p in params[:2]] == ["spark", "base_dir"]
                and all(p.default is not inspect.Parameter.empty for p in params[2:]))
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and not n.startswith("_") and f.__module__ == jobs.__name__ and runnable(f))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m labelflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list:
        from labelflow.plans import jobs
        for name in job_names():
            doc = (inspect.getdoc(getattr(jobs, name)) or "").splitlines()
            print(f"{name:30s} {doc[0] if doc else ''}")
        return 0
    if not (args.job and args.tables_dir and args.out_dir):
        parser.error("JOB, TABLES_DIR and OUT_DIR are required")
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    from labelflow.plans import jobs
    from labelflow.session import build_session
    spark = build_session(args.master, app_name=f"labelflow-{args.job}")
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer = writer.option("header", "true")
    getattr(writer, args.format)(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
