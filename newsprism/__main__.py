"""Run one job from the command line.

    python -m newsprism JOB BASE_DIR [--out PATH] [--format parquet|json|csv] [--show N]
    python -m newsprism --list

``BASE_DIR`` holds the input tables as ``{name}.parquet``. Without ``--out`` the first
rows are printed. ``--master`` and ``--checkpoint-dir`` set the session when it is not
configured by ``spark-submit``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from newsprism import jobs


def _job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
                  and list(inspect.signature(fn).parameters) == ["spark", "base_dir"])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m newsprism", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("base_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--master", help="Spark master, for runs outside spark-submit")
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints and job outputs")
    parser.add_argument("--output-dir", help="lasting folder for job outputs; a later run goes on from it")
    args = parser.parse_args(argv)
    names = _job_names()
    if args.list:
        for name in names:
            print(f"{name:32s} {(getattr(jobs, name).__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in names or not args.base_dir:
        parser.error(f"give a job ({', '.join(names)}) and a base folder")
    from newsprism.session import OUTPUT_SETTING, build_session
    spark = build_session(args.master)
    if args.checkpoint_dir:
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    if args.output_dir:
        spark.conf.set(OUTPUT_SETTING, args.output_dir)
    result = getattr(jobs, args.job)(spark, args.base_dir)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
