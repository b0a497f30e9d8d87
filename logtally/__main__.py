"""Command line for the path-to-path jobs.

    python -m logtally [--replace] word-count IN [IN ...] OUT
    python -m logtally [--replace] word-count-space IN [IN ...] OUT
    python -m logtally [--replace] event-count IN [IN ...] OUT
    python -m logtally [--replace] traffic-totals [--space] IN [IN ...] OUT
    python -m logtally [--replace] traffic-by-area IN [IN ...] OUT
    python -m logtally [--replace] pair-sort [--ascending] [--files N] IN [IN ...] OUT

An existing output folder is refused unless ``--replace`` is given; a
malformed traffic or pair line fails the job unless ``--skip-malformed`` is
given.

Under ``spark-submit`` the session comes from the submit settings; run
directly, it is a local session.  Exit status: 0 on success, 1 when the job
fails, 2 on bad usage.
"""

from __future__ import annotations

import argparse
import sys


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="logtally", description="Batch jobs over landed text files.")
    p.add_argument("--replace", action="store_true", help="replace an existing output folder instead of refusing it")
    p.add_argument("--skip-malformed", action="store_true", help="leave malformed traffic or pair lines out instead of failing")
    sub = p.add_subparsers(dest="job", required=True)
    for name in ("word-count", "word-count-space", "event-count", "traffic-by-area"):
        s = sub.add_parser(name)
        if name != "traffic-by-area":
            s.add_argument("--files", type=int, default=1, help="number of sorted output files, each key in one of them")
        s.add_argument("paths", nargs="+", help="input files, folders or globs, then the output folder")
    s = sub.add_parser("traffic-totals")
    s.add_argument("--space", action="store_true", help="separate up, down and total by spaces instead of TABs")
    s.add_argument("--files", type=int, default=1, help="number of sorted output files, each subscriber in one of them")
    s.add_argument("paths", nargs="+")
    s = sub.add_parser("pair-sort")
    s.add_argument("--ascending", action="store_true", help="both numbers ascending instead of first descending")
    s.add_argument("--files", type=int, default=1, help="number of range-split output files")
    s.add_argument("paths", nargs="+")
    return p


def main(argv: list[str] | None = None) -> int:
    """Run one job from command-line arguments; return the exit status."""
    try:
        args = _parser().parse_args(argv)
    except SystemExit as e:
        return int(e.code or 0)
    if len(args.paths) < 2:
        print("need at least one input and an output", file=sys.stderr)
        return 2
    inputs, output = args.paths[:-1], args.paths[-1]

    from pyspark.sql import SparkSession

    from logtally.plans import jobs

    spark = SparkSession.builder.appName(f"logtally {args.job}").getOrCreate()
    mode = "overwrite" if args.replace else "error"
    try:
        if args.job == "word-count":
            jobs.word_count(spark, inputs, output, num_shards=args.files, mode=mode)
        elif args.job == "word-count-space":
            jobs.word_count_space(spark, inputs, output, num_shards=args.files, mode=mode)
        elif args.job == "event-count":
            jobs.event_count(spark, inputs, output, num_shards=args.files, mode=mode)
        elif args.job == "traffic-totals":
            sep = " " if args.space else "\t"
            jobs.traffic_totals(
                spark, inputs, output, value_sep=sep, num_shards=args.files, mode=mode, skip_malformed=args.skip_malformed
            )
        elif args.job == "traffic-by-area":
            jobs.traffic_by_area(spark, inputs, output, mode=mode, skip_malformed=args.skip_malformed)
        else:
            ascending = (True, True) if args.ascending else (False, True)
            jobs.pair_sort(
                spark, inputs, output, ascending=ascending, num_files=args.files, mode=mode, skip_malformed=args.skip_malformed
            )
    except Exception as e:
        print(f"{args.job} failed: {e}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
