"""Command line.

    python -m salescope scheduled --input DIR --output DIR [--event-log DIR]
        Make the feeds under DIR when missing, run the leaderboard with an
        uncompressed event log, and replace the output folder.  Exits 0 on
        success and 1 on failure.

    python -m salescope job NAME --data DIR --output DIR
        Run one named job over the tables in DIR and write its result as
        Parquet to DIR/NAME under the output folder.

    python -m salescope list
        Print the job names.
"""

from __future__ import annotations

import argparse
import logging
import sys

log = logging.getLogger("salescope")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="salescope")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("scheduled")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--event-log")
    p.add_argument("--master")
    j = sub.add_parser("job")
    j.add_argument("name")
    j.add_argument("--data", required=True)
    j.add_argument("--output", required=True)
    j.add_argument("--master")
    sub.add_parser("list")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)

    from salescope.plans import catalog
    if args.command == "list":
        print("\n".join(sorted(catalog.jobs())))
        return 0

    from salescope.session import OUTPUT_DIR_KEY, build_session
    spark = None
    try:
        if args.command == "scheduled":
            from salescope.plans.batch import run_scheduled
            spark = build_session("salescope-scheduled", args.master, args.event_log)
            rows = run_scheduled(spark, args.input, f"{args.output.rstrip('/')}/product_leaderboard")
            log.info("leaderboard rows written: %d", rows.count())
        else:
            spark = build_session(f"salescope-{args.name}", args.master,
                                  extra={OUTPUT_DIR_KEY: args.output})
            job = catalog.jobs()[args.name]
            job(spark, args.data).write.mode("overwrite").parquet(
                f"{args.output.rstrip('/')}/{args.name}")
        return 0
    except Exception:
        log.exception("run failed")
        return 1
    finally:
        if spark is not None:
            spark.stop()


if __name__ == "__main__":
    sys.exit(main())
