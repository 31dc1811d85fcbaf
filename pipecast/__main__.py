"""Command line: run a build, one job, or the change-log stream.

    python -m pipecast build --sources DIR --store DIR [--build-id ID] [--corrected] [--checked]
    python -m pipecast job NAME --sources DIR [--output PATH] [--store DIR]
    python -m pipecast stream --changes PATH --store DIR --checkpoint DIR [--once]
    python -m pipecast jobs
"""

from __future__ import annotations

import argparse
import inspect
import sys

from .operators import goals as G
from .plans import build, jobs
from .session import get_session
from .sources.tables import TableStore
from .streaming import changes as S


def _job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__ and name != "run_store"
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pipecast", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)

    b = sub.add_parser("build", help="write the five planning tables and show the goals")
    b.add_argument("--sources", required=True, help="folder of source Parquet tables")
    b.add_argument("--store", required=True, help="folder of the published tables")
    b.add_argument("--build-id", help="rerun the same id to resume a stopped build")
    b.add_argument("--corrected", action="store_true", help="lags 0-4, contributions not merged")
    b.add_argument("--checked", action="store_true", help="run the data tests after cleaning")

    j = sub.add_parser("job", help="run one job and show or write its result")
    j.add_argument("name", choices=_job_names())
    j.add_argument("--sources", required=True)
    j.add_argument("--output", help="write the result here as Parquet instead of showing it")
    j.add_argument("--store", help="folder of lasting tables, for jobs that write some")

    s = sub.add_parser("stream", help="keep the opportunity state current from the change log")
    s.add_argument("--changes", required=True, help="folder or glob of change-log Parquet files")
    s.add_argument("--store", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--once", action="store_true", help="process what is there, then stop")

    sub.add_parser("jobs", help="list the job names")
    args = parser.parse_args(argv)

    if args.command == "jobs":
        print("\n".join(_job_names()))
        return 0
    spark = get_session()
    if args.command == "build":
        sources = build.Sources.read(spark, args.sources)
        store = TableStore(spark, args.store)
        if args.checked:
            build.build_and_check_goals(sources, store, args.build_id).show(truncate=False)
        else:
            lags, distinct = (G.CORRECTED_GOAL_LAGS, False) if args.corrected else (G.DEFAULT_GOAL_LAGS, True)
            build.build_demand_goals(sources, store, args.build_id, goal_lags=lags,
                                     distinct_contributions=distinct).show(50, truncate=False)
    elif args.command == "job":
        run = getattr(jobs, args.name)
        if args.store and "store" not in inspect.signature(run).parameters:
            parser.error(f"{args.name} writes no tables, so it takes no --store")
        result = run(spark, args.sources, **({"store": TableStore(spark, args.store)} if args.store else {}))
        if args.output:
            result.write.mode("errorifexists").parquet(args.output)
        else:
            result.show(50, truncate=False)
    elif args.command == "stream":
        store = TableStore(spark, args.store)
        query = S.start_opportunity_state(spark, args.changes, store, args.checkpoint, available_now=args.once)
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
