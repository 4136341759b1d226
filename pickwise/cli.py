"""Command-line entry point of the batch, incremental and streaming jobs.

Run with ``spark-submit`` (or ``python -m pickwise.cli`` for a local run)::

    spark-submit --py-files pickwise.zip pickwise/cli.py \\
        --allow hdfs:///lists/allow.txt --deny hdfs:///lists/deny.txt \\
        --item-cells hdfs:///lookups/items --user-cells hdfs:///lookups/users \\
        --model hdfs:///models/current --store hdfs:///results/recs \\
        --table recs --k 3 --run-id 20270109

Either give every input location, or ``--inputs`` with a folder holding the
inputs as Parquet tables named after their role.  The result store is
created when absent; the run's users get their ``recommendation:product``
cell replaced and every other stored cell is kept.  Rerunning with the same
``--run-id`` leaves the same table.

``--since`` limits the run to users whose lookup cell was written at or after
that time.  ``--stream`` follows the user lookup cells instead: it publishes the
lists of users that are new or changed since the last call with the same
checkpoint folder and stops, or with ``--every`` goes on until it is stopped.
A nightly run and a stream share the store; with the same time as
``--cells-before`` of the one and ``--cells-from`` of the other, each user cell
is taken by one of them.  ``--merge`` folds the store's runs into one afterwards.
"""

from __future__ import annotations

import argparse

from pyspark.sql import functions as F

from pickwise.plans.inputs import RecInputs
from pickwise.plans.models import ModelStore
from pickwise.plans.publish import publish_incremental, publish_run, utc_instant, write_set_aside
from pickwise.plans.store import CellStore
from pickwise.session import build_session, passing_work_tables
from pickwise.sources.tables import table_path
from pickwise.streaming.lookup_stream import USER_BUCKETS, UserRecommendationStream, stream_cells


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    p = argparse.ArgumentParser(description="Publish top-k recommendations to a keyed cell table.")
    p.add_argument("--inputs", help="folder of Parquet input tables (instead of the locations below)")
    p.add_argument("--allow", help="allow list: text file(s), one entry per line")
    p.add_argument("--deny", help="deny list: text file(s), one entry per line")
    p.add_argument("--item-cells", help="item lookup cells (Parquet)")
    p.add_argument("--user-cells", help="user lookup cells (Parquet)")
    p.add_argument("--model", help="saved factor model folder, or a model store whose current model is taken")
    p.add_argument("--store", required=True, help="location of the result cell store")
    p.add_argument("--table", help="catalog name to register the result table under")
    p.add_argument("--k", type=int, default=3, help="picks per user before filtering (default 3)")
    p.add_argument("--run-id", type=int, help="increasing run number, 1 or more (not for --stream)")
    p.add_argument("--since", help="only users whose lookup cell is at least this recent (UTC unless it names a zone)")
    p.add_argument("--cells-before", metavar="TIME", help="with --run-id: leave user lookup cells from this time on to a stream")
    p.add_argument("--cells-from", metavar="TIME", help="with --stream: only user lookup cells from this time on")
    p.add_argument("--set-aside", help="location for lookup cells and vectors that the run cannot use")
    p.add_argument("--stream", metavar="CHECKPOINT", help="follow the user lookup cells from this checkpoint folder")
    p.add_argument("--every", metavar="INTERVAL", help="with --stream: go on, a batch per interval such as '1 minute'")
    p.add_argument("--merge", action="store_true", help="fold the runs in the store into one afterwards")
    p.add_argument("--master", help="Spark master (default: from spark-submit)")
    args = p.parse_args(argv)
    if (args.run_id is None) == (args.stream is None):
        p.error("give either --run-id or --stream")
    if args.stream and (args.since or args.set_aside):
        p.error("--since and --set-aside need --run-id")
    if (args.every or args.cells_from) and not args.stream:
        p.error("--every and --cells-from need --stream")
    if args.cells_before and not args.run_id:
        p.error("--cells-before needs --run-id")
    return args


def follow(inputs: RecInputs, args: argparse.Namespace) -> None:
    """Publish the lists of users as their lookup cells arrive."""
    store = CellStore(inputs.spark, args.store)
    store.ensure(seed=inputs.store_cells)
    if args.table:
        store.register(args.table)
    cells = stream_cells(inputs.spark, args.user_cells or table_path(args.inputs, "user_lookup_cells"))
    if args.cells_from:
        cells = cells.where(F.col("ts") >= utc_instant(args.cells_from))
    job = UserRecommendationStream(inputs, args.k, user_buckets=USER_BUCKETS if args.every else None)
    try:
        job.start(
            cells, args.store, args.stream, available_now=not args.every, processing_time=args.every
        ).awaitTermination()
    finally:
        job.release()


def main(argv: list[str] | None = None) -> None:
    args = parse_args(argv)
    spark = build_session(args.master)
    if args.inputs:
        inputs = RecInputs.from_folder(spark, args.inputs)
    else:
        missing = [n for n in ("allow", "deny", "item_cells", "user_cells", "model") if not getattr(args, n)]
        if missing:
            raise SystemExit(f"missing inputs: {', '.join(missing)} (or give --inputs)")
        inputs = RecInputs.from_files(
            spark,
            args.allow,
            args.deny,
            spark.read.parquet(args.item_cells),
            spark.read.parquet(args.user_cells),
            ModelStore(spark, args.model).current_path() or args.model,
        )
    with passing_work_tables(spark):
        if args.cells_before:
            inputs = inputs.with_user_cells(inputs.user_cells.where(F.col("ts") < utc_instant(args.cells_before)))
        if args.stream:
            follow(inputs, args)
        elif args.since:
            publish_incremental(inputs, args.store, args.run_id, args.since, k=args.k, table=args.table)
        else:
            publish_run(inputs, args.store, args.run_id, k=args.k, table=args.table)
        if args.set_aside:
            write_set_aside(inputs, args.set_aside, args.run_id)
        if args.merge:
            CellStore(spark, args.store).merge_runs()
    print(f"result table holds {CellStore(spark, args.store).current().count()} cells")


if __name__ == "__main__":
    main()
