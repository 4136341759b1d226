"""The keyed result table: cells in one folder for each run, and a log of the runs that count.

Plain Parquet has no in-place update.  A run therefore writes its cells to a new
folder, and a log entry then makes them visible in one step.  An entry lists all
runs that count from then on; readers take the latest one and read those folders
only.  A job that stops before its entry leaves readers with what they had.

* Upsert: a run's cells win over every earlier version of the same cell; all
  other cells are untouched.  A run is later than those that were there when it was
  first entered, whatever the writers' own numbers are, so batch jobs and streams
  can share a store.
* Idempotent: a run that is repeated keeps its place and replaces its own cells,
  also by none at all.
* Writers that finish at the same moment are entered one after the other: an
  entry's file is never replaced, and the one who comes second looks again.
* Deletion of a published value is a tombstone (``deleted = true``) that
  hides the cell from readers.

``merge_runs`` folds all runs into one, so that reading doesn't slow down with
their number.  Folders that no longer count are left for their owner to remove,
since readers may still be at them; ``unused_folders`` names them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickwise.plans.entries import EntryLog
from pickwise.session import small_batches
from pickwise.sources.cells import CELL_ADDRESS, current_cells

STORE_SCHEMA = (
    "row_key string, family string, qualifier string, value string, ts timestamp, deleted boolean"
)
# Merged cells keep the writer and the place of the run that they are from.
_FILE_SCHEMA = f"{STORE_SCHEMA}, from_writer string, from_place bigint, run string"
_RUN_SCHEMA = "run string, writer string, run_id bigint, place bigint"
BASE_RUN = 0


class CellStore(EntryLog):
    """A cell table at ``path`` with idempotent upserts by run."""

    # -- writing ----------------------------------------------------------------

    def ensure(self, seed: DataFrame | None = None) -> None:
        """Create the store when absent, starting from ``seed`` cells if given.

        The seed (cells left by earlier runs, possibly with several versions
        and exported copies) becomes the base run; versions inside it
        are resolved by ``ts`` as usual.
        """
        if self.exists():
            return
        base = seed if seed is not None else self.spark.createDataFrame([], STORE_SCHEMA)
        self.write_run(BASE_RUN, base, writer="base")

    @staticmethod
    def _place(runs: list[dict], writer: str, run_id: int) -> int:
        """The run's place in the log: its old one if it is repeated, else the next."""
        own = {x["run_id"]: x["place"] for x in runs if x["writer"] == writer}
        if run_id in own:
            return own[run_id]
        if own and run_id < max(own):
            raise ValueError(f"run {run_id} of {writer} is older than its run {max(own)}, which is stored")
        return max((x["place"] for x in runs), default=-1) + 1

    def _write(self, cells: DataFrame) -> str:
        """Write ``cells`` to a new folder; its name."""
        run, names = f"r{uuid.uuid4().hex}", set(cells.columns)
        columns = []
        for column in _FILE_SCHEMA.split(", ")[:-1]:
            name, kind = column.split()
            default = F.lit(False) if name == "deleted" else F.lit(None)
            columns.append((F.col(name) if name in names else default).cast(kind).alias(name))
        with small_batches(cells.sparkSession):
            cells.select(*columns).write.parquet(f"{self.path}/cells/run={run}")
        return run

    def write_run(self, run_id: int, cells: DataFrame, writer: str = "batch") -> None:
        """Write one run's cells, replacing what the same run has written before.

        ``cells`` has ``row_key, family, qualifier, value, ts`` and optionally
        ``deleted``.  A new run of a writer must have a higher number than its
        stored ones.
        """
        run_id = int(run_id)
        self._place(self._latest()[1], writer, run_id)  # refuse before any work
        run = self._write(cells)

        def with_run(runs: list[dict]) -> list[dict]:
            new = {"run": run, "writer": writer, "run_id": run_id, "place": self._place(runs, writer, run_id)}
            return [x for x in runs if (x["writer"], x["run_id"]) != (writer, run_id)] + [new]

        self._enter(with_run)

    def merge_runs(self, gone: DataFrame | None = None) -> None:
        """Fold all runs into one folder with the latest version of each cell.

        Cells whose ``row_key`` is in ``gone`` are left out.  Readers go on with the
        old folders meanwhile, and runs that are entered meanwhile stay as they
        are.  A merged run that is repeated later still replaces its own cells and
        not those of later runs; what its cells had replaced is no longer there.
        """
        _, merged = self._latest()
        cells = self._current(self._versions(merged), "from_writer", "from_place")
        if gone is not None:
            cells = cells.join(gone.select("row_key").distinct(), "row_key", "left_anti")
        run, folders = self._write(cells), {x["run"] for x in merged}
        base = {"run": run, "writer": f"merged-{run}", "run_id": 0, "place": -1}

        def with_merged(runs: list[dict]) -> list[dict]:
            # the merged runs stay known by their places, without a folder
            known = [x if x["run"] not in folders else {**x, "run": None} for x in runs]
            return [base, *(x for x in known if x["run"] or not x["writer"].startswith("merged-"))]

        self._enter(with_merged)

    def unused_folders(self) -> list[str]:
        """Folders of cells that no longer count, or not yet: left by merged, repeated, stopped or running jobs."""
        used = {f"run={x['run']}" for x in self._latest()[1]}
        folder, files = self._file("cells")
        found = [x.getPath() for x in files.listStatus(folder)] if files.exists(folder) else []
        return sorted(x.toString() for x in found if x.getName() not in used)

    # -- reading ----------------------------------------------------------------

    def _versions(self, runs: list[dict]) -> DataFrame:
        live = [x for x in runs if x["run"]]
        if not live:
            raise ValueError(f"there is no store at {self.path}")
        folders = [f"{self.path}/cells/run={x['run']}" for x in live]
        cells = self.spark.read.schema(_FILE_SCHEMA).option("basePath", f"{self.path}/cells").parquet(*folders)
        rows = [tuple(x[name.split()[0]] for name in _RUN_SCHEMA.split(", ")) for x in live]
        return cells.join(F.broadcast(self.spark.createDataFrame(rows, _RUN_SCHEMA)), "run").select(
            *(x.split()[0] for x in STORE_SCHEMA.split(", ")),
            F.coalesce("from_writer", "writer").alias("from_writer"),
            F.coalesce("from_place", "place").alias("from_place"),
            # a repeated run wins over its own merged cells
            F.col("from_place").isNull().alias("own"),
        )

    @staticmethod
    def _current(versions: DataFrame, *extra: str) -> DataFrame:
        return current_cells(versions, version_order=("from_place", "own", "ts"), extra=("deleted", *extra))

    def current(self, include_deleted: bool = False, without_writer: str | None = None) -> DataFrame:
        """The current value of every cell: ``row_key, family, qualifier, value, ts``.

        ``without_writer`` shows the cells as if that writer had written none.
        """
        versions = self._versions(self._latest()[1])
        if without_writer is not None:
            versions = versions.where(F.col("from_writer") != without_writer)
        cur = self._current(versions)
        if not include_deleted:
            cur = cur.where(~F.coalesce(F.col("deleted"), F.lit(False)))
        return cur.select(*CELL_ADDRESS, "value", "ts")

    def register(self, table: str) -> None:
        """Make catalog name ``table`` a view of the current cells, also after later runs."""
        self.spark.sql(
            f"""CREATE OR REPLACE VIEW {table} AS
            WITH entries AS (SELECT * FROM json.`{self.path}/log`),
            runs AS (SELECT run AS live, place FROM entries WHERE version = (SELECT max(version) FROM entries))
            SELECT row_key, family, qualifier, latest.value, latest.ts
            FROM (
              SELECT row_key, family, qualifier,
                     max_by(struct(value, ts, deleted),
                            struct(coalesce(from_place, place), from_place IS NULL, ts)) AS latest
              FROM parquet.`{self.path}/cells` JOIN runs ON run = live
              GROUP BY row_key, family, qualifier
            )
            WHERE NOT coalesce(latest.deleted, false)"""
        )
