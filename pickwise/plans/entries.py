"""A log whose latest entry says what counts in a folder of tables.

Entries are small numbered files of JSON lines, written in full under another name
and then renamed.  An entry is never replaced: of two writers that finish at the
same moment, the second one looks at the first one's entry and writes the next.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class EntryLog:
    """The log in folder ``log`` at ``path``, in any file system that Spark writes to."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        # A relative local path would be read relative to the working folder
        # but registered relative to the warehouse; pin it down once.
        self.path = path if "://" in path or os.path.isabs(path) else os.path.abspath(path)

    def _file(self, name: str):
        """``name`` in the store as a Hadoop path, with its file system."""
        target = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return target, target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _latest(self) -> tuple[int, list[dict]]:
        """Number and rows of the latest log entry; 0 and none if there is no log."""
        folder, files = self._file("log")
        if not files.exists(folder):
            return 0, []
        names = [x.getPath().getName() for x in files.listStatus(folder)]
        version = max((int(x[:-5]) for x in names if x.endswith(".json") and x[0] != "."), default=0)
        if not version:
            return 0, []
        stream = files.open(self._file(f"log/{version:012d}.json")[0])
        try:
            lines = bytes(stream.readAllBytes()).decode().splitlines()
        finally:
            stream.close()
        return version, [json.loads(x) for x in lines]

    def _enter(self, change: Callable[[list[dict]], list[dict]]) -> None:
        """Add a log entry with ``change`` of the latest rows, again if another writer was faster."""
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        never_replace = self.spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
        while True:
            version, rows = self._latest()
            lines = [json.dumps({**x, "version": version + 1}) for x in change(rows)]
            draft, files = self._file(f"log/.{uuid.uuid4().hex}")
            stream = files.create(draft, False)
            try:
                stream.write("\n".join(lines).encode())
            finally:
                stream.close()
            entry = self._file(f"log/{version + 1:012d}.json")[0]
            try:
                jvm.org.apache.hadoop.fs.FileContext.getFileContext(entry.toUri(), conf).rename(draft, entry, never_replace)
                return
            except Py4JJavaError as error:
                files.delete(draft, False)
                if "FileAlreadyExistsException" not in error.java_exception.getClass().getName():
                    raise

    def exists(self) -> bool:
        return self._latest()[0] > 0
