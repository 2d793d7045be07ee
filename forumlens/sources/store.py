"""Tables and models kept at a path of the caller's choice, from one run to the next.

Every write makes a new version beside the old ones. It counts only once its marker exists, which is
the last thing written, so a run that stops half-way leaves the table as it was and can simply be
repeated, and jobs that read an older version finish undisturbed. A write that would change nothing
makes no new version. Old versions are kept; remove them when no job reads them any more.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_MARKER = "_published-"


class TableStore:
    """Named tables under ``path``, any folder that Spark can write to."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._paths = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._files = self._paths(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _names(self, folder: str) -> list[str]:
        path = self._paths(folder)
        return sorted(f.getPath().getName() for f in self._files.listStatus(path)) if self._files.exists(path) else []

    def _current(self, name: str) -> tuple[str, str] | None:
        """Folder and content mark of the newest published version."""
        for version in reversed(self._names(f"{self.path}/{name}")):
            folder = f"{self.path}/{name}/{version}"
            marks = [n for n in self._names(folder) if n.startswith(_MARKER)] if version.startswith("v") else []
            if marks:
                return folder, marks[0]
        return None

    def location(self, name: str) -> str | None:
        """The folder of the current version; ``None`` when nothing was published."""
        current = self._current(name)
        return current and current[0]

    def publish(self, name: str, write: Callable[[str], str]) -> str:
        """Let ``write`` fill a new folder and make it the current version.

        ``write`` returns a short mark of the content. When the current version has the same one,
        it stays, and the new folder is removed again. Returns the current version's folder.
        """
        versions = [n for n in self._names(f"{self.path}/{name}") if n.startswith("v")]
        number = int(versions[-1][1:11]) + 1 if versions else 1
        folder = f"{self.path}/{name}/v{number:010d}-{uuid.uuid4().hex[:8]}"
        mark = _MARKER + write(folder)
        current = self._current(name)
        if current and current[1] == mark:
            self._files.delete(self._paths(folder), True)
            return current[0]
        self._files.create(self._paths(f"{folder}/{mark}"), False).close()
        return folder

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Make ``rows`` the content of table ``name``; returns the table as later jobs read it."""

        def fill(folder: str) -> str:
            # Count and hash sums don't depend on the order of rows; taken while writing.
            seen = Observation()
            sums = [F.sum(F.xxhash64(F.lit(seed), *rows.columns).cast("decimal(20,0)")).alias(f"sum{seed}") for seed in (1, 2)]
            rows.observe(seen, F.count(F.lit(1)).alias("n"), *sums).write.parquet(folder)
            found = seen.get
            return "-".join(f"{int(found[c] or 0) % (1 << 64):x}" for c in ("n", "sum1", "sum2"))

        return self.spark.read.parquet(self.publish(name, fill))

    def read(self, name: str) -> DataFrame | None:
        """Table ``name``, or ``None`` when it was never published."""
        folder = self.location(name)
        return None if folder is None else self.spark.read.parquet(folder)
