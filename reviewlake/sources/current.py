"""A table that a stream keeps current and that can be read at any time.

The table is a base snapshot and the changes of every micro-batch since. A batch writes
its changes to a fresh folder and commits them last, so they show all at once, and a
batch that is run again after a stop finds its commit and adds nothing. Reading merges
the base with the changes committed by then; the changes of few batches are small beside
the base, so that is one join, mostly without moving the base. After ``merge_after``
batches the merged table becomes the next base.

Merging must not depend on the order of the changes. Files of older states are left for
readers that still use them; give the folder a retention policy.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from reviewlake.sources.tables import COMMIT_MARKER, commit_attempt, committed_attempt, new_attempt


def committed_folders(spark: SparkSession, folder: str) -> dict[int, str]:
    """The committed output folder of each numbered batch below ``folder``. Only these
    names, one per batch, pass through the Spark driver."""
    try:
        markers = (spark.read.text(f"{folder}/*/{COMMIT_MARKER}")
                   .select(F.input_file_name().alias("marker"), "value").collect())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    found = {}
    for m in markers:
        batch = m.marker.rsplit(f"/{COMMIT_MARKER}", 1)[0]
        found[int(batch.rsplit("/", 1)[-1])] = f"{batch}/{m.value}"
    return found


@dataclass
class CurrentTable:
    """``merge(base, changes)`` gives the next base, of the same columns; ``changes`` has
    one frame for each name in ``kinds``. Batches may also write ``rejected`` requests."""

    spark: SparkSession
    folder: str
    schema: StructType
    kinds: dict[str, StructType | str]
    merge: Callable[[DataFrame, dict[str, DataFrame]], DataFrame]
    merge_after: int = 16

    def start(self, base: DataFrame) -> None:
        """Write the first base, unless the folder already has one."""
        if not committed_folders(self.spark, f"{self.folder}/bases"):
            self._write_base(0, base)

    def _write_base(self, number: int, base: DataFrame) -> None:
        """Base ``number`` holds the changes of all batches below that number."""
        folder = f"{self.folder}/bases/{number:012d}"
        name, attempt = new_attempt(folder)
        base.write.parquet(attempt)
        commit_attempt(self.spark, folder, name)

    def _changes(self, name: str, schema: StructType | str, since: int) -> tuple[DataFrame, int]:
        batches = {b: path for b, path in committed_folders(self.spark, f"{self.folder}/batches").items() if b >= since}
        paths = [f"{path}/{name}" for _, path in sorted(batches.items())]
        if not paths:
            return self.spark.createDataFrame([], schema), 0
        return self.spark.read.schema(schema).parquet(*paths), len(paths)

    def read(self) -> DataFrame:
        """The table with every change committed so far."""
        return self._state()[0]

    def _state(self) -> tuple[DataFrame, int]:
        bases = committed_folders(self.spark, f"{self.folder}/bases")
        base = self.spark.read.schema(self.schema).parquet(bases[max(bases)])
        changes = {name: self._changes(name, schema, max(bases)) for name, schema in self.kinds.items()}
        n_batches = max(n for _, n in changes.values())
        return (self.merge(base, {name: df for name, (df, _) in changes.items()}) if n_batches else base), n_batches

    def rejected(self) -> DataFrame:
        """The refused requests of all batches: ``seq`` and ``reason``."""
        return self._changes("rejected", "seq bigint, reason string", 0)[0]

    def changes(self, kind: str) -> DataFrame:
        """One kind of change, of all batches."""
        return self._changes(kind, self.kinds[kind], 0)[0]

    def sink(self, split: Callable[[DataFrame], dict[str, DataFrame]]) -> Callable[[DataFrame, int], None]:
        """For ``foreachBatch``: write what ``split`` makes of a micro-batch, one frame
        for each kind of change and one for ``rejected``."""
        def write(batch: DataFrame, batch_id: int) -> None:
            folder = f"{self.folder}/batches/{batch_id:012d}"
            if committed_attempt(self.spark, folder) is not None:
                return
            name, attempt = new_attempt(folder)
            batch.persist()
            for kind, rows in split(batch).items():
                rows.write.parquet(f"{attempt}/{kind}")
            batch.unpersist()
            commit_attempt(self.spark, folder, name)
            merged, n_batches = self._state()
            if n_batches >= self.merge_after:
                self._write_base(batch_id + 1, merged)
        return write
