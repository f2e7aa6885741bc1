"""Tables that batches are merged into, as Parquet folders under one path.

``<path>/commits`` has one row per merge: its number, the id of the batch and the folders that
make up the table from then on.  A merge writes its folder first and then adds its row, which
appears in one step.  A run that stops before that leaves the old table in force, and a folder
that no commit names is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession

COMMIT = "version bigint, batch_id bigint, folders array<string>"
MAX_FOLDERS = 8  # a reader never combines more; the merge after that writes the table anew


class MergedTable:
    """A table whose content is ``reduce`` of everything merged so far.

    ``reduce`` maps rows to rows of the same columns.  Reducing parts first, and merging rows again or
    in another order, must give the same result, as with a maximum per key.  One writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, reduce: Callable[[DataFrame], DataFrame]):
        self.spark, self.path, self.schema, self.reduce = spark, path.rstrip("/"), schema, reduce

    def last_commit(self) -> Row | None:
        try:
            return self.spark.read.schema(COMMIT).parquet(f"{self.path}/commits").orderBy("version", ascending=False).first()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _rows(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{f}" for f in folders])

    def read(self) -> DataFrame:
        last = self.last_commit()
        return self.reduce(self._rows(last.folders if last else []))

    def merge(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Merge ``rows``; a batch whose id isn't above that of the last merge is in the table already."""
        last = self.last_commit()
        version, folders = (last.version + 1, last.folders) if last else (0, [])
        if batch_id is not None and last and last.batch_id is not None and batch_id <= last.batch_id:
            return
        if len(folders) >= MAX_FOLDERS:
            rows, folders = self._rows(folders).unionByName(rows.select(*self._rows([]).columns)), []
        folder = f"rows-{version}-{uuid.uuid4().hex[:8]}"
        self.reduce(rows).write.parquet(f"{self.path}/{folder}")
        commit = self.spark.createDataFrame([(version, batch_id, [*folders, folder])], COMMIT)
        commit.coalesce(1).write.mode("append").parquet(f"{self.path}/commits")
