"""Result tables that are replaced or merged by key, as plain Parquet with manifests.

Without a table format that supports MERGE, a table is a folder of Parquet
parts and of numbered manifests. A manifest maps each part (a day, or the whole
table) to the folder that holds its rows, and readers take the highest one. A merge
rewrites only the parts that its rows touch; the next manifest keeps the others where they are.

A manifest is created in one step and never replaced. A merge that dies half-way
leaves folders that no manifest names, running it again gives the same table, and of
two merges at once the second starts over on the rows of the first.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trafficlens.session import hadoop_path, list_dirs, list_files, read_text, write_once

KEEP_VERSIONS = 10
WHOLE = "all"
_PART = "_tl_part"


class VersionedTable:
    """A table of numbered versions below ``path``.

    ``part`` deals the rows into parts, such as the day of a timestamp. Each
    writer removes what it wrote itself once ``keep`` newer versions exist, so a job that
    refreshes for months leaves a bounded number of folders, and a reader has that many refreshes to finish.
    """

    def __init__(self, spark: SparkSession, path: str, part: Column | None = None, keep: int = KEEP_VERSIONS) -> None:
        self.spark, self.path, self.keep = spark, path, keep
        self.part = F.lit(WHOLE) if part is None else F.coalesce(part.cast("string"), F.lit("null"))
        self._folders: list[str] = []  # written by this object and still there
        self._versions: dict[int, dict] = {}  # manifests written by this object and still there

    def _numbers(self) -> list[int]:
        names = (name.removesuffix(".json") for name in list_files(self.spark, f"{self.path}/versions"))
        return sorted(int(name) for name in names if name.isdigit())

    def _manifest(self, number: int) -> dict:
        return self._versions.get(number) or json.loads(read_text(self.spark, f"{self.path}/versions/{number:08d}.json"))

    def _rows(self, manifest: dict, parts: list[str]) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f"{self.path}/{manifest['parts'][part]}" for part in parts))

    def read(self) -> DataFrame | None:
        """The rows of the newest version, or None for a new table."""
        numbers = self._numbers()
        if not numbers:
            return None
        manifest = self._manifest(numbers[-1])
        return self._rows(manifest, sorted(manifest["parts"]))

    def _write(self, rows: DataFrame, part: Column) -> dict[str, str]:
        """Write rows once, dealt into parts; returns the folder of each part."""
        folder = f"rows/{uuid.uuid4().hex}"
        self._folders.append(folder)
        rows.withColumn(_PART, part).write.partitionBy(_PART).parquet(f"{self.path}/{folder}")
        names = [name for name in list_dirs(self.spark, f"{self.path}/{folder}") if name.startswith(f"{_PART}=")]
        return {name.removeprefix(f"{_PART}="): f"{folder}/{name}" for name in names}

    def _commit(self, number: int, schema: StructType, parts: dict[str, str]) -> bool:
        manifest = {"schema": schema.jsonValue(), "parts": parts}
        if not write_once(self.spark, f"{self.path}/versions/{number:08d}.json", json.dumps(manifest)):
            return False
        self._versions[number] = manifest
        self._expire(number)
        return True

    def _expire(self, newest: int) -> None:
        """Remove the versions and folders that this object wrote and the newest versions do not use."""
        for number in [n for n in self._versions if n <= newest - self.keep]:
            self._remove(f"versions/{number:08d}.json")
            del self._versions[number]
        if any(n not in self._versions for n in self._numbers() if n > newest - self.keep):
            return  # another writer's recent version may use these folders
        used = {path.rsplit("/", 1)[0] for manifest in self._versions.values() for path in manifest["parts"].values()}
        for folder in [f for f in self._folders if f not in used]:
            self._remove(folder)
            self._folders.remove(folder)

    def _remove(self, made: str) -> None:
        fs, hpath = hadoop_path(self.spark, f"{self.path}/{made}")
        fs.delete(hpath, True)

    def replace(self, rows: DataFrame) -> None:
        """Make ``rows`` the whole content of the table."""
        parts = self._write(rows, self.part)
        while not self._commit((self._numbers() or [0])[-1] + 1, rows.schema, parts):
            pass

    def merge(self, updates: DataFrame, keys: list[str]) -> None:
        """Upsert ``updates`` (one row per key).

        Rows with a key in ``updates`` are replaced, new keys are inserted and no
        row is removed. The updates are computed once; only parts that they touch are read and rewritten,
        so a key must always belong to the same part.
        """
        fresh = self._write(updates, self.part)
        while True:
            number = (self._numbers() or [0])[-1]
            parts, schema = dict(fresh), updates.schema
            if number:
                before = self._manifest(number)
                schema = StructType.fromJson(before["schema"])
                touched = sorted(set(fresh) & set(before["parts"]))
                parts = before["parts"] | fresh
                if touched:
                    new = self._rows({"schema": updates.schema.jsonValue(), "parts": fresh}, touched)
                    kept = self._rows(before, touched).join(new.select(*keys), keys, "left_anti")
                    parts |= self._write(kept.select(*schema.names).unionByName(new.select(*schema.names)), self.part)
            if self._commit(number + 1, schema, parts):
                return


def read_keyed(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest version of the table at ``table``, or None if it has none."""
    return VersionedTable(spark, table).read()


def merge_by_key(updates: DataFrame, table: str, keys: list[str]) -> None:
    """Upsert ``updates`` (one row per key) into the unpartitioned table at ``table``."""
    VersionedTable(updates.sparkSession, table).merge(updates, keys)
