"""Parquet tables with atomic multi-table commits.

Upserts and streaming sinks must tolerate partial writes and subsequent replays, which plain
Parquet directories cannot. Each write goes to a new directory (a part), and a manifest, written
last, lists the parts of each table. Concurrent writers are not supported.
"""

from __future__ import annotations

import copy
import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tritally.sources.files import FileSystemPath, ManagedPaths

# Compaction threshold: this many parts of one generation are compacted into one part of the next,
# so a table's part count grows logarithmically with the number of appends.
PARTS_PER_GENERATION = 16

# Parts of at least this size are compacted only if the table has a merge function to shrink them.
LARGE_PART_BYTES = 2**30

# Superseded parts are retained for this many commits because readers may still be using them.
RETAINED_VERSIONS = 16


@dataclass(frozen=True)
class TableSpec:
    """A table definition. ``merge`` reduces rows from multiple appends to one row per key."""

    name: str
    schema: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    sort_by: tuple[str, ...] = ()


class TableStore:
    """A directory of tables, committed atomically with their progress markers (``marks``).

    ``parameters`` are fixed by the first commit. Opening the store with different parameters
    raises ``ValueError``; omitting them uses the stored values.
    """

    def __init__(self, spark: SparkSession, path: str, parameters: dict | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._files = ManagedPaths(spark)
        self._superseded: list[str] | None = None
        requested_params = json.loads(json.dumps(parameters))
        self._state = {
            "version": 0,
            "parameters": requested_params,
            "marks": {},
            "tables": {},
        }
        if manifests := FileSystemPath(spark, f"{self.path}/versions/*.json").names():
            self._state = json.loads(
                FileSystemPath(
                    spark, f"{self.path}/versions/{max(manifests)}"
                ).read_text()
            )
            for path in self.expired_paths():
                if not FileSystemPath(spark, path).exists():
                    del self._state["retired"][self._relative(path)]
        if requested_params is not None and requested_params != self.parameters:
            raise ValueError(
                f"{self.path} was written with different parameters: {self.parameters}, "
                f"not {requested_params}"
            )

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._state["version"]

    @property
    def parameters(self) -> dict | None:
        return self._state["parameters"]

    @property
    def marks(self) -> dict:
        return self._state["marks"]

    def has(self, table: TableSpec) -> bool:
        """Return whether the table has ever been written to."""
        return bool(self._parts(table))

    def read(self, table: TableSpec) -> DataFrame:
        """Read the table, including any uncommitted writes from the current transaction."""
        return self._merged(table, self._parts(table))

    def read_unmerged(self, table: TableSpec) -> DataFrame:
        """Read the table without merging, for callers that filter or aggregate it themselves."""
        return self._scan(table, self._parts(table))

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit the block's writes and progress markers atomically, or roll back on failure."""
        committed_state = self._state
        self._state = copy.deepcopy(committed_state)
        self._superseded = [self._manifest_path()] if self.version else []
        try:
            yield
            self._state["version"] += 1
            retired = self._state.setdefault("retired", {})
            retired |= {self._relative(path): self.version for path in self._superseded}
            paths_to_delete = [
                path for path in self.expired_paths() if self._files.owns(path)
            ]
            for path in paths_to_delete:
                del retired[self._relative(path)]
            self._files.new_file(self._manifest_path(), json.dumps(self._state))
        except BaseException:
            self._state = committed_state
            raise
        finally:
            self._superseded = None
        for path in paths_to_delete:
            self._files.discard(path)

    def expired_paths(self) -> list[str]:
        """List the parts and manifests superseded at least ``RETAINED_VERSIONS`` commits ago.

        A run deletes only the expired paths that it created. Paths from earlier runs are listed
        but left for the directory's owner to clean up.
        """
        retired = self._state.get("retired", {})
        expired = (
            name
            for name, ver in retired.items()
            if ver <= self.version - RETAINED_VERSIONS
        )
        return [f"{self.path}/{name}" for name in expired]

    def append(self, table: TableSpec, rows: DataFrame) -> DataFrame:
        """Append rows, compact if needed, and return the appended rows read back from storage."""
        appended_df = self._swap(table, [], rows)
        generation = 0
        while True:
            candidates = [
                part for part in self._parts(table) if part["generation"] == generation
            ]
            if len(candidates) < PARTS_PER_GENERATION:
                return appended_df
            generation += 1
            self._swap(table, candidates, self._merged(table, candidates), generation)

    def replace(self, table: TableSpec, rows: DataFrame) -> DataFrame:
        """Overwrite a table and return the new rows read back from storage."""
        return self._swap(table, self._parts(table), rows)

    def replace_groups(
        self, table: TableSpec, keys_df: DataFrame, rows: DataFrame
    ) -> DataFrame:
        """Delete rows matching ``keys_df``, rewriting only affected parts, then append ``rows``."""
        for part in self._parts(table):
            part_df = self._scan(table, [part])
            if not part_df.join(keys_df, keys_df.columns, "left_semi").isEmpty():
                unmatched_df = part_df.join(keys_df, keys_df.columns, "left_anti")
                self._swap(table, [part], unmatched_df, part["generation"])
        return self.append(table, rows)

    def _manifest_path(self) -> str:
        return f"{self.path}/versions/{self.version:012d}.json"

    def _relative(self, path: str) -> str:
        return path.removeprefix(f"{self.path}/")

    def _parts(self, table: TableSpec) -> list[dict]:
        return self._state["tables"].get(table.name, [])

    def _folders(self, parts: list[dict]) -> list[str]:
        return [f"{self.path}/{part['folder']}" for part in parts]

    def _scan(self, table: TableSpec, parts: list[dict]) -> DataFrame:
        if not parts:
            null_array = F.lit(None).cast(f"array<struct<{table.schema}>>")
            return self.spark.range(1).select(F.inline(null_array)).limit(0)
        return self.spark.read.schema(table.schema).parquet(*self._folders(parts))

    def _merged(self, table: TableSpec, parts: list[dict]) -> DataFrame:
        rows = self._scan(table, parts)
        return table.merge(rows) if table.merge and len(parts) > 1 else rows

    def _swap(
        self,
        table: TableSpec,
        old_parts: list[dict],
        rows: DataFrame,
        generation: int | None = 0,
    ) -> DataFrame:
        if self._superseded is None:
            raise RuntimeError("a store can be written only inside transaction()")
        part_dir = self._files.new_folder(f"{self.path}/{table.name}", "part")
        rows = rows.to(self._scan(table, []).schema)
        (rows.sort(*table.sort_by) if table.sort_by else rows).write.parquet(part_dir)
        if (
            table.merge is None
            and FileSystemPath(self.spark, part_dir).size() >= LARGE_PART_BYTES
        ):
            generation = None
        new_part = {"folder": self._relative(part_dir), "generation": generation}
        retained_parts = [part for part in self._parts(table) if part not in old_parts]
        self._state["tables"][table.name] = [*retained_parts, new_part]
        self._superseded.extend(self._folders(old_parts))
        return self._scan(table, [new_part])
