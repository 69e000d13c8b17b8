"""A merge-on-read Parquet table that supports upserts and deletes without full rewrites.

Each write goes to a new versioned folder that becomes visible only once its commit marker exists,
so an interrupted write leaves the previous version readable. A ``snapshot`` folder holds the full
table and a ``changes`` folder holds only the keys affected by one merge. Assumes a single writer.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hoopline.operators.joins import skew_safe_join
from hoopline.schemas import BOOLEAN, LONG, schema_of
from hoopline.sources.files import marked_folders, read_marker, write_marker
from hoopline.sources.tables import create_local_df, read_table

_COMMITTED = "_COMMITTED"
_RECENT = "_RECENT"
_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_CHANGE_FIELDS = schema_of(_removed=BOOLEAN, _version=LONG).fields


@dataclass(frozen=True)
class KeyedTable:
    """A versioned table stored under ``root``, with ``keys`` as its merge key.

    The table is compacted into a new snapshot after ``compact_after`` merges to bound read
    amplification. Old folders are never deleted; ``superseded`` lists those that are safe to
    remove. If ``sorted_by`` is set, files are sorted by that column to enable data skipping.
    """

    spark: SparkSession
    root: str
    schema: StructType
    keys: Sequence[str]
    compact_after: int = 16
    sorted_by: str | None = None

    def version(self) -> int | None:
        """Return the latest committed version, or None if there are no commits."""
        return max((version for _, version in self._recent()), default=None)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table at version ``as_of``, defaulting to the latest."""
        snapshot, merges = self._layers(as_of)
        if not merges:
            return self._read_snapshot(snapshot)
        reader = self.spark.read.schema(StructType(self.schema.fields + _CHANGE_FIELDS))
        changes = reader.parquet(*[self._path(_CHANGES, version) for version in merges])
        latest = changes.groupBy(*self.keys).agg(F.max("_version").alias("_version"))
        if len(merges) > 1:
            changes = skew_safe_join(
                changes, latest, latest.columns, "left_semi", null_safe=True
            )
        upserts = changes.filter(~F.col("_removed")).select(*self.schema.names)
        if snapshot is None:
            return upserts
        unchanged = skew_safe_join(
            self._read_snapshot(snapshot),
            latest,
            self.keys,
            "left_anti",
            null_safe=True,
        )
        return unchanged.unionByName(upserts)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table by committing ``df`` as a new snapshot."""
        self._commit(df.select(*self.schema.names), _SNAPSHOT, self._next_version())

    def merge(
        self,
        upserts: DataFrame,
        removed: DataFrame | None = None,
        version: int | None = None,
    ) -> None:
        """Delete all rows whose key is in ``upserts`` or ``removed``, then insert ``upserts``.

        Streaming jobs pass the batch ID as ``version`` to make replays idempotent.
        """
        next_version = self._next_version()
        version = next_version if version is None else version
        if version < next_version:
            return
        changes = upserts.select(*self.schema.names, F.lit(False).alias("_removed"))
        if removed is not None:
            tombstones = removed.select(*self.keys, F.lit(True).alias("_removed"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._commit(
            changes.withColumn("_version", F.lit(version).cast(LONG)), _CHANGES, version
        )
        _, merges = self._layers(version)
        if len(merges) >= self.compact_after:
            self._commit(self.read(), _SNAPSHOT, version)

    def superseded(self) -> list[str]:
        """List the folders that are not needed to read the current or previous version."""
        snapshot, _ = self._layers(self._next_version() - 2)
        if snapshot is None:
            return []
        older = [commit for commit in self._folders() if commit[1] <= snapshot]
        return sorted(
            self._path(*commit) for commit in older if commit != (_SNAPSHOT, snapshot)
        )

    def _next_version(self) -> int:
        version = self.version()
        return 0 if version is None else version + 1

    def _path(self, kind: str, version: int) -> str:
        return f"{self.root}/{kind}-{version:010d}"

    def _folders(self) -> list[tuple[str, int]]:
        names = [
            name.split("-")
            for name in marked_folders(self.spark, self.root, _COMMITTED)
        ]
        return [(kind, int(version)) for kind, version in names]

    def _recent(self) -> list[tuple[str, int]]:
        """Return recent commits, oldest first, using the manifest to avoid listing folders.

        The manifest is cleared during a commit, so it is never stale. If it is missing or invalid,
        fall back to a full listing.
        """
        try:
            return json.loads(read_marker(self.spark, f"{self.root}/{_RECENT}") or "")
        except json.JSONDecodeError:
            return sorted(self._folders(), key=lambda commit: commit[::-1])

    def _layers(self, as_of: int | None) -> tuple[int | None, list[int]]:
        """Return the versions of the latest snapshot and subsequent merges, up to ``as_of``."""
        commits = self._recent()
        if commits and as_of is not None and as_of < commits[-1][1] - 1:
            commits = self._folders()
        visible = [(kind, v) for kind, v in commits if as_of is None or v <= as_of]
        snapshot = max((v for kind, v in visible if kind == _SNAPSHOT), default=None)
        return snapshot, sorted(
            v for _, v in visible if snapshot is None or v > snapshot
        )

    def _read_snapshot(self, version: int | None) -> DataFrame:
        if version is None:
            return create_local_df(self.spark, [], self.schema)
        return read_table(self.spark, self._path(_SNAPSHOT, version), self.schema)

    def _commit(self, df: DataFrame, kind: str, version: int) -> None:
        path = self._path(kind, version)
        manifest_path = f"{self.root}/{_RECENT}"
        if self.sorted_by:
            df = df.repartition(self.sorted_by).sortWithinPartitions(self.sorted_by)
        df.write.parquet(path, mode="overwrite")
        commits = [*self._recent(), (kind, version)]
        cutoff = max(
            (v for k, v in commits if k == _SNAPSHOT and v < version), default=0
        )
        write_marker(self.spark, manifest_path)
        write_marker(self.spark, f"{path}/{_COMMITTED}")
        write_marker(
            self.spark,
            manifest_path,
            json.dumps([c for c in commits if c[1] >= cutoff]),
        )
