"""Tables published as numbered versions with an atomic commit record.

A version's data is written to a fresh folder first; the version exists only
once a commit record (one row of JSON in a folder of the attempt's own) is
complete. A run that stops at any point before that leaves folders without a
readable record, which readers never see and later runs never touch. If two
writers commit the same version, the record that comes first by name counts
and the other writer fails.
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_COMMIT_SCHEMA = "version BIGINT, data_path STRING, info STRING"


class VersionedTable:
    """A table under `root` whose readers always see one complete, committed version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def _commits_path(self) -> str:
        return f"{self.root}/_commits"

    def commits(self) -> list[dict]:
        """Committed versions, oldest first (a few small metadata rows)."""
        try:
            records = self.spark.read.schema(_COMMIT_SCHEMA).json(f"{self._commits_path}/*")
            found = records.orderBy(F.col("version").desc(), F.col("data_path").desc()).collect()
        except AnalysisException:
            return []
        rows = reversed({r["version"]: r for r in found}.values())
        return [{"version": r["version"], "data_path": r["data_path"], "info": json.loads(r["info"] or "{}")} for r in rows]

    def latest(self) -> dict | None:
        commits = self.commits()
        return commits[-1] if commits else None

    def read(self) -> DataFrame | None:
        """The latest committed version, or None before the first commit."""
        latest = self.latest()
        return None if latest is None else self.spark.read.parquet(latest["data_path"])

    def read_all(self) -> DataFrame | None:
        """Every committed version's rows together (for tables whose versions are deltas)."""
        paths = [c["data_path"] for c in self.commits()]
        return self.spark.read.parquet(*paths) if paths else None

    def has_version(self, version: int) -> bool:
        """Whether `version` is committed; reads only that version's commit record."""
        try:
            rows = self.spark.read.schema(_COMMIT_SCHEMA).json(f"{self._commits_path}/{version:012d}-*").limit(1).collect()
        except AnalysisException:
            return False
        return len(rows) == 1

    def commit(self, df: DataFrame, info: dict | None = None, version: int | None = None) -> int:
        """Write `df` as a version (the next one by default) and commit it; returns the version number.

        Committing a version that already exists fails, so a replayed
        micro-batch can never be counted twice.
        """
        if version is None:
            latest = self.latest()
            version = 1 if latest is None else latest["version"] + 1
        if self.has_version(version):
            raise ValueError(f"version {version} of {self.root} is already committed")
        attempt = f"{version:012d}-{uuid.uuid4().hex}"
        data_path = f"{self.root}/data/{attempt}"
        df.write.mode("errorifexists").parquet(data_path)
        fields = {"version": F.lit(version).cast("bigint"), "data_path": F.lit(data_path), "info": F.lit(json.dumps(info or {}))}
        record = self.spark.range(0, 1, 1, 1).select(*[value.alias(name) for name, value in fields.items()])
        record.write.mode("errorifexists").json(f"{self._commits_path}/{attempt}")
        if data_path not in {c["data_path"] for c in self.commits()}:
            raise ValueError(f"another writer committed version {version} of {self.root}")
        return version
