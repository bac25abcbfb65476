"""Keyed tables that support upserts and deletes, stored as versioned, partitioned Parquet directories.

Each version stores only its changes, with one directory per affected partition. Its manifest maps every
partition to the chain of versions to merge on read. Readers scan only the partitions they need, and a
partition is compacted only once its own version chain grows long.

Versions are immutable and committed atomically, so reads can run concurrently with writes, an interrupted
write leaves the previous version intact, and writing the same version again is a no-op.
"""

from collections.abc import Container
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, max_by, pmod, struct
from pyspark.sql.types import StructType

from keytide.functions.clock import to_micros
from keytide.session import create_empty_df
from keytide.sources import files

# Number of hash buckets for a new table. Defaults to the number of shuffle partitions.
BUCKETS_SETTING = "spark.keytide.table.buckets"
ALL_PARTITIONS = range(-(2**63), 2**63)

_MANIFEST = "_manifest.json"

type _Chains = dict[int, list[int]]


def period_index_sql(ts_column: str, period: timedelta) -> str:
    """Return SQL for ``TableSpec.period``: the index of the period containing ``ts_column``, from the Unix epoch."""
    return f"(unix_micros({ts_column}) - pmod(unix_micros({ts_column}), {to_micros(period)})) DIV {to_micros(period)}"


@dataclass(frozen=True)
class TableSpec:
    """The definition of a stored table, with its key and value schemas as DDL strings.

    Attributes:
        snapshot_every: Compact a partition into a single version once it has this many versions.
        bucket_by: The key column to hash-partition by. Defaults to all key columns.
        period: An integer SQL expression over the keys, such as a window's day, to partition by instead.
    """

    name: str
    keys: str
    values: str
    snapshot_every: int = 16
    bucket_by: str | None = None
    period: str | None = None

    def key_names(self) -> list[str]:
        """Return the key column names. Keys are never null."""
        return StructType.fromDDL(self.keys).names


class StoredTable:
    """The table defined by ``spec``, stored at ``<root>/<name>``. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = spark
        self.path = f"{root}/{spec.name}"
        self.schema = f"{spec.keys}, {spec.values}"
        self.keys = spec.key_names()
        self.values = StructType.fromDDL(spec.values).names
        self._table = spec
        # Maps each version written by this instance to {partition: last version that referenced it}.
        self._written: dict[int, dict[int, int]] = {}

    def next_version(self) -> int:
        """Return the next version number, or 0 if the table has never been written."""
        return max(self._versions(), default=-1) + 1

    def is_blank(self, before: int | None = None) -> bool:
        """Return whether the table has no versions, counting only those lower than ``before`` if given."""
        return not self._versions(before)

    def partition(self) -> Column:
        """Return an expression that computes a row's partition from its key."""
        if self._table.period:
            return expr(self._table.period)
        fields = [
            key
            for key in StructType.fromDDL(self._table.keys)
            if self._table.bucket_by in (None, key.name)
        ]
        key_hash = F.hash(*(col(key.name).cast(key.dataType) for key in fields))
        return pmod(key_hash, lit(self._manifest()[0]))

    def read(
        self, before: int | None = None, partitions: Container[int] = ALL_PARTITIONS
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding version ``before``."""
        chains = self._chains(before, partitions)
        base = self._scan({part: chain[:1] for part, chain in chains.items()}).filter(
            "is_present"
        )
        base_rows = base.select(*self.keys, *self.values)
        if all(len(chain) == 1 for chain in chains.values()):
            return base_rows
        # Spark broadcasts a small change set, which avoids shuffling the base rows.
        changes = self._scan({part: chain[1:] for part, chain in chains.items()})
        return base_rows.join(changes, self.keys, "left_anti").unionByName(
            self._outcome(changes)
        )

    def read_existing(self) -> DataFrame:
        """Like ``read``, but treat a table that was never written as a wrong path and raise ``FileNotFoundError``."""
        if self.is_blank():
            raise FileNotFoundError(f"there is no table at {self.path}")
        return self.read()

    def lookup(
        self,
        keys_df: DataFrame,
        before: int | None = None,
        partitions: Container[int] | None = None,
    ) -> DataFrame:
        """Read the rows matching the keys in ``keys_df``, which should be distinct, scanning only their partitions.

        A subset of the key columns is enough if it determines the partition or if ``partitions`` is given.
        """
        if partitions is None:
            partitions = set(keys_df.agg(collect_set(self.partition())).first()[0])
        return self._outcome(
            self._scan(self._chains(before, partitions)).join(
                keys_df, keys_df.columns, "left_semi"
            )
        )

    def replace(self, version: int, df: DataFrame) -> bool:
        """Overwrite the table with ``df`` at ``version``. Return False if it has already reached that version."""
        return self.upsert(version, df, retained=())

    def upsert(
        self,
        version: int,
        df: DataFrame,
        deleted: DataFrame | None = None,
        retained: Container[int] = ALL_PARTITIONS,
    ) -> bool:
        """Truncate partitions not in ``retained``, delete the ``deleted`` keys, and upsert ``df`` (one row per key)."""
        if version < self.next_version():
            return False
        changes = self._stamped(df, version, is_present=True)
        if deleted is not None:
            changes = changes.union(self._stamped(deleted, version, is_present=False))
        chains = self._chains(None, retained)
        if to_compact := {
            part: chain
            for part, chain in chains.items()
            if len(chain) >= self._table.snapshot_every
        }:
            needs_compaction = self.partition().isin(*to_compact)
            merged = self._outcome(
                self._scan(to_compact).union(changes.filter(needs_compaction))
            )
            changes = changes.filter(~needs_compaction).union(
                self._stamped(merged, version, is_present=True)
            )
        self._write(
            version,
            changes,
            {part: chain for part, chain in chains.items() if part not in to_compact},
        )
        return True

    def _versions(self, before: int | None = None) -> list[int]:
        committed = map(int, files.list_children(self.spark, self.path))
        return [version for version in committed if before is None or version < before]

    def _folder(self, version: int) -> str:
        return f"{self.path}/{version:010d}"

    def _manifest(self, before: int | None = None) -> tuple[int, _Chains]:
        """Return the bucket count and each partition's version chain, oldest first."""
        if versions := self._versions(before):
            manifest = files.read_json_file(
                self.spark, f"{self._folder(versions[-1])}/{_MANIFEST}"
            )
            return manifest["buckets"], {
                int(part): chain for part, chain in manifest["versions"].items()
            }
        conf = self.spark.conf
        return (
            int(
                conf.get(BUCKETS_SETTING, None)
                or conf.get("spark.sql.shuffle.partitions")
            ),
            {},
        )

    def _chains(self, before: int | None, partitions: Container[int]) -> _Chains:
        return {
            part: chain
            for part, chain in self._manifest(before)[1].items()
            if part in partitions
        }

    def _scan(self, chains: _Chains) -> DataFrame:
        schema = f"{self.schema}, is_present boolean, table_version bigint"
        paths = [
            f"{self._folder(version)}/part={part}"
            for part, chain in chains.items()
            for version in chain
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, schema)
        )

    def _outcome(self, changes: DataFrame) -> DataFrame:
        """Return the latest row per key, excluding deleted keys. Within a version, an upsert overrides a delete."""
        latest = max_by(
            struct("is_present", *self.values), struct("table_version", "is_present")
        )
        latest_rows = (
            changes.groupBy(*self.keys)
            .agg(latest.alias("last"))
            .select(*self.keys, "last.*")
        )
        return latest_rows.filter("is_present").drop("is_present")

    def _stamped(self, df: DataFrame, version: int, is_present: bool) -> DataFrame:
        columns = [
            (
                col(field.name) if is_present or field.name in self.keys else lit(None)
            ).cast(field.dataType)
            for field in StructType.fromDDL(self.schema)
        ]
        versioned = df.select(*columns, lit(is_present), lit(version).cast("bigint"))
        return versioned.toDF(*self.keys, *self.values, "is_present", "table_version")

    def _write(self, version: int, changes: DataFrame, chains: _Chains) -> None:
        with files.appearing(self.spark, self._folder(version)) as staging_path:
            partitioned = changes.withColumn("part", self.partition()).hint(
                "rebalance", "part"
            )
            partitioned.write.parquet(staging_path, partitionBy="part")
            for part in (
                int(name.removeprefix("part="))
                for name in files.list_children(self.spark, staging_path)
            ):
                chains[part] = [*chains.get(part, ()), version]
            files.write_json_file(
                self.spark,
                f"{staging_path}/{_MANIFEST}",
                {"buckets": self._manifest()[0], "versions": chains},
            )
        self._written[version] = {}
        for part, chain in chains.items():
            for owned_version in self._written.keys() & chain:
                self._written[owned_version][part] = version
        self._free_unused(since=version - self._table.snapshot_every)

    def _free_unused(self, since: int) -> None:
        """Vacuum data written by this instance and last referenced before version ``since``.

        The retention window gives in-flight readers time to finish.
        """
        for version, last_refs in list(self._written.items()):
            for part in [
                part for part, last_ref in last_refs.items() if last_ref < since
            ]:
                files.remove_owned_folder(
                    self.spark, f"{self._folder(version)}/part={part}"
                )
                del last_refs[part]
            if not last_refs and version < since:
                files.remove_owned_folder(self.spark, self._folder(version))
                del self._written[version]
