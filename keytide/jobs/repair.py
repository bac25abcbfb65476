"""Per-key sums with a quarantine whose records can be repaired and replayed later."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from keytide.functions.integers import parse_int32
from keytide.operators.aggregates import count_by
from keytide.operators.running import Measure, combine, row_count, aggregate_by_key
from keytide.operators.stateless import ValueFunction
from keytide.records import drop_null_keys
from keytide.sources.stored_table import StoredTable, TableSpec

SUMS = TableSpec(
    "sums",
    keys="record_key string",
    values="sum_before bigint, repaired_count bigint, sum_after bigint",
)
QUARANTINE = TableSpec(
    "quarantine",
    keys="log_offset bigint",
    values="record_ts timestamp, record_key string, record_value string",
)


class RepairableSums:
    """Manage the ``sums`` and ``quarantine`` tables under ``path``.

    Each run starts from the quarantine's current version and writes the same version number to both tables,
    quarantine last. If a run fails between the two writes, the retry finds the sums already committed,
    so no record is double-counted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.sums = StoredTable(spark, path, SUMS)
        self.quarantine = StoredTable(spark, path, QUARANTINE)

    def first_run(self, records: DataFrame) -> None:
        """Sum valid integers per key and quarantine unparseable values. ``records`` must be deduplicated."""
        parsed = drop_null_keys(records).withColumn(
            "number", parse_int32(col("record_value"))
        )
        sums = parsed.groupBy("record_key").agg(
            coalesce(F.sum("number"), lit(0)).alias("sum_before")
        )
        self.sums.replace(
            0,
            sums.withColumns(
                {"repaired_count": lit(0), "sum_after": col("sum_before")}
            ),
        )
        self.quarantine.replace(0, parsed.filter(col("number").isNull()))

    def replay(self, repair_fn: ValueFunction) -> None:
        """Apply ``repair_fn`` to quarantined values and add valid integers to the sums; the rest stay quarantined.

        An interrupted replay must be retried with the same ``repair_fn``.
        """
        version = self.quarantine.next_version()
        reparsed = self.quarantine.read_existing().withColumn(
            "number", parse_int32(repair_fn(col("record_value")))
        )
        is_repaired = col("number").isNotNull()
        measures = {
            "sum_before": Measure(F.sum, lit(0)),
            "repaired_count": row_count(),
            "sum_after": Measure(F.sum, col("number")),
        }
        deltas = aggregate_by_key(
            reparsed.filter(is_repaired), ["record_key"], measures
        )
        stored_sums = self.sums.lookup(deltas.select("record_key"), before=version)
        self.sums.upsert(
            version, combine(stored_sums.unionByName(deltas), ["record_key"], measures)
        )
        self.quarantine.replace(version, reparsed.filter(~is_repaired))

    def report(self) -> DataFrame:
        """Return each key's sum before and after replays, with counts of repaired and still-quarantined records."""
        quarantined_counts = count_by(
            self.quarantine.read(), "record_key", "still_bad_count"
        )
        summary = (
            self.sums.read()
            .join(quarantined_counts, "record_key", "left")
            .fillna({"still_bad_count": 0})
        )
        return summary.select(
            "record_key", "sum_before", "repaired_count", "still_bad_count", "sum_after"
        )
