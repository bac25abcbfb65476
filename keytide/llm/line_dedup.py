"""Remove lines repeated across many documents, using an index built incrementally in batches.

The index is a set of *runs*: immutable, bucketed and sorted tables of line hashes. For each hash, a run stores the
document count and the largest document id, the *keeper*. A new batch is merge-anti-joined with each run to drop
entries that cannot change the result, and the rest is written as a level 0 run. Once a level has ``fanout`` runs
they are compacted into one run of the next level, so write amplification is logarithmic.
All runs share the same bucketing, so they are merged bucket by bucket, and a join with one shuffles only the batch.
"""

import re
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count_if,
    get,
    inline,
    length,
    lit,
    md5,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    unhex,
    when,
)

from keytide.llm.corpus import deduplicate_by_doc_id, sanitized_text
from keytide.operators.skew import lookup_join
from keytide.session import create_empty_df, materialize, new_shared_path
from keytide.sources import files

_RUN_SCHEMA = "line_hash binary, n_docs bigint, keeper bigint"
_WHITE_SPACE = " \t\n\v\f\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class BoilerplateRule:
    """A line is boilerplate if its key has at least ``min_chars`` code points and is in ``min_docs`` or more documents.

    The key is the line with leading and trailing ASCII whitespace trimmed and A to Z lowercased.
    """

    min_chars: int = 40
    min_docs: int = 5


@dataclass(frozen=True, order=True)
class IndexRun:
    """An index run covering batches ``first`` through ``last``."""

    first: int
    last: int
    level: int

    def folder(self) -> str:
        """Return the run's directory name within the index."""
        return f"batches-{self.first:08d}-{self.last:08d}-level-{self.level}"


class LineIndex:
    """A line hash index stored as runs under ``path``. It allows one writer at a time and can be reopened to append.

    Runs are committed atomically and their names identify the runs they replace, so an interrupted job is safe to
    retry. The bucket count is the session's number of shuffle partitions when the index is created.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rule: BoilerplateRule = BoilerplateRule(),
        fanout: int = 3,
    ):
        if fanout < 2:
            raise ValueError("fanout must be at least 2")
        requested_layout = {
            "rule": asdict(rule),
            "buckets": int(spark.conf.get("spark.sql.shuffle.partitions")),
        }
        layout = files.write_json_file_once(
            spark, f"{path}/_layout.json", requested_layout
        )
        if layout["rule"] != requested_layout["rule"]:
            raise ValueError(
                f"the index at {path} was made for the rule {layout['rule']}"
            )
        self._spark = spark
        self._path = path
        self._rule = rule
        self._fanout = fanout
        self._buckets = layout["buckets"]
        self._written: set[IndexRun] = set()

    def runs(self) -> list[IndexRun]:
        """Return the runs not superseded by compaction, oldest first."""
        runs = [
            IndexRun(*map(int, re.findall("[0-9]+", name)))
            for name in files.list_children(self._spark, self._path)
        ]
        superseded = {
            run
            for run in runs
            for other in runs
            if other.level > run.level and other.first <= run.first <= other.last
        }
        return sorted(set(runs) - superseded)

    def add(self, batch_id: int, lines: DataFrame) -> None:
        """Index the ``hash_lines`` output for documents not in any earlier batch. Already indexed batches are skipped.

        Batch ids must increase. Document ids may arrive in any order, but descending order keeps the runs smallest.
        """
        runs = self.runs()
        if not runs or batch_id > runs[-1].last:
            aggregations = count_if("is_first").alias("n_docs"), F.max("doc_id").alias(
                "keeper"
            )
            self._write(
                IndexRun(batch_id, batch_id, 0),
                self.unsettled(lines.groupBy("line_hash").agg(*aggregations)),
            )
        while (
            len(to_merge := self.runs()[-self._fanout :]) == self._fanout
            and to_merge[0].level == to_merge[-1].level
        ):
            self._write(
                IndexRun(to_merge[0].first, to_merge[-1].last, to_merge[0].level + 1),
                self._merge(to_merge),
            )
            for run in self._written.intersection(to_merge):
                files.remove_owned_folder(self._spark, f"{self._path}/{run.folder()}")

    def unsettled(self, entries: DataFrame) -> DataFrame:
        """Filter out ``entries`` whose line already reaches ``min_docs`` in a run with an equal or larger keeper."""
        for run in self.runs():
            frequent = self._read([run]).filter(col("n_docs") >= self._rule.min_docs)
            is_redundant = (entries.line_hash == frequent.line_hash) & (
                entries.keeper <= frequent.keeper
            )
            entries = entries.join(frequent.hint("merge"), is_redundant, "left_anti")
        return entries

    def boilerplate(self) -> DataFrame:
        """Materialize the ``line_hash`` and ``keeper`` of lines that reach ``min_docs`` across all indexed batches."""
        frequent = self._merge(self.runs()).filter(col("n_docs") >= self._rule.min_docs)
        return materialize(frequent.select("line_hash", "keeper"), "boilerplate")

    def _merge(self, runs: list[IndexRun]) -> DataFrame:
        entries = (
            self._read(runs) if runs else create_empty_df(self._spark, _RUN_SCHEMA)
        )
        return entries.groupBy("line_hash").agg(
            F.sum("n_docs").alias("n_docs"), F.max("keeper").alias("keeper")
        )

    def _write(self, run: IndexRun, entries: DataFrame) -> None:
        writer = entries.repartition(self._buckets, "line_hash").write.bucketBy(
            self._buckets, "line_hash"
        )
        with files.appearing(
            self._spark, f"{self._path}/{run.folder()}"
        ) as staging_path:
            writer.sortBy("line_hash").saveAsTable(
                name := _generate_table_name(), format="parquet", path=staging_path
            )
            self._spark.sql(f"DROP TABLE {name}")
        self._written.add(run)

    def _read(self, runs: list[IndexRun]) -> DataFrame:
        """Read runs through a table, as bucketing requires one. Dropping it keeps the files and resolved plan valid."""
        # Use one table for all runs: Spark 4.1 aggregates a union of bucketed tables as if equal keys were co-located.
        folders = ",".join(run.folder() for run in runs)
        name = _generate_table_name()
        location = f"{files.to_absolute_path(self._spark, self._path)}/{{{folders}}}"
        layout = f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {self._buckets} BUCKETS"
        self._spark.sql(
            f"CREATE TABLE {name} ({_RUN_SCHEMA}) USING parquet {layout} LOCATION {{path}}",
            path=location,
        )
        entries = self._spark.table(name).select("*")
        self._spark.sql(f"DROP TABLE {name}")
        return entries


def dedup_lines(
    docs: DataFrame, rule: BoilerplateRule = BoilerplateRule(), batches: int = 4
) -> DataFrame:
    """Remove boilerplate and return ``doc_id``, ``n_lines``, ``n_dropped`` and the cleaned ``text`` per distinct id.

    Texts are split on line feeds; a null or empty text counts as one empty line and yields an empty text. Boilerplate
    is removed from every document except the one with the largest id, which keeps all its copies of the line. Each
    document counts once per line, regardless of repeats. The number of ``batches`` does not affect the result.
    """
    docs = deduplicate_by_doc_id(docs).select("doc_id", sanitized_text().alias("text"))
    with_positions = docs.join(
        _find_boilerplate_positions(docs, rule, batches), "doc_id", "left"
    )
    return with_positions.select(
        "doc_id",
        size(split("text", "\n")).cast("bigint").alias("n_lines"),
        coalesce(array_size("places"), lit(0)).cast("bigint").alias("n_dropped"),
        remove_lines_at(col("text"), col("places")).alias("text"),
    )


def drop_repeated_lines(
    docs: DataFrame, rule: BoilerplateRule = BoilerplateRule(), batches: int = 4
) -> DataFrame:
    """Deduplicate documents and lines as ``dedup_lines`` does, but preserve all input columns and null texts."""
    docs = deduplicate_by_doc_id(docs)
    rows = docs.select("doc_id", struct("*").alias("row"))
    with_positions = rows.join(
        _find_boilerplate_positions(docs, rule, batches), "doc_id", "left"
    )
    cleaned_row = col("row").withField(
        "text", remove_lines_at(col("row.text"), col("places"))
    )
    return with_positions.select(cleaned_row.alias("row")).select("row.*")


def hash_lines(docs: DataFrame, rule: BoilerplateRule = BoilerplateRule()) -> DataFrame:
    """Return ``doc_id``, 128-bit ``line_hash`` and position (``place``) for each line whose key meets ``min_chars``.

    ``is_first`` flags one line per document and hash. It is computed within the document's row to avoid a shuffle.
    """

    def hash_line(line: Column, position: Column) -> Column:
        stripped = btrim(line, lit(_WHITE_SPACE))
        line_hash = unhex(md5(translate(stripped, _UPPER, _UPPER.lower()))).alias(
            "line_hash"
        )
        return when(
            length(stripped) >= rule.min_chars,
            struct(line_hash, position.alias("place")),
        )

    def flag_first_occurrences(lines: Column) -> Column:
        def flag_line(line: Column, index: Column) -> Column:
            return line.withField(
                "is_first", ~line.line_hash.eqNullSafe(get(lines, index - 1).line_hash)
            )

        return transform(lines, flag_line)

    sorted_lines = sort_array(
        array_compact(transform(split(sanitized_text(), "\n"), hash_line))
    )
    return docs.select(
        "doc_id", inline(_bind_once(sorted_lines, flag_first_occurrences))
    )


def find_positions_to_drop(lines: DataFrame, boilerplate: DataFrame) -> DataFrame:
    """Collect boilerplate positions (``places``) per non-keeper ``doc_id`` from materialized ``hash_lines`` output."""
    duplicates = lookup_join(lines, boilerplate, "line_hash").filter("doc_id != keeper")
    return duplicates.groupBy("doc_id").agg(collect_list("place").alias("places"))


def remove_lines_at(text: Column, positions: Column) -> Column:
    """Remove the lines at zero-based ``positions`` from ``text`` in linear time. Null ``positions`` is a no-op."""

    def join_remaining(lines: Column) -> Column:
        remaining = array_except(sequence(lit(0), size(lines) - 1), positions)
        return array_join(transform(remaining, lambda position: lines[position]), "\n")

    return when(positions.isNull(), text).otherwise(
        _bind_once(split(text, "\n"), join_remaining)
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, wrapping ``value`` in a one-element array so that it is evaluated only once."""
    return transform(array(value), func)[0]


def _find_boilerplate_positions(
    docs: DataFrame, rule: BoilerplateRule, batches: int
) -> DataFrame:
    """Run ``find_positions_to_drop`` on a whole corpus, building a new index in batches of descending ids."""
    spark = docs.sparkSession
    boundaries = docs.approxQuantile(
        "doc_id", [i / batches for i in range(1, batches + 1)], 0.01
    )[:-1]
    batch_col = sum(
        ((col("doc_id") <= boundary).cast("int") for boundary in boundaries), lit(0)
    )
    lines = materialize(
        hash_lines(docs, rule).withColumn("batch", batch_col),
        "lines",
        partitionBy="batch",
    )
    index = LineIndex(spark, new_shared_path(spark, "line-index"), rule)
    for batch_id in range(batches):
        index.add(batch_id, lines.filter(col("batch") == batch_id))
    # This table grows with the corpus, so it is never broadcast. A shuffle hash join at least avoids sorting the texts.
    return find_positions_to_drop(lines, index.boilerplate()).hint("shuffle_hash")


def _generate_table_name() -> str:
    return f"keytide_run_{uuid.uuid4().hex}"
