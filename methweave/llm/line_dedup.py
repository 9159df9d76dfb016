"""Remove lines shared by many documents, using an LSM tree of line hashes (O'Neil et al., 1996).

The index consists of a few sorted runs of ``(line_hash, n_docs)``. All runs use the same bucketing and sort order, so
Spark can sort-merge join them without shuffling them. Each new batch is anti-joined against the lines already known
to be frequent, and the remaining lines are written as a new run with their updated totals. Once a level has enough
runs, they are compacted into a single run at the next level, keeping only the latest total for each line.
"""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    greatest,
    inline,
    lit,
    pmod,
    posexplode_outer,
    size,
    sort_array,
    split,
    struct,
    transform,
)

from methweave.llm.frames import (
    shuffle_cleanup,
    join_documents,
    let,
    row_key,
    get_shuffle_partitions,
    salted_join,
    store,
)
from methweave.sources.filesystem import FileSystem, ManagedFolder, escape_glob
from methweave.workspace import new_scratch_path

_RUN_SCHEMA = "line_hash binary, n_docs long"
_RUN_NAME_PATTERN = re.compile(r"/run-level(\d+)-batches(\d+)-(\d+)-\w+$")


class Run(NamedTuple):
    """A sorted run of cumulative document counts for the lines in batches ``first`` through ``last``."""

    level: int
    first: int
    last: int
    path: str


class LineIndex:
    """An incremental index of each line's document frequency, persisted in a directory across sessions.

    A line's key is the line with leading and trailing ASCII whitespace stripped and A-Z lowercased. A key is
    *frequent* once it appears in ``min_docs`` documents; empty keys are never frequent. Keys are stored as 128-bit
    hashes. ``min_docs`` and the number of ``buckets`` are fixed when the index is created. Concurrent writers are not
    supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        index_dir: str,
        min_docs: int = 10,
        runs_per_level: int = 3,
        buckets: int | None = None,
    ) -> None:
        if min_docs < 1 or runs_per_level < 2:
            raise ValueError("min_docs must be positive, and runs_per_level at least 2")
        self._spark = spark
        self._folder = index_dir
        self._files = FileSystem(spark, index_dir)
        self._min_docs = min_docs
        self._runs_per_level = runs_per_level
        self._written: dict[str, ManagedFolder] = {}
        if not self._files.exists(path := f"{index_dir}/settings.json"):
            initial_settings = {
                "min_docs": min_docs,
                "buckets": buckets or get_shuffle_partitions(spark),
            }
            self._files.write_text(path, json.dumps(initial_settings))
        settings = json.loads(self._files.read_text(path))
        if settings["min_docs"] != min_docs:
            raise ValueError(
                f"The index in {index_dir} was made with min_docs={settings['min_docs']}"
            )
        self._buckets = settings["buckets"]

    def runs(self) -> list[Run]:
        """Return the committed runs that have not been superseded by a compaction, oldest first."""
        paths = (
            entry.path.removesuffix("/_SUCCESS")
            for entry in self._files.glob(self._folder, "run-*/_SUCCESS")
        )
        committed_runs = (
            Run(*map(int, _RUN_NAME_PATTERN.search(path).groups()), path)
            for path in paths
        )
        active_runs: list[Run] = []
        for run in sorted(committed_runs, key=lambda run: (run.first, -run.last)):
            if not active_runs or run.first > active_runs[-1].last:
                active_runs.append(run)
        return active_runs

    def dedup_batch(self, docs: DataFrame, batch_id: int) -> DataFrame:
        """Index a batch of documents and return them with all currently frequent lines removed.

        Batch ids must increase. An already indexed batch is not counted again, so retries are idempotent. The output
        schema is the same as for :func:`drop_frequent_lines`.
        """
        lines_df = store(explode_hashed_lines(docs))
        self.add(lines_df, batch_id)
        return self.strip(docs, lines_df)

    def add(self, lines_df: DataFrame, batch_id: int) -> None:
        """Add a batch's :func:`explode_hashed_lines` output as a new run, and compact any levels that become full."""
        if not (runs := self.runs()) or batch_id > runs[-1].last:
            self._write(self.new_totals(lines_df), 0, batch_id, batch_id)
        while (
            len(runs_to_compact := self.runs()[-self._runs_per_level :])
            == self._runs_per_level
        ):
            if runs_to_compact[0].level != runs_to_compact[-1].level:
                break
            by_line = (
                self._rows(runs_to_compact)
                .repartition(self._buckets, "line_hash")
                .groupBy("line_hash")
            )
            latest_df = by_line.agg(F.max("n_docs").alias("n_docs"))
            self._write(
                latest_df,
                runs_to_compact[0].level + 1,
                runs_to_compact[0].first,
                runs_to_compact[-1].last,
            )
            for run in runs_to_compact:
                if run.path in self._written:
                    self._written.pop(run.path).remove()

    def strip(self, docs: DataFrame, lines_df: DataFrame) -> DataFrame:
        """Rebuild ``docs`` without their frequent lines, given their hashed lines in ``lines_df``."""
        frequent_df = store(self.frequent_lines().withColumnRenamed("n_docs", "n_rows"))
        infrequent_df = salted_join(
            lines_df.dropna(subset="line_hash"),
            frequent_df,
            "line_hash",
            ["row_key", "line"],
            "left_anti",
            strategy="merge",
        )
        retained_by_doc = infrequent_df.unionByName(
            lines_df.filter("line_hash IS NULL")
        ).groupBy("doc_id", "row_key")
        joined_df = join_documents(
            docs,
            retained_by_doc.agg(sort_array(collect_set("line")).alias("kept")),
            "left",
        )
        text = coalesce("doc.text", lit(""))
        retained_indices = coalesce("kept", array())

        def rebuild_document(lines: Column) -> Column:
            return struct(
                size(lines).cast("long").alias("n_lines"),
                (size(lines) - size(retained_indices)).cast("long").alias("n_dropped"),
                array_join(
                    transform(retained_indices, lambda index: lines[index]), "\n"
                ).alias("text"),
            )

        return joined_df.select(
            "doc", "doc_id", inline(array(let(split(text, "\n"), rebuild_document)))
        )

    def frequent_lines(self) -> DataFrame:
        """Return each frequent key's ``line_hash`` and its ``n_docs`` as of the batch in which it became frequent."""
        return self._rows(self.runs()).filter(col("n_docs") >= self._min_docs)

    def new_totals(self, lines_df: DataFrame) -> DataFrame:
        """Return the cumulative ``n_docs``, including this batch, for each of its keys that is not yet frequent."""
        doc_lines_df = (
            lines_df.dropna(subset="line_hash")
            .select("line_hash", "doc_id", "row_key")
            .distinct()
        )
        # Aggregate map-side before bucketing to avoid skew: one line may appear in a large share of all documents.
        batch_counts_df = doc_lines_df.groupBy("line_hash").agg(
            count("*").alias("own"), lit(0).alias("before")
        )
        counts_df = batch_counts_df.repartition(self._buckets, "line_hash")
        for run_df in map(self._bucketed, self.runs()):
            counts_df = (
                counts_df.join(
                    run_df.filter(col("n_docs") >= self._min_docs).hint("merge"),
                    "line_hash",
                    "left_anti",
                )
                .join(run_df.hint("merge"), "line_hash", "left")
                .select(
                    "line_hash", "own", greatest("before", "n_docs").alias("before")
                )
            )
        return counts_df.selectExpr("line_hash", "own + before AS n_docs")

    def _rows(self, runs: list[Run]) -> DataFrame:
        return self._spark.read.schema(_RUN_SCHEMA).parquet(
            *(escape_glob(run.path) for run in runs)
        )

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a unique table name and drop the table on exit.

        Spark only supports bucketing through its catalog, so runs are briefly registered as external tables. Dropping
        the table leaves the data files in place.
        """
        table_name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table_name}")

    def _bucketed(self, run: Run) -> DataFrame:
        bucket_spec = f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {self._buckets} BUCKETS"
        with self._table_name() as table_name:
            statement = f"CREATE TABLE {table_name} ({_RUN_SCHEMA}) USING parquet {bucket_spec} LOCATION :path"
            self._spark.sql(statement, {"path": run.path})
            return self._spark.table(table_name)

    def _write(
        self, counts_df: DataFrame, level: int, first_batch: int, last_batch: int
    ) -> None:
        folder = self._files.new_folder(
            self._folder, f"run-level{level}-batches{first_batch}-{last_batch}-"
        )
        writer = counts_df.repartition(self._buckets, "line_hash").write.bucketBy(
            self._buckets, "line_hash"
        )
        with self._table_name() as table_name, shuffle_cleanup(self._spark):
            writer.sortBy("line_hash").saveAsTable(
                table_name, format="parquet", path=folder.path
            )
        self._written[folder.path] = folder


def drop_frequent_lines(
    docs: DataFrame, min_docs: int = 10, n_batches: int = 4
) -> DataFrame:
    """Remove every line whose key (see :class:`LineIndex`) appears in at least ``min_docs`` documents.

    All documents are indexed before any line is removed, in ``n_batches`` batches that each shuffle only their own
    rows. For each input row, returns the original row as the struct ``doc``, along with ``doc_id``, ``n_lines``,
    ``n_dropped`` and the remaining ``text``.

    Text is split on line feeds. A null or empty text counts as one empty line, and long texts are not truncated. Ids
    may be null or duplicated; rows with the same id and text count as one document and get identical results. Empty
    input produces empty output.
    """
    spark = docs.sparkSession
    index = LineIndex(spark, new_scratch_path(spark, "line-index"), min_docs)
    lines_df = store(
        explode_hashed_lines(docs).withColumn("batch", pmod("row_key", lit(n_batches))),
        partition_by=["batch"],
    )
    for batch_id in range(n_batches):
        index.add(lines_df.filter(col("batch") == batch_id), batch_id)
    return index.strip(docs, lines_df)


def explode_hashed_lines(docs: DataFrame) -> DataFrame:
    """Return one row per line: ``doc_id``, ``row_key``, ``line`` index and ``line_hash`` (null for an empty key)."""
    hashes = arrow_udf(_hash_lines, "array<binary>")(coalesce("text", lit("")))
    hashed_df = docs.select(
        "doc_id", row_key().alias("row_key"), hashes.alias("hashes")
    )
    return hashed_df.select(
        "doc_id", "row_key", posexplode_outer("hashes").alias("line", "line_hash")
    )


def _hash_lines(texts: pa.Array) -> pa.Array:
    def hash_text_lines(text: bytes) -> list[bytes | None]:
        return [
            xxhash.xxh3_128_digest(key) if (key := line.strip()) else None
            for line in text.split(b"\n")
        ]

    lowercased = pc.ascii_lower(texts).cast(pa.large_binary())
    return pa.array(
        [hash_text_lines(text.as_py()) for text in lowercased], pa.list_(pa.binary())
    )
