"""Copy-on-write upserts for Parquet, which has no MERGE.

A small manifest lists the table's files and their key ranges. An upsert scans the files whose ranges
overlap the batch, rewrites those with changed rows, writes new keys to new files, and then commits
the next manifest. Cost therefore scales with the batch: a late row rewrites one file, newer rows
rewrite none, and a replayed batch writes nothing.

Files are immutable, so a failed or interrupted write leaves the table unchanged, and readers see
a consistent snapshot. Only one writer per table is supported at a time.
"""

import json
import math
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce
from itertools import starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickcast.functions.numbers import floor_divide
from wickcast.schema import KEY_COLUMNS, require_columns
from wickcast.session import broadcast_if_small, materialize
from wickcast.settings import DAY, TABLE_FILE_ROWS, TABLE_PERIOD_DAYS

# Hash buckets per period. Rows are sorted by *cell*: time period, then the leading key's bucket.
_CELLS_PER_PERIOD = 2**14
# Target file size is 1/256 of the table, with a minimum row count that TABLE_FILE_ROWS can lower.
_FILES, _LEAST_FILE_ROWS = 256, 8_192
# Once this many files are under a quarter of the target size, the next write compacts them.
_MAX_SMALL_FILES = 16
# Identifies a stored row's source file (its origin). New rows have origin 0.
_SOURCE_FILE_HASH = "xxhash64(_metadata.file_name)"


class DataFile(NamedTuple):
    """A Parquet file under the table's ``data`` directory, with its min/max statistics."""

    path: str
    origin: int
    rows: int
    first_cell: int
    last_cell: int
    first_ts: int
    last_ts: int


@dataclass(frozen=True)
class Manifest:
    """A committed snapshot of a table."""

    number: int
    period_seconds: int
    # SQL types by lower-case column name, in table order.
    columns: dict[str, str]
    files: list[DataFile]


class Layout(NamedTuple):
    """File layout for new rows: the sort expression ``cell`` and target size ``file_rows``."""

    cell: str
    file_rows: int


class SplitBatch(NamedTuple):
    """A batch in which some rows are already partitioned according to the table's ``Layout``.

    ``laid_out`` has the same columns as ``rows``, and its keys must not be in ``rows`` or the
    table. It is evaluated once, and each partition is written as one file without a shuffle.
    """

    rows: DataFrame
    laid_out: DataFrame | None


class KeyedTable:
    """A table with one row per key.

    With ``version`` columns, the highest version wins regardless of arrival order, so batches
    can be replayed and reordered. Without them, the last write wins.

    Rows are clustered by leading key within each period of ``time_key`` (epoch seconds). If
    ``time_key`` is not a key column, the table has a single period.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = KEY_COLUMNS,
        version: Sequence[str] = (),
        time_key: str = "ts",
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = tuple(keys)
        self.version = tuple(version)
        self._time = time_key if time_key in keys else "0L"
        self._manifests = _ManifestFolder(spark, f"{self.path}/manifests")

    @property
    def name(self) -> str:
        return self.path

    def exists(self) -> bool:
        return self._manifests.newest() is not None

    def manifest(self) -> Manifest:
        manifest = self._manifests.newest()
        if manifest is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return manifest

    def read(self) -> DataFrame:
        manifest = self.manifest()
        return self._read(manifest, manifest.files)

    def read_one(self, value: str | int) -> DataFrame:
        """Read rows whose leading key (usually the symbol) equals ``value``, with file pruning."""
        manifest = self.manifest()
        leading_key = self.keys[0]
        key_df = self.spark.range(1).select(F.lit(value).alias(leading_key))
        (bucket,) = key_df.selectExpr(self._place_in_period(manifest)).first()
        files = [
            file
            for file in manifest.files
            if (bucket - file.first_cell) % _CELLS_PER_PERIOD
            <= file.last_cell - file.first_cell
        ]
        return self._read(manifest, files).filter(F.col(leading_key) == value)

    def read_near(self, df: DataFrame, seconds: int = 1) -> DataFrame:
        """Read the files that may contain each row's leading key in ``[time, time + seconds)``."""
        manifest = self.manifest()
        return self._read(
            manifest,
            _find_overlapping_files(manifest, self._spans(manifest, df), seconds),
        )

    def widen(self, columns: Iterable[tuple[str, str]]) -> None:
        """Create the table if it does not exist and add any missing ``(name, type)`` columns.

        Names are case-insensitive. No column is dropped or retyped, and no data is rewritten.
        """
        current = self._manifests.newest()
        evolved = self._widened(current, columns)
        if current is None or evolved.columns != current.columns:
            self._publish(evolved)

    def layout(self, new_keys: DataFrame) -> Layout:
        """Return the file layout for inserting rows with these keys."""
        manifest = self._widened(self._manifests.newest(), new_keys.dtypes)
        return Layout(self._cell(manifest), self._file_rows(manifest, new_keys.count()))

    def upsert(self, batch: DataFrame | SplitBatch) -> None:
        """Atomically insert new keys and update existing ones, evolving the schema as needed.

        Updated rows keep their values for columns missing from the batch. The batch must have one
        row per key; use ``operators.cleaning.keep_latest`` to deduplicate a change log.
        """
        batch, prepartitioned = (
            batch if isinstance(batch, SplitBatch) else (batch, None)
        )
        batch = materialize(
            require_columns(batch, {*self.keys, *self.version, *batch.columns})
        )
        manifest = self._widened(self._manifests.newest(), batch.dtypes)
        changes, counts = self._changes(manifest, batch)
        if not counts and prepartitioned is None:
            self.widen(batch.dtypes)
            return

        rows_per_file = self._file_rows(manifest, counts.get(0, 0))
        small_files = [file for file in manifest.files if 4 * file.rows < rows_per_file]
        to_compact = set(small_files if len(small_files) >= _MAX_SMALL_FILES else ())
        to_rewrite = {
            file for file in manifest.files if file.origin in counts
        } - to_compact
        num_new_files = math.ceil(
            (counts.get(0, 0) + sum(file.rows for file in to_compact)) / rows_per_file
        )
        merged = self._merge(
            manifest, changes, to_rewrite, to_compact, num_new_files, prepartitioned
        )
        written_files = self._write(manifest, merged)
        unchanged_files = set(manifest.files) - to_rewrite - to_compact
        self._publish(
            replace(manifest, files=sorted([*unchanged_files, *written_files]))
        )

    def live_paths(self) -> list[str]:
        """Return the current snapshot's file paths. Other data files are old and can be expired."""
        return [f"{self.path}/data/{file.path}" for file in self.manifest().files]

    def _publish(self, manifest: Manifest) -> None:
        self._manifests.add(manifest)

    def _widened(
        self, current: Manifest | None, columns: Iterable[tuple[str, str]]
    ) -> Manifest:
        if current is None:
            if self._manifests.siblings() - {"data", "manifests"}:
                raise FileExistsError(
                    f"{self.path} holds other files, which a table would hide"
                )
            current = Manifest(0, TABLE_PERIOD_DAYS.of(self.spark) * DAY, {}, [])
        incoming = {name.lower(): sql_type for name, sql_type in columns}
        added = {
            name: sql_type
            for name, sql_type in incoming.items()
            if name not in current.columns
        }
        return replace(
            current, number=current.number + 1, columns={**current.columns, **added}
        )

    def _file_rows(self, manifest: Manifest, num_new_rows: int) -> int:
        total_rows = num_new_rows + sum(file.rows for file in manifest.files)
        return min(
            max(total_rows // _FILES, _LEAST_FILE_ROWS), TABLE_FILE_ROWS.of(self.spark)
        )

    def _place_in_period(self, manifest: Manifest) -> str:
        leading_key = f"cast({self.keys[0]} AS {manifest.columns[self.keys[0]]})"
        return f"pmod(xxhash64({leading_key}), {_CELLS_PER_PERIOD})"

    def _cell(self, manifest: Manifest) -> str:
        period = floor_divide(self._time, manifest.period_seconds)
        return f"{period} * {_CELLS_PER_PERIOD} + {self._place_in_period(manifest)}"

    def _spans(self, manifest: Manifest, df: DataFrame) -> pa.Table:
        """Collect each cell's row count and time range. The period count bounds the result size."""
        spans = df.groupBy(F.expr(f"{self._cell(manifest)} AS cell")).agg(
            F.expr("count(*) AS rows"),
            F.expr(f"min({self._time}) AS first_ts"),
            F.expr(f"max({self._time}) AS last_ts"),
        )
        return spans.toArrow().sort_by("cell")

    def _read(self, manifest: Manifest, files: Iterable[DataFile]) -> DataFrame:
        return self._scan(manifest, *(file.path for file in files))

    def _scan(self, manifest: Manifest, *paths: str) -> DataFrame:
        schema = ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in manifest.columns.items()
        )
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*(f"{self.path}/data/{path}" for path in paths))

    def _changes(
        self, manifest: Manifest, batch: DataFrame
    ) -> tuple[DataFrame, dict[int, int]]:
        """Return new or changed rows with their ``table_origin``, and the row count per origin.

        Change detection shuffles only the keys and a hash of the values.
        """
        source = _cast_to_table_schema(manifest, batch)
        spans = self._spans(manifest, source)
        if not (candidate_files := _find_overlapping_files(manifest, spans)):
            counts = {0: int(spans["rows"].to_numpy().sum())} if len(spans) else {}
            return source.selectExpr("*", "0L AS table_origin"), counts

        # Spark's hash skips NULLs, so prefix each value with its column index.
        hash_inputs = ", ".join(
            f"{index}, to_json(`{name}`)" if "<" in sql_type else f"{index}, `{name}`"
            for index, (name, sql_type) in enumerate(source.dtypes)
        )
        join_key = f"struct({', '.join(self.keys)}) AS table_key"
        version_fields = ", ".join(["0", *self.version])
        state = f"struct(xxhash64({hash_inputs}) AS digest, struct({version_fields}) AS version)"
        target = self._read(manifest, candidate_files).selectExpr(
            join_key, f"{state} old", f"{_SOURCE_FILE_HASH} origin"
        )
        changes = materialize(
            source.selectExpr(join_key, f"{state} AS new")
            .join(target, "table_key", "left")
            .filter(
                "origin IS NULL OR (new.digest != old.digest AND new.version >= old.version)"
            )
            .selectExpr("table_key", "ifnull(origin, 0L) AS table_origin")
        )
        if not (counts := dict(changes.groupBy("table_origin").count().collect())):
            return source.limit(0), {}
        lookup_df = broadcast_if_small(changes, rows=sum(counts.values()))
        return (
            source.selectExpr("*", join_key)
            .join(lookup_df, "table_key")
            .drop("table_key"),
            counts,
        )

    def _merge(
        self,
        manifest: Manifest,
        changes: DataFrame,
        to_rewrite: set[DataFile],
        to_compact: set[DataFile],
        num_new_files: int,
        prepartitioned: DataFrame | None,
    ) -> DataFrame:
        """Merge changes with existing rows in one shuffle, sorted within each ``table_origin``.

        Files in ``to_rewrite`` keep the same keys, so their ranges do not grow. New rows and
        ``to_compact`` files are range-partitioned into ``num_new_files``, splitting skewed series.
        """
        sort_keys = ("table_cell", *self.keys)

        def union_with_existing(incoming: DataFrame, files: set[DataFile]) -> DataFrame:
            df = incoming.selectExpr("*", "true AS is_incoming")
            if files:
                existing = self._read(manifest, files).selectExpr(
                    "*", f"{_SOURCE_FILE_HASH} AS table_origin"
                )
                df = existing.unionByName(df, allowMissingColumns=True)
            return df.selectExpr("*", f"{self._cell(manifest)} AS table_cell")

        def deduplicate(df: DataFrame, keys: Sequence[str]) -> DataFrame:
            order_by = ", ".join(
                f"{name} DESC" for name in (*self.version, "is_incoming")
            )
            window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
            missing_columns = manifest.columns.keys() & set(df.columns) - set(
                changes.columns
            )
            fill_exprs = {
                name: F.expr(f"coalesce(`{name}`, lead(`{name}`) {window})")
                for name in missing_columns
            }
            ranked = df.withColumns(
                {**fill_exprs, "recency": F.expr(f"row_number() {window}")}
            )
            return ranked.filter("recency = 1").drop("recency", "is_incoming")

        parts = []
        is_new_or_compacted = F.col("table_origin").isin(
            0, *(file.origin for file in to_compact)
        )
        if to_rewrite:
            df = union_with_existing(changes.filter(~is_new_or_compacted), to_rewrite)
            df = df.repartition(len(to_rewrite), "table_origin")
            parts.append(deduplicate(df, ("table_origin", *sort_keys)))
        if num_new_files:
            df = union_with_existing(
                changes.filter(is_new_or_compacted), to_compact
            ).repartitionByRange(num_new_files, *sort_keys)
            parts.append(
                deduplicate(df, sort_keys).withColumn("table_origin", F.expr("0L"))
            )
        if prepartitioned is not None:
            projection = (
                "*",
                "0L AS table_origin",
                f"{self._cell(manifest)} AS table_cell",
            )
            parts.append(
                _cast_to_table_schema(manifest, prepartitioned).selectExpr(*projection)
            )
        merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
        return merged.sortWithinPartitions("table_origin", *sort_keys).drop(
            "table_cell"
        )

    def _write(self, manifest: Manifest, df: DataFrame) -> list[DataFile]:
        """Write to a new directory, then read the keys back to collect per-file statistics."""
        commit_dir = f"{manifest.number:08d}-{uuid.uuid4().hex}"
        # Doubles rarely repeat, so Parquet would build a dictionary only to discard it.
        encoding_options = {
            f"parquet.enable.dictionary#{name}": False
            for name, sql_type in manifest.columns.items()
            if sql_type == "double"
        }
        writer = df.write.options(**encoding_options, compression="zstd").partitionBy(
            "table_origin"
        )
        writer.parquet(f"{self.path}/data/{commit_dir}")
        file_exprs = (
            "substring_index(_metadata.file_path, '/', -3)",
            _SOURCE_FILE_HASH,
        )
        cell = self._cell(manifest)
        stats_exprs = [
            f"{agg}({expr})" for expr in (cell, self._time) for agg in ("min", "max")
        ]
        by_file = self._scan(manifest, commit_dir).groupBy(*map(F.expr, file_exprs))
        return list(
            starmap(
                DataFile, by_file.agg(F.count("*"), *map(F.expr, stats_exprs)).collect()
            )
        )


def _cast_to_table_schema(manifest: Manifest, df: DataFrame) -> DataFrame:
    # Each redundant alias doubles the constraints that Spark infers from a wide filter.
    return df.selectExpr(
        *(
            (
                f"`{name}`"
                if manifest.columns.get(name) == sql_type
                else f"cast(`{name}` AS {manifest.columns[name.lower()]}) AS `{name.lower()}`"
            )
            for name, sql_type in df.dtypes
        )
    )


def _find_overlapping_files(
    manifest: Manifest, spans: pa.Table, seconds: int = 1
) -> list[DataFile]:
    """Return files overlapping the sorted ``spans``, where each timestamp covers ``seconds``."""
    cells, min_ts, max_ts = (
        spans[name].to_numpy() for name in ("cell", "first_ts", "last_ts")
    )

    def overlaps(file: DataFile) -> bool:
        cell_slice = slice(
            *np.searchsorted(cells, [file.first_cell, file.last_cell + 1])
        )
        return (
            (min_ts[cell_slice] <= file.last_ts)
            & (max_ts[cell_slice] > file.first_ts - seconds)
        ).any()

    return list(filter(overlaps, manifest.files))


class _ManifestFolder:
    """Numbered JSON manifests on any Hadoop file system, committed atomically by rename."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._folder = self._hadoop_path(path)
        self._files = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())
        self._newest: Manifest | None = None

    def newest(self) -> Manifest | None:
        """Find the latest manifest. Numbers have no gaps, so exponential search avoids listing."""
        cached_number = self._newest.number if self._newest else 0
        number = cached_number
        while self._files.exists(self._file(number + 1)):
            stride = 1
            while self._files.exists(self._file(number + 2 * stride)):
                stride *= 2
            number += stride
        if number > cached_number:
            self._newest = self._load(number)
        return self._newest

    def siblings(self) -> set[str]:
        """Return the entry names in the table's root directory."""
        table_dir = self._folder.getParent()
        entries = (
            self._files.listStatus(table_dir) if self._files.exists(table_dir) else []
        )
        return {entry.getPath().getName() for entry in entries}

    def add(self, manifest: Manifest) -> None:
        temp_path = self._hadoop_path(self._folder, f"draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(asdict(manifest)).encode())
        finally:
            stream.close()
        final_path = self._file(manifest.number)
        if self._files.exists(final_path) or not self._files.rename(
            temp_path, final_path
        ):
            raise FileExistsError(f"another job has published {final_path.toString()}")
        self._newest = manifest

    def _file(self, number: int):
        return self._hadoop_path(self._folder, f"{number:08d}.json")

    def _load(self, number: int) -> Manifest:
        stream = self._files.open(self._file(number))
        try:
            content = json.loads(stream.readAllBytes())
        finally:
            stream.close()
        files = list(starmap(DataFile, content.pop("files")))
        return Manifest(**content, files=files)
