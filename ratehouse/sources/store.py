"""Parquet tables under one directory, with atomic multi-table commits.

Plain Parquet has no transactions, but a load must update several tables atomically. Spark therefore writes each
batch to a new directory, and a small numbered manifest in `_commits` then lists the paths that make up each
table. Readers see only what the latest commit lists, so a run that fails before committing is invisible to
them. Data files are never modified or deleted. A store supports a single writer; a concurrent one fails at commit.

A table with `periods` is partitioned by period, so that merges and reports can use partition pruning.
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from ratehouse.operators.joins import (
    matching,
    not_matching,
    split_by_bloom_filter,
    prune_history,
)
from ratehouse.operators.shapes import union_by_name
from ratehouse.schemas import PeriodPartitioning, Table, ddl, quote_identifier
from ratehouse.scratch import ScratchTables
from ratehouse.sources.files import Folder, normalise_uri, iter_path_and_parents
from ratehouse.sources.partitioned import write_partitioned
from ratehouse.sources.tables import create_empty_df

COMMIT_PATH_TEMPLATE = "_commits/{:010d}.json"
FILE_PATH_EXPR = "_metadata.file_path AS _file"


class Store:
    """A set of versioned tables at one location, which need not exist before the first commit."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = Folder(spark, location)

    @property
    def location(self) -> str:
        return self.folder.path

    def version(self) -> int:
        """Return the latest commit version, or 0 if none. Versions are consecutive, so no file listing is needed."""
        version, step = 0, 1
        while step:
            if self.folder.exists(COMMIT_PATH_TEMPLATE.format(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def read(self, table: Table) -> DataFrame:
        """Read a table as of the latest commit. Later commits do not affect the returned DataFrame."""
        return Change(self).read(table)

    @contextmanager
    def change(self) -> Iterator["Change"]:
        """Open a transaction that commits when the block exits, or is discarded if the block raises."""
        change = Change(self)
        try:
            yield change
            if change.commit():
                self.after_commit()
        finally:
            change.scratch.release()

    def after_commit(self) -> None:
        """Hook called after a commit changes the store. Does nothing by default."""


class Change:
    """A transaction on one version of a store, by default the latest. Its writes are isolated until `commit`.

    A table that was never written reads as empty and is created on first write. Intermediate results
    materialized in `scratch` last for the duration of the transaction.
    """

    def __init__(self, store: Store, version: int | None = None):
        self.spark = store.spark
        self.scratch = ScratchTables(store.spark)
        self._folder = store.folder
        self._version = store.version() if version is None else version
        empty = json.dumps({"tables": {}, "notes": {}})
        self._committed = (
            self._folder.read_text(COMMIT_PATH_TEMPLATE.format(self._version))
            if self._version
            else empty
        )
        self._state = json.loads(self._committed)

    def commit(self) -> bool:
        """Commit pending changes. Return False if there are none."""
        manifest = json.dumps(self._state)
        if manifest == self._committed:
            return False
        self._folder.publish_text(
            COMMIT_PATH_TEMPLATE.format(self._version + 1), manifest
        )
        self._version, self._committed = self._version + 1, manifest
        return True

    @property
    def notes(self) -> dict:
        """Small JSON metadata values that are committed atomically with the tables."""
        return self._state["notes"]

    def claim(self, idempotency_key: str) -> bool:
        """Mark an input as applied by this transaction. Return False if it was already applied."""
        applied_keys = self.notes.setdefault("applied", [])
        if idempotency_key in applied_keys:
            return False
        applied_keys.append(idempotency_key)
        return True

    def create(self, table: Table, paths: Sequence[str] = ()) -> None:
        """Create a table if it does not exist, optionally over existing Parquet `paths`, which are never modified."""
        entry = {"columns": dict(table.columns), "key": table.key, "paths": list(paths)}
        self._state["tables"].setdefault(
            table.name, entry | {"periods": table.periods and asdict(table.periods)}
        )

    def tables(self) -> list[Table]:
        def parse_table(name: str, entry: dict) -> Table:
            periods = entry.get("periods")
            return Table(
                name,
                entry["columns"],
                tuple(entry["key"]),
                periods=periods and PeriodPartitioning(**periods),
            )

        return [
            parse_table(name, entry) for name, entry in self._state["tables"].items()
        ]

    def columns(self, table: Table) -> dict[str, str]:
        """Return the table's declared columns plus any added through schema evolution."""
        return {
            **table.columns,
            **self._state["tables"].get(table.name, {}).get("columns", {}),
        }

    def paths(self, table: Table) -> list[str]:
        """Return the table's data files and directories."""
        return [
            self._resolve(path)
            for path in self._state["tables"].get(table.name, {}).get("paths", [])
        ]

    def read(self, table: Table, paths: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally restricted to `paths`."""
        return self.scan(table, paths).select(
            *map(quote_identifier, self.columns(table))
        )

    def scan(self, table: Table, paths: Collection[str] | None = None) -> DataFrame:
        """Like `read`, but include the `_file` column and, for a partitioned table, the `period` column."""
        columns = self.columns(table)
        base_path = self._resolve(table.name)
        paths = self.paths(table) if paths is None else paths
        reader = self.spark.read.schema(ddl(columns))
        scans = []
        if unpartitioned_paths := [
            path for path in paths if not path.startswith(f"{base_path}/write=")
        ]:
            period_exprs = [f"{table.periods.of()} AS period"] if table.periods else []
            scans.append(
                reader.parquet(*unpartitioned_paths).selectExpr(
                    "*", FILE_PATH_EXPR, *period_exprs
                )
            )
        if partitioned_paths := [
            path for path in paths if path.startswith(f"{base_path}/write=")
        ]:
            reader = self.spark.read.schema(
                f"{ddl(columns)}, write string, period bigint"
            ).option("basePath", base_path)
            scans.append(
                reader.parquet(*partitioned_paths).selectExpr(
                    "* EXCEPT (write)", FILE_PATH_EXPR
                )
            )
        return (
            union_by_name(scans)
            if scans
            else create_empty_df(
                self.spark, {"_file": "string", "period": "bigint", **columns}
            )
        )

    def add_columns(self, table: Table, columns: Mapping[str, str]) -> None:
        """Add columns to the schema without rewriting data. They are null for existing rows."""
        self._entry(table)["columns"].update(columns)

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append rows, resolving columns by name, and return them read back from storage."""
        written_paths = self._write(table, rows)
        self._entry(table)["paths"] += written_paths
        return self.read(table, [self._resolve(path) for path in written_paths])

    def append_new(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append the rows whose key is not yet in the table, and return them read back from storage.

        The first key column must not be null. If it increases over time, the scan skips older files.
        """
        if self.paths(table):
            rows = not_matching(
                rows, prune_history(self.read(table), rows, table.key[0]), table.key
            )
        return self.append(table, rows)

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the table with `rows`."""
        self._entry(table)["paths"] = self._write(table, rows)

    def replace_files(
        self, table: Table, files: Collection[str], rows: DataFrame
    ) -> None:
        """Replace the given data files of the table with `rows`."""
        # Only directories that contain a replaced file are expanded into individual files in the manifest.
        affected = {path for file in files for path in iter_path_and_parents(file)}
        paths = []
        for path in self.paths(table):
            paths += (
                sorted(map(normalise_uri, self.read(table, [path]).inputFiles()))
                if path in affected
                else [path]
            )
        root = f"{self._folder.path}/"
        self._entry(table)["paths"] = [
            path.removeprefix(root) for path in paths if path not in affected
        ]
        self.append(table, rows)

    def delete(self, table: Table, keys_df: DataFrame) -> None:
        """Delete the rows whose key is in `keys_df`."""
        distinct_keys_df = keys_df.select(*table.key).distinct()
        self.merge(
            table,
            distinct_keys_df,
            lambda target_df, deletes_df: _exclude_keys(table, target_df, deletes_df),
        )

    def upsert(self, table: Table, rows: DataFrame, is_stored: bool = False) -> None:
        """Update the rows that match by key and insert the rest. Keys in `rows` must be unique."""

        def merge_rows(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
            return _exclude_keys(table, target_df, source_df).unionByName(source_df)

        self.merge(
            table,
            rows.select(*map(quote_identifier, self.columns(table))),
            merge_rows,
            is_stored=is_stored,
        )

    def merge(
        self,
        table: Table,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        on: Sequence[str] = (),
        target_filter: Column | str = "true",
        is_stored: bool = False,
    ) -> None:
        """Merge `rows` copy-on-write, rewriting only the matching files as `merge_fn(their contents, rows)`.

        The join key is `on`, or the table key by default. The search for matches is limited by `target_filter`, a
        predicate on `scan`, and to the partitions of `rows` if the join key includes the partitioning column.
        `rows` is read more than once, so it is materialized first unless `is_stored` says the caller has done so.
        """
        files, on = [], on or table.key
        if self.paths(table):
            rows, target_df = rows if is_stored else self.scratch.hold(rows), self.scan(
                table
            ).where(target_filter)
            if table.periods and table.periods.column in on:
                periods = [
                    period
                    for (period,) in rows.selectExpr(table.periods.of())
                    .distinct()
                    .collect()
                ]
                target_df = target_df.where(col("period").isin(periods))
            elif table.periods and on == table.key:
                target_df, _ = split_by_bloom_filter(target_df, rows, on)
            matched_df = matching(target_df.select(*on, "_file"), rows, on)
            files = [
                normalise_uri(file)
                for (file,) in matched_df.select("_file").distinct().collect()
            ]
        self.replace_files(table, files, merge_fn(self.read(table, files), rows))

    def _resolve(self, path: str) -> str:
        """Resolve a manifest path. Paths inside the store are relative so that it can be relocated."""
        return path if "://" in path else f"{self._folder.path}/{path}"

    def _entry(self, table: Table) -> dict:
        self.create(table)
        return self._state["tables"][table.name]

    def _write(self, table: Table, rows: DataFrame) -> list[str]:
        """Write rows to a new directory and return the paths to add to the manifest (none if there are no rows)."""
        types = {
            quote_identifier(column): data_type
            for column, data_type in self.columns(table).items()
        }
        df = rows.selectExpr(
            *(
                f"CAST({column} AS {data_type}) AS {column}"
                for column, data_type in types.items()
            )
        )
        if table.periods:
            relative_path = f"{table.name}/write={uuid.uuid4().hex}"
            with_period_df = df.withColumn("period", expr(table.periods.of()))
            write_partitioned(with_period_df, self._resolve(relative_path), "period")
        else:
            relative_path = f"{table.name}/{uuid.uuid4().hex}"
            df.write.parquet(self._resolve(relative_path))
        return [relative_path] if self._folder.has_rows(relative_path) else []


def _exclude_keys(table: Table, target_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Anti-join on the table key. If the target may span all periods, a Bloom filter avoids shuffling most rows."""
    if not table.periods or table.periods.column in table.key:
        return not_matching(target_df, keys_df, table.key)
    candidates_df, unmatched_df = split_by_bloom_filter(target_df, keys_df, table.key)
    return unmatched_df.unionByName(not_matching(candidates_df, keys_df, table.key))
