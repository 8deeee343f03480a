"""Merge-on-read upserts for plain Parquet, with cost proportional to batch size rather than table size.

Each batch writes its inserted and updated rows, and the rows they replace, to its own folder::

    batch=7/kind=written/...  batch=7/kind=replaced/...  batch=7/_COMMITTED

An update increments the key's ``_version``, and reads exclude replaced versions. Files are sorted by key,
so key lookups skip irrelevant Parquet pages. Committed files are immutable, so an interrupted write
leaves the table unchanged and readers never see a partial batch.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    isnull,
    lit,
    struct,
    trunc,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from settlebook.operators.joins import prune_by_key_ranges, sparse_lookup
from settlebook.sources import files
from settlebook.sources.scratch import stage, temporary_stages

_COMMITTED = "_COMMITTED"
_COMPACTED = "_COMPACTED"
_SMALL_PAGES = {"parquet.page.row.count.limit": 2000}


@dataclass(frozen=True)
class WhenMatched:
    """The condition for updating a target row ``old`` from a source row ``new``, plus any column overrides.

    Without a condition, every matched row is updated.
    """

    condition: Column | None = None
    values: Mapping[str, Column] = field(default_factory=dict)


class KeyedTable:
    """A single-writer table with one row per non-null key.

    If ``date_column`` is set, files are partitioned by its month so that date filters can skip other months.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: str,
        date_column: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self._partitions = {"month": trunc(date_column, "month")} if date_column else {}
        self._schema = schema
        self._types = {
            column.name: column.dataType for column in StructType.fromDDL(schema)
        }

    def batches(self) -> list[int]:
        """Return the committed batch ids in ascending order."""
        if files.exists(self.spark, files.join(self.path, "batch=0", "kind=insert")):
            raise ValueError(
                f"{self.path} was written by version 0.1; run the job into a new destination."
            )
        return self._marked(_COMMITTED)

    def next_batch(self) -> int:
        return max(self.batches(), default=-1) + 1

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot as of an earlier batch."""
        return self._current(
            [batch for batch in self.batches() if as_of is None or batch <= as_of]
        ).drop("_version")

    def written_in(self, batch_id: int) -> DataFrame:
        """Return the rows inserted or updated by a batch."""
        return self._scan(self._folders([batch_id], "written")).drop("_version")

    def replaced_in(self, batch_id: int) -> DataFrame | None:
        """Return the rows replaced by a batch, or ``None`` if there are none."""
        folders = self._folders([batch_id], "replaced")
        return self._scan(folders).drop("_version") if folders else None

    @temporary_stages()
    def upsert(
        self,
        source_df: DataFrame,
        when_matched: WhenMatched,
        inserts_df: DataFrame | None = None,
    ) -> None:
        """Upsert ``source_df``, which must have unique keys, as the next batch.

        ``inserts_df`` holds extra rows whose keys are known to occur nowhere else, so they skip the key lookup.
        """
        if committed_ids := self.batches():
            changes_df = self._changes(
                stage(source_df), self._current(committed_ids), when_matched
            )
        else:
            changes_df = self._as_inserts(source_df)
        if inserts_df is not None:
            changes_df = changes_df.unionByName(self._as_inserts(inserts_df))
        if not self._partitions:
            # Each task sorts its output, so partition size must not grow with batch size.
            changes_df = changes_df.hint("rebalance", *self.keys)
        folder = files.join(self.path, f"batch={self.next_batch()}")
        self._write(changes_df, folder, "kind")
        files.touch(self.spark, files.join(folder, _COMMITTED))

    def compact(self) -> None:
        """Write a full snapshot to the latest batch's folder, so that reads start from it.

        Once another batch is committed, the folders preceding the snapshot are unused and may be expired.
        """
        committed_ids = self.batches()
        if committed_ids and committed_ids[-1] not in self._marked(_COMPACTED):
            folder = files.join(self.path, f"batch={committed_ids[-1]}")
            self._write(
                self._current(committed_ids).repartitionByRange(*self.keys),
                files.join(folder, "kind=whole"),
            )
            files.touch(self.spark, files.join(folder, _COMPACTED))

    def _write(self, df: DataFrame, folder: str, *partition_by: str) -> None:
        partition_columns = [*partition_by, *self._partitions]
        if self._partitions:
            # A lookup reads a page from every file with an overlapping key range, so keep few files per month.
            df = df.withColumns(self._partitions).hint("rebalance", *partition_columns)
        writer = df.sortWithinPartitions(
            *partition_columns, *self.keys
        ).write.partitionBy(partition_columns)
        writer.mode("overwrite").options(
            partitionOverwriteMode="static", **_SMALL_PAGES
        ).parquet(folder)

    def _as_inserts(self, df: DataFrame) -> DataFrame:
        typed_columns = [
            col(name).cast(data_type) for name, data_type in self._types.items()
        ]
        # If Spark detects that one of several partition columns is constant, it drops the writer's sort by key.
        kind = explode(lit(["written"])).alias("kind")
        return df.select(*typed_columns, lit(1).alias("_version"), kind)

    def _changes(
        self, source_df: DataFrame, target_df: DataFrame, when_matched: WhenMatched
    ) -> DataFrame:
        if when_matched.condition is None:
            return self._merged(
                self._paired(source_df, target_df, source_df, "left"), when_matched
            )

        # Most rows are inserts or no-ops, which can be detected from just the key and condition columns.
        joined_df = self._paired(source_df, target_df, source_df, "inner")
        matched_df = stage(
            joined_df.select(*self.keys, when_matched.condition.alias("_is_due"))
        )
        inserts_df = self._as_inserts(
            sparse_lookup(
                source_df, matched_df.select(self.keys), self.keys, "left_anti"
            )
        )
        update_keys_df = matched_df.where("_is_due").select(self.keys)
        if update_keys_df.isEmpty():
            return inserts_df
        updates_df = sparse_lookup(source_df, update_keys_df, self.keys, "left_semi")
        return inserts_df.unionByName(
            self._merged(
                self._paired(updates_df, target_df, update_keys_df, "inner"),
                when_matched,
            )
        )

    def _paired(
        self, source_df: DataFrame, target_df: DataFrame, keys_df: DataFrame, how: str
    ) -> DataFrame:
        return source_df.alias("new").join(
            prune_by_key_ranges(target_df, keys_df, self.keys).alias("old"),
            self.keys,
            how,
        )

    def _merged(self, joined_df: DataFrame, when_matched: WhenMatched) -> DataFrame:
        """Return the new version of each joined row, plus the target row it replaces, if any."""
        is_insert = isnull("old._version")

        def merge_column(name: str) -> Column:
            new_value = col(f"new.{name}")
            merged_value = when(is_insert, new_value).otherwise(
                when_matched.values.get(name, new_value)
            )
            return merged_value.cast(self._types[name]).alias(name)

        version = (zeroifnull("old._version") + 1).alias("_version")
        new_row = struct(
            *map(merge_column, self._types), version, lit("written").alias("kind")
        )
        old_row = struct(
            *[f"old.{name}" for name in [*self._types, "_version"]],
            lit("replaced").alias("kind"),
        )
        change_rows = when(is_insert, array(new_row)).otherwise(array(new_row, old_row))
        return joined_df.select(inline(change_rows))

    def _current(self, batch_ids: Sequence[int]) -> DataFrame:
        """Return the snapshot after the given batches, including each row's ``_version``."""
        last_compacted_id = max(
            set(batch_ids).intersection(self._marked(_COMPACTED)), default=-1
        )
        batch_ids = [batch_id for batch_id in batch_ids if batch_id > last_compacted_id]
        df = self._scan(
            self._folders([last_compacted_id], "whole")
            + self._folders(batch_ids, "written")
        )
        if replaced_folders := self._folders(batch_ids, "replaced"):
            replaced_df = self._scan(replaced_folders).select(*self.keys, "_version")
            return sparse_lookup(
                df, replaced_df, replaced_df.columns, "left_anti"
            ).select(df.columns)
        return df

    def _marked(self, marker: str) -> list[int]:
        return sorted(
            map(
                _parse_batch_id,
                files.glob_paths(self.spark, files.join(self.path, "batch=*", marker)),
            )
        )

    def _folders(self, batch_ids: Iterable[int], kind: str) -> list[str]:
        requested_ids = set(batch_ids)
        folders = files.glob_paths(
            self.spark, files.join(self.path, "batch=*", f"kind={kind}")
        )
        return [
            folder for folder in folders if _parse_batch_id(folder) in requested_ids
        ]

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(f"{self._schema}, _version int").parquet(
            *folders, recursiveFileLookup=True
        )


def _parse_batch_id(path: str) -> int:
    return int(re.findall(r"/batch=(\d+)/", path)[-1])
