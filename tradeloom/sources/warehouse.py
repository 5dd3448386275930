"""File-based warehouse for the Parquet tables and exports that jobs write."""

import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradeloom.errors import MissingTableError, VerificationError
from tradeloom.operators.joins import Lookup, join_lookups, anti_join
from tradeloom.operators.reshape import literal_table, require_columns
from tradeloom.operators.sizing import is_tiny
from tradeloom.session import run_concurrently
from tradeloom.sources.files import append_parquet, write_csv, write_json
from tradeloom.sources.storage import (
    exists,
    join_path,
    list_folder,
    materialize,
    move,
    scratch_folder,
    temporary_folder,
    touch,
)

_NAME_PATTERN = re.compile(r"[A-Za-z][A-Za-z0-9_]*")

# Markers that Spark creates in a table directory for batch and streaming writes, respectively.
_COMMIT_MARKERS = ("_SUCCESS", "_spark_metadata")

# Prefix of the empty marker file that each load creates in the table directory.
_LOAD_MARKER = "_load_"

# The value Spark uses in a partition directory name when the partition value is null.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Warehouse:
    """Store tables under `<root>/tables`, and CSV and JSON exports under `<root>/files`.

    Without a root, the warehouse uses a scratch directory that lasts as long as the application.
    When a job overwrites an earlier job's files, they are archived under `<root>/replaced` and
    never deleted.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root) if root else scratch_folder(spark)
        self._own_loads: dict[str, StructType | None] = {}

    def path(self, name: str, area: str = "tables") -> str:
        """Return the directory of a named object, validating the name to prevent path traversal."""
        if not _NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"{name!r} is not a valid name: use letters, digits and underscores"
            )
        return join_path(self.root, area, name)

    def has(self, name: str) -> bool:
        """Return whether a write to this table has been committed."""
        return any(
            exists(self.spark, join_path(self.path(name), m)) for m in _COMMIT_MARKERS
        )

    def table_names(self) -> list[str]:
        """List the committed tables."""
        names = list_folder(self.spark, join_path(self.root, "tables"))
        return [
            name for name in names if _NAME_PATTERN.fullmatch(name) and self.has(name)
        ]

    def read(self, name: str, required: Sequence[str] = ()) -> DataFrame:
        """Read a table, failing if it or one of the `required` columns is missing."""
        if not self.has(name):
            raise MissingTableError(f"table {name} is missing from {self.root}")
        # Reuse the schema cached by this instance's own load to avoid a schema inference job.
        schema = self._own_loads.get("".join(self.loads(name)[-1:]))
        df = (
            self.read_as(name, schema)
            if schema
            else self.spark.read.parquet(self.path(name))
        )
        require_columns(df, required, name)
        return df

    def read_as(self, name: str, schema: StructType) -> DataFrame:
        """Read a table with an explicit schema, even if it has no data files yet."""
        return self.spark.read.schema(schema).parquet(self.path(name))

    def partitions(self, name: str) -> list[str]:
        """List a table's non-null partition values, sorted lexicographically."""
        values = (
            entry.partition("=")[2]
            for entry in list_folder(self.spark, self.path(name))
        )
        return [value for value in values if value and value != _NULL_PARTITION]

    def loads(self, name: str) -> list[str]:
        """List the load IDs of a table's last full overwrite and all later writes, in order."""
        entries = list_folder(self.spark, self.path(name))
        return [
            entry.removeprefix(_LOAD_MARKER)
            for entry in entries
            if entry.startswith(_LOAD_MARKER)
        ]

    def replace(
        self,
        name: str,
        df: DataFrame,
        expected_rows: int | None = None,
        partition_by: str | None = None,
        verify: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Overwrite a table and return a DataFrame that reads from it.

        The data is written to a staging directory, checked against `expected_rows` and `verify` if
        given, and only then swapped in, so a failed write or check leaves the existing data intact.
        """
        target_path = self.path(name)
        with self._staging() as staging_dir:
            staged_path = join_path(staging_dir, "new")
            df.write.parquet(staged_path, partitionBy=partition_by, compression="zstd")
            if partition_by and not _list_data_paths(self.spark, staged_path):
                # Spark writes no file for an empty partitioned table, which would lose its schema.
                empty_df = literal_table(self.spark, [], df.drop(partition_by).schema)
                empty_df.write.parquet(
                    join_path(staged_path, f"{partition_by}={_NULL_PARTITION}")
                )
            read_staged = partial(
                self.spark.read.schema(df.schema).parquet, staged_path
            )
            if (
                expected_rows is not None
                and (actual_rows := read_staged().count()) != expected_rows
            ):
                raise VerificationError(
                    f"{name} holds {actual_rows} rows instead of {expected_rows}"
                )
            if verify:
                verify(read_staged())
            self._mark_load(staged_path, 0, df.schema)
            self._switch(staged_path, target_path, self._retirement(name, staging_dir))
        return self.read_as(name, df.schema)

    def replace_partitions(self, name: str, df: DataFrame, partition_by: str) -> None:
        """Overwrite only the partitions present in `df`, which may read from the same table.

        All partitions are staged before any is swapped in. `settle` completes an interrupted swap.
        """
        with self._staging() as staging_dir:
            staged_path = join_path(staging_dir, "new")
            df.write.parquet(staged_path, partitionBy=partition_by)
            self.settle(name)
            for partition in _list_data_paths(self.spark, staged_path):
                pending_path = join_path(self.path(name, "pending"), partition)
                move(self.spark, join_path(staged_path, partition), pending_path)
        self.settle(name)

    def settle(self, name: str) -> None:
        """Commit a table's pending partition overwrites."""
        pending_dir = self.path(name, "pending")
        if partitions := _list_data_paths(self.spark, pending_dir):
            with self._staging() as staging_dir:
                base_dirs = (
                    pending_dir,
                    self.path(name),
                    self._retirement(name, staging_dir),
                )
                for partition in partitions:
                    self._switch(
                        *(join_path(base_dir, partition) for base_dir in base_dirs)
                    )
            self._mark_load(self.path(name), len(self.loads(name)))

    def absorb(self, name: str, source: "Warehouse") -> None:
        """Move a table's data files from `source` into this warehouse. The layouts must match.

        Each file is in exactly one warehouse at any time, so a retry does not duplicate rows.
        """

        def move_files(source_dir: str, target_dir: str) -> None:
            for entry in _list_data_paths(self.spark, source_dir):
                move_fn = move_files if "=" in entry else partial(move, self.spark)
                move_fn(join_path(source_dir, entry), join_path(target_dir, entry))

        move_files(source.path(name), self.path(name))
        self._mark_load(self.path(name), len(self.loads(name)))

    def replace_all(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Overwrite several tables concurrently and return DataFrames that read from them."""
        return run_concurrently(
            self.spark, [partial(self.replace, *item) for item in tables.items()]
        )

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a table, creating it if needed, and return the full table."""
        append_parquet(df, self.path(name))
        self._mark_load(self.path(name), len(self.loads(name)))
        return self.read_as(name, df.schema)

    def append_new(self, name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Append only rows with new keys, so that rerunning or resuming a load is idempotent."""
        return self.append(name, self.new_rows(name, df, keys))

    def new_rows(self, name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose keys are not yet in the table.

        The first key identifies the load, such as a file or a run. Only existing rows from the same
        loads enter the anti join, so a small load does not shuffle a large table.
        """
        if not exists(self.spark, self.path(name)):
            return df
        load_keys_df = materialize(
            df.select(keys[0], F.lit(True).alias("_is_reloaded")).distinct()
        )
        existing_df = join_lookups(
            self.read_as(name, df.schema), Lookup(load_keys_df, keys[:1], grows=True)
        )
        return anti_join(
            df, existing_df.filter(F.col("_is_reloaded") | F.isnull(keys[0])), keys
        )

    def export_csv(self, name: str, df: DataFrame) -> str:
        """Overwrite a CSV export and return its directory."""
        return self._export(name, self.csv_path(name), partial(write_csv, df))

    def export_fact(self, name: str, df: DataFrame) -> str:
        """Overwrite the CSV export of a stored fact table, as `*.csv.gz` files unless it is tiny.

        Uncompressed CSV takes about five times the space of the Parquet table.
        """
        return self._export(
            name, self.csv_path(name), partial(write_csv, df, gzip=not is_tiny(df))
        )

    def export_json(self, name: str, df: DataFrame) -> str:
        """Overwrite a JSON export and return its directory."""
        return self._export(name, self.json_path(name), partial(write_json, df))

    def csv_path(self, name: str) -> str:
        """Return the directory of a CSV export."""
        return self.path(name, "files") + ".csv"

    def json_path(self, name: str) -> str:
        """Return the directory of a JSON export."""
        return self.path(name, "files") + ".json"

    def _export(
        self, name: str, target_path: str, write_fn: Callable[[str], None]
    ) -> str:
        with self._staging() as staging_dir:
            staged_path = join_path(staging_dir, "new")
            write_fn(staged_path)
            self._switch(staged_path, target_path, self._archive(f"{name}_export"))
        return target_path

    def _staging(self) -> AbstractContextManager[str]:
        return temporary_folder(self.spark, join_path(self.root, "staging"))

    def _mark_load(
        self, table_dir: str, load_number: int, schema: StructType | None = None
    ) -> None:
        load_id = f"{load_number:06}_{uuid.uuid4().hex}"
        touch(self.spark, join_path(table_dir, _LOAD_MARKER + load_id))
        self._own_loads[load_id] = schema

    def _retirement(self, name: str, staging_dir: str) -> str:
        """Return the path for a table's old files: temporary only if this instance wrote them all."""
        load_ids = self.loads(name)
        if load_ids and all(load_id in self._own_loads for load_id in load_ids):
            return join_path(staging_dir, "old")
        return self._archive(name)

    def _archive(self, name: str) -> str:
        return join_path(
            self.path(name, "replaced"), f"{datetime.now(UTC):%Y%m%dT%H%M%S_%f}"
        )

    def _switch(self, staged_path: str, target_path: str, backup_path: str) -> None:
        if exists(self.spark, target_path):
            move(self.spark, target_path, backup_path)
        move(self.spark, staged_path, target_path)


def _list_data_paths(spark: SparkSession, directory: str) -> list[str]:
    """List a table's data files or partitions, skipping hidden and marker files as Spark does."""
    return [
        name
        for name in list_folder(spark, directory)
        if not name.startswith(("_", "."))
    ]
