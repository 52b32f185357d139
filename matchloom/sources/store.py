"""A versioned table store with atomic multi-table commits.

Parquet files are immutable, and a job that overwrites its own input loses data. Each change is therefore
written to a new folder, called a *part*, and committed by a small numbered manifest that lists the parts of
each table. A job that stops before writing the manifest has no visible effect. Files are never overwritten
or deleted, and a store supports only one writer at a time.

    <store>/players/part=0000-<id>/bucket=<n>/*.parquet
    <store>/_versions/1.json
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, substring_index
from pyspark.sql.types import StructType

from matchloom.operators.skew import broadcast_if_small, join_lookup
from matchloom.scratch import materialize_with_metrics, new_scratch_path
from matchloom.sources import buckets
from matchloom.sources.files import Files
from matchloom.sources.formats import create_reader, create_writer
from matchloom.sources.tables import (
    APPEND_ONLY_TABLES,
    SCHEMAS,
    create_empty_table,
    read_table,
    with_defaults,
)

# Once a table has more parts than this, its most recent parts are compacted to keep reads cheap.
MAX_PARTS = 64


@dataclass(frozen=True)
class Replace:
    """Replace the entire table with ``rows``."""

    rows: DataFrame
    file_format: str = "parquet"


@dataclass(frozen=True)
class Append:
    """Append ``rows`` to the table."""

    rows: DataFrame


@dataclass(frozen=True)
class Upsert:
    """Upsert ``rows``, superseding all earlier rows with the same key. Only the new rows are written."""

    rows: DataFrame
    key: Sequence[str]


Change = Replace | Append | Upsert


class Store:
    """The latest version of the tables in ``folder``, or a new scratch store if no folder is given.

    An input table is read from ``source`` until it is first modified, after which the store has its own copy.
    ``source`` defaults to the one recorded in the last commit. If there is none, unmodified input tables are empty.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, source: str | None = None
    ):
        self.spark = spark
        self.folder = str(folder or new_scratch_path(spark, "store"))
        self._versions = Files(spark, f"{self.folder}/_versions")
        self._in_transaction = False
        self.version = self._latest_version()
        manifest = (
            json.loads(self._versions.read(f"{self.version}.json"))
            if self.version
            else {}
        )
        self._listing = {"tables": {}, "batches": {}, "generation": 0} | manifest
        self.source = str(source) if source else manifest.get("source")

    def __iter__(self) -> Iterator[str]:
        """Iterate over the names of stored tables, excluding those that exist only in the source."""
        return iter(self._tables)

    def paths(self, table: str) -> list[str]:
        """Return the paths of the table's current parts."""
        return [self._path(table, part) for part in self._tables[table]["parts"]]

    def read(
        self, table: str, among: DataFrame | None = None, exact: bool = True
    ) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes.

        ``among`` is an optional DataFrame of key columns, which must include the table's first column. If given, only
        matching rows are returned and files that cannot contain them are pruned. ``exact=False`` skips the semi join,
        so the result may also include non-matching rows from the scanned files.
        """
        if table in self:
            return self._current_rows(table, self._tables[table]["parts"], among, exact)
        rows = (
            read_table(self.spark, self.source, table)
            if self.source
            else create_empty_table(self.spark, table)
        )
        return _filter_by_keys(
            rows, _prepare_lookup_keys(among, rows) if exact else None
        )

    def unseen(self, feed: DataFrame, ledger_table: str, key: list[str]) -> DataFrame:
        """Return feed rows whose key is not yet recorded in ``ledger_table``. The result may contain duplicates."""
        if ledger_table not in self:
            return feed
        processed = self.read(ledger_table, among=feed.select(key))
        return (
            feed.dropDuplicates(key)
            .join(processed, key, "left_anti")
            .select(feed.columns)
        )

    def write(self, **changes: Change) -> None:
        """Apply one change to each named table, writing the tables in parallel."""
        initial_loads = [
            (table, Replace(self.read(table)))
            for table, change in changes.items()
            if table in SCHEMAS
            and table not in self
            and not isinstance(change, Replace)
        ]
        with self.transaction():
            self._write_parts([*initial_loads, *changes.items()])
            for table in changes:
                if len(self.paths(table)) > MAX_PARTS:
                    self._merge_changes(table)

    def forget(self, *tables: str) -> None:
        """Drop tables from the store if they exist. Their data files are retained as history."""
        self._update(
            tables={
                table: entry
                for table, entry in self._tables.items()
                if table not in tables
            }
        )

    def start_anew(self) -> None:
        """Drop all tables and reset the progress of every stream."""
        self._update(tables={}, batches={}, generation=self._listing["generation"] + 1)

    def checkpoint_folder(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this store."""
        return f"{self.folder}/_streams/{self._listing['generation']}/{stream_name}"

    def last_batch(self, stream_name: str) -> int:
        """Return the id of the stream's last applied micro-batch, or -1 if there is none."""
        return self._listing["batches"].get(stream_name, -1)

    def mark_batch(self, stream_name: str, batch_id: int) -> None:
        """Record a micro-batch as applied. Must be called in the transaction that applies the batch."""
        self._update(batches=self._listing["batches"] | {stream_name: batch_id})

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all writes in the block atomically as one version. Reads in the block see its uncommitted writes."""
        if self._in_transaction:
            yield
            return
        previous_manifest, self._in_transaction = self._listing, True
        try:
            yield
            if self._listing != previous_manifest:
                self._versions.create(
                    f"{self.version + 1}.json",
                    json.dumps(self._listing | {"source": self.source}),
                )
                self.version += 1
        except BaseException:
            self._listing = previous_manifest
            raise
        finally:
            self._in_transaction = False

    @property
    def _tables(self) -> dict[str, dict]:
        return self._listing["tables"]

    def _update(self, **fields: object) -> None:
        with self.transaction():
            self._listing = self._listing | fields

    def _path(self, table: str, part: str) -> str:
        return f"{self.folder}/{table}/part={part}"

    def _current_rows(
        self,
        table: str,
        parts: Sequence[str],
        among: DataFrame | None = None,
        exact: bool = True,
    ) -> DataFrame:
        """Read the given parts, excluding rows superseded by a later upsert (merge-on-read)."""
        entry = self._tables[table]
        columns = StructType.fromJson(entry["schema"]).fieldNames()
        schema = StructType.fromJson(entry["schema"]).add("part", "string")
        reader = (
            create_reader(self.spark, entry["format"])
            .schema(schema)
            .option("basePath", f"{self.folder}/{table}")
        )

        def load_parts(part_names: Sequence[str]) -> DataFrame:
            return reader.load([self._path(table, part) for part in part_names])

        stored_rows = load_parts(parts)
        keys = _prepare_lookup_keys(among, stored_rows) if exact else None
        pruning_filter = lit(True)
        if among is not None and entry["bucketed"]:
            pruning_filter = buckets.build_pruning_filter(
                keys if exact else among, schema[0]
            )

        def apply_filters(rows: DataFrame) -> DataFrame:
            # Empty parts have no bucket partitions, so the column may be missing.
            rows = rows.filter(pruning_filter) if "bucket" in rows.columns else rows
            return _filter_by_keys(
                rows.withColumn("part", substring_index("part", "-", 1).cast("int")),
                keys,
            )

        rows = apply_filters(stored_rows)
        if entry["upserts"]:
            latest_parts = (
                apply_filters(load_parts(entry["upserts"]))
                .groupBy(entry["key"])
                .agg(F.max("part").alias("newest_part"))
            )
            rows = join_lookup(rows, latest_parts, entry["key"]).filter(
                "newest_part IS NULL OR part >= newest_part"
            )
        return rows.select(columns)

    def _merge_changes(self, table: str) -> None:
        """Compact the most recent upserts into one part and the most recent appends into another.

        A compacted part is compacted again only after twice as many changes have followed it, which keeps write
        amplification logarithmic. The base part, which holds the bulk of the data, is never rewritten.
        """
        entry = self._tables[table]
        parts, n_changes = zip(*entry["parts"].items())
        start_candidates = (
            i
            for i in range(1, len(parts) - 3)
            if 2 * n_changes[i] <= sum(n_changes[i + 1 :])
        )
        start = next(start_candidates, len(parts) - 3)
        upserts = [part for part in parts[start:] if part in entry["upserts"]]
        appends = [part for part in parts[start:] if part not in upserts]
        compactions = (
            [(Upsert(self._current_rows(table, upserts), entry["key"]), upserts)]
            if upserts
            else []
        )
        compactions += (
            [(Append(self._current_rows(table, appends)), appends)] if appends else []
        )

        retained = dict(zip(parts[:start], n_changes))
        new_entry = entry | {
            "parts": retained,
            "upserts": [part for part in entry["upserts"] if part in retained],
        }
        self._update(tables=self._tables | {table: new_entry})
        for change, replaced_parts in compactions:
            self._write_parts(
                [(table, change)], sum(entry["parts"][part] for part in replaced_parts)
            )

    def _write_parts(
        self, changes: list[tuple[str, Change]], n_changes: int = 1
    ) -> None:
        """Add a part to the manifest for each change, in order, and write the parts in parallel."""
        with ThreadPoolExecutor(len(changes) or 1) as pool:
            futures = [
                pool.submit(
                    inheritable_thread_target(self.spark)(_write_buckets),
                    *self._list_part(table, change, n_changes),
                )
                for table, change in changes
            ]
        for future in futures:
            future.result()

    def _list_part(
        self, table: str, change: Change, n_changes: int
    ) -> tuple[DataFrame, str, str, int]:
        """Add a part for the change to the manifest and return the arguments for ``_write_buckets``."""
        entry = self._tables.get(table)
        rows = with_defaults(change.rows, table)
        if entry is None or isinstance(change, Replace):
            file_format = (
                change.file_format if isinstance(change, Replace) else "parquet"
            )
            schema = rows.schema.toNullable().jsonValue()
            entry = {
                "schema": schema,
                "format": file_format,
                "parts": {},
                "upserts": [],
                "bucketed": False,
            }
        part = f"{len(entry['parts']):04d}-{uuid.uuid4().hex}"
        if isinstance(change, Upsert):
            if table in APPEND_ONLY_TABLES:
                raise ValueError(f"{table} can only be appended to or replaced")
            if entry.get("key", list(change.key)) != list(change.key):
                raise ValueError(
                    f"{table} is keyed by {entry['key']}, not by {change.key}"
                )
            new_upserts = [part] if entry["parts"] else []
            entry = entry | {
                "key": list(change.key),
                "upserts": entry["upserts"] + new_upserts,
            }
        bits = buckets.estimate_bucket_bits(rows) if entry["format"] == "parquet" else 0
        entry = entry | {
            "parts": entry["parts"] | {part: n_changes},
            "bucketed": entry["bucketed"] or bits > 0,
        }
        self._update(tables=self._tables | {table: entry})
        return (
            rows.to(StructType.fromJson(entry["schema"])),
            entry["format"],
            self._path(table, part),
            bits,
        )

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no directory listing is needed."""
        version, step = 0, 1
        while step:
            if self._versions.exists(f"{version + step}.json"):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


def read_current_tables(
    spark: SparkSession, source: str, store: str | None, *tables: str
) -> list[DataFrame]:
    """Read each input table from the store, falling back to the source if the store does not contain it."""
    if store is None:
        return [read_table(spark, source, table) for table in tables]
    return list(map(Store(spark, store, source).read, tables))


def read_current_players_and_matches(
    spark: SparkSession, source: str, store: str | None
) -> list[DataFrame]:
    """Read the current ``players`` and ``match_records`` tables, the inputs to most operators."""
    return read_current_tables(spark, source, store, "players", "match_records")


def _prepare_lookup_keys(among: DataFrame | None, rows: DataFrame) -> DataFrame | None:
    """Deduplicate lookup keys. For a large table, count them and broadcast a small key set to avoid a shuffle."""
    if among is None:
        return None
    if not buckets.is_large_input(rows):
        return among.distinct()
    keys, metrics = materialize_with_metrics(among.distinct(), n="count(*)")
    return broadcast_if_small(keys, metrics["n"])


def _filter_by_keys(rows: DataFrame, keys: DataFrame | None) -> DataFrame:
    return (
        rows
        if keys is None
        else join_lookup(rows, keys, keys.columns, "left_semi").select(rows.columns)
    )


def _write_buckets(rows: DataFrame, file_format: str, folder: str, bits: int) -> None:
    if bits:
        create_writer(buckets.assign_buckets(rows, bits), file_format).partitionBy(
            "bucket"
        ).save(folder)
    else:
        create_writer(rows, file_format).save(
            f"{folder}/bucket={buckets.ROOT_BUCKET}"
            if file_format == "parquet"
            else folder
        )
