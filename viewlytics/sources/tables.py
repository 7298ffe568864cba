"""A folder of Parquet tables that change all-or-nothing, one or several at a time.

Data files go to fresh folders. A snapshot, one small file, then names the
folders that make up every table, and readers follow the newest snapshot. So a
write that fails part-way changes nothing, appended rows appear together, and
the tables changed in one :class:`Change` always fit each other.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewlytics.session import delete_own, list_dir, path_exists, publish_text, read_text

LAYERS = ("bronze", "silver", "gold")


class Table(NamedTuple):
    """What a snapshot says about a table: its schema, and its data folders below the store's root."""

    schema: dict
    folders: list[str]


class ConcurrentChangeError(RuntimeError):
    """A table to be replaced was changed by another writer in the meantime."""


class TableStore:
    """Parquet tables under one root folder that all executors share."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._own: set[str] = set()

    def _snapshots(self) -> list[str]:
        return [n for n in list_dir(self.spark, f"{self.root}/snapshots") if n.endswith(".json") and n[0].isdigit()]

    def snapshot(self) -> tuple[int, dict[str, Table]]:
        """Number and tables (``layer/name``) of the newest snapshot; 0 and none before the first."""
        names = self._snapshots()
        if not names:
            return 0, {}
        tables = json.loads(read_text(self.spark, f"{self.root}/snapshots/{names[-1]}"))
        return int(names[-1].removesuffix(".json")), {k: Table(*v) for k, v in tables.items()}

    def load(self, table: Table, also: Sequence[str] = ()) -> DataFrame:
        """The rows of a table of some snapshot, with text columns ``also`` that were hidden when it was written."""
        schema = StructType.fromJson(table.schema)
        for name in also:
            if name not in schema.names:
                schema = schema.add(name, "string")
        if not table.folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f"{self.root}/{f}" for f in table.folders))

    def exists(self, layer: str, name: str) -> bool:
        return f"{layer}/{name}" in self.snapshot()[1]

    def read(self, layer: str, name: str) -> DataFrame:
        tables = self.snapshot()[1]
        if f"{layer}/{name}" not in tables:
            raise FileNotFoundError(f"no table {layer}.{name} under {self.root}")
        return self.load(tables[f"{layer}/{name}"])

    def replace(self, df: DataFrame, layer: str, name: str) -> int:
        """Store ``df`` as the table's new content; returns its row count."""
        change = Change(self)
        change.replace(df, layer, name)
        change.commit()
        return self.row_count(layer, name)

    def append(self, df: DataFrame, layer: str, name: str) -> None:
        """Add the rows of ``df``; a table that does not exist yet is created."""
        change = Change(self)
        change.append(df, layer, name)
        change.commit()

    def reset(self, layer: str, name: str, schema: StructType) -> None:
        """Make the table empty with the given fixed schema."""
        self.replace(self.spark.createDataFrame([], schema), layer, name)

    def row_count(self, layer: str, name: str) -> int:
        return self.read(layer, name).count()

    def forget_older(self) -> list[str]:
        """Delete what only older snapshots need, as far as this object wrote it.

        Returns the paths that are left: files of other runs, which whoever owns
        the folder has to delete.
        """
        number, tables = self.snapshot()
        needed = {f.split("/kind=")[0] for t in tables.values() for f in t.folders}
        old = [f"snapshots/{n}" for n in self._snapshots() if int(n.removesuffix(".json")) < number]
        for layer in list_dir(self.spark, self.root):
            if layer != "snapshots":
                for name in list_dir(self.spark, f"{self.root}/{layer}"):
                    old += [f"{layer}/{name}/{f}" for f in list_dir(self.spark, f"{self.root}/{layer}/{name}")]
        old = [f for f in old if f not in needed]
        for path in self._own.intersection(old):
            delete_own(self.spark, f"{self.root}/{path}")
        left = [f"{self.root}/{f}" for f in old if f not in self._own]
        self._own.difference_update(old)
        return left


class Change:
    """Changes to several tables that become visible together on :meth:`commit`.

    Reading through the change shows what it has written so far. Without a
    commit nothing happens but that unused files stay behind.
    """

    def __init__(self, store: TableStore):
        self.store = store
        self.number, self.tables = store.snapshot()
        self.before = dict(self.tables)
        self.replaced: set[str] = set()
        self.added: dict[str, list[str]] = {}

    def _written(self, df: DataFrame, layer: str, name: str, by: str | None = None) -> str:
        folder = f"{layer}/{name}/{uuid.uuid4().hex}"
        self.store._own.add(folder)
        writer = df.write.mode("errorifexists")
        (writer.partitionBy(by) if by else writer).parquet(f"{self.store.root}/{folder}")
        return folder

    def _put(self, table: str, schema: StructType, folders: list[str], add: bool) -> None:
        if add and table in self.tables:
            known = self.tables[table]
            self.tables[table] = Table(known.schema, [*known.folders, *folders])
            self.added.setdefault(table, []).extend(folders)
        else:
            self.tables[table] = Table(schema.jsonValue(), folders)
            self.replaced.add(table)

    def read(self, layer: str, name: str, also: Sequence[str] = ()) -> DataFrame:
        return self.store.load(self.tables[f"{layer}/{name}"], also)

    def parts(self, layer: str, name: str) -> int:
        """In how many folders the table lies; 0 if it does not exist."""
        return len(self.tables[f"{layer}/{name}"].folders) if f"{layer}/{name}" in self.tables else 0

    def replace(self, df: DataFrame, layer: str, name: str, hide: Sequence[str] = ()) -> DataFrame:
        """Write ``df`` as the table's new content, and return it as stored.

        Columns in ``hide`` are written but are not the table's; only who asks for them reads them.
        """
        self._put(f"{layer}/{name}", df.drop(*hide).schema, [self._written(df, layer, name)], add=False)
        return self.read(layer, name)

    def append(self, df: DataFrame, layer: str, name: str, hide: Sequence[str] = ()) -> DataFrame:
        """Write ``df`` to be added to the table, and return the added rows as stored."""
        folder = self._written(df, layer, name)
        self._put(f"{layer}/{name}", df.drop(*hide).schema, [folder], add=True)
        return self.store.load(Table(df.drop(*hide).schema.jsonValue(), [folder]))

    def remove(self, layer: str, name: str, keys: DataFrame) -> DataFrame:
        """Take out the rows whose value in the one column of ``keys`` is among these; returns the removed rows.

        The column may be a hidden one. Folders that hold no such row stay as they are.
        """
        key, table = keys.columns[0], self.tables[f"{layer}/{name}"]
        if not table.folders:
            return self.read(layer, name)
        folder = F.regexp_extract("_metadata.file_path", ".*/([0-9a-f]{32})/", 1).alias("folder")
        held = self.store.load(table, (key,)).select(key, folder).distinct().join(keys, key, "left_semi")
        touched = {r["folder"] for r in held.select("folder").distinct().collect()}
        old = [f for f in table.folders if f.split("/")[2] in touched]
        rows = self.store.load(Table(table.schema, old), (key,))
        if old:
            left = self._written(rows.join(keys, key, "left_anti"), layer, name)
            self._put(f"{layer}/{name}", StructType.fromJson(table.schema), [
                *(f for f in table.folders if f not in old), left], add=False)
        return rows.join(keys, key, "left_semi")

    def split(self, df: DataFrame, layer: str, tables: dict[str, tuple[str, StructType]], add: bool,
              also: Sequence[str] = ()) -> dict[str, DataFrame]:
        """Write ``df`` once and deal its rows to several tables by their ``kind``.

        ``tables`` gives name and schema for each kind. Returns the new rows of
        each table as stored, with hidden columns ``also``; rows of other kinds are in none.
        """
        folder = self._written(df, layer, next(iter(tables.values()))[0], "kind")
        new = {}
        for kind, (name, schema) in tables.items():
            part = f"{folder}/kind={kind}"
            folders = [part] if path_exists(self.store.spark, f"{self.store.root}/{part}") else []
            self._put(f"{layer}/{name}", schema, folders, add)
            new[name] = self.store.load(Table(schema.jsonValue(), folders), also)
        return new

    def commit(self) -> None:
        """Make all changes visible at once.

        Rows that others appended meanwhile stay. If another writer changed a
        table that this change replaces, nothing is committed.
        """
        while True:
            number, tables = self.store.snapshot()
            if number != self.number:
                if any(tables.get(t) != self.before.get(t) for t in self.replaced):
                    raise ConcurrentChangeError("a table was changed by another writer; run the change again")
                for name, folders in self.added.items():
                    if name not in self.replaced:
                        tables[name] = Table(tables[name].schema, [*tables[name].folders, *folders])
                tables.update({t: self.tables[t] for t in self.replaced})
            else:
                tables = self.tables
            path = f"snapshots/{number + 1:08d}.json"
            if publish_text(self.store.spark, f"{self.store.root}/{path}", json.dumps(tables)):
                self.store._own.add(path)
                return

