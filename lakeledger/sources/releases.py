"""Releases: several datasets that change together, each stored as whole versions behind a stable catalog name.

A job writes new versions next to the ones in use, checks them, and then publishes them in one step: a record that lists the
version of every dataset is renamed into place.  Only then are the catalog's views pointed at the new versions, so no file is
ever overwritten while it is read, and data is written once.  A failure before the record changes nothing.  If a view can't be
switched, those already switched go back and the record is withdrawn; if the job dies there, the next one finishes the switch.

A version of a partitioned dataset may share partitions with the version before it.  A daily merge thus writes only the dates
that it changes, and yet every version is whole.  Earlier versions stay until the owner of the folder removes them, and
:meth:`Releases.return_to` makes one current again without writing data.

Two jobs that publish at the same time can't both win: the second finds the number of its record taken and fails.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakeledger.sources import catalog, storage

RECORD = "release-"
NONE = {"number": 0, "datasets": {}, "notes": {}}


class Draft:
    """Versions written for the next release, not yet visible to anyone."""

    def __init__(self, releases: Releases, base: dict):
        self.releases, self.base = releases, base
        self.number = base["number"] + 1
        self.datasets = dict(base["datasets"])
        #: What a job wants to remember together with the data, such as which inputs it has used; published with them.
        self.notes = dict(base["notes"])
        self.folders: list[str] = []

    def _write(self, name: str, rows: DataFrame, partition_by: tuple[str, ...], fmt: str) -> tuple[str, DataFrame]:
        folder = f"{self.releases.folder}/{name}/{self.number:06d}-{uuid.uuid4().hex[:8]}"
        self.folders.append(folder)
        if partition_by:
            storage.overwrite_partitioned(rows, folder, partition_by, fmt)
        else:
            storage.overwrite(rows, folder, fmt)
        return folder, storage.read_folder(self.releases.spark, folder, rows.schema, fmt)

    def write(self, name: str, rows: DataFrame, partition_by: tuple[str, ...] | None = None, fmt: str = storage.DEFAULT_FORMAT) -> DataFrame:
        """Store ``rows`` as the next version of ``name`` and return it as written.  Rows keep their order if not partitioned.

        Without ``partition_by`` the dataset is partitioned as before; a new one isn't.
        """
        if partition_by is None:
            partition_by = tuple(self.base["datasets"].get(name, {}).get("partition_by", ()))
        folder, written = self._write(name, rows, partition_by, fmt)
        dataset = {"folder": folder, "format": fmt, "schema": rows.schema.jsonValue(), "partition_by": list(partition_by)}
        if partition_by:
            dataset["partitions"] = self._partitions(folder, written, partition_by)
            dataset["rows"] = sum(part["rows"] for part in dataset["partitions"])
        else:
            dataset["rows"] = written.count()
        self.datasets[name] = dataset | {"table": self._table(name)}
        return written

    def replace_partitions(self, name: str, rows: DataFrame, replaced: set[tuple]) -> None:
        """The next version of ``name``: ``rows`` instead of the partitions ``replaced``, all others as they are."""
        old = self.base["datasets"][name]
        by = tuple(old["partition_by"])
        folder, written = self._write(name, rows, by, old["format"])
        kept = [part for part in old["partitions"] if tuple(part["values"]) not in replaced]
        parts = kept + self._partitions(folder, written, by)
        self.datasets[name] = old | {"folder": folder, "partitions": parts, "rows": sum(part["rows"] for part in parts),
                                     "table": self._table(name)}

    def _table(self, name: str) -> str:
        return f"{name}__{self.number:06d}_{uuid.uuid4().hex[:8]}"

    @staticmethod
    def _partitions(folder: str, written: DataFrame, by: tuple[str, ...]) -> list[dict]:
        return [{"values": list(row[:-1]), "rows": row[-1], "folder": f"{folder}/{catalog.partition_folder(by, row)}"}
                for row in written.groupBy(*by).count().collect()]


class Releases:
    """The releases of one catalog database, kept in ``folder`` (default: inside the database's own location)."""

    def __init__(self, spark: SparkSession, database: str, folder: str | None = None):
        self.spark, self.database = spark, database
        self.folder = (folder or f"{spark.catalog.getDatabase(database).locationUri}/releases").rstrip("/")

    def latest(self) -> dict:
        saved = storage.latest_record(self.spark, self.folder, RECORD)
        return json.loads(saved) if saved else NONE

    def release(self, number: int) -> dict:
        saved = storage.read_text_file(self.spark, self._record(number))
        if saved is None:
            raise ValueError(f"{self.database} has no release {number}")
        return json.loads(saved)

    def read(self, name: str, number: int | None = None) -> DataFrame:
        """One dataset as of a release, by default the latest; several read from one release belong together.

        Columns that start with an underscore only arrange the storage: they are here, but catalog readers don't see them.
        """
        release = self.latest() if number is None else self.release(number)
        dataset = release["datasets"][name]
        self._define(dataset)
        return self.spark.table(self._version(dataset)).select(*self._columns(dataset, True))

    def partitions(self, name: str) -> set[tuple]:
        """Partitions that the catalog lists for the latest version of a dataset."""
        dataset = self.latest()["datasets"][name]
        self._define(dataset)
        return catalog.listed_partitions(self.spark, self._version(dataset), tuple(dataset["partition_by"]))

    @contextmanager
    def draft(self) -> Iterator[Draft]:
        """Write the next release inside the ``with`` block; it is published at its end, all datasets or none."""
        self.settle()
        draft = Draft(self, self.latest())
        try:
            yield draft
            self._publish(draft.number, draft.datasets, draft.notes, draft.base)
        except BaseException:
            for dataset in draft.datasets.values():
                if dataset["folder"] in draft.folders:
                    self.spark.sql(f"DROP TABLE IF EXISTS {self._version(dataset)}")
            for folder in draft.folders:
                storage.remove_own_folder(self.spark, folder)
            raise

    def return_to(self, number: int) -> int:
        """Publish the datasets of an earlier release again, as a new release, and return its number."""
        self.settle()
        base, wanted = self.latest(), self.release(number)
        self._publish(base["number"] + 1, wanted["datasets"], wanted["notes"], base)
        return base["number"] + 1

    def settle(self) -> None:
        """Point every view at the latest release, should a job have died while switching."""
        for name, dataset in self.latest()["datasets"].items():
            if self._shown(name) != self._view(dataset):
                self._show(name, dataset)

    def adopt(self, name: str, partition_by: tuple[str, ...], fmt: str = storage.DEFAULT_FORMAT) -> None:
        """Bring an existing partitioned table under releases without copying it; a name that already is stays as it is."""
        if name in self.latest()["datasets"]:
            return
        plain = catalog.qualified(self.database, name)
        rows, folder = self.spark.table(plain), catalog.table_location(self.spark, plain)
        parts, moved = Draft._partitions(folder, rows, partition_by), None
        try:
            with self.draft() as draft:
                dataset = {"folder": folder, "format": fmt, "schema": rows.schema.jsonValue(), "partition_by": list(partition_by),
                           "partitions": parts, "rows": sum(part["rows"] for part in parts), "table": draft._table(name)}
                draft.datasets[name] = dataset
                # A view can't take the name of a table: the table steps aside under the name of the first version.
                self.spark.sql(f"ALTER TABLE {plain} RENAME TO {self._version(dataset)}")
                moved = self._version(dataset)
        except BaseException:
            if moved:
                self.spark.sql(f"ALTER TABLE {moved} RENAME TO {plain}")
            raise

    def _record(self, number: int) -> str:
        return f"{self.folder}/{RECORD}{number:06d}.json"

    def _version(self, dataset: dict) -> str:
        return catalog.qualified(self.database, dataset["table"])

    def _publish(self, number: int, datasets: dict, notes: dict, base: dict) -> None:
        changed = {name: dataset for name, dataset in datasets.items() if base["datasets"].get(name) != dataset}
        for dataset in changed.values():
            self._define(dataset)
        storage.write_text_file(self.spark, self._record(number), json.dumps({"number": number, "datasets": datasets, "notes": notes}))
        try:
            for name, dataset in changed.items():
                self._show(name, dataset)
        except BaseException:
            storage.remove_own_folder(self.spark, self._record(number))
            for name in changed:
                if name in base["datasets"]:
                    self._show(name, base["datasets"][name])
                else:
                    self.spark.sql(f"DROP VIEW IF EXISTS {catalog.qualified(self.database, name)}")
            raise

    def _define(self, dataset: dict) -> None:
        """The catalog table of one version.  It is written down in the record, so a lost catalog can be rebuilt."""
        table, by = self._version(dataset), tuple(dataset["partition_by"])
        if self.spark.catalog.tableExists(table):
            return
        catalog.create_external_table(self.spark, table, dataset["folder"], StructType.fromJson(dataset["schema"]), by, dataset["format"])
        if by:
            catalog.add_partitions(self.spark, table, by, {tuple(part["values"]): part["folder"] for part in dataset["partitions"]})

    @staticmethod
    def _columns(dataset: dict, all_of_them: bool = False) -> list[str]:
        names = [field["name"] for field in dataset["schema"]["fields"]]
        return [catalog.quote_ident(name) for name in names if all_of_them or not name.startswith("_")]

    def _view(self, dataset: dict) -> str:
        return f"SELECT {', '.join(self._columns(dataset))} FROM {self._version(dataset)}"

    def _shown(self, name: str) -> str | None:
        view = catalog.qualified(self.database, name)
        if not self.spark.catalog.tableExists(view):
            return None
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {view}").where("col_name = 'View Text'").collect()
        return rows[0]["data_type"] if rows else None

    def _show(self, name: str, dataset: dict) -> None:
        self._define(dataset)
        self.spark.sql(f"CREATE OR REPLACE VIEW {catalog.qualified(self.database, name)} AS {self._view(dataset)}")


def database_in(spark: SparkSession, folder: str) -> Releases:
    """The database whose releases are in ``folder``, named after it; created if it doesn't exist."""
    name = f"lakeledger_{zlib.crc32(folder.rstrip('/').encode()):08x}"
    catalog.ensure_database(spark, name, f"{folder}/{name}.db")
    return Releases(spark, name)
