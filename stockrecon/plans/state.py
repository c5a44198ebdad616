"""Append-only state tables stored as Parquet folders under one root.

There is no transactional table format here, so the rules are:

* one writer at a time;
* every append is a load folder of its own, and only loads with Spark's ``_SUCCESS`` marker
  are read, so an append that was stopped midway is invisible and is simply made again;
* data is appended before the ledger rows that mark its files as loaded, and every ingest
  appends only keys that are not stored yet, so re-running after a crash neither duplicates
  nor loses rows;
* rows of complete loads change only in a swap: their replacement is written beside them without
  a marker, and one small file, put in place by a rename, then names the folders that it adds and
  drops.  Until that file is there, readers see the old rows; dropped folders stay on disk;
* a reset builds a new generation of all tables beside the current one and switches to it
  once it is complete, so readers never meet half-built state.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockrecon.schemas import MANY_VALUES, PARTITIONS, STATE_TABLES, STORED_TABLES

REJECTS_TABLE = "rejected_rows"
REJECTED_FILES_TABLE = "rejected_files"
COMMITTED = "_SUCCESS"
PUBLISHED = "_PUBLISHED"
SWAP = "_swap-"


@dataclass
class StateStore:
    """The five state tables (plus reject tables) of one generation under ``root``.

    Without a ``generation`` the newest published one is opened (0 in a new folder).
    """

    spark: SparkSession
    root: str
    generation: int | None = None

    def __post_init__(self):
        if self.generation is None:
            self.generation = max(self._generations(f"/{PUBLISHED}"), default=0)

    def _glob(self, pattern: str) -> list[str]:
        """Paths under the root that match a pattern, sorted; none if nothing is there."""
        sc = self.spark.sparkContext
        path = sc._jvm.org.apache.hadoop.fs.Path(f"{self.root.rstrip('/')}/{pattern}")
        found = path.getFileSystem(sc._jsc.hadoopConfiguration()).globStatus(path)
        return sorted(f.getPath().toString() for f in found or [])

    def _generations(self, marker: str = "") -> list[int]:
        found = self._glob(f"generation=*{marker}")
        return [int(p.removesuffix(marker).rsplit("=", 1)[1]) for p in found]

    def next_generation(self) -> "StateStore":
        """A store with no tables yet, in a folder that no earlier reset has used."""
        newest = max([self.generation, *self._generations()])
        return StateStore(self.spark, self.root, newest + 1)

    def publish(self) -> None:
        """Make this generation the one that is opened from now on."""
        sc = self.spark.sparkContext
        path = sc._jvm.org.apache.hadoop.fs.Path(self.path(PUBLISHED))
        path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path, True).close()

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/generation={self.generation:06d}/{name}"

    def loads(self, name: str, values=None) -> list[str]:
        """Folders that hold the table's rows, oldest first: its complete loads, or their
        partitions (those of some ``values``, or all), with all swaps applied."""
        table = f"generation={self.generation:06d}/{name}"
        swaps = [json.loads(self._text(p)) for p in self._glob(f"{table}/{SWAP}*")]
        complete = {p.split("/")[-2] for p in self._glob(f"{table}/load=*/{COMMITTED}")}
        complete |= {folder for swap in swaps for folder in swap["added"]}
        dropped = {folder for swap in swaps for folder in swap["dropped"]}
        wanted = None if values is None else {f"{PARTITIONS[name]}={value}" for value in values}
        return [f"{self.path(name)}/{p}" for p in sorted(self._parts(name, complete) - dropped)
                if wanted is None or p.rsplit("/", 1)[1] in wanted]

    def _parts(self, name: str, loads: set[str]) -> set[str]:
        """The partitions of some loads, or the loads themselves if the table has none."""
        if name not in PARTITIONS:
            return loads
        found = self._glob(f"generation={self.generation:06d}/{name}/load=*/{PARTITIONS[name]}=*")
        return {"/".join(p.split("/")[-2:]) for p in found if p.split("/")[-2] in loads}

    def _text(self, path: str) -> str:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(path)
        stream = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).open(path)
        try:
            return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def rows_of(self, name: str, folders: list[str], schema=None) -> DataFrame:
        """The rows in some of a table's folders; without a schema, columns as in the files."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema or STORED_TABLES.get(name)
        if not folders:
            if schema is None:
                raise ValueError(f"no stored table {name!r} and no schema to give it")
            return self.spark.createDataFrame([], schema)
        # A known schema skips the footer-reading job.
        reader = self.spark.read.option("basePath", self.path(name))
        rows = (reader if schema is None else reader.schema(schema)).parquet(*folders)
        return rows.drop("load") if schema is None else rows.select(*schema.fieldNames())

    def read(self, name: str, schema=None) -> DataFrame:
        """The stored table; a table never written reads as empty."""
        rows = self.read_stored(name, schema)
        return rows.select(*STATE_TABLES[name].fieldNames()) if schema is None and name in STATE_TABLES else rows

    def read_stored(self, name: str, schema=None) -> DataFrame:
        """The stored table with the origin of its rows, where it has one."""
        return self.rows_of(name, self.loads(name), schema)

    def read_newest(self, name: str) -> DataFrame:
        """The rows of the table's last load alone."""
        return self.rows_of(name, self.loads(name)[-1:])

    @staticmethod
    def _batch(batch_id: int) -> str:
        return f"/load=batch-{int(batch_id):012d}-"

    def append_batch(self, name: str, df: DataFrame, batch_id: int, key: list[str]) -> str:
        """Append one micro-batch's rows as load ``batch-<id>-<attempt>``.

        Rows whose key an earlier attempt of the same batch already stored are skipped,
        so replaying a batch after a failure completes it without duplicates and without
        deleting anything.
        """
        done = [p for p in self.loads(name) if self._batch(batch_id) in p]
        if done:
            df = df.join(self.rows_of(name, done).select(*key), key, "left_anti")
        return self.append(name, df, f"batch-{int(batch_id):012d}-{uuid.uuid4().hex[:8]}")

    def before_batch(self, name: str, batch_id: int) -> DataFrame:
        """The stored table without rows of ``batch_id``: the state the batch started from,
        also when the batch is replayed after an attempt that stored some tables."""
        earlier = [p for p in self.loads(name) if self._batch(batch_id) not in p]
        return self.rows_of(name, earlier).select(*STATE_TABLES[name].fieldNames())

    def append(self, name: str, df: DataFrame, load: str | None = None) -> str:
        """Append rows as a load folder ``<table>/load=<number>-<id>``; returns its path.

        Each append is one Spark job with its own commit; earlier loads are never touched.
        """
        load = load or self._next_load(name)
        self._write(name, df, load, "true")
        return f"{self.path(name)}/load={load}"

    def _next_load(self, name: str) -> str:
        taken = self._glob(f"generation={self.generation:06d}/{name}/load=[0-9]*")
        last = int(taken[-1].rsplit("=", 1)[1].split("-")[0]) if taken else 0
        return f"{last + 1:012d}-{uuid.uuid4().hex[:8]}"

    def _write(self, name: str, df: DataFrame, load: str, marker: str) -> None:
        schema, by = STORED_TABLES.get(name), PARTITIONS.get(name)
        if schema is not None:
            df = df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
                             for f in schema])
        if name in MANY_VALUES:
            df = df.hint("rebalance", by)  # few files a partition, yet a large one is split
        writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", marker)
        (writer if by is None else writer.partitionBy(by)).parquet(f"{self.path(name)}/load={load}")

    def changes_applied(self, name: str) -> int | None:
        """The highest ``change_id`` that a swap of the table was marked with."""
        swaps = self._glob(f"generation={self.generation:06d}/{name}/{SWAP}*")
        marks = [json.loads(self._text(p)).get("change_id") for p in swaps]
        return max((m for m in marks if m is not None), default=None)

    def swap(self, name: str, df: DataFrame, folders: list[str], check=None, change_id: int | None = None) -> None:
        """Replace the rows in some of the table's folders by ``df``, in one step for readers.

        ``check`` is given the rows as written and may raise, which leaves the table as it was.
        ``change_id`` marks the swap as the one that applied changes up to this number, so that
        they are not applied twice.
        """
        load = self._next_load(name)
        self._write(name, df, load, "false")
        if check is not None:
            check(self.rows_of(name, [f"{self.path(name)}/{p}" for p in self._parts(name, {f"load={load}"})]))
        content = {"added": [f"load={load}"], "dropped": [p.removeprefix(f"{self.path(name)}/") for p in folders],
                   "change_id": change_id}
        sc = self.spark.sparkContext
        done = sc._jvm.org.apache.hadoop.fs.Path(f"{self.path(name)}/{SWAP}{load}")
        part = sc._jvm.org.apache.hadoop.fs.Path(f"{self.path(name)}/_unfinished{SWAP}{load}")
        fs = done.getFileSystem(sc._jsc.hadoopConfiguration())
        out = fs.create(part, False)
        try:
            out.write(bytearray(json.dumps(content).encode()))
        finally:
            out.close()
        if not fs.rename(part, done):
            raise OSError(f"could not put {done.toString()} in place")

    def append_absent(self, name: str, df: DataFrame, key: list[str]) -> str:
        """Append the rows whose key the table does not hold yet."""
        stored = self.read(name).select(*key)
        return self.append(name, df.join(stored, key, "left_anti"))

    def rows_in(self, name: str, load_path: str) -> int:
        """Rows written by one append (answered from the Parquet footers)."""
        return self.rows_of(name, [p for p in self.loads(name) if f"{p}/".startswith(f"{load_path}/")]).count()

    def seed(self, name: str, df: DataFrame) -> str:
        """Start a table with given rows, e.g. a ledger or metadata carried over."""
        return self.append(name, df)
