"""The stored model: seven normalised Parquet tables in one folder.

Tables are read with their declared schema (no inference) and lazily: a report that
touches three tables lists and scans only those three.

A change of any number of tables reaches readers in one step. New rows are written to a
folder of their own, ``versions/<id>``, and then the small file ``tables.json`` is replaced, which names the
Parquet folders of every table. Until then, and after a crash at any point, readers find the
old tables. A reader keeps the version that it started with, since stored files are never changed. A folder
without ``tables.json`` holds each table as ``<table>.parquet``; its first change adds the file.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from podium.operators.parallel import run_concurrently
from podium.schema import MODEL_SCHEMAS, MODEL_TABLES

POINTER = "tables.json"


def _located(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """A path and the file system that holds it."""
    located = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = located.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.makeQualified(located), files


def stored_folders(spark: SparkSession, root: str) -> dict[str, list[str]]:
    """The Parquet folders of every changed table under ``root``, relative to it."""
    path, files = _located(spark, f"{root.rstrip('/')}/{POINTER}")
    if not files.exists(path):
        return {}
    stream = files.open(path)
    try:
        return json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def _switch(spark: SparkSession, root: str, folders: Mapping[str, list[str]], version: str) -> None:
    """Replace the pointer file by a complete new one."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    target, files = _located(spark, f"{root}/{POINTER}")
    draft, _ = _located(spark, f"{root}/versions/{version}/{POINTER}")
    stream = files.create(draft, False)
    stream.write(bytearray(json.dumps(folders, indent=1).encode()))
    stream.close()
    rename = getattr(hadoop, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    hadoop.FileContext.getFileContext(target.toUri(), spark._jsc.hadoopConfiguration()).rename(draft, target, options)


def commit_tables(
    spark: SparkSession,
    root: str,
    replaced: Mapping[str, DataFrame] | None = None,
    added: Mapping[str, DataFrame] | None = None,
) -> str:
    """Replace the tables ``replaced`` and append the rows ``added``, all in one step for readers.

    Both may be read from ``root`` itself. Tables keyed by athlete are range-partitioned and sorted by athlete,
    so each file covers a narrow range of athletes and Parquet statistics let a lookup
    of one athlete skip all other files and most row groups. One writer at a time: if another one
    has changed the store meanwhile, this fails and changes nothing. Returns the new version's id.
    """
    root, version = root.rstrip("/"), str(uuid4())
    before = stored_folders(spark, root)

    def write(df: DataFrame, folder: str) -> None:
        if "athlete_id" in df.columns:
            df = df.repartitionByRange("athlete_id").sortWithinPartitions("athlete_id")
        df.write.parquet(f"{root}/{folder}")

    folders, tasks = dict(before), {}
    for table, rows in (replaced or {}).items():
        folders[table] = [f"versions/{version}/{table}.parquet"]
        tasks[table] = lambda rows=rows, folder=folders[table][0]: write(rows, folder)
    for table, rows in (added or {}).items():
        if not rows.isEmpty():
            new = f"versions/{version}/{table}-added.parquet"
            folders[table] = [*folders.get(table, [f"{table}.parquet"]), new]
            tasks[f"{table} added"] = lambda rows=rows, folder=new: write(rows, folder)
    if tasks:
        run_concurrently(tasks)
        if stored_folders(spark, root) != before:
            raise RuntimeError(f"another writer has changed {root} meanwhile; nothing was changed")
        _switch(spark, root, folders, version)
    return version


def remove_version(spark: SparkSession, root: str, version: str) -> None:
    """Remove the files of a version that this run has made and no longer needs."""
    path, files = _located(spark, f"{root.rstrip('/')}/versions/{version}")
    files.delete(path, True)


def read_table(
    spark: SparkSession, root: str, table: str, folders: Mapping[str, list[str]] | None = None
) -> DataFrame:
    """Scan one stored table, those of the model with their declared schema. ``folders`` are those of
    an earlier ``stored_folders``, to read several tables of one version."""
    held = (stored_folders(spark, root) if folders is None else folders).get(table, [f"{table}.parquet"])
    reader = spark.read.schema(MODEL_SCHEMAS[table]) if table in MODEL_SCHEMAS else spark.read
    return reader.parquet(*[f"{root.rstrip('/')}/{folder}" for folder in held])


class Model:
    """The seven normalised tables: noc, athletes, games, sports, sport_events,
    athlete_game (participations) and athlete_event_medal (results).

    Each attribute is a DataFrame. Tables given as callables are resolved on first use.
    """

    def __init__(self, tables: Mapping[str, DataFrame | Callable[[], DataFrame]]):
        missing = set(MODEL_TABLES) - set(tables)
        if missing:
            raise ValueError(f"model lacks tables: {sorted(missing)}")
        self._sources = dict(tables)
        self._resolved: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in MODEL_TABLES:
            raise AttributeError(name)
        if name not in self._resolved:
            source = self._sources[name]
            self._resolved[name] = source if isinstance(source, DataFrame) else source()
        return self._resolved[name]

    def tables(self) -> dict[str, DataFrame]:
        return {t: getattr(self, t) for t in MODEL_TABLES}

    def replace(self, **tables: DataFrame) -> Model:
        return Model({**self._sources, **self._resolved, **tables})

    def register_views(self, prefix: str = "") -> None:
        """Expose the tables to Spark SQL as temporary views named ``<prefix><table>``,
        so existing SQL over the seven tables runs with ``spark.sql``."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(f"{prefix}{name}")

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> Model:
        """The model stored under ``root``, all tables of one version; they are scanned only when used."""
        folders = stored_folders(spark, root)
        return cls({t: (lambda t=t: read_table(spark, root, t, folders)) for t in MODEL_TABLES})


def write_model(model: Model, root: str, tables: tuple[str, ...] = MODEL_TABLES) -> None:
    """Replace the stored tables at once. Rewriting the same model leaves the same rows."""
    rows = {name: getattr(model, name) for name in tables}
    commit_tables(next(iter(rows.values())).sparkSession, root, rows)
