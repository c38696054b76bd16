"""A store version on disk: the four store tables plus a manifest.

The manifest lists, per table, the folders that hold its rows. A new version lists the
folders of its base version unchanged and adds folders for appended rows, so appending
a day's orders to a very large table writes only the new rows. Tables that change row by
row (stock, deletions) are written whole into the new version. The manifest also keeps
each table's highest id ever issued (its high-water mark), so ids of deleted rows are
never handed out again.

A root is complete only when its manifest exists, and the manifest is written last, so
a reader never mistakes a half-written version for a store. Versions are written to new
roots, never over one being read. A folder of plain ``<table>.parquet`` files without a
manifest reads as a store too (the raw extracts).
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopkeep.sources.durable import read_marker, write_marker
from shopkeep.sources.schema import KEYS, SCHEMAS, STORE_TABLES

MANIFEST = "_manifest"


def manifest_path(root: str) -> str:
    return f"{root.rstrip('/')}/{MANIFEST}"


def read_manifest(spark: SparkSession, root: str) -> dict | None:
    """The manifest of a store root, or None when the root holds no complete version."""
    return read_marker(spark, manifest_path(root))


def table_paths(spark: SparkSession, root: str, name: str) -> list[str]:
    """Folders holding one table of the store at ``root``."""
    manifest = read_manifest(spark, root)
    if manifest and name in manifest["tables"]:
        return list(manifest["tables"][name])
    return [f"{root.rstrip('/')}/{name}.parquet"]


def high_water_marks(spark: SparkSession, root: str | None, tables: dict[str, DataFrame]) -> dict[str, int]:
    """Highest id per store table: the larger of the mark recorded at ``root`` (if it is
    a store version) and the largest key present. One scalar aggregate per table."""
    recorded = (read_manifest(spark, root) or {}).get("high_water", {}) if root else {}
    marks = {}
    for name, df in tables.items():
        if name not in KEYS:
            continue
        present = df.agg(F.max(KEYS[name])).first()[0]
        values = [v for v in (present, recorded.get(name)) if v is not None]
        marks[name] = int(max(values)) if values else 0
    return marks


def _typed(name: str, df: DataFrame) -> DataFrame:
    schema = SCHEMAS.get(name)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]) if schema else df


def write_table(root: str, name: str, df: DataFrame, mode: str = "errorifexists") -> DataFrame:
    """Write one whole table of the version at ``root`` and read it back. A table that others are
    derived from can so be written first and named in ``ready`` when the version is completed."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    _typed(name, df).write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(SCHEMAS[name]).parquet(path)


def write_version(spark: SparkSession, root: str, base: str | None = None,
                  replaced: dict[str, DataFrame] | None = None, appended: dict[str, DataFrame] | None = None,
                  extra: dict[str, DataFrame] | None = None, high_water: dict[str, int] | None = None,
                  overwrite: bool = False, ready: tuple[str, ...] = ()) -> str:
    """Write a new store version at ``root``.

    ``replaced`` tables are written whole; ``appended`` rows are written to a new folder
    added to the base version's folders of that table; other tables keep the base
    version's folders. ``ready`` names tables that ``write_table`` has already written whole at
    ``root``. ``extra`` holds side outputs (quarantine, reports) that are not
    store tables. The manifest is written last. ``overwrite`` replaces folders left by an
    interrupted attempt at the same version (the manifest was never written then).
    """
    mode = "overwrite" if overwrite else "errorifexists"
    root = root.rstrip("/")
    replaced, appended, extra = replaced or {}, appended or {}, extra or {}
    tables: dict[str, list[str]] = {}
    for name in STORE_TABLES:
        if name in replaced or name in ready:
            if name not in ready:
                write_table(root, name, replaced[name], mode)
            tables[name] = [f"{root}/{name}.parquet"]
        elif base is not None:
            tables[name] = table_paths(spark, base, name)
        if name in appended:
            path = f"{root}/{name}.appended.parquet"
            _typed(name, appended[name]).write.mode(mode).parquet(path)
            tables.setdefault(name, []).append(path)
    for name, df in extra.items():
        df.write.mode(mode).parquet(f"{root}/{name}.parquet")
    recorded = (read_manifest(spark, base) or {}).get("high_water", {}) if base else {}
    # Ids of rows written now, and of base rows that a rewritten table no longer holds.
    written = {name: spark.read.schema(SCHEMAS[name]).parquet(*tables[name]) for name in {*replaced, *appended, *ready} & KEYS.keys()}
    before = {name: spark.read.schema(SCHEMAS[name]).parquet(*table_paths(spark, base, name))
              for name in ({*replaced, *ready} & KEYS.keys() if base else ())}
    marks = dict(recorded)
    for found in (high_water or {}, high_water_marks(spark, None, written), high_water_marks(spark, None, before)):
        for name, mark in found.items():
            marks[name] = max(mark, marks.get(name, mark))
    write_marker(spark, manifest_path(root), {
        "tables": tables, "high_water": marks,
        "written_at": time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime()),
    })
    return root


def write_store(spark: SparkSession, tables: dict[str, DataFrame], root: str,
                high_water: dict[str, int] | None = None, extra: dict[str, DataFrame] | None = None,
                ready: tuple[str, ...] = ()) -> str:
    """Write a complete version whose tables are all written whole."""
    return write_version(spark, root, replaced=tables, extra=extra, high_water=high_water, ready=ready)


def is_complete(spark: SparkSession, root: str) -> bool:
    return read_manifest(spark, root) is not None


__all__ = ["write_store", "write_version", "write_table", "read_manifest", "table_paths", "high_water_marks", "is_complete"]
