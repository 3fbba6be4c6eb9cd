"""Layered catalog with atomic table replacement.

Each published table is an external Parquet table whose data lives in a
version folder ``<root>/<layer>/<table>/v-<id>``. A refresh writes the new rows
into a fresh version folder and then points the table at it with
``ALTER TABLE ... SET LOCATION``: readers see the old rows or the new rows,
never a mix and never an empty table, and a stopped write leaves the published
table untouched. The table definition stays, so views on it keep working.
Older version folders are left in place for rollback; storage lifecycle rules
decide when they go.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Default database of each warehouse layer.
LAYERS = {"bronze": "bronze", "staging": "staging", "silver": "silver", "gold": "gold", "standalone": "standalone"}


class TableMissing(RuntimeError):
    """Raised when a table a job needs has not been built yet."""


class Warehouse:
    """Databases and tables of one warehouse stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str, layers: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.layers = dict(LAYERS if layers is None else layers)

    def qualified(self, layer: str, name: str) -> str:
        return f"`{self.layers[layer]}`.`{name}`"

    def ensure_layer(self, layer: str) -> None:
        db = self.layers[layer]
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{self.root}/{db}'")

    def exists(self, layer: str, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.layers[layer]}.{name}")

    def table(self, layer: str, name: str) -> DataFrame:
        if not self.exists(layer, name):
            raise TableMissing(f"{self.layers[layer]}.{name} does not exist; build the warehouse first")
        return self.spark.table(self.qualified(layer, name))

    def _new_version(self, layer: str, name: str) -> str:
        return f"{self.root}/{self.layers[layer]}/{name}/v-{uuid.uuid4().hex}"

    def bootstrap(self, layer: str, name: str, schema: StructType) -> bool:
        """Create ``layer.name`` empty with ``schema`` if it is absent; report whether it was created."""
        self.ensure_layer(layer)
        if self.exists(layer, name):
            return False
        path = self._new_version(layer, name)
        self.spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.qualified(layer, name)} USING parquet LOCATION '{path}'")
        return True

    def publish(self, df: DataFrame, layer: str, name: str, count: bool = True) -> int | None:
        """Replace all rows of ``layer.name`` with ``df`` atomically; return the row count.

        The table is created on first publish. Later publishes must keep its
        column names and types (checked before anything is written). With
        ``count=False`` the row count is not read back and None is returned.
        """
        self.ensure_layer(layer)
        target = self.qualified(layer, name)
        exists = self.exists(layer, name)
        if exists:
            current = [(f.name, f.dataType) for f in self.spark.table(target).schema]
            if current != [(f.name, f.dataType) for f in df.schema]:
                raise ValueError(f"{target} keeps its definition; new rows have schema {df.schema.simpleString()}")
        path = self._new_version(layer, name)
        df.write.mode("errorifexists").parquet(path)
        if exists:
            self.spark.sql(f"ALTER TABLE {target} SET LOCATION '{path}'")
            self.spark.sql(f"REFRESH TABLE {target}")
        else:
            self.spark.sql(f"CREATE TABLE {target} USING parquet LOCATION '{path}'")
        return self.spark.read.parquet(path).count() if count else None

    def publish_declared(self, df: DataFrame, layer: str, name: str, columns: str) -> None:
        """Replace the rows of a table declared by the column list ``columns``, whose lengths Spark enforces on insert."""
        self.ensure_layer(layer)
        target = self.qualified(layer, name)
        path = f"{self.root}/{self.layers[layer]}/{name}/declared"
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {target} ({columns}) USING parquet LOCATION '{path}'")
        df.select(*self.spark.table(target).columns).write.insertInto(target, overwrite=True)

    def declare_partitioned(self, layer: str, name: str, columns: str, by: Sequence[str]) -> None:
        """Create an empty table with partitions if it is absent."""
        self.ensure_layer(layer)
        path = self._new_version(layer, name)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.qualified(layer, name)} ({columns}) USING parquet PARTITIONED BY ({', '.join(by)}) LOCATION '{path}'")

    def overwrite_parts(self, df: DataFrame, layer: str, name: str) -> set[tuple]:
        """Replace those partitions of a table that ``df`` has rows for and return their values; others stay as they are.

        ``df`` is read twice. New rows go to new folders, to which the partitions then point. Files of
        replaced rows stay, so whoever reads them, in this session or another, can finish.
        """
        target, spark = self.qualified(layer, name), self.spark
        by = [c.name for c in spark.catalog.listColumns(f"{self.layers[layer]}.{name}") if c.isPartition]
        folder, version = f"{self.root}/{self.layers[layer]}/{name}", uuid.uuid4().hex
        rows = df.select(*spark.table(target).columns).withColumn("_written", F.lit(version))
        rows.write.mode("append").partitionBy(*by, "_written").parquet(folder)
        known = {row["partition"] for row in spark.sql(f"SHOW PARTITIONS {target}").collect()}
        written = {tuple(row) for row in df.select(*by).distinct().collect()}
        for values in sorted(written):
            named = [f"{column}={value}" for column, value in zip(by, values, strict=True)]
            part, place = f"PARTITION ({', '.join(named)})", f"LOCATION '{folder}/{'/'.join(named)}/_written={version}'"
            spark.sql(f"ALTER TABLE {target} {part} SET {place}" if "/".join(named) in known else f"ALTER TABLE {target} ADD {part} {place}")
        spark.sql(f"REFRESH TABLE {target}")
        return written

    def forget(self, layer: str, name: str) -> None:
        """Take a table out of the catalog; its files stay, as those of replaced versions do."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(layer, name)}")

    def append(self, df: DataFrame, layer: str, name: str, mode: str = "append") -> None:
        """Add rows to an existing table without deduplication.

        ``mode="errorifexists"`` refuses to touch a table that already exists.
        """
        target = self.qualified(layer, name)
        if mode == "errorifexists" and self.exists(layer, name):
            raise FileExistsError(f"{target} already exists")
        if not self.exists(layer, name):
            self.publish(df, layer, name)
            return
        df.select(*self.spark.table(target).columns).write.insertInto(target, overwrite=False)

    def publish_view(self, select_sql: str, layer: str, name: str) -> None:
        """Publish a stored query as a view in ``layer``."""
        self.ensure_layer(layer)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(layer, name)} AS {select_sql}")


def find_table(spark: SparkSession, name: str, namespaces: Sequence[str]) -> str:
    """Qualified name of ``name`` in the first namespace that holds it."""
    for ns in namespaces:
        if spark.catalog.tableExists(f"{ns}.{name}"):
            return f"`{ns}`.`{name}`"
    raise TableMissing(
        f"table {name} was not found in {', '.join(namespaces)}; build the warehouse first"
    )
