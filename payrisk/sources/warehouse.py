"""Catalog tables and views of the payment warehouse.

Every write of a table makes a new version, a Parquet folder of its own below
``<root>/<database>.db/<table>``. The table is its newest version that holds a
committed write (Spark's ``_SUCCESS`` marker), registered in the session
catalog. Writers never touch each other's files: jobs that run at once, or stop
part-way, leave a complete table, and running readers keep the version they
began with. Earlier versions stay until their owner removes them.
"""

from __future__ import annotations

import hashlib
import os
import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

DEFAULT_DATABASE = "payment_dw"
# Version of the stored table layout; a new layout gets new databases instead
# of reading tables loaded in an older one.
LAYOUT_VERSION = 3

# Keys written as hexadecimal text take half the space that they do with Parquet's default.
COMPRESSION = "zstd"


def database_for(source: str, prefix: str = DEFAULT_DATABASE) -> str:
    """A database name tied to one source folder and the table layout.

    Loads are skipped when a table already exists, so two different sources
    must never share a database.
    """
    place = source if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:/", source) else os.path.abspath(source)
    digest = hashlib.md5(place.encode("utf-8")).hexdigest()[:10]
    return f"{prefix}_v{LAYOUT_VERSION}_{digest}"


def _check_name(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(f"bad identifier {name!r}")
    return name


class Warehouse:
    """One database of Parquet tables and SQL views."""

    def __init__(self, spark: SparkSession, database: str, root: str | None = None):
        self.spark = spark
        self.database = _check_name(database)
        self.root = root or spark.conf.get("spark.sql.warehouse.dir")
        self.location = f"{self.root.rstrip('/')}/{self.database}.db"

    # -- names and paths -------------------------------------------------
    def name(self, table: str) -> str:
        return f"{self.database}.{_check_name(table)}"

    def path(self, table: str) -> str:
        return f"{self.location}/{_check_name(table)}"

    def _fs_exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(p))

    # -- database ---------------------------------------------------------
    def ensure(self) -> "Warehouse":
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.location}'")
        return self

    def committed(self, table: str) -> bool:
        return self._fs_exists(f"{self.path(table)}/_SUCCESS")

    def new_version(self, table: str) -> str:
        """A folder for one more version of ``table``, named to sort after the earlier ones."""
        return f"{self.path(table)}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def current_version(self, table: str) -> str | None:
        """Folder of the newest completely written version."""
        pattern = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path(table)}/v*/_SUCCESS")
        fs = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return max((str(s.getPath().getParent()) for s in fs.globStatus(pattern) or []), default=None)

    def register(self, table: str, place: str, schema: StructType | None = None) -> DataFrame:
        """Name the Parquet folder ``place`` as ``table`` in the catalog and return its rows.

        The schema is read from the files unless given.
        """
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema or [])
        declared = f"({columns})" if columns else ""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(table)} {declared} USING parquet LOCATION '{place}'")
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{place}'")
        self.spark.sql(f"REFRESH TABLE {self.name(table)}")
        return self.table(table)

    def exists(self, table: str) -> bool:
        if self.spark.catalog.tableExists(self.name(table)):
            return True
        if self.current_version(table):
            self.ensure()
            self.register(table, self.current_version(table))
            return True
        return False

    # -- writes -------------------------------------------------------------
    def load_if_absent(self, df: DataFrame, table: str) -> bool:
        """Store ``df`` as ``table`` unless a complete table is already there.

        Returns True when this call loaded it. A write interrupted before its
        commit is no version of the table, so the next call loads again.
        """
        self.ensure()
        if self.exists(table):
            return False
        df.write.option("compression", COMPRESSION).parquet(self.new_version(table))
        self.register(table, self.current_version(table))
        return True

    def replace_table(self, df: DataFrame, table: str) -> DataFrame:
        """Rebuild ``table`` with the rows of ``df`` and return the stored rows."""
        self.ensure()
        df.write.option("compression", COMPRESSION).parquet(self.new_version(table))
        self.register(table, self.current_version(table))
        return self.table(table)

    def replace_view(self, view: str, select_sql: str) -> DataFrame:
        """Create or replace a view defined by SQL over this database's tables."""
        self.ensure()
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(view)} AS {select_sql}")
        return self.table(view)

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))
