"""A versioned table store on top of the Spark catalog.

Each write of a table goes to a fresh folder ``<store>/<table>/v<time>-<id>`` that no other
run uses, and the catalog entry of that name is then pointed at it.  Readers of the table name
see either the old version or the new one, whole.  Earlier versions are never deleted by this
library: the store's retention policy owns them.  A failed write leaves only an unreferenced
folder behind, so retries are safe.

The store folder should be shared by the cluster (HDFS, object storage or a shared mount);
callers usually pass the session's warehouse folder, see :func:`default_store_dir`.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def default_store_dir(spark: SparkSession) -> str:
    """The session's warehouse folder, where stored tables live unless told otherwise."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the cluster (``spark.checkpoint.dir``), if any."""
    return spark.sparkContext.getCheckpointDir()


def new_version_path(store_dir: str, name: str) -> str:
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{store_dir.rstrip('/')}/{name}/v{stamp}-{uuid.uuid4().hex[:12]}"


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def replace_table(
    df: DataFrame,
    name: str,
    store_dir: str,
    *,
    fmt: str = "parquet",
) -> DataFrame:
    """Store ``df`` as the new version of table ``name`` and return the stored table."""
    spark = df.sparkSession
    location = new_version_path(store_dir, name)
    df.write.format(fmt).mode("errorifexists").save(location)
    point_table(spark, name, location, fmt=fmt)
    return spark.table(name)


def point_table(spark: SparkSession, name: str, location: str, *, fmt: str = "parquet") -> None:
    """Make catalog table ``name`` an external table over ``location``.

    Dropping an external table removes only its catalog entry, never its files.
    """
    if spark.catalog.tableExists(name):
        existing = spark.catalog.getTable(name)
        if existing.tableType not in ("EXTERNAL", "TEMPORARY"):
            raise ValueError(f"table {name} is a {existing.tableType} table; not replacing it")
        spark.sql(f"DROP TABLE {_quoted(name)}")
    spark.catalog.createTable(name, path=location, source=fmt)


def replace_view(spark: SparkSession, name: str, select_sql: str) -> DataFrame:
    """Create or replace catalog view ``name`` as ``select_sql`` and return it.

    An external table of the same name (an earlier version of this store) is unregistered
    first; its files stay where they are.
    """
    if spark.catalog.tableExists(name):
        existing = spark.catalog.getTable(name)
        if existing.tableType == "EXTERNAL":
            spark.sql(f"DROP TABLE {_quoted(name)}")
        elif existing.tableType not in ("VIEW", "TEMPORARY"):
            raise ValueError(f"table {name} is a {existing.tableType} table; not replacing it")
    spark.sql(f"CREATE OR REPLACE VIEW {_quoted(name)} AS {select_sql}")
    return spark.table(name)
