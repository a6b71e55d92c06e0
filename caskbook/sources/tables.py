"""Raw tables of the distributor's exports.

The four tables arrive as Parquet files, one per table, in one folder:

* ``purchase_prices`` - the price list, one row per vendor listing of a brand;
* ``purchases`` - one row per purchase-order line received;
* ``vendor_invoice`` - one row per purchase order invoiced, with freight;
* ``retail_sales`` - one row per store sales line, with its arrival time ``LoadedAt``.

Columns keep the names and types of the source files; nothing is cleaned on read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("purchase_prices", "purchases", "vendor_invoice", "retail_sales")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


@dataclass(frozen=True)
class RawTables:
    """The four raw tables as lazy DataFrames."""

    purchase_prices: DataFrame
    purchases: DataFrame
    vendor_invoice: DataFrame
    retail_sales: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in RAW_TABLES}


def load_raw_tables(spark: SparkSession, folder: str) -> RawTables:
    """Open the four raw tables in ``folder`` (``<name>.parquet`` each)."""
    return RawTables(**{name: read_table(spark, folder, name) for name in RAW_TABLES})
