"""Keep the stored vendor summary current from daily batches instead of rebuilding it.

Batches are calendar days: sales lines by the UTC day of LoadedAt, purchase lines by
ReceivingDate and invoices by InvoiceDate; the price list is known from the start.  Rows
without a batch day form one undated batch that is applied first.

State, all under ``<store>/<name>_state``:

* ``purchase_groups`` - the seven-key purchase groups with their quantity and dollar sums;
* ``sales_pairs`` - sales sums per vendor code and brand;
* ``freight`` - freight sums per vendor;
* ``summary`` - the cleaned summary rows;
* ``applied`` - one row per applied day with the state version it produced.

All sums are additive, so a refresh adds the batch's partial sums to the stored ones and
recomputes only the summary rows of the vendor-and-brand pairs and vendors the batch touched;
every other summary row is carried over unchanged.  Each refresh writes every state table to
a new version folder and then appends its ``applied`` rows: that append is the commit point.
A stop before it leaves unreferenced folders and the previous version in force, so a restart
resumes from there, and a day that is already applied is skipped, which makes reapplying a
batch a no-op.  State tables are bounded by the price list, not by the sales volume.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import time
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caskbook.operators import summary as S
from caskbook.sources.store import default_store_dir, point_table
from caskbook.sources.tables import RawTables, load_raw_tables

# Batch day of rows that carry no date; it sorts before every real day.
UNDATED = dt.date(1900, 1, 1)
PURCHASE_SUMS = ["TotalPurchaseQuantity", "TotalPurchaseDollars"]
SALES_SUMS = list(S.SALES_SUMS.values())


def utc_day(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def _loaded_between(days: list[dt.date]) -> Column:
    """A range on LoadedAt covering ``days`` that Parquet can use to skip row groups.

    The exact day test follows it; the undated batch keeps lines without LoadedAt.
    """
    real = [d for d in days if d != UNDATED]
    if not real:
        return F.col("LoadedAt").isNull()
    start = dt.datetime.combine(min(real), dt.time(), dt.timezone.utc)
    end = dt.datetime.combine(max(real) + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    in_range = (F.col("LoadedAt") >= F.lit(start)) & (F.col("LoadedAt") < F.lit(end))
    return in_range | F.col("LoadedAt").isNull() if UNDATED in days else in_range


def batch_days(tables: RawTables) -> dict[str, Column]:
    """The batch-day expression of each fed table (undated rows map to the undated batch)."""
    undated = F.lit(UNDATED)
    return {
        "purchases": F.coalesce(F.col("ReceivingDate"), undated),
        "vendor_invoice": F.coalesce(F.col("InvoiceDate"), undated),
        "retail_sales": F.coalesce(utc_day(F.col("LoadedAt")), undated),
    }


def batch_sizes(tables: RawTables) -> dict[dt.date, int]:
    """The rows of every batch day in the fed tables (a few hundred dates per year)."""
    days = batch_days(tables)
    frames = [getattr(tables, name).select(expr.alias("day")) for name, expr in days.items()]
    counted = reduce(DataFrame.unionByName, frames).groupBy("day").count()
    return {r["day"]: r["count"] for r in counted.collect()}


class SummaryRefresher:
    """Applies daily batches from the raw tables to a stored, incrementally maintained summary."""

    def __init__(self, spark: SparkSession, source_dir: str, store_dir: str | None = None, name: str = "vendor_sales_summary"):
        self.spark = spark
        self.tables = load_raw_tables(spark, source_dir)
        self.name = name
        # Each source has a state of its own.
        source = hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()[:16]
        self.root = f"{(store_dir or default_store_dir(spark)).rstrip('/')}/{name}_state/{source}"

    # --- committed state -------------------------------------------------------------------

    def _applied(self) -> DataFrame | None:
        try:
            return self.spark.read.option("recursiveFileLookup", True).parquet(f"{self.root}/applied")
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise

    def applied_sizes(self) -> dict[dt.date, int]:
        """The rows that each applied batch had."""
        applied = self._applied()
        if applied is None:
            return {}
        latest = applied.groupBy("day").agg(F.max_by("rows", "committed_at").alias("rows"))
        return {r["day"]: r["rows"] for r in latest.collect()}

    def current_version(self) -> str | None:
        applied = self._applied()
        if applied is None:
            return None
        row = applied.agg(F.max_by("version", "committed_at")).first()
        return row[0] if row else None

    def _state(self, version: str | None, part: str, empty: DataFrame) -> DataFrame:
        if version is None:
            return empty
        return self.spark.read.parquet(f"{self.root}/{part}/{version}")

    # --- one refresh -----------------------------------------------------------------------

    def _batch(self, days: list[dt.date]) -> tuple[DataFrame, DataFrame, DataFrame]:
        exprs = batch_days(self.tables)
        day_set = [F.lit(d) for d in days]
        purchases = self.tables.purchases.where(exprs["purchases"].isin(day_set))
        invoices = self.tables.vendor_invoice.where(exprs["vendor_invoice"].isin(day_set))
        sales = self.tables.retail_sales.where(_loaded_between(days) & exprs["retail_sales"].isin(day_set))
        return (
            S.purchase_summary(purchases, self.tables.purchase_prices),
            S.sales_summary(sales),
            S.freight_summary(invoices),
        )

    @staticmethod
    def _merge(old: DataFrame, new: DataFrame, keys: list[str], sums: list[str]) -> DataFrame:
        return old.unionByName(new).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])

    def refresh(self, days: list[dt.date]) -> str | None:
        """Apply the batches of ``days`` not applied yet as one refresh; returns the new version.

        If an applied batch has other rows than it had then (lines came late, or without a date),
        all applied batches are read anew together with ``days``.
        """
        return self._refresh(days, batch_sizes(self.tables))

    def _refresh(self, days: list[dt.date], sizes: dict[dt.date, int]) -> str | None:
        applied = self.applied_sizes()
        changed = any(sizes.get(day, 0) != rows for day, rows in applied.items())
        pending = sorted({*days, *applied} if changed else set(days) - set(applied))
        if not pending:
            return self.current_version()
        version = None if changed else self.current_version()
        b_purchase, b_sales, b_freight = self._batch(pending)
        purchase = self._merge(
            self._state(version, "purchase_groups", b_purchase.limit(0)), b_purchase, S.PURCHASE_GROUP_KEYS, PURCHASE_SUMS
        )
        sales = self._merge(self._state(version, "sales_pairs", b_sales.limit(0)), b_sales, ["VendorNo", "Brand"], SALES_SUMS)
        freight = self._merge(self._state(version, "freight", b_freight.limit(0)), b_freight, ["VendorNumber"], ["FreightCost"])

        new_version = f"v{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:12]}"
        purchase_path = self._write(purchase, "purchase_groups", new_version)
        sales_path = self._write(sales, "sales_pairs", new_version)
        freight_path = self._write(freight, "freight", new_version)
        purchase = self.spark.read.parquet(purchase_path)
        sales = self.spark.read.parquet(sales_path)
        freight = self.spark.read.parquet(freight_path)

        touched_pairs = (
            b_purchase.select("VendorNumber", "Brand")
            .unionByName(b_sales.select(F.col("VendorNo").alias("VendorNumber"), "Brand"))
            .distinct()
        )
        touched_vendors = b_freight.select("VendorNumber").distinct()
        recomputed_groups = purchase.join(touched_pairs, ["VendorNumber", "Brand"], "left_semi").unionByName(
            purchase.join(touched_vendors, "VendorNumber", "left_semi")
        ).distinct()
        fresh = S.clean_summary(S.combine_summary(recomputed_groups, sales, freight))
        empty_summary = fresh.limit(0)
        old = self._state(version, "summary", empty_summary)
        kept = old.join(touched_pairs, ["VendorNumber", "Brand"], "left_anti").join(touched_vendors, "VendorNumber", "left_anti")
        summary_path = self._write(kept.unionByName(fresh), "summary", new_version)

        stamp = time.time_ns()
        marker = self.spark.createDataFrame(
            [(d, sizes.get(d, 0), new_version, stamp) for d in pending], "day date, rows bigint, version string, committed_at bigint"
        )
        marker.write.mode("errorifexists").parquet(f"{self.root}/applied/{new_version}")
        point_table(self.spark, self.name, summary_path)
        return new_version

    def _write(self, df: DataFrame, part: str, version: str) -> str:
        path = f"{self.root}/{part}/{version}"
        df.write.mode("errorifexists").parquet(path)
        return path

    # --- running the feed ------------------------------------------------------------------

    def pending_days(self) -> list[dt.date]:
        """Days with a batch that is new or has changed since it was applied, in order."""
        return self._pending(batch_sizes(self.tables))

    def _pending(self, sizes: dict[dt.date, int]) -> list[dt.date]:
        applied = self.applied_sizes()
        return sorted(day for day in {*sizes, *applied} if sizes.get(day, 0) != applied.get(day))

    def catch_up(self, daily_tail: int | None = None) -> DataFrame:
        """Apply every pending day.

        With ``daily_tail`` set, all but the last ``daily_tail`` pending days are applied as one
        backfill refresh and the rest one day per refresh; otherwise every day is its own refresh.
        """
        sizes = batch_sizes(self.tables)
        pending = self._pending(sizes)
        if daily_tail is not None and len(pending) > daily_tail:
            head, pending = pending[: len(pending) - daily_tail], pending[len(pending) - daily_tail :]
            self._refresh(head, sizes)
        for day in pending:
            self._refresh([day], sizes)
        return self.stored_summary()

    def stored_summary(self) -> DataFrame:
        version = self.current_version()
        if version is None:
            raise ValueError("no batch has been applied yet")
        return self.spark.read.parquet(f"{self.root}/summary/{version}").select(S.SUMMARY_COLUMNS)


def summary_incremental_refresh(spark: SparkSession, folder: str, store_dir: str | None = None) -> DataFrame:
    """Bring the incrementally maintained summary up to date with every batch in ``folder``.

    The backlog is applied as one backfill refresh followed by daily refreshes for the last
    week, then the stored table is returned.  Runs resume from the stored state: days applied
    by an earlier run are skipped.
    """
    base = store_dir or f"{default_store_dir(spark)}/incremental"
    return SummaryRefresher(spark, folder, base).catch_up(daily_tail=7)
