"""Inputs of the vendor sales forecast: daily series, chosen vendors, calendars and features.

Sales lines are first summed per vendor, name and day (a map-side partial aggregation), so
everything after that works on one row per vendor and day, a few hundred rows per vendor
whatever the sales volume.  The vendor choice is a distributed top-k whose result, at most n
rows, is broadcast into a semi-join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caskbook.functions.columns import money_sum, sales_day

DEFAULT_TOP_VENDORS = 10
DEFAULT_HORIZON = 90
MIN_SERIES_DAYS = 14
YEARLY_ORDER = 10
WEEKLY_ORDER = 3
YEAR_DAYS = 365.25
WEEK_DAYS = 7.0

# Target columns and how to sum them.
TARGETS = ("SalesDollars", "SalesQuantity")


def daily_vendor_sales(retail_sales: DataFrame) -> DataFrame:
    """Sales dollars and units per vendor code, vendor name (as stored) and sales day.

    Lines whose date text has no usable day form their own group with ds null.
    """
    return (
        retail_sales.withColumn("ds", sales_day("SalesDate"))
        .groupBy("VendorNo", "VendorName", "ds")
        .agg(money_sum("SalesDollars").alias("SalesDollars"), F.sum("SalesQuantity").alias("SalesQuantity"))
    )


def top_forecast_vendors(retail_sales: DataFrame, n: int = DEFAULT_TOP_VENDORS) -> DataFrame:
    """The n vendor codes with the largest raw sales dollars, ties to the smaller code.

    Accepts sales lines or their daily totals (every line counts, dated or not).
    """
    totals = retail_sales.groupBy("VendorNo").agg(money_sum("SalesDollars").alias("SalesDollars"))
    order = [F.desc("SalesDollars"), F.asc("VendorNo")]
    top = totals.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "VendorNo", "SalesDollars")


def series_from_daily(daily: DataFrame, vendors: DataFrame, target: str = "SalesDollars") -> DataFrame:
    """One (VendorNo, ds, VendorName, y) row per sales day of each chosen vendor.

    ``daily`` holds totals per vendor, name spelling and day.  A day's value is the target of
    one spelling, the smallest when several occur; spellings are never added together.  Lines
    without a name count only on a day that has no named line.
    """
    if target not in TARGETS:
        raise ValueError(f"target must be one of {TARGETS}")
    chosen = F.broadcast(vendors.select("VendorNo"))
    dated = daily.join(chosen, "VendorNo", "left_semi").where(F.col("ds").isNotNull())
    pick = F.min(F.struct(F.col("VendorName").isNull().alias("unnamed"), "VendorName", target))
    return (
        dated.groupBy("VendorNo", "ds")
        .agg(pick.alias("p"))
        .select("VendorNo", "ds", F.col("p.VendorName").alias("VendorName"), F.col(f"p.{target}").cast("double").alias("y"))
    )


def vendor_series(retail_sales: DataFrame, vendors: DataFrame, target: str = "SalesDollars") -> DataFrame:
    """The daily series of the chosen vendors straight from sales lines.

    The vendor filter is a broadcast semi-join (at most n vendors) applied before the lines
    are summed per vendor, name and day.
    """
    chosen = F.broadcast(vendors.select("VendorNo"))
    return series_from_daily(daily_vendor_sales(retail_sales.join(chosen, "VendorNo", "left_semi")), vendors, target)


def series_coverage(series_days: DataFrame, vendors: DataFrame, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Days, first and last day and eligibility per chosen vendor (vendors without days kept)."""
    stats = series_days.groupBy("VendorNo").agg(
        F.count_distinct("ds").alias("n_days"), F.min("ds").alias("first_day"), F.max("ds").alias("last_day")
    )
    out = vendors.select("VendorNo").join(stats, "VendorNo", "left")
    n_days = F.coalesce(F.col("n_days"), F.lit(0)).cast("bigint")
    eligible = n_days >= MIN_SERIES_DAYS
    return out.select(
        "VendorNo",
        n_days.alias("n_days"),
        "first_day",
        "last_day",
        eligible.alias("eligible"),
        F.when(eligible, F.date_add("last_day", horizon)).alias("forecast_end"),
    )


def dated_vendor_days(daily: DataFrame, vendors: DataFrame) -> DataFrame:
    """Distinct (VendorNo, ds) sales days of the chosen vendors in their daily totals, any name."""
    chosen = F.broadcast(vendors.select("VendorNo"))
    return daily.join(chosen, "VendorNo", "left_semi").where("ds is not null").select("VendorNo", "ds").distinct()


def forecast_calendar(days: DataFrame, coverage: DataFrame, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Each eligible vendor's sales days plus the ``horizon`` days after its own last one."""
    eligible = coverage.where("eligible").select("VendorNo", "last_day")
    history = days.join(eligible.select("VendorNo"), "VendorNo", "left_semi").select(
        "VendorNo", "ds", F.lit(False).alias("is_future")
    )
    future = eligible.select(
        "VendorNo",
        F.explode(F.sequence(F.date_add("last_day", 1), F.date_add("last_day", horizon))).alias("ds"),
        F.lit(True).alias("is_future"),
    )
    return history.unionByName(future)


# --- US federal holidays ---------------------------------------------------------------------

# Fixed-date holidays: name, month, day.
FIXED_HOLIDAYS = [
    ("New Year's Day", 1, 1),
    ("Juneteenth National Independence Day", 6, 19),
    ("Independence Day", 7, 4),
    ("Veterans Day", 11, 11),
    ("Christmas Day", 12, 25),
]
# Juneteenth became a federal holiday in 2021.
JUNETEENTH_FIRST_YEAR = 2021


def _nth_weekday(year: Column, month: int, weekday: str, n: int) -> Column:
    """The n-th given weekday of a month: the first one after the last day of the month before."""
    first = F.make_date(year, F.lit(month), F.lit(1))
    return F.date_add(F.next_day(F.date_sub(first, 1), weekday), 7 * (n - 1))


def _last_weekday(year: Column, month: int, last_day: int, weekday: str) -> Column:
    """The last given weekday of a month: the first one after the day a week before its end."""
    return F.next_day(F.make_date(year, F.lit(month), F.lit(last_day - 7)), weekday)


def holiday_calendar(bounds: DataFrame) -> DataFrame:
    """US federal holidays, with observed days, for every year the bounds span.

    ``bounds`` has one row with date columns first_day and last_day.  A fixed-date holiday on a
    Saturday adds the Friday before and on a Sunday the Monday after, named '<name> (observed)'.
    """
    years = bounds.select(F.explode(F.sequence(F.year("first_day"), F.year("last_day"))).alias("year"))
    y = F.col("year")
    floating = [
        ("Martin Luther King Jr. Day", _nth_weekday(y, 1, "Mon", 3)),
        ("Washington's Birthday", _nth_weekday(y, 2, "Mon", 3)),
        ("Memorial Day", _last_weekday(y, 5, 31, "Mon")),
        ("Labor Day", _nth_weekday(y, 9, "Mon", 1)),
        ("Columbus Day", _nth_weekday(y, 10, "Mon", 2)),
        ("Thanksgiving", _nth_weekday(y, 11, "Thu", 4)),
    ]
    entries = []
    for name, month, day in FIXED_HOLIDAYS:
        date = F.make_date(y, F.lit(month), F.lit(day))
        valid = y >= JUNETEENTH_FIRST_YEAR if month == 6 else F.lit(True)
        dow = F.dayofweek(date)
        observed = F.when(dow == 7, F.date_sub(date, 1)).when(dow == 1, F.date_add(date, 1))
        entries.append(F.when(valid, F.struct(date.alias("ds"), F.lit(name).alias("holiday"))))
        entries.append(
            F.when(valid & observed.isNotNull(), F.struct(observed.alias("ds"), F.lit(f"{name} (observed)").alias("holiday")))
        )
    for name, date in floating:
        entries.append(F.struct(date.alias("ds"), F.lit(name).alias("holiday")))
    return years.select(F.inline(F.array_compact(F.array(*entries))))


def seasonal_terms(ds: Column) -> list[Column]:
    """Yearly (order 10) and weekly (order 3) Fourier terms of a date, as named columns."""
    t = F.unix_date(ds).cast("double")
    cols = []
    for k in range(1, YEARLY_ORDER + 1):
        angle = t * (2 * math.pi * k / YEAR_DAYS)
        cols += [F.sin(angle).alias(f"yearly_sin_{k}"), F.cos(angle).alias(f"yearly_cos_{k}")]
    for k in range(1, WEEKLY_ORDER + 1):
        angle = t * (2 * math.pi * k / WEEK_DAYS)
        cols += [F.sin(angle).alias(f"weekly_sin_{k}"), F.cos(angle).alias(f"weekly_cos_{k}")]
    return cols


def seasonal_features(calendar: DataFrame) -> DataFrame:
    """Fourier terms for every distinct date of a forecast calendar."""
    return calendar.select("ds").distinct().select("ds", *seasonal_terms(F.col("ds")))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

_DAY_SQL = (
    "CASE WHEN regexp_matches(SalesDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN CAST(try_strptime(substr(SalesDate, 1, 10), '%Y-%m-%d') AS DATE) END"
)

DAILY_VENDOR_SALES_SQL = f"""
SELECT VendorNo, VendorName, {_DAY_SQL} AS ds, CAST(SUM(SalesDollars) AS DOUBLE) AS SalesDollars,
       CAST(SUM(SalesQuantity) AS BIGINT) AS SalesQuantity
FROM retail_sales GROUP BY ALL
"""

_TOP_CTE = f"""
top_vendors AS (
    SELECT CAST(ROW_NUMBER() OVER (ORDER BY s DESC, VendorNo) AS INTEGER) AS rank, VendorNo, s AS SalesDollars
    FROM (SELECT VendorNo, CAST(SUM(SalesDollars) AS DOUBLE) AS s FROM retail_sales GROUP BY VendorNo)
    QUALIFY rank <= {DEFAULT_TOP_VENDORS}
)"""

TOP_FORECAST_VENDORS_SQL = f"WITH {_TOP_CTE.strip()} SELECT * FROM top_vendors"

_COVERAGE_CTE = f"""
{_TOP_CTE.strip()},
days AS (
    SELECT DISTINCT VendorNo, {_DAY_SQL} AS ds FROM retail_sales
    WHERE VendorNo IN (SELECT VendorNo FROM top_vendors)
),
stats AS (
    SELECT VendorNo, COUNT(ds) AS n_days, MIN(ds) AS first_day, MAX(ds) AS last_day FROM days
    WHERE ds IS NOT NULL GROUP BY VendorNo
),
coverage AS (
    SELECT t.VendorNo, COALESCE(s.n_days, 0) AS n_days, s.first_day, s.last_day,
           COALESCE(s.n_days, 0) >= {MIN_SERIES_DAYS} AS eligible,
           CASE WHEN COALESCE(s.n_days, 0) >= {MIN_SERIES_DAYS}
                THEN CAST(s.last_day + INTERVAL {DEFAULT_HORIZON} DAY AS DATE) END AS forecast_end
    FROM top_vendors t LEFT JOIN stats s ON t.VendorNo = s.VendorNo
)"""

FORECAST_COVERAGE_SQL = f"WITH {_COVERAGE_CTE.strip()} SELECT * FROM coverage"

_CALENDAR_CTE = f"""
{_COVERAGE_CTE.strip()},
calendar AS (
    SELECT d.VendorNo, d.ds, FALSE AS is_future FROM days d JOIN coverage c ON d.VendorNo = c.VendorNo
    WHERE c.eligible AND d.ds IS NOT NULL
    UNION ALL
    SELECT c.VendorNo, CAST(c.last_day + INTERVAL (g.i) DAY AS DATE), TRUE
    FROM coverage c, range(1, {DEFAULT_HORIZON} + 1) g(i) WHERE c.eligible
)"""

FORECAST_CALENDAR_SQL = f"WITH {_CALENDAR_CTE.strip()} SELECT * FROM calendar"


def _seasonal_sql() -> str:
    parts = []
    for k in range(1, YEARLY_ORDER + 1):
        a = f"(ds - DATE '1970-01-01') * (2 * pi() * {k} / {YEAR_DAYS})"
        parts += [f"sin({a}) AS yearly_sin_{k}", f"cos({a}) AS yearly_cos_{k}"]
    for k in range(1, WEEKLY_ORDER + 1):
        a = f"(ds - DATE '1970-01-01') * (2 * pi() * {k} / {WEEK_DAYS})"
        parts += [f"sin({a}) AS weekly_sin_{k}", f"cos({a}) AS weekly_cos_{k}"]
    return ", ".join(parts)


SEASONAL_FEATURES_SQL = f"""
WITH {_CALENDAR_CTE.strip()}
SELECT ds, {_seasonal_sql()} FROM (SELECT DISTINCT ds FROM calendar)
"""


def _first_weekday_on_or_after_sql(d: str, isodow: int) -> str:
    return f"({d} + CAST(({7 + isodow} - isodow({d})) % 7 AS INTEGER))"


def _holidays_sql() -> str:
    fixed = []
    for name, month, day in FIXED_HOLIDAYS:
        d = f"make_date(y, {month}, {day})"
        valid = f"y >= {JUNETEENTH_FIRST_YEAR}" if month == 6 else "TRUE"
        fixed.append(f"SELECT {d} AS ds, '{name.replace(chr(39), chr(39) * 2)}' AS holiday FROM years WHERE {valid}")
        observed = f"CASE isodow({d}) WHEN 6 THEN {d} - 1 WHEN 7 THEN {d} + 1 END"
        fixed.append(
            f"SELECT {observed}, '{name.replace(chr(39), chr(39) * 2)} (observed)' FROM years "
            f"WHERE {valid} AND isodow({d}) IN (6, 7)"
        )
    mon, thu = 1, 4
    floating = [
        ("Martin Luther King Jr. Day", f"{_first_weekday_on_or_after_sql('make_date(y, 1, 1)', mon)} + 14"),
        ("Washington''s Birthday", f"{_first_weekday_on_or_after_sql('make_date(y, 2, 1)', mon)} + 14"),
        ("Memorial Day", _first_weekday_on_or_after_sql("make_date(y, 5, 25)", mon)),
        ("Labor Day", _first_weekday_on_or_after_sql("make_date(y, 9, 1)", mon)),
        ("Columbus Day", f"{_first_weekday_on_or_after_sql('make_date(y, 10, 1)', mon)} + 7"),
        ("Thanksgiving", f"{_first_weekday_on_or_after_sql('make_date(y, 11, 1)', thu)} + 21"),
    ]
    rows = fixed + [f"SELECT {expr}, '{name}' FROM years" for name, expr in floating]
    return " UNION ALL ".join(rows)


HOLIDAY_CALENDAR_SQL = f"""
WITH {_CALENDAR_CTE.strip()},
years AS (
    SELECT CAST(y AS INTEGER) AS y FROM range(
        (SELECT year(MIN({_DAY_SQL})) FROM retail_sales),
        (SELECT year(MAX(ds)) FROM calendar) + 1) r(y)
)
SELECT CAST(ds AS DATE) AS ds, holiday FROM ({_holidays_sql()})
"""
