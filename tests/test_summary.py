from __future__ import annotations

from decimal import Decimal
from caskbook.sources.tables import RawTables


def _hand_tables(spark):
    # Hand-worked inputs covering padding, a brand at two prices, an unsold brand, a zero-cost
    # sample, a brand missing from the price list and a brand sold but never bought.
    d = Decimal
    prices = spark.createDataFrame(
        [(10, d("15.00"), "750"), (20, d("8.00"), "1000"), (30, d("3.00"), "330"), (40, d("1.00"), "50")],
        "Brand bigint, Price decimal(15,2), Volume string",
    )
    purchases = spark.createDataFrame(
        [
            (1, "Acme  ", 10, "Gin ", d("10.00"), 6, d("60.00")),
            (1, "Acme  ", 10, "Gin ", d("10.00"), 4, d("40.00")),
            (1, "Acme  ", 20, "Rum", d("5.00"), 4, d("20.00")),
            (2, "Bolt", 30, "Ale", d("2.00"), 10, d("20.00")),
            (2, "Bolt", 30, "Ale", d("2.50"), 4, d("10.00")),
            (2, "Bolt", 40, "Sample", d("0.00"), 5, d("0.00")),
            (2, "Bolt", 50, "Cider", d("3.00"), 1, d("3.00")),
        ],
        "VendorNumber bigint, VendorName string, Brand bigint, Description string, "
        "PurchasePrice decimal(15,2), Quantity bigint, Dollars decimal(15,2)",
    )
    sales = spark.createDataFrame(
        [
            (1, 10, 5, d("15.00"), d("75.00"), d("0.50")),
            (1, 10, 3, d("15.00"), d("45.00"), d("0.30")),
            (2, 30, 5, d("3.00"), d("15.00"), d("0.10")),
            (2, 60, 1, d("9.00"), d("9.00"), d("0.10")),
        ],
        "VendorNo bigint, Brand bigint, SalesQuantity bigint, SalesPrice decimal(15,2), "
        "SalesDollars decimal(15,2), ExciseTax decimal(15,2)",
    )
    invoices = spark.createDataFrame(
        [(1, 100, d("2.00")), (1, 101, d("1.50"))],
        "VendorNumber bigint, PONumber bigint, Freight decimal(15,2)",
    )
    return RawTables(prices, purchases, invoices, sales)


def test_whitespace_trim_handles_tabs_and_no_break_space(spark):
    # Made-up names with tabs, no-break spaces and a null.
    df = spark.createDataFrame([("\tAcme  ",), (None,), ("  ",)], "n string")
    from caskbook.functions.columns import strip_whitespace

    assert [r[0] for r in df.select(strip_whitespace("n")).collect()] == ["Acme", None, ""]
