"""Per-row business measures of the vendor summary, as column expressions.

Money columns may be decimal or double; differences are taken before any cast so they are
exact on decimal input.  Every ratio follows :func:`signed_ratio`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from caskbook.functions.columns import signed_ratio


def gross_profit(sales: str = "TotalSalesDollars", purchases: str = "TotalPurchaseDollars") -> Column:
    """Sales dollars minus purchase dollars; freight and excise tax are not deducted."""
    return (F.col(sales) - F.col(purchases)).cast("double")


def profit_margin(sales: str = "TotalSalesDollars", purchases: str = "TotalPurchaseDollars") -> Column:
    """Gross profit as a percentage of sales; -Infinity when a loss has no sales."""
    return signed_ratio(F.col(sales) - F.col(purchases), sales) * 100


def stock_turnover(sold: str = "TotalSalesQuantity", bought: str = "TotalPurchaseQuantity") -> Column:
    """Units sold per unit bought."""
    return signed_ratio(sold, bought)


def sales_to_purchase_ratio(sales: str = "TotalSalesDollars", purchases: str = "TotalPurchaseDollars") -> Column:
    """Sales dollars per purchase dollar."""
    return signed_ratio(sales, purchases)


def unit_purchase_price(dollars: str = "TotalPurchaseDollars", quantity: str = "TotalPurchaseQuantity") -> Column:
    """Average cost paid per unit bought."""
    return signed_ratio(dollars, quantity)


def unsold_inventory_value(
    bought: str = "TotalPurchaseQuantity", sold: str = "TotalSalesQuantity", price: str = "PurchasePrice"
) -> Column:
    """Unsold units times unit cost, exact; negative when more was sold than bought."""
    units = (F.col(bought) - F.col(sold)).cast("decimal(20,0)")
    return (units * F.col(price).cast("decimal(20,2)")).cast("double")
