"""Exact money arithmetic on order lines.

Amounts stay decimal end to end. The discount rate is applied by multiplying with
the decimal 0.01 rather than dividing by 100, which keeps the result an exact
decimal with six places; a float literal would silently turn the column into a
double.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

AMOUNT6 = T.DecimalType(38, 6)
PAID = T.DecimalType(20, 2)
PRICE_DIFF = T.DecimalType(11, 2)



def one_percent() -> Column:
    return F.lit(Decimal("0.01"))


def zero6() -> Column:
    return F.lit(Decimal("0")).cast(AMOUNT6)


def zero_paid() -> Column:
    return F.lit(Decimal("0")).cast(PAID)


def gross(quantity: str = "quantity", price: str = "unit_price_at_sale") -> Column:
    """Quantity times sale price, before discount."""
    return F.col(quantity) * F.col(price)


def discount(quantity: str = "quantity", price: str = "unit_price_at_sale",
             pct: str = "discount_pct") -> Column:
    """Money given away: gross times the discount percentage."""
    return gross(quantity, price) * F.col(pct) * one_percent()


def net(quantity: str = "quantity", price: str = "unit_price_at_sale",
        pct: str = "discount_pct") -> Column:
    """Gross minus discount; the base of every revenue figure."""
    return gross(quantity, price) - discount(quantity, price, pct)


def exact_sum(col: str | Column, dtype: T.DecimalType = AMOUNT6) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c).cast(dtype)
