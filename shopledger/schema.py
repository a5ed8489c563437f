"""Declared schemas and integrity rules of the twelve tables.

Each table is one Parquet dataset named after it. Spark cannot enforce keys or
``NOT NULL`` on Parquet, so the rules live here as metadata and are checked by
set-based jobs in :mod:`shopledger.operators.integrity`.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

BIGINT = T.LongType()
INT = T.IntegerType()
STRING = T.StringType()
BOOL = T.BooleanType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(10, 2)
PERCENT = T.DecimalType(5, 2)

# Marker for a default filled with the job's clock.
NOW = object()

# Lookup ids are one-byte values in the source system.
SMALL_ID_RANGE = (0, 255)


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    lengths: dict[str, int] = field(default_factory=dict)
    foreign_keys: tuple[ForeignKey, ...] = ()
    defaults: dict[str, object] = field(default_factory=dict)
    small_ids: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return self.columns[0][0]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, t, True) for n, t in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [n for n, _ in self.columns]

    @property
    def required_columns(self) -> list[str]:
        names = [self.key] + [c for c in self.required if c != self.key]
        return names

    @property
    def unique_columns(self) -> list[str]:
        return [self.key] + [c for c in self.unique if c != self.key]


def _all(cols):
    return tuple(n for n, _ in cols)


_shopper = (("customer_id", BIGINT), ("first_name", STRING), ("last_name", STRING),
            ("email", STRING), ("phone", STRING), ("created_at", TS))
_address = (("address_id", BIGINT), ("customer_id", BIGINT), ("address_line1", STRING),
            ("address_line2", STRING), ("city", STRING), ("state", STRING),
            ("zip_code", STRING), ("country", STRING), ("is_primary", BOOL))
_staff = (("employee_id", BIGINT), ("first_name", STRING), ("last_name", STRING),
          ("email", STRING), ("role", STRING), ("is_active", BOOL))
_product = (("product_id", BIGINT), ("sku", STRING), ("product_name", STRING),
            ("unit_price", MONEY), ("is_active", BOOL), ("created_at", TS))
_order = (("order_id", BIGINT), ("customer_id", BIGINT), ("employee_id", BIGINT),
          ("order_status_id", BIGINT), ("order_method_id", BIGINT), ("address_id", BIGINT),
          ("order_date", TS), ("required_date", TS), ("shipped_date", TS))
_line = (("order_item_id", BIGINT), ("order_id", BIGINT), ("product_id", BIGINT),
         ("quantity", INT), ("unit_price_at_sale", MONEY), ("discount_pct", PERCENT))
_payment = (("payment_id", BIGINT), ("order_id", BIGINT), ("payment_method_id", BIGINT),
            ("amount", MONEY), ("paid_at", TS), ("reference", STRING))
_note = (("note_id", BIGINT), ("customer_id", BIGINT), ("created_by_employee_id", BIGINT),
         ("note_text", STRING), ("created_at", TS))
_change = (("change_id", BIGINT), ("seq", BIGINT), ("op", STRING), ("customer_id", BIGINT),
           ("first_name", STRING), ("last_name", STRING), ("email", STRING),
           ("phone", STRING), ("changed_at", TS))
_pay_method = (("payment_method_id", BIGINT), ("method_name", STRING))
_status = (("order_status_id", BIGINT), ("status_name", STRING))
_order_method = (("order_method_id", BIGINT), ("method_name", STRING))

TABLES: dict[str, TableSpec] = {
    "shopper": TableSpec(
        "shopper", _shopper,
        required=("first_name", "last_name", "email", "created_at"),
        unique=("email",),
        lengths={"first_name": 80, "last_name": 80, "email": 80, "phone": 25},
        defaults={"created_at": NOW}),
    "shopper_address": TableSpec(
        "shopper_address", _address,
        required=("customer_id", "address_line1", "city", "state", "zip_code", "country",
                  "is_primary"),
        lengths={"address_line1": 120, "address_line2": 120, "city": 80, "state": 80,
                 "zip_code": 20, "country": 80},
        foreign_keys=(ForeignKey("customer_id", "shopper", "customer_id"),),
        defaults={"country": "US", "is_primary": False}),
    "staff_member": TableSpec(
        "staff_member", _staff, required=_all(_staff), unique=("email",),
        lengths={"first_name": 80, "last_name": 80, "email": 255, "role": 80},
        defaults={"is_active": True}),
    "catalog_product": TableSpec(
        "catalog_product", _product, required=_all(_product), unique=("sku",),
        lengths={"sku": 50, "product_name": 150},
        defaults={"is_active": True, "created_at": NOW}),
    "purchase_order": TableSpec(
        "purchase_order", _order,
        required=("customer_id", "order_status_id", "order_method_id", "order_date"),
        foreign_keys=(ForeignKey("customer_id", "shopper", "customer_id"),
                      ForeignKey("employee_id", "staff_member", "employee_id"),
                      ForeignKey("order_status_id", "order_status", "order_status_id"),
                      ForeignKey("order_method_id", "order_method", "order_method_id"),
                      ForeignKey("address_id", "shopper_address", "address_id")),
        defaults={"order_date": NOW},
        small_ids=("order_status_id", "order_method_id")),
    "order_line": TableSpec(
        "order_line", _line, required=_all(_line),
        foreign_keys=(ForeignKey("order_id", "purchase_order", "order_id"),
                      ForeignKey("product_id", "catalog_product", "product_id")),
        defaults={"discount_pct": 0}),
    "order_payment": TableSpec(
        "order_payment", _payment,
        required=("order_id", "payment_method_id", "amount", "paid_at"),
        lengths={"reference": 120},
        foreign_keys=(ForeignKey("order_id", "purchase_order", "order_id"),
                      ForeignKey("payment_method_id", "payment_method", "payment_method_id")),
        defaults={"paid_at": NOW},
        small_ids=("payment_method_id",)),
    "shopper_note": TableSpec(
        "shopper_note", _note, required=("customer_id", "note_text", "created_at"),
        lengths={"note_text": 2000},
        foreign_keys=(ForeignKey("customer_id", "shopper", "customer_id"),
                      ForeignKey("created_by_employee_id", "staff_member", "employee_id")),
        defaults={"created_at": NOW}),
    "shopper_change": TableSpec("shopper_change", _change,
                                required=("changed_at", "op", "seq")),
    "payment_method": TableSpec(
        "payment_method", _pay_method, required=_all(_pay_method), unique=("method_name",),
        lengths={"method_name": 30}, small_ids=("payment_method_id",)),
    "order_status": TableSpec(
        "order_status", _status, required=_all(_status), unique=("status_name",),
        lengths={"status_name": 30}, small_ids=("order_status_id",)),
    "order_method": TableSpec(
        "order_method", _order_method, required=_all(_order_method), unique=("method_name",),
        lengths={"method_name": 20}, small_ids=("order_method_id",)),
}

# The eleven tables of the order database, parents before children. The change
# feed is an input to customer maintenance, not part of the database.
DATABASE_TABLES = ("payment_method", "order_status", "order_method", "shopper",
                   "staff_member", "catalog_product", "shopper_address", "purchase_order",
                   "order_line", "order_payment", "shopper_note")

ALL_TABLES = tuple(TABLES)


def spec(name: str) -> TableSpec:
    try:
        return TABLES[name]
    except KeyError:
        raise KeyError(f"unknown table {name!r}") from None
