"""Declared schemas of the eight operational source tables.

Every table is read with its declared ``StructType`` and matched by column
name, never by position, so a reordered or widened export still lands in the
same typed columns. The registry also records each table's key, the foreign
keys and the not-null rule the operational database declares; the quality
checks read them from here.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(10, 2)
LINE_MONEY = DecimalType(18, 2)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


ORDER_COLUMNS = (
    ("order_id", LongType()),
    ("user_id", LongType()),
    ("restaurant_id", LongType()),
    ("order_timestamp", TimestampNTZType()),
    ("status", StringType()),
    ("total", MONEY),
    ("platform", StringType()),
    ("basket_size", IntegerType()),
)


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: StructType
    key: str
    foreign_keys: tuple[tuple[str, str, str], ...] = field(default_factory=tuple)
    not_null: tuple[str, ...] = field(default_factory=tuple)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


SOURCES: dict[str, TableSpec] = {
    "users": TableSpec(
        "users",
        _schema(
            ("user_id", LongType()),
            ("signup_date", TimestampNTZType()),
            ("city", StringType()),
            ("acquisition_channel", StringType()),
        ),
        key="user_id",
        not_null=("signup_date",),
    ),
    "restaurants": TableSpec(
        "restaurants",
        _schema(
            ("restaurant_id", LongType()),
            ("name", StringType()),
            ("city", StringType()),
            ("category", StringType()),
        ),
        key="restaurant_id",
    ),
    "products": TableSpec(
        "products",
        _schema(
            ("product_id", LongType()),
            ("restaurant_id", LongType()),
            ("name", StringType()),
            ("price", MONEY),
        ),
        key="product_id",
        foreign_keys=(("restaurant_id", "restaurants", "restaurant_id"),),
    ),
    "food_orders": TableSpec(
        "food_orders",
        _schema(*ORDER_COLUMNS),
        key="order_id",
        foreign_keys=(
            ("user_id", "users", "user_id"),
            ("restaurant_id", "restaurants", "restaurant_id"),
        ),
    ),
    "order_items": TableSpec(
        "order_items",
        _schema(
            ("item_id", LongType()),
            ("order_id", LongType()),
            ("product_id", LongType()),
            ("quantity", IntegerType()),
            ("price", MONEY),
        ),
        key="item_id",
        foreign_keys=(
            ("order_id", "food_orders", "order_id"),
            ("product_id", "products", "product_id"),
        ),
    ),
    "order_changes": TableSpec(
        "order_changes",
        _schema(
            ("change_id", LongType()),
            ("op", StringType()),
            ("changed_at", TimestampNTZType()),
            *ORDER_COLUMNS,
        ),
        key="change_id",
    ),
    "experiment_assignments": TableSpec(
        "experiment_assignments",
        _schema(
            ("assignment_id", LongType()),
            ("user_id", LongType()),
            ("experiment_name", StringType()),
            ("variant", StringType()),
            ("assigned_at", TimestampNTZType()),
        ),
        key="assignment_id",
        foreign_keys=(("user_id", "users", "user_id"),),
    ),
    "experiment_exposures": TableSpec(
        "experiment_exposures",
        _schema(
            ("exposure_id", LongType()),
            ("user_id", LongType()),
            ("experiment_name", StringType()),
            ("exposed_at", TimestampNTZType()),
        ),
        key="exposure_id",
        foreign_keys=(("user_id", "users", "user_id"),),
    ),
}

ORDER_FIELDS = [name for name, _ in ORDER_COLUMNS]
