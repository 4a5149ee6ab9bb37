"""Declared schemas of the raw tables.

Every job reads its inputs with these schemas and refuses files whose own
schema disagrees, so a changed upstream type fails loudly instead of turning
into NULLs or silently truncated decimals.
"""

from __future__ import annotations

from pyspark.sql import types as T

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("price", T.DecimalType(12, 2)),
    ]
)

REDUCED_VAT_NAMES = T.StructType([T.StructField("name", T.StringType())])

SHOP_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("creation_time", T.TimestampNTZType()),
        T.StructField("product_ids", T.ArrayType(T.LongType())),
    ]
)

USER_ACTIONS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("time", T.TimestampNTZType()),
    ]
)

COURIER_ACTIONS = T.StructType(
    [
        T.StructField("courier_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("time", T.TimestampNTZType()),
    ]
)

CAMPAIGN_MEMBERS = T.StructType(
    [
        T.StructField("ads_campaign", T.StringType()),
        T.StructField("user_id", T.LongType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "products": PRODUCTS,
    "reduced_vat_names": REDUCED_VAT_NAMES,
    "shop_orders": SHOP_ORDERS,
    "user_actions": USER_ACTIONS,
    "courier_actions": COURIER_ACTIONS,
    "campaign_members": CAMPAIGN_MEMBERS,
}

# Tables that only planning and pricing jobs read; an input folder may lack them.
PLANNING_SCHEMAS: dict[str, T.StructType] = {
    "product_prices": T.StructType(
        [
            T.StructField("product_id", T.LongType()),
            T.StructField("valid_from", T.DateType()),
            T.StructField("price", T.DecimalType(12, 2)),
        ]
    ),
    "courier_shifts": T.StructType(
        [
            T.StructField("courier_id", T.LongType()),
            T.StructField("shift_start", T.TimestampNTZType()),
            T.StructField("shift_end", T.TimestampNTZType()),
        ]
    ),
}

# Action names of the two event logs.
CREATE_ORDER = "create_order"
CANCEL_ORDER = "cancel_order"
ACCEPT_ORDER = "accept_order"
DELIVER_ORDER = "deliver_order"


class SchemaMismatch(ValueError):
    """Raised when a stored table does not have its declared schema."""


def _strip_nullability(dtype: T.DataType) -> T.DataType:
    if isinstance(dtype, T.StructType):
        return T.StructType(
            [T.StructField(f.name, _strip_nullability(f.dataType)) for f in dtype.fields]
        )
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_strip_nullability(dtype.elementType))
    if isinstance(dtype, T.MapType):
        return T.MapType(
            _strip_nullability(dtype.keyType), _strip_nullability(dtype.valueType)
        )
    return dtype


def check_schema(name: str, found: T.StructType, declared: T.StructType) -> None:
    """Fail unless ``found`` has exactly the declared columns and types.

    Nullability is not compared: Parquet writers differ in what they record,
    and NULL handling is each job's business.
    """
    want = [(f.name, _strip_nullability(f.dataType)) for f in declared.fields]
    got = [(f.name, _strip_nullability(f.dataType)) for f in found.fields]
    if sorted(want, key=lambda x: x[0]) != sorted(got, key=lambda x: x[0]):
        raise SchemaMismatch(
            f"table {name!r}: expected columns {[(n, t.simpleString()) for n, t in want]}, "
            f"found {[(n, t.simpleString()) for n, t in got]}"
        )
