"""Declared schemas of the shop tables and checked reads.

A Parquet read with a user schema silently fills absent columns with nulls,
so :func:`read_table` first compares the file's own schema with the declared
one, fails on a missing or incompatible required column, and only then
projects the declared columns.  Projection happens before any operator runs,
so only the columns a plan uses are ever decoded.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_TS = T.TimestampType()
_L = T.LongType()
_MONEY = T.DecimalType(18, 2)

ORDER_LINES = T.StructType(
    [
        T.StructField("id", _S),
        T.StructField("order_id", _S),
        T.StructField("customer_id", _S),
        T.StructField("product_ex_id", _S),
        T.StructField("qty", _L),
        T.StructField("timestamp", _TS),
        T.StructField("customer_email_address", _S),
        T.StructField("customer_mobile_phone_no", _S),
        T.StructField("payment_method", _S),
        T.StructField("currency", _S),
        T.StructField("status", _S),
        T.StructField("discount_code", _S),
        T.StructField("discount_amount", _MONEY),
        T.StructField("line_value_excluding_tax", _MONEY),
        T.StructField("line_value_including_tax", _MONEY),
        T.StructField("created", _TS),
        T.StructField("updated", _TS),
        T.StructField("billing_address_line1", _S),
        T.StructField("billing_address_line2", _S),
        T.StructField("billing_address_line3", _S),
        T.StructField("billing_address_line_postal_code", _S),
        T.StructField("billing_address_line_region", _S),
        T.StructField("billing_address_line_town", _S),
        T.StructField("billing_address_country", _S),
        T.StructField("postal_address_line1", _S),
        T.StructField("postal_address_line2", _S),
        T.StructField("postal_address_line3", _S),
        T.StructField("postal_address_postal_code", _S),
        T.StructField("postal_address_region", _S),
        T.StructField("postal_address_line_town", _S),
        T.StructField("postal_address_country", _S),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", _S),
        T.StructField("name", _S),
        T.StructField("url", _S),
        T.StructField("image", _S),
        T.StructField("category", _S),
        T.StructField("available", T.BooleanType()),
        T.StructField("price", _MONEY),
        T.StructField("stock", _L),
        T.StructField("created", _TS),
        T.StructField("updated", _TS),
    ]
)

USERS = T.StructType(
    [
        T.StructField("user_id", _S),
        T.StructField("email", _S),
        T.StructField("first_name", _S),
        T.StructField("last_name", _S),
        T.StructField("mobile_number", _S),
        T.StructField("postcode", _S),
        T.StructField("country", _S),
        T.StructField("created", _TS),
        T.StructField("updated", _TS),
    ]
)

ORDER_FEED = T.StructType(
    [T.StructField("feed_row", _L)]
    + [
        T.StructField(name, _S)
        for name in (
            "id",
            "order_id",
            "customer_id",
            "product_ex_id",
            "qty",
            "timestamp",
            "status",
            "line_value_excluding_tax",
            "line_value_including_tax",
            "currency",
            "customer_email_address",
            "billing_address_country",
        )
    ]
)

STOP_WORDS = T.StructType([T.StructField("word", _S)])
LEXICON = T.StructType([T.StructField("form", _S), T.StructField("lemma", _S)])
COUNTRY_ZONES = T.StructType([T.StructField("country", _S), T.StructField("zone_label", _S)])

SCHEMAS: dict[str, T.StructType] = {
    "order_lines": ORDER_LINES,
    "products": PRODUCTS,
    "users": USERS,
    "order_feed": ORDER_FEED,
    "stop_words": STOP_WORDS,
    "lexicon": LEXICON,
    "country_zones": COUNTRY_ZONES,
}

# Columns the analytics read; the rest of a table may be absent.
REQUIRED: dict[str, tuple[str, ...]] = {
    "order_lines": (
        "id",
        "order_id",
        "customer_id",
        "product_ex_id",
        "qty",
        "timestamp",
        "status",
        "line_value_excluding_tax",
        "line_value_including_tax",
        "updated",
    ),
    "products": ("product_id", "name"),
    "users": ("user_id",),
    "order_feed": ("feed_row",),
    "stop_words": ("word",),
    "lexicon": ("form", "lemma"),
    "country_zones": ("country", "zone_label"),
}


class SchemaError(ValueError):
    """A table lacks a required column or carries it with an unusable type."""


def _compatible(actual: T.DataType, declared: T.DataType) -> bool:
    if actual == declared:
        return True
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType)
    if isinstance(declared, (T.LongType, T.DecimalType)) and isinstance(actual, numeric):
        return True
    if isinstance(declared, T.TimestampType) and isinstance(actual, (T.TimestampNTZType, T.DateType)):
        return True
    return False


def conform(df: DataFrame, table: str, required: tuple[str, ...] | None = None) -> DataFrame:
    """Check ``df`` against the declared schema of ``table`` and project it.

    Required columns must exist with a compatible type; optional declared
    columns that are absent come back as typed nulls.
    """
    from pyspark.sql import functions as F

    schema = SCHEMAS[table]
    required = REQUIRED[table] if required is None else required
    actual = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in required if c not in actual]
    if missing:
        raise SchemaError(f"{table}: missing required columns {missing}")
    cols = []
    for field in schema.fields:
        if field.name in actual:
            if not _compatible(actual[field.name], field.dataType):
                raise SchemaError(
                    f"{table}.{field.name}: type {actual[field.name].simpleString()} "
                    f"is not {field.dataType.simpleString()}"
                )
            c = F.col(field.name)
            if actual[field.name] != field.dataType:
                c = c.cast(field.dataType)
            cols.append(c.alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def table_path(data_dir: str, table: str) -> str:
    return os.path.join(data_dir, f"{table}.parquet")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` with its declared, checked schema."""
    return conform(spark.read.parquet(table_path(data_dir, table)), table)


def read_jdbc(
    spark: SparkSession,
    url: str,
    dbtable: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a shop table over JDBC, in parallel when a partition column is given.

    Credentials come from ``properties``; nothing is hard-coded.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", dbtable)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return conform(reader.load(), table)
