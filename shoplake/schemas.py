"""Declared record schemas of the shop tables and the conform step.

Each table is declared once, as an ordered list of (field, table type, file
type).  The Spark schemas of the table and of its Avro file, and the Avro
record JSON, are all derived from that one list.  ``conform`` holds any
DataFrame to a declared schema by name.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SPARK_TYPES = {
    "string": T.StringType(),
    "long": T.LongType(),
    "int": T.IntegerType(),
    "float": T.FloatType(),
    "double": T.DoubleType(),
}
# Avro primitive type for each Spark type name used above.
_AVRO_TYPES = {"string": "string", "long": "long", "int": "int", "float": "float", "double": "double"}


@dataclass(frozen=True)
class Record:
    """A declared table: Avro record name and namespace, and its fields."""

    table: str
    record: str
    namespace: str
    fields: tuple  # (name, table type, file type)

    def names(self) -> list[str]:
        return [f[0] for f in self.fields]

    def spark_schema(self, form: str = "table") -> T.StructType:
        pos = 1 if form == "table" else 2
        return T.StructType([T.StructField(f[0], _SPARK_TYPES[f[pos]], True) for f in self.fields])

    def avro_json(self) -> str:
        """Avro record schema; every field is a ``[type, "null"]`` union."""
        return json.dumps(
            {
                "type": "record",
                "name": self.record,
                "namespace": self.namespace,
                "fields": [{"name": f[0], "type": [_AVRO_TYPES[f[2]], "null"]} for f in self.fields],
            }
        )


def _same(names_and_types: str) -> tuple:
    out = []
    for item in names_and_types.split(","):
        name, kind = item.split()
        out.append((name, kind, kind))
    return tuple(out)


# One row per hit of the raw clickstream export, in declared order; the
# export adds unique_session_id as the 33rd field.
SESSION_RAW_FIELDS = _same(
    "fullVisitorId string, channelGrouping string, time long, country string, city string,"
    " totalTransactionRevenue long, transactions long, timeOnSite long, pageviews long,"
    " sessionQualityDim long, date string, visitId long, type string, productRefundAmount long,"
    " productQuantity long, productPrice long, productRevenue long, productSKU string,"
    " v2ProductName string, v2ProductCategory string, productVariant string, currencyCode string,"
    " itemQuantity long, itemRevenue long, transactionRevenue long, transactionId string,"
    " pageTitle string, searchKeyword string, pagePathLevel1 string, eCommerceAction_type string,"
    " eCommerceAction_step long, eCommerceAction_option string"
)

SESSIONS = Record(
    table="all_sessions_raw",
    record="session",
    namespace="all_sessions_raw.avro",
    fields=SESSION_RAW_FIELDS + (("unique_session_id", "string", "string"),),
)

# The product catalogue: integers are 32-bit and scores 32-bit floats in the
# file, widened to 64 bits in the table.  ``orderedQuantiy`` is the source's
# own spelling and part of the file format.
PRODUCTS = Record(
    table="products",
    record="product",
    namespace="products.avro",
    fields=(
        ("SKU", "string", "string"),
        ("name", "string", "string"),
        ("orderedQuantiy", "long", "int"),
        ("stockLevel", "long", "int"),
        ("restockingLeadTime", "long", "int"),
        ("sentimentScore", "double", "float"),
        ("sentimentMagnitude", "double", "float"),
    ),
)

# One row per purchased product line.
TRANSACTIONS = Record(
    table="rev_transactions",
    record="rev_transactions",
    namespace="rev_transactions.avro",
    fields=_same(
        "channelGrouping string, hits_time long, geoNetwork_country string, geoNetwork_city string,"
        " totals_totalTransactionRevenue long, totals_transactions long, totals_timeOnSite long,"
        " totals_pageviews long, date string, visitId long, hits_type string,"
        " hits_product_productRefundAmount long, hits_product_productQuantity long,"
        " hits_product_productPrice long, hits_product_productRevenue long,"
        " hits_product_productSKU string, hits_product_v2ProductName string,"
        " hits_product_v2ProductCategory string, hits_product_productVariant string,"
        " hits_item_currencyCode string, hits_item_itemQuantity long, hits_item_itemRevenue long,"
        " hits_transaction_transactionRevenue long, hits_transaction_transactionId string,"
        " hits_page_pageTitle string, hits_page_searchKeyword string, hits_page_pagePathLevel1 string"
    ),
)

RECORDS = {r.table: r for r in (SESSIONS, PRODUCTS, TRANSACTIONS)}

SESSION_RAW_SCHEMA = T.StructType(SESSIONS.spark_schema().fields[:-1])


def record_for(table: str) -> Record:
    """Look up a declared record by table name; an unknown name raises."""
    try:
        return RECORDS[table]
    except KeyError:
        raise KeyError(f"no declared schema for table {table!r}; known: {sorted(RECORDS)}") from None


def fit(value: Column, data_type: T.DataType, field: str) -> Column:
    """Cast ``value`` to ``data_type``; a non-null value that does not fit fails the query."""
    cast = value.try_cast(data_type)
    return F.when(value.isNotNull() & cast.isNull(), F.raise_error(
        F.concat(F.lit(f"value does not fit {field} {data_type.simpleString()}: "), value.cast("string"))
    )).otherwise(cast)


def conform(df: DataFrame, table: str, form: str = "table") -> DataFrame:
    """Hold ``df`` to the declared schema of ``table``.

    Output columns are the declared fields in declared order, matched to input
    columns ignoring case.  A missing field is NULL, extra input columns are
    dropped and every value is cast to its field type; a value that does not
    fit fails the job rather than turning NULL.  ``form`` is ``"table"`` or
    ``"file"`` (the narrower Avro file types).
    """
    record = record_for(table)
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for field in record.spark_schema(form).fields:
        source = by_lower.get(field.name.lower())
        if source is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif df.schema[source].dataType == field.dataType:
            cols.append(F.col(f"`{source}`").alias(field.name))
        else:
            cols.append(fit(F.col(f"`{source}`"), field.dataType, field.name).alias(field.name))
    return df.select(cols)
