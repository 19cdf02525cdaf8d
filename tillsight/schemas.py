"""Declared schemas of the input tables (nothing is inferred on read)."""

from pyspark.sql import types as T

INVOICE_LINES = T.StructType([
    T.StructField("invoice", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("invoice_date", T.TimestampNTZType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

SHEET_ROWS = T.StructType([
    T.StructField("workbook", T.StringType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("row_number", T.LongType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])

_OMNI_FIELDS = [
    T.StructField("order_channel", T.StringType()),
    T.StructField("last_order_channel", T.StringType()),
    T.StructField("first_order_date", T.StringType()),
    T.StructField("last_order_date", T.StringType()),
    T.StructField("last_order_date_online", T.StringType()),
    T.StructField("last_order_date_offline", T.StringType()),
    T.StructField("order_num_total_ever_online", T.DoubleType()),
    T.StructField("order_num_total_ever_offline", T.DoubleType()),
    T.StructField("customer_value_total_ever_offline", T.DoubleType()),
    T.StructField("customer_value_total_ever_online", T.DoubleType()),
    T.StructField("interested_in_categories_12", T.StringType()),
]

OMNI_CUSTOMERS = T.StructType([T.StructField("master_id", T.StringType()), *_OMNI_FIELDS])

OMNI_UPDATES = T.StructType([
    T.StructField("master_id", T.StringType()),
    T.StructField("extracted_at", T.TimestampNTZType()),
    T.StructField("change", T.StringType()),
    *_OMNI_FIELDS,
])

# The four per-channel measures of the omnichannel summary.
OMNI_ORDER_COLUMNS = ["order_num_total_ever_online", "order_num_total_ever_offline"]
OMNI_VALUE_COLUMNS = ["customer_value_total_ever_offline", "customer_value_total_ever_online"]
OMNI_MEASURES = [
    "order_num_total_ever_online",
    "order_num_total_ever_offline",
    "customer_value_total_ever_offline",
    "customer_value_total_ever_online",
]

SCHEMAS = {
    "invoice_lines": INVOICE_LINES,
    "sheet_rows": SHEET_ROWS,
    "omni_customers": OMNI_CUSTOMERS,
    "omni_updates": OMNI_UPDATES,
}
