"""Declared schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

# Raw shop event log, as loaded into the warehouse.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("category_code", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("user_session", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

# Columns the jobs need from an event table; the rest is optional.
REQUIRED_EVENT_COLUMNS = [
    "user_id",
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
]

# Cleaned events: the event day is added next to the original timestamp.
CLEAN_EVENT_COLUMNS = [
    "user_id",
    "event_date",
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_session",
    "loaded_at",
]

# Per-user metrics table (the output of the metrics job).
USER_METRICS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("purchase", T.LongType()),
        T.StructField("view", T.LongType()),
        T.StructField("cart", T.LongType()),
        T.StructField("total_spent", T.DoubleType()),
        T.StructField("avg_purchase_price", T.DoubleType()),
        T.StructField("last_purchase_date", T.DateType()),
        T.StructField("unique_categories", T.LongType()),
        T.StructField("unique_brands", T.LongType()),
        T.StructField("conversion_rate", T.DoubleType()),
    ]
)
USER_METRICS_COLUMNS = USER_METRICS_SCHEMA.fieldNames()

# The same metrics as written to delimited text: the date is free text.
METRICS_EXPORT_SCHEMA = T.StructType(
    [
        f if f.name != "last_purchase_date" else T.StructField(f.name, T.StringType())
        for f in USER_METRICS_SCHEMA.fields
    ]
)

# RFM features plus the six behaviour columns carried along for profiling.
RFM_COLUMNS = [
    "user_id",
    "recency",
    "frequency",
    "monetary",
    "avg_purchase_price",
    "view",
    "cart",
    "conversion_rate",
    "unique_brands",
    "unique_categories",
]

# The three features the segmentation models are trained on, in model order.
RFM_FEATURES = ["recency", "frequency", "monetary"]

# The nine behaviour features of the exploratory segmentation.
NINE_FEATURES = [
    "recency",
    "frequency",
    "monetary",
    "avg_purchase_price",
    "view",
    "cart",
    "conversion_rate",
    "unique_brands",
    "unique_categories",
]

# Saved segmentation models: one row per model, one row per centre.
MODEL_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("k", T.IntegerType()),
        T.StructField("features", T.ArrayType(T.StringType())),
        T.StructField("recency_mean", T.DoubleType()),
        T.StructField("recency_std", T.DoubleType()),
        T.StructField("frequency_mean", T.DoubleType()),
        T.StructField("frequency_std", T.DoubleType()),
        T.StructField("monetary_mean", T.DoubleType()),
        T.StructField("monetary_std", T.DoubleType()),
        T.StructField("anchor_date", T.DateType()),
        T.StructField("trained_at", T.TimestampNTZType()),
    ]
)
CENTROID_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.LongType()),
        T.StructField("cluster", T.IntegerType()),
        T.StructField("recency", T.DoubleType()),
        T.StructField("frequency", T.DoubleType()),
        T.StructField("monetary", T.DoubleType()),
    ]
)
