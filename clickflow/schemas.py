"""Declared schemas.  Nothing in the warehouse infers a schema from data."""

from pyspark.sql import types as T

# The raw frame every topic source yields: message text plus its position.
RAW_TOPIC = T.StructType(
    [
        T.StructField("value", T.StringType()),
        T.StructField("src_part", T.IntegerType()),
        T.StructField("seq", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_TOPIC.fields]

# Positional columns carried along by parsed records.
POSITION_COLUMNS = ["src_part", "seq", "arrival_ts"]

ACTION_COLUMNS = ["user_id", "article_id", "action"] + POSITION_COLUMNS
EXPERIMENT_COLUMNS = ["user_id", "domain_name", "experiment_name"] + POSITION_COLUMNS

CLICK_PV = T.StructType(
    [T.StructField("userid", T.StringType()), T.StructField("cnt", T.LongType())]
)
USER_ACTION = T.StructType(
    [
        T.StructField("row_key", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("cell_ts", T.TimestampType()),
    ]
)
FACT_COLUMNS = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("type_name", T.StringType()),
        T.StructField("is_key", T.BooleanType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("nullable", T.BooleanType()),
    ]
)
ROSTER = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("sex", T.StringType()),
        T.StructField("age", T.IntegerType()),
    ]
)
