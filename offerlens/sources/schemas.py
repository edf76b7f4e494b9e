"""Declared schemas of the three raw inputs.

Reading with a declared schema keeps a run from depending on inference: the
catalog's ``duration`` is fractional (``7.0``) and an integer schema would read
it as NULL, and the log's ``value`` payload is kept as JSON text so that key
presence (``offer id`` versus ``offer_id``) survives until it is parsed.
"""

from pyspark.sql import types as T

OFFER_CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType(), True),
        T.StructField("offer_type", T.StringType(), True),
        T.StructField("difficulty", T.LongType(), True),
        T.StructField("reward", T.LongType(), True),
        T.StructField("duration", T.DoubleType(), True),
        T.StructField("channels", T.ArrayType(T.StringType(), True), True),
    ]
)

CUSTOMER_PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType(), True),
        T.StructField("gender", T.StringType(), True),
        T.StructField("age", T.LongType(), True),
        T.StructField("income", T.DoubleType(), True),
        T.StructField("became_member_on", T.LongType(), True),
    ]
)

OFFER_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("person", T.StringType(), True),
        T.StructField("event", T.StringType(), True),
        T.StructField("time", T.LongType(), True),
        T.StructField("value", T.StringType(), True),
        T.StructField("logged_at", T.TimestampType(), True),
    ]
)
