"""Profile of JSON topics without a schema: their fields, with types, counts and times.

Run it before a topic gets a typed table: it shows fields that change their
type, appear late or occur in few records.  Fields are counted within each task
first, so only one row per task, field and type is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.json import with_object
from ..session import run_dir
from ..sources.topics import drop_copies, read_topic, topic_path

JSON_TOPICS = ("page_views", "bank_transactions", "trx_events")


def json_type(kind: Column, name: Column, text: Column) -> Column:
    """The JSON type of field ``name`` of the object in ``text``, whose VARIANT has the SQL type ``kind``.

    A VARIANT drops trailing zeros and keeps very long numbers as doubles. Only
    for such numbers is the text read again, to see how the number is written.
    """
    fields = F.map_entries(F.from_json(text, "map<string, string>"))
    written = F.element_at(F.filter(fields, lambda f: f["key"] == name), -1)["value"]  # the last of a repeated name
    whole = F.when(written.rlike(r"^-?[0-9]+$"), "integer").otherwise("decimal")
    return (F.when(kind == "STRING", "string").when(kind == "BIGINT", "integer").when(kind == "BOOLEAN", "boolean")
            .when(kind == "VOID", "null").when(kind.startswith("OBJECT"), "object")
            .when(kind.startswith("ARRAY"), "array")
            .when((kind == "DOUBLE") | kind.endswith(",0)"), whole).otherwise("decimal"))


def field_profile(records: DataFrame) -> DataFrame:
    """One row per table, top-level field and JSON type of ``records`` (table, value, timestamp).

    Columns: table, field, type, records, objects, first_ts, last_ts. ``objects``
    counts the table's records that are one JSON object in valid UTF-8; all
    others are left out. Of a repeated field name the last one counts.
    """
    text = F.col("value").cast("string")
    rows = records.where(F.is_valid_utf8(text)).select("table", text.alias("_text"), "timestamp")
    rows = with_object(rows, "_text", "_object")
    rows = rows.withColumn("_object", F.variant_get("_object", "$[0]", "variant"))
    # Texts that are no object stay as rows without a field: a filter here would parse all texts once more.
    # The outer join keeps objects without fields too. Position 0 or null marks each object once.
    fields = rows.lateralJoin(records.sparkSession.tvf.variant_explode_outer(F.col("_object").outer()))
    fields = fields.select("table", "key", "timestamp", "_text", F.schema_of_variant("value").alias("_kind"),
                           (F.col("_object").isNotNull() & (F.coalesce("pos", F.lit(0)) == 0)).alias("_first"))
    counted = (fields.select("table", F.col("key").alias("field"), "timestamp", "_first",
                             json_type(F.col("_kind"), F.col("key"), F.col("_text")).alias("type"))
               .groupBy("table", "field", "type")
               .agg(F.count(F.lit(1)).alias("records"), F.count_if("_first").alias("_objects"),
                    F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts")))
    path = run_dir(records.sparkSession, "field-profile")  # read twice below
    counted.write.parquet(path)
    counted = records.sparkSession.read.schema(counted.schema).parquet(path)
    objects = counted.groupBy("table").agg(F.sum("_objects").alias("objects"))
    return counted.where(F.col("field").isNotNull()).join(objects, "table").select(
        "table", "field", "type", "records", "objects", "first_ts", "last_ts")


def json_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fields of the page views, bank transactions and transaction events."""
    out = None
    for topic in JSON_TOPICS:
        records = drop_copies(read_topic(spark, topic_path(data_dir, topic)).drop("key"))
        records = records.select(F.lit(topic).alias("table"), "value", "timestamp")
        out = records if out is None else out.unionByName(records)
    return field_profile(out)
