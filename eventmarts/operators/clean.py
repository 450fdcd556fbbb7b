"""Bronze to silver: parse, validate and deduplicate landed messages.

Validation is deliberately narrow: required ids and time must be present and
the type must be one of the funnel steps, spelled exactly. Everything else is
kept as sent. A message that is not one JSON object parses to all NULLs and is
dropped with the rest of the invalid rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmarts import schemas
from eventmarts.functions.time import parse_iso_timestamp, utc_date

_JSON_OPTIONS = {
    # A text "NaN" or "Infinity" amount is text, not a number: NULL.
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "_corrupt_record",
}
_PARSE_SCHEMA = T.StructType(
    list(schemas.PAYLOAD_SCHEMA.fields) + [T.StructField("_corrupt_record", T.StringType())]
)

PAYLOAD_FIELDS = [f.name for f in schemas.PAYLOAD_SCHEMA.fields]
KAFKA_COLUMNS = ["kafka_topic", "kafka_partition", "kafka_offset", "kafka_timestamp"]
SILVER_COLUMNS = [f.name for f in schemas.SILVER_SCHEMA.fields]

# Rejection reasons, in the order they are tested.
REASONS = (
    "not_json", "missing_event_id", "bad_event_time", "bad_event_type",
    "missing_user_id", "missing_session_id",
)


def is_json_object(raw: Column, parsed: Column) -> Column:
    """Whether the text is one JSON object, with nothing but white space around it.

    ``from_json`` flags a row as corrupt both for malformed text and for a
    field of the wrong type, so flagged rows are read once more as names and
    texts, which takes any type and repeated names. The parser stops after the
    first value. As the first element of an array of two, the text must end
    where its object ends; a text that closes the array itself has the same
    length without the second element.
    """
    starts_object = raw.rlike(r"^\s*\{")
    alone = F.json_array_length(F.concat(F.lit("["), raw, F.lit(",0]"))) == 2
    closes_nothing = F.when(
        F.contains(raw, F.lit("]")), F.json_array_length(F.concat(F.lit("["), raw, F.lit("]"))) == 1
    ).otherwise(F.lit(True))
    well_formed = F.when(parsed["_corrupt_record"].isNull(), parsed.isNotNull()).otherwise(
        F.from_json(raw, T.MapType(T.StringType(), T.StringType()), _JSON_OPTIONS).isNotNull()
    )
    return F.coalesce(starts_object & alone & closes_nothing & well_formed, F.lit(False))


def parse_events(bronze: DataFrame) -> DataFrame:
    """Typed payload fields plus Kafka lineage, one row per bronze row.

    Adds ``_is_object`` (the payload is one JSON object); fields of any other
    payload are NULL. ``event_time`` is NULL unless it is ISO-8601 text.
    """
    columns = ["run_id", "topic", "partition", "offset", "kafka_timestamp", "message_key", "raw_json"]
    # The one-element generator keeps the optimizer from pushing filters on
    # parsed fields below the parse, which would then run once per use.
    parsed = F.from_json(F.col("raw_json"), _PARSE_SCHEMA, _JSON_OPTIONS)
    staged = bronze.select(*columns, F.inline(F.transform(F.array(parsed), lambda p: F.struct(
        p.alias("_p"), is_json_object(F.col("raw_json"), p).alias("_is_object"),
        parse_iso_timestamp(p["event_time"]).alias("_time")))))
    fields = [F.when(F.col("_is_object"), F.col("_p")[n]).alias(n) for n in PAYLOAD_FIELDS]
    return staged.select(*columns, "_is_object", *fields, "_time").select(
        *columns, "_is_object", *[c for c in PAYLOAD_FIELDS if c != "event_time"],
        F.col("event_time").alias("event_time_text"),
        F.when(F.col("_is_object"), F.col("_time")).alias("event_time"),
    )


def reject_reason(steps=schemas.STEPS) -> Column:
    """First failed check of a parsed row, NULL when the row is valid."""
    return (
        F.when(~F.col("_is_object"), "not_json")
        .when(F.col("event_id").isNull(), "missing_event_id")
        .when(F.col("event_time").isNull(), "bad_event_time")
        .when(F.col("event_type").isNull() | ~F.col("event_type").isin(*steps), "bad_event_type")
        .when(F.col("user_id").isNull(), "missing_user_id")
        .when(F.col("session_id").isNull(), "missing_session_id")
    )


def is_valid(steps=schemas.STEPS) -> Column:
    """True for a valid parsed row, never NULL."""
    return F.coalesce(
        F.col("event_id").isNotNull()
        & F.col("event_time").isNotNull()
        & F.col("event_type").isin(*steps)
        & F.col("user_id").isNotNull()
        & F.col("session_id").isNotNull(),
        F.lit(False),
    )


def filter_valid_events(parsed: DataFrame, steps=schemas.STEPS) -> DataFrame:
    """Valid parsed rows, with silver column names and ``event_date``."""
    return parsed.where(is_valid(steps)).select(
        "run_id", *PAYLOAD_FIELDS,
        F.col("topic").alias("kafka_topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        "kafka_timestamp",
        utc_date(F.col("event_time")).alias("event_date"),
        "raw_json",
    )


def winner_order() -> list:
    """Copies of one event compete on offset, then arrival time, then partition."""
    return [F.col("kafka_offset"), F.col("kafka_timestamp"), F.col("kafka_partition")]


def dedup_latest(valid: DataFrame, keys=("run_id", "event_id")) -> DataFrame:
    """Keep the winning copy of each event.

    Written as an aggregate rather than a window so that copies are reduced
    map-side before the shuffle; one event id delivered millions of times
    (an empty id, a replay storm) then costs one row per input partition.
    """
    payload = [c for c in SILVER_COLUMNS if c not in keys and c not in KAFKA_COLUMNS]
    ranked = F.struct(
        *winner_order(), F.col("kafka_topic"), *[F.col(c) for c in payload]
    )
    return (
        valid.groupBy(*keys)
        .agg(F.max(ranked).alias("_w"))
        .select(*keys, "_w.*")
        .select(*SILVER_COLUMNS)
    )


def clean_events(bronze: DataFrame, steps=schemas.STEPS) -> DataFrame:
    """Silver rows of every run present in ``bronze``: parse, validate, dedup."""
    return dedup_latest(filter_valid_events(parse_events(bronze), steps))


def quarantine(bronze: DataFrame, steps=schemas.STEPS) -> DataFrame:
    """Every invalid bronze row, unchanged, with the first reason it failed."""
    parsed = parse_events(bronze)
    return parsed.withColumn("reason", reject_reason(steps)).where(
        F.col("reason").isNotNull()
    ).select(*[f.name for f in schemas.QUARANTINE_SCHEMA.fields])
