"""Declared schemas and constants shared by every layer.

Every layer is read with an explicit schema: an empty partitioned table cannot
be read back without one, and schema inference would turn a run id such as
``007`` into a number.
"""

from pyspark.sql import types as T

# Funnel steps in funnel order; any other event type is invalid.
STEPS = ("view", "search", "add_to_cart", "purchase")

# Names of the three fraud rules, in the order they are evaluated.
RULE_RAPID = "multiple_purchase_short_time"
RULE_AMOUNT = "high_amount_purchase"
RULE_COUNTRY = "country_changed_purchase"
RULE_NAMES = (RULE_RAPID, RULE_AMOUNT, RULE_COUNTRY)

# Default thresholds of the fraud rules (seconds and currency units).
DEFAULT_MAX_GAP_SEC = 300
DEFAULT_HIGH_GAP_SEC = 120
DEFAULT_AMOUNT_THRESHOLD = 480.0
DEFAULT_HIGH_AMOUNT_THRESHOLD = 480.0

DEFAULT_TOPIC = "raw-events"
SESSION_TIMEOUT_MINUTES = 30


def _fields(spec):
    return T.StructType([T.StructField(n, t, True) for n, t in spec])


S, I, L, D, TS, DT, B, BIN = (
    T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(),
    T.TimestampType(), T.DateType(), T.BooleanType(), T.BinaryType(),
)

# The JSON payload of one event message.
PAYLOAD_SCHEMA = _fields([
    ("event_id", S), ("event_time", S), ("event_type", S), ("user_id", S),
    ("session_id", S), ("product_id", S), ("search_query", S), ("amount", D),
    ("country", S),
])

# A record as a broker serves it to a stream reader.
RECORD_SCHEMA = _fields([
    ("key", BIN), ("value", BIN), ("topic", S), ("partition", I), ("offset", L),
    ("timestamp", TS),
])

# Landed messages, one row per message a run landed.
BRONZE_SCHEMA = _fields([
    ("run_id", S), ("topic", S), ("partition", I), ("offset", L),
    ("kafka_timestamp", TS), ("message_key", S), ("raw_json", S),
])

# Typed, valid, deduplicated events.
SILVER_SCHEMA = _fields([
    ("run_id", S), ("event_id", S), ("event_time", TS), ("event_type", S),
    ("user_id", S), ("session_id", S), ("product_id", S), ("search_query", S),
    ("amount", D), ("country", S), ("kafka_topic", S), ("kafka_partition", I),
    ("kafka_offset", L), ("kafka_timestamp", TS), ("event_date", DT),
])

FUNNEL_SCHEMA = _fields([
    ("run_id", S), ("event_date", DT), ("step_name", S), ("user_count", L),
    ("prev_step_user_count", L), ("conversion_rate_from_prev", D),
])

ALERT_SCHEMA = _fields([
    ("run_id", S), ("alert_id", S), ("event_date", DT), ("event_time", TS),
    ("event_id", S), ("user_id", S), ("session_id", S), ("rule_name", S),
    ("severity", S), ("evidence", S), ("amount", D), ("country", S),
    ("detected_at", TS),
])

QUARANTINE_SCHEMA = _fields([
    ("run_id", S), ("topic", S), ("partition", I), ("offset", L),
    ("kafka_timestamp", TS), ("message_key", S), ("raw_json", S), ("reason", S),
])

RUN_REGISTRY_SCHEMA = _fields([
    ("run_id", S), ("created_at", TS), ("stopped_at", TS), ("status", S),
    ("starting_offsets", S), ("fail_on_data_loss", B), ("in_report", B),
    ("note", S),
])

RULE_PROFILE_SCHEMA = _fields([
    ("profile", S), ("max_gap_sec", I), ("high_gap_sec", I),
    ("amount_threshold", D), ("high_amount_threshold", D), ("country_rule", B),
    ("description", S),
])

CASE_OUTCOME_SCHEMA = _fields([
    ("review_id", L), ("run_id", S), ("event_id", S), ("reviewed_at", TS),
    ("outcome", S), ("reviewer_note", S),
])

# Offsets that each micro-batch of the cleaning stream read, one row per topic partition.
STREAM_COMMIT_SCHEMA = _fields([
    ("batch_id", L), ("topic", S), ("partition", I), ("first_offset", L),
    ("last_offset", L), ("committed_at", TS),
])

# Verdicts that mean the purchase was fraud.
FRAUD_OUTCOMES = ("confirmed_fraud", "chargeback")
