"""What payloads really carry: field names and value types read from the JSON itself."""

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmarts.operators.clean import PAYLOAD_FIELDS

_COUNTED = "run_id string, field_name string, json_type string, messages long, first_seen long, last_seen long"
_TYPES = {str: "string", bool: "boolean", type(None): "null", list: "array", dict: "object", float: "number"}


class _Fields(list):
    """Name and value of every field of one object, repeated names included."""


def _number(text: str) -> float:
    return 0.0


# Numbers only need their type, and however long ones are read at once.
_DECODER = json.JSONDecoder(object_pairs_hook=_Fields, parse_int=_number, parse_float=_number)


def field_types(text: str) -> set:
    """Pairs of field name and type at the top level of a text that is one JSON object."""
    fields = _DECODER.decode(text)
    return {(name, "object" if isinstance(value, _Fields) else _TYPES[type(value)]) for name, value in fields}


def payload_schema_drift(parsed: DataFrame) -> DataFrame:
    """Messages of each run per field name and value type, with their share and first and last arrival.

    ``parsed`` is what ``clean.parse_events`` returns; payloads that are not
    one JSON object are left out. Counts are summed per batch of messages
    before they are shuffled, so a run of any size sends little.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = {}
            for run_id, time, text in zip(*(column.to_pylist() for column in batch.columns)):
                # The pair without a name counts the run's messages.
                for name, kind in field_types(text) | {(None, None)}:
                    known = seen.setdefault((run_id, name, kind), [0, time, time])
                    known[0] += 1
                    known[1], known[2] = min(known[1], time), max(known[2], time)
            rows = [(run, name and name.encode("utf-8", "replace").decode(), kind, *known)
                    for (run, name, kind), known in seen.items()]
            columns = list(zip(*rows)) or [()] * 6
            types = [pa.string()] * 3 + [pa.int64()] * 3
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                ["run_id", "field_name", "json_type", "messages", "first_seen", "last_seen"])

    objects = parsed.where("_is_object").select("run_id", F.unix_micros("kafka_timestamp").alias("time"), "raw_json")
    counted = objects.mapInArrow(count, _COUNTED).groupBy("run_id", "field_name", "json_type").agg(
        F.sum("messages").alias("messages"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
    # One row per field and run: the few totals are found among them instead of in a second pass.
    total = F.max(F.when(F.col("json_type").isNull(), F.col("messages")))
    totals = counted.groupBy("run_id").agg(total.alias("_objects"))
    return counted.where("json_type is not null").join(totals, "run_id").select(
        "run_id", "field_name", "json_type", F.col("field_name").isin(PAYLOAD_FIELDS).alias("declared"), "messages",
        (F.col("messages") / F.col("_objects")).alias("share"),
        F.timestamp_micros("first_seen").alias("first_seen"), F.timestamp_micros("last_seen").alias("last_seen"))
