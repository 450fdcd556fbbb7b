"""Builders of small made-up inputs for the tests.

Every payload, id and amount here is invented for the tests; none comes from
a real shop.
"""

import datetime as dt
import json

from eventmarts import schemas

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC) if "+" not in text else dt.datetime.fromisoformat(text)


def event(event_id, user, time, event_type="purchase", amount=None, country=None, session="s1",
          product="prod_1", query=None, **extra):
    payload = {
        "event_id": event_id, "event_time": time, "event_type": event_type, "user_id": user,
        "session_id": session, "product_id": product, "search_query": query, "amount": amount,
        "country": country,
    }
    payload.update(extra)
    return payload


def bronze(spark, payloads, run_id="r1", start_offset=0, arrival="2024-03-05T00:00:00"):
    """Bronze rows, one per payload (a dict is serialized, a str kept as is)."""
    rows = []
    for i, p in enumerate(payloads):
        text = p if (p is None or isinstance(p, str)) else json.dumps(p)
        rows.append((run_id, "raw-events", 0, start_offset + i, ts(arrival), None, text))
    return spark.createDataFrame(rows, schemas.BRONZE_SCHEMA)


def bronze_at(spark, items, run_id="r1"):
    """Bronze rows from (partition, offset, arrival, payload) tuples."""
    rows = []
    for part, off, arrival, p in items:
        text = p if (p is None or isinstance(p, str)) else json.dumps(p)
        rows.append((run_id, "raw-events", part, off, ts(arrival), None, text))
    return spark.createDataFrame(rows, schemas.BRONZE_SCHEMA)
