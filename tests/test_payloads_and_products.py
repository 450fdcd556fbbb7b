"""Payload fields, products bought together and stream delays against plain Python."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from eventmarts import schemas
from eventmarts.operators import clean, payload_schema, related_products, stream_latency
from eventmarts.sources import tables
from tests.rows import bronze_at


def test_field_names_and_types_of_payloads(spark):
    # Payloads made up for the test, one of them broken on purpose.
    items = [
        (0, 1, "2024-03-05T00:00:02", '{"event_id":"e1","amount":1.5,"x":null,"x":"again","x":"twice"}'),
        (0, 2, "2024-03-05T00:00:01", ' { "x" : {"inner":1,"inner":2} , "\\u0065vent_id":"e2", "amount":"1.5", "Amount":true } '),
        (0, 3, "2024-03-05T00:00:03", '{"list":[{"a":1}],"big":123456789012345678901234567890,"é ":1e999,"":0}'),
        (0, 3, "2024-03-05T00:00:03", '{"list":[{"a":1}],"big":123456789012345678901234567890,"é ":1e999,"":0}'),
        (0, 4, "2024-03-05T00:00:04", '{"lost":1'), (0, 5, "2024-03-05T00:00:05", None), (0, 6, "2024-03-05T00:00:06", "{}"),
    ]
    found = payload_schema.payload_schema_drift(clean.parse_events(bronze_at(spark, items)))
    rows = {(r.field_name, r.json_type): (r.declared, r.messages, r.share, r.first_seen.second, r.last_seen.second)
            for r in found.collect()}
    assert rows == {
        ("event_id", "string"): (True, 2, 0.4, 1, 2), ("amount", "number"): (True, 1, 0.2, 2, 2),
        ("amount", "string"): (True, 1, 0.2, 1, 1), ("Amount", "boolean"): (False, 1, 0.2, 1, 1),
        ("x", "null"): (False, 1, 0.2, 2, 2), ("x", "string"): (False, 1, 0.2, 2, 2), ("x", "object"): (False, 1, 0.2, 1, 1),
        ("list", "array"): (False, 2, 0.4, 3, 3), ("big", "number"): (False, 2, 0.4, 3, 3),
        ("é ", "number"): (False, 2, 0.4, 3, 3), ("", "number"): (False, 2, 0.4, 3, 3),
    }


@pytest.mark.parametrize("basket", [3, 64])
def test_common_buyers_equal_brute_force_with_a_heavy_buyer(spark, basket):
    rng = random.Random(1)
    rows = [("bot", f"prod_{i}") for i in range(150)]
    rows += [(f"u{rng.randrange(60)}", f"prod_{int(rng.expovariate(0.05))}") for _ in range(900)] + [("", "prod_1"), ("u1", None)]
    events = spark.createDataFrame([(*r, "purchase") for r in rows] + [("u1", "prod_9", "view")],
                                   "user_id string, product_id string, event_type string")
    buyers = defaultdict(set)
    for user, product in rows:
        if product:
            buyers[product].add(user)
    expected = set()
    for product, own in buyers.items():
        others = [(-len(own & theirs), other) for other, theirs in buyers.items() if other != product and own & theirs]
        expected |= {(product, rank, other, -n, len(own), -n / len(own)) for rank, (n, other) in enumerate(sorted(others)[:7], 1)}
    got = [tuple(r) for r in related_products.products_bought_together(events, 7, basket).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_pairs_of_products_are_dealt_to_tasks_by_their_number(spark):
    bought = spark.range(40 * 30).select((F.col("id") % 40).cast("string").alias("user_id"), (F.col("id") / 40).cast("int").cast("string").alias("product_id"))
    pairs = related_products.common_buyers(bought, basket=8, pairs_per_task=1000)
    # 40 users with 435 pairs each.
    assert ", 18), REPARTITION_BY_NUM" in pairs._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in pairs.groupBy("common_buyers").count().collect()] == [(40, 435)]


@pytest.mark.parametrize("width", [None, 16])
def test_stream_delays_equal_brute_force(spark, sf0001, width):
    records = tables.read_topic_records(spark, sf0001)
    commits = tables.read_stream_commits(spark, sf0001)
    late = dt.datetime(2024, 4, 9, tzinfo=dt.timezone.utc)
    # Made up for the test: a batch without records and one that read a range in two overlapping parts.
    more = [(900, "raw-events", 0, -9, -5, late), (901, "raw-events", 1, 0, 10**12, late), (901, "raw-events", 1, 5, 99, late)]
    commits = commits.unionByName(spark.createDataFrame(more, schemas.STREAM_COMMIT_SCHEMA))
    log, topic = commits.collect(), records.select("topic", "partition", "offset", F.unix_micros("timestamp").alias("us")).collect()
    expected = {}
    for batch in {r.batch_id for r in log}:
        own = [r for r in log if r.batch_id == batch]
        done = max(r.committed_at for r in own)
        waits = [done.timestamp() - t.us / 1e6 for t in topic if any(
            (t.topic, t.partition) == (r.topic, r.partition) and r.first_offset <= t.offset <= r.last_offset for r in own)]
        expected[batch] = (done, len(waits), sum(waits) / len(waits) if waits else None, max(waits, default=None))
    got = {r.batch_id: tuple(r)[1:] for r in stream_latency.stream_latency_report(records, commits, width).collect()}
    assert got.keys() == expected.keys()
    for batch, values in expected.items():
        assert got[batch][:2] == values[:2] and got[batch][2:] == pytest.approx(values[2:], abs=1e-4), batch
