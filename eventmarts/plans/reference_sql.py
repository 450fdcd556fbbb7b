"""Reference SQL for DuckDB, an independent statement of what the jobs return.

Each constant is a complete query over the input tables registered as views
under their own names (``raw_events``, ``run_registry``, ``rule_profiles``,
``case_outcomes``). The tests run them next to the Spark jobs and compare the
results. They are written for clarity, not speed, and share the silver
definition through ``SILVER_CTE``.
"""

# Silver: JSON object check, typed fields, ISO time, validity, winner per event.
SILVER_CTE = r"""
parsed AS (
  SELECT r.*,
    coalesce(try(json_valid(raw_json)), false)
      AND try(json_type(raw_json::JSON)) = 'OBJECT' AS is_object
  FROM raw_events r
),
fields AS (
  SELECT run_id, topic, "partition", "offset", kafka_timestamp, message_key, raw_json, is_object,
    CASE WHEN is_object THEN json_extract_string(raw_json, '$.event_id') END AS event_id,
    CASE WHEN is_object THEN json_extract_string(raw_json, '$.event_time') END AS event_time_text,
    CASE WHEN is_object THEN json_extract_string(raw_json, '$.event_type') END AS event_type,
    CASE WHEN is_object THEN json_extract_string(raw_json, '$.user_id') END AS user_id,
    CASE WHEN is_object THEN json_extract_string(raw_json, '$.session_id') END AS session_id,
    CASE WHEN is_object THEN json_extract_string(raw_json, '$.product_id') END AS product_id,
    CASE WHEN is_object THEN json_extract_string(raw_json, '$.search_query') END AS search_query,
    CASE WHEN is_object AND json_type(raw_json, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
         THEN json_extract(raw_json, '$.amount')::DOUBLE END AS amount,
    CASE WHEN is_object THEN json_extract_string(raw_json, '$.country') END AS country
  FROM parsed
),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(event_time_text,
           '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
         THEN try_cast(CASE WHEN regexp_matches(event_time_text, '(Z|[+-]\d{2}:\d{2})$')
                            THEN event_time_text ELSE event_time_text || 'Z' END AS TIMESTAMPTZ)
    END AS event_time
  FROM fields
),
checked AS (
  SELECT *,
    CASE WHEN NOT is_object THEN 'not_json'
         WHEN event_id IS NULL THEN 'missing_event_id'
         WHEN event_time IS NULL THEN 'bad_event_time'
         WHEN event_type IS NULL OR event_type NOT IN ('view', 'search', 'add_to_cart', 'purchase')
           THEN 'bad_event_type'
         WHEN user_id IS NULL THEN 'missing_user_id'
         WHEN session_id IS NULL THEN 'missing_session_id'
    END AS reason
  FROM typed
),
valid AS (
  SELECT * FROM checked WHERE reason IS NULL
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY run_id, event_id
    ORDER BY "offset" DESC, kafka_timestamp DESC, "partition" DESC) AS rn
  FROM valid
),
silver AS (
  SELECT run_id, event_id, event_time, event_type, user_id, session_id, product_id,
    search_query, amount, country, topic AS kafka_topic, "partition" AS kafka_partition,
    "offset" AS kafka_offset, kafka_timestamp,
    (event_time AT TIME ZONE 'UTC')::DATE AS event_date
  FROM ranked WHERE rn = 1
)"""

SILVER_BUILD = "WITH " + SILVER_CTE + "\nSELECT * FROM silver"

_STEP_INDEX = (
    "CASE step_name WHEN 'view' THEN 1 WHEN 'search' THEN 2 "
    "WHEN 'add_to_cart' THEN 3 WHEN 'purchase' THEN 4 END"
)

FUNNEL_CTE = SILVER_CTE + f""",
step_users AS (
  SELECT run_id, event_date, event_type AS step_name, count(DISTINCT user_id) AS user_count
  FROM silver GROUP BY ALL
),
indexed AS (SELECT *, {_STEP_INDEX} AS idx FROM step_users),
funnel AS (
  SELECT a.run_id, a.event_date, a.step_name, a.user_count,
    b.user_count AS prev_step_user_count,
    round((a.user_count::DOUBLE / b.user_count) * 100, 2) AS conversion_rate_from_prev
  FROM indexed a LEFT JOIN indexed b
    ON a.run_id = b.run_id AND a.event_date = b.event_date AND b.idx = a.idx - 1
)"""

FUNNEL_MART_BUILD = "WITH " + FUNNEL_CTE + "\nSELECT * FROM funnel"

# Fraud: previous purchase per run and user, three rules, alert id.
_UTC_TEXT = (
    "strftime(event_time AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || "
    "CASE WHEN epoch_us(event_time) % 1000000 = 0 THEN '' ELSE '.' || "
    "rtrim(lpad((epoch_us(event_time) % 1000000)::VARCHAR, 6, '0'), '0') END"
)


def history_cte(max_gap: int = 300) -> str:
    return SILVER_CTE + """,
history AS (
  SELECT *,
    lag(event_time) OVER w AS prev_event_time,
    lag(country) OVER w AS prev_country,
    (epoch_us(event_time) // 1000000) - (epoch_us(lag(event_time) OVER w) // 1000000) AS gap_sec
  FROM silver WHERE event_type = 'purchase'
  WINDOW w AS (PARTITION BY run_id, user_id ORDER BY event_time, event_id)
)"""


def alerts_cte(max_gap=300, high_gap=120, threshold=480.0, high_threshold=480.0, country=True) -> str:
    country_branch = """
  UNION ALL
  SELECT *, 'country_changed_purchase' AS rule_name, 'high' AS severity,
    'prev_country=' || prev_country || ' current_country=' || country AS evidence
  FROM history
  WHERE country IS NOT NULL AND prev_country IS NOT NULL AND country <> prev_country""" if country else ""
    return history_cte() + f""",
hits AS (
  SELECT *, 'multiple_purchase_short_time' AS rule_name,
    CASE WHEN gap_sec <= {high_gap} THEN 'high' ELSE 'medium' END AS severity,
    'previous_purchase_gap_sec=' || gap_sec AS evidence
  FROM history WHERE prev_event_time IS NOT NULL AND gap_sec <= {max_gap}
  UNION ALL
  SELECT *, 'high_amount_purchase' AS rule_name,
    CASE WHEN amount >= {float(high_threshold)} THEN 'high' ELSE 'medium' END AS severity,
    printf('amount=%.2f threshold=%.2f', amount, {float(threshold)}::DOUBLE) AS evidence
  FROM history WHERE amount >= {float(threshold)}{country_branch}
),
alerts AS (
  SELECT run_id,
    sha256(event_id || '||' || rule_name || '||' || ({_UTC_TEXT})) AS alert_id,
    event_date, event_time, event_id, user_id, session_id, rule_name, severity, evidence,
    amount, country
  FROM hits
)"""


FRAUD_MART_BUILD = "WITH " + alerts_cte() + "\nSELECT * FROM alerts"


VALIDATION_QUARANTINE = "WITH " + SILVER_CTE + """
SELECT run_id, topic, "partition", "offset", kafka_timestamp, message_key, raw_json, reason
FROM checked WHERE reason IS NOT NULL"""

DATA_QUALITY_SUMMARY = "WITH " + SILVER_CTE + """,
landed AS (
  SELECT run_id, (kafka_timestamp AT TIME ZONE 'UTC')::DATE AS arrival_date,
    count(*) AS landed_rows,
    count(DISTINCT topic || '|' || "partition" || '|' || "offset") AS distinct_messages,
    count(*) FILTER (WHERE reason IS NOT NULL) AS invalid_rows
  FROM checked GROUP BY ALL
),
kept AS (
  SELECT run_id, (kafka_timestamp AT TIME ZONE 'UTC')::DATE AS arrival_date, count(*) AS n
  FROM silver GROUP BY ALL
)
SELECT l.run_id, l.arrival_date, landed_rows, distinct_messages, invalid_rows,
  landed_rows - invalid_rows AS valid_rows, coalesce(n, 0) AS clean_rows,
  landed_rows - invalid_rows - coalesce(n, 0) AS duplicate_rows
FROM landed l LEFT JOIN kept k USING (run_id, arrival_date)"""

DUPLICATE_DELIVERY_REPORT = "WITH " + SILVER_CTE + """
SELECT run_id, event_id, count(*) AS copies,
  count(DISTINCT "partition" || '|' || "offset") AS distinct_offsets,
  count(DISTINCT raw_json) AS distinct_payloads,
  min(kafka_timestamp) AS first_kafka_timestamp, max(kafka_timestamp) AS last_kafka_timestamp,
  arg_max("offset", ("offset", kafka_timestamp, "partition")) AS winning_offset
FROM valid GROUP BY run_id, event_id HAVING count(*) > 1"""

OFFSET_GAP_AUDIT = """
WITH present AS (
  SELECT run_id, topic, "partition", "offset", max(kafka_timestamp) AS ts
  FROM raw_events GROUP BY ALL
),
seq AS (
  SELECT *, lag("offset") OVER w AS prev_offset, lag(ts) OVER w AS prev_ts
  FROM present WINDOW w AS (PARTITION BY run_id, topic, "partition" ORDER BY "offset")
)
SELECT run_id, topic, "partition", prev_offset + 1 AS gap_start, "offset" - 1 AS gap_end,
  "offset" - prev_offset - 1 AS missing_count, prev_ts AS before_timestamp
FROM seq WHERE "offset" - prev_offset > 1"""

LATE_EVENT_REPORT = "WITH " + SILVER_CTE + """
SELECT run_id, event_date, count(*) AS events,
  count(*) FILTER (WHERE epoch_us(kafka_timestamp) >= (epoch_us((event_date + 1)::TIMESTAMP))) AS late_events,
  max((epoch_us(kafka_timestamp) - epoch_us(event_time)) / 1e6) AS max_delay_sec,
  count(*) FILTER (WHERE epoch_us(kafka_timestamp) >= (epoch_us((event_date + 1)::TIMESTAMP)))::DOUBLE
    / count(*) AS late_share
FROM silver GROUP BY ALL"""

PARTITION_SKEW_REPORT = """
WITH per_key AS (
  SELECT run_id, "partition", message_key, count(*) AS n FROM raw_events GROUP BY ALL
),
per_part AS (
  SELECT run_id, "partition", sum(n) AS messages, count(message_key) AS distinct_keys,
    coalesce(sum(n) FILTER (WHERE message_key IS NULL), 0) AS null_key_messages,
    arg_min(message_key, (-n, message_key)) FILTER (WHERE message_key IS NOT NULL) AS top_key,
    coalesce(max(n) FILTER (WHERE message_key IS NOT NULL), 0) AS top_key_messages
  FROM per_key GROUP BY ALL
)
SELECT run_id, "partition", messages::BIGINT AS messages,
  messages / sum(messages) OVER (PARTITION BY run_id) AS partition_share,
  distinct_keys, null_key_messages::BIGINT AS null_key_messages, top_key,
  top_key_messages, top_key_messages / messages AS top_key_share
FROM per_part"""

RUN_INVENTORY = "WITH " + SILVER_CTE + """,
runs AS (SELECT run_id FROM run_registry UNION SELECT run_id FROM raw_events),
landed AS (SELECT run_id, count(*) AS n FROM raw_events GROUP BY ALL),
cleaned AS (
  SELECT run_id, count(*) AS n, min(event_date) AS first_event_date, max(event_date) AS last_event_date
  FROM silver GROUP BY ALL
)
SELECT r.run_id, g.run_id IS NOT NULL AS registered, g.status, g.created_at, g.in_report,
  coalesce(l.n, 0) AS landed_rows, coalesce(c.n, 0) AS clean_rows,
  c.first_event_date, c.last_event_date
FROM runs r LEFT JOIN run_registry g USING (run_id) LEFT JOIN landed l USING (run_id)
  LEFT JOIN cleaned c USING (run_id)"""

SILVER_ROW_COUNTS = "WITH " + SILVER_CTE + """
SELECT run_id, event_date, count(*) AS clean_rows,
  sum(count(*)) OVER (PARTITION BY run_id)::BIGINT AS run_clean_rows
FROM silver GROUP BY run_id, event_date"""

BRONZE_TAIL = """
SELECT run_id, topic, "partition", "offset", kafka_timestamp, message_key, raw_json
FROM raw_events
QUALIFY row_number() OVER (PARTITION BY run_id
  ORDER BY kafka_timestamp DESC, "offset" DESC, "partition" DESC) <= 20"""

LATEST_FUNNEL_REPORT = "WITH " + FUNNEL_CTE + """
SELECT run_id, event_date, step_name, user_count, prev_step_user_count, conversion_rate_from_prev
FROM funnel QUALIFY event_date = max(event_date) OVER (PARTITION BY run_id)"""

FUNNEL_MART_PREVIEW = "WITH " + FUNNEL_CTE + """
SELECT *, count(*) OVER (PARTITION BY run_id) AS mart_rows FROM funnel
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY event_date, step_name) <= 50"""

_ALERTS = alerts_cte()

ALERT_MART_PREVIEW = "WITH " + _ALERTS + """
SELECT *, count(*) OVER (PARTITION BY run_id) AS mart_rows FROM alerts
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY event_date, event_time, event_id, rule_name) <= 50"""

_RULE_MEASURES = """count(*) AS alert_count, count(DISTINCT event_id) AS purchase_events,
  count(DISTINCT user_id) AS users"""
_AMOUNT = "round(sum(coalesce(amount, 0)), 2) AS total_amount"

LATEST_RULE_SUMMARY = "WITH " + _ALERTS + f""",
latest AS (SELECT * FROM alerts QUALIFY event_date = max(event_date) OVER (PARTITION BY run_id))
SELECT run_id, event_date, rule_name, {_RULE_MEASURES}, {_AMOUNT} FROM latest GROUP BY ALL"""

LATEST_RULE_VOLUME = "WITH " + _ALERTS + f""",
latest AS (SELECT * FROM alerts QUALIFY event_date = max(event_date) OVER (PARTITION BY run_id))
SELECT run_id, event_date, rule_name, {_RULE_MEASURES} FROM latest GROUP BY ALL"""

_SCORES = """count(*) AS alert_count, count(DISTINCT rule_name) AS rule_diversity,
  sum(CASE WHEN severity = 'high' THEN 2 ELSE 1 END)::BIGINT AS severity_score,
  round(sum(coalesce(amount, 0)), 2) AS total_amount"""

USER_RISK_SCORES = "WITH " + _ALERTS + f"""
SELECT run_id, event_date, user_id, {_SCORES} FROM alerts GROUP BY ALL"""

LATEST_TOP_SUSPICIOUS_USERS = "WITH " + _ALERTS + f""",
latest AS (SELECT * FROM alerts QUALIFY event_date = max(event_date) OVER (PARTITION BY run_id)),
scores AS (SELECT run_id, event_date, user_id, {_SCORES} FROM latest GROUP BY ALL)
SELECT run_id, event_date, dense_rank() OVER (PARTITION BY run_id, event_date
    ORDER BY severity_score DESC, alert_count DESC, total_amount DESC) AS risk_rank,
  user_id, alert_count, rule_diversity, severity_score, total_amount
FROM scores QUALIFY risk_rank <= 5"""

USER_RISK_ROLLING_7D = "WITH " + _ALERTS + f""",
scores AS (SELECT run_id, event_date, user_id, {_SCORES} FROM alerts GROUP BY ALL)
SELECT a.run_id, a.user_id, a.event_date, sum(b.alert_count)::BIGINT AS alerts_7d,
  sum(b.severity_score)::BIGINT AS score_7d, count(*) AS days_with_alerts_7d
FROM scores a JOIN scores b ON a.run_id = b.run_id AND a.user_id = b.user_id
  AND b.event_date BETWEEN a.event_date - 6 AND a.event_date
GROUP BY ALL"""

ALERT_COVERAGE = "WITH " + _ALERTS + """,
bought AS (
  SELECT * FROM silver WHERE event_type = 'purchase'
  QUALIFY event_date = max(event_date) OVER (PARTITION BY run_id)
),
p AS (
  SELECT run_id, event_date, count(*) AS purchase_count, count(DISTINCT user_id) AS purchase_users,
    round(sum(amount), 2) AS total_purchase_amount
  FROM bought GROUP BY ALL
),
a AS (
  SELECT run_id, event_date, count(*) AS alert_count, count(DISTINCT event_id) AS alerted_purchase_count,
    count(DISTINCT user_id) AS alerted_users
  FROM alerts GROUP BY ALL
)
SELECT p.run_id, p.event_date, purchase_count, purchase_users, total_purchase_amount,
  coalesce(alert_count, 0) AS alert_count, coalesce(alerted_purchase_count, 0) AS alerted_purchase_count,
  coalesce(alerted_users, 0) AS alerted_users,
  round(coalesce(alert_count, 0) * 100.0 / purchase_count, 2) AS alert_per_purchase_pct,
  round(coalesce(alerted_purchase_count, 0) * 100.0 / purchase_count, 2) AS alerted_purchase_pct
FROM p LEFT JOIN a USING (run_id, event_date)"""

COUNTRY_CHANGE_TRACE = "WITH " + history_cte() + """,
day AS (SELECT * FROM history QUALIFY event_date = max(event_date) OVER (PARTITION BY run_id))
SELECT run_id, event_date, event_time, user_id, session_id, prev_country,
  country AS current_country, amount
FROM day WHERE prev_country IS NOT NULL AND country IS NOT NULL AND prev_country <> country
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY user_id, event_time, event_id) <= 20"""


def _funnel_by(group_expr: str, group_names: str) -> str:
    return "WITH " + SILVER_CTE + f""",
step_users AS (
  SELECT run_id, {group_expr}, event_type AS step_name, count(DISTINCT user_id) AS user_count
  FROM silver GROUP BY ALL
),
indexed AS (SELECT *, {_STEP_INDEX} AS idx FROM step_users)
SELECT a.*EXCLUDE (idx), b.user_count AS prev_step_user_count,
  round((a.user_count::DOUBLE / b.user_count) * 100, 2) AS conversion_rate_from_prev
FROM indexed a LEFT JOIN indexed b
  ON a.run_id = b.run_id AND {" AND ".join(f"a.{g} IS NOT DISTINCT FROM b.{g}" for g in group_names.split(","))}
  AND b.idx = a.idx - 1"""


FUNNEL_BY_COUNTRY = _funnel_by("event_date, country", "event_date,country")
FUNNEL_WEEKLY = _funnel_by(
    "(event_date - (isodow(event_date) - 1)::INTEGER) AS week_start", "week_start"
)

FRAUD_ALERTS_ALL_PROFILES = "WITH " + history_cte() + f""",
hits AS (
  SELECT p.profile, h.*, 'multiple_purchase_short_time' AS rule_name,
    CASE WHEN gap_sec <= p.high_gap_sec THEN 'high' ELSE 'medium' END AS severity,
    'previous_purchase_gap_sec=' || gap_sec AS evidence
  FROM history h, rule_profiles p WHERE prev_event_time IS NOT NULL AND gap_sec <= p.max_gap_sec
  UNION ALL
  SELECT p.profile, h.*, 'high_amount_purchase',
    CASE WHEN amount >= p.high_amount_threshold THEN 'high' ELSE 'medium' END,
    printf('amount=%.2f threshold=%.2f', amount, p.amount_threshold)
  FROM history h, rule_profiles p WHERE amount >= p.amount_threshold
  UNION ALL
  SELECT p.profile, h.*, 'country_changed_purchase', 'high',
    'prev_country=' || prev_country || ' current_country=' || country
  FROM history h, rule_profiles p
  WHERE p.country_rule AND country IS NOT NULL AND prev_country IS NOT NULL AND country <> prev_country
)
SELECT profile, run_id, sha256(event_id || '||' || rule_name || '||' || ({_UTC_TEXT})) AS alert_id,
  event_date, event_time, event_id, user_id, session_id, rule_name, severity, evidence, amount, country
FROM hits"""

PURCHASE_GAP_DISTRIBUTION = "WITH " + history_cte() + """,
b AS (
  SELECT run_id,
    CASE WHEN prev_event_time IS NULL THEN 'none' WHEN gap_sec < 60 THEN '0-59'
         WHEN gap_sec < 120 THEN '60-119' WHEN gap_sec < 300 THEN '120-299'
         WHEN gap_sec < 600 THEN '300-599' WHEN gap_sec < 3600 THEN '600-3599'
         WHEN gap_sec < 86400 THEN '3600-86399' ELSE '86400+' END AS bucket,
    CASE WHEN prev_event_time IS NULL THEN 0 WHEN gap_sec < 60 THEN 1 WHEN gap_sec < 120 THEN 2
         WHEN gap_sec < 300 THEN 3 WHEN gap_sec < 600 THEN 4 WHEN gap_sec < 3600 THEN 5
         WHEN gap_sec < 86400 THEN 6 ELSE 7 END AS idx
  FROM history
),
c AS (SELECT run_id, bucket, idx, count(*) AS purchases FROM b GROUP BY ALL)
SELECT run_id, bucket, purchases,
  purchases / sum(purchases) OVER (PARTITION BY run_id) AS share,
  sum(CASE WHEN idx > 0 THEN purchases ELSE 0 END) OVER (PARTITION BY run_id ORDER BY idx)
    / sum(purchases) OVER (PARTITION BY run_id) AS cumulative_share
FROM c"""

USER_COUNTRY_HISTORY = "WITH " + history_cte() + """
SELECT run_id, user_id, count(*) AS purchases, count(DISTINCT country) AS countries,
  count(*) FILTER (WHERE country IS NOT NULL AND prev_country IS NOT NULL AND country <> prev_country)
    AS country_changes,
  arg_min_null(country, (event_time, event_id)) AS first_country,
  arg_max_null(country, (event_time, event_id)) AS last_country
FROM history GROUP BY ALL"""

DAILY_SHOP_KPIS = "WITH " + SILVER_CTE + """,
d AS (
  SELECT run_id, event_date, count(*) AS events, count(DISTINCT user_id) AS active_users,
    count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
    count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS buyers,
    sum(amount) FILTER (WHERE event_type = 'purchase') AS rev,
    count(*) FILTER (WHERE event_type = 'purchase' AND amount IS NULL) AS purchases_without_amount
  FROM silver GROUP BY ALL
)
SELECT run_id, event_date, events, active_users, purchases, buyers, round(rev, 2) AS revenue,
  purchases_without_amount,
  round(rev / nullif(purchases - purchases_without_amount, 0), 2) AS avg_order_value
FROM d"""

DAILY_USER_ACTIVITY = "WITH " + SILVER_CTE + """,
firsts AS (SELECT run_id, user_id, min(event_date) AS d FROM silver GROUP BY ALL),
news AS (SELECT run_id, d AS event_date, count(*) AS new_users FROM firsts GROUP BY ALL),
act AS (
  SELECT run_id, event_date, count(DISTINCT user_id) AS active_users,
    count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS buyers
  FROM silver GROUP BY ALL
)
SELECT run_id, event_date, active_users, coalesce(new_users, 0) AS new_users,
  active_users - coalesce(new_users, 0) AS returning_users, buyers
FROM act LEFT JOIN news USING (run_id, event_date)"""

TOP_PRODUCTS_DAILY = "WITH " + SILVER_CTE + """,
p AS (
  SELECT run_id, event_date, product_id,
    count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS buyers,
    count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
    round(sum(amount) FILTER (WHERE event_type = 'purchase'), 2) AS revenue,
    count(DISTINCT user_id) FILTER (WHERE event_type = 'view') AS viewers
  FROM silver WHERE product_id IS NOT NULL GROUP BY ALL HAVING purchases > 0
)
SELECT run_id, event_date, dense_rank() OVER (PARTITION BY run_id, event_date
    ORDER BY buyers DESC, purchases DESC) AS product_rank,
  product_id, buyers, purchases, revenue, viewers
FROM p QUALIFY product_rank <= 10"""

COUNTRY_MIX_DAILY = "WITH " + SILVER_CTE + """,
c AS (
  SELECT run_id, event_date, country, count(*) AS purchases, count(DISTINCT user_id) AS buyers,
    round(sum(amount), 2) AS revenue
  FROM silver WHERE event_type = 'purchase' GROUP BY ALL
)
SELECT *, purchases / sum(purchases) OVER (PARTITION BY run_id, event_date) AS share FROM c"""

TOP_ACTIVE_USERS = "WITH " + SILVER_CTE + """,
u AS (
  SELECT run_id, user_id, count(*) AS events,
    count(*) FILTER (WHERE event_type = 'purchase') AS purchases
  FROM silver GROUP BY ALL
)
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY events DESC, user_id) AS activity_rank,
  user_id, events, purchases, events / sum(events) OVER (PARTITION BY run_id) AS share
FROM u QUALIFY activity_rank <= 10"""

TIME_TO_FIRST_PURCHASE = "WITH " + SILVER_CTE + """,
o AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, user_id ORDER BY event_time, event_id) AS pos
  FROM silver
),
f AS (
  SELECT run_id, user_id, min(event_time) AS first_event_time,
    arg_min(event_time, pos) FILTER (WHERE event_type = 'purchase') AS first_purchase_time,
    min(pos) FILTER (WHERE event_type = 'purchase') - 1 AS events_before_first_purchase
  FROM o GROUP BY ALL
)
SELECT run_id, user_id, first_event_time, first_purchase_time,
  (epoch_us(first_purchase_time) - epoch_us(first_event_time)) / 1e6 AS seconds_to_first_purchase,
  events_before_first_purchase
FROM f WHERE first_purchase_time IS NOT NULL"""

# Sessions: 30-minute inactivity rule per run and user.
SESSIONS_CTE = SILVER_CTE + """,
gaps AS (
  SELECT *, lag(event_time) OVER (PARTITION BY run_id, user_id ORDER BY event_time, event_id) AS prev_t,
    lag(event_type) OVER (PARTITION BY run_id, user_id ORDER BY event_time, event_id) AS prev_type
  FROM silver
),
flagged AS (
  SELECT *, prev_t IS NULL OR epoch_us(event_time) - epoch_us(prev_t) >= 1800000000 AS new_session
  FROM gaps
),
sess AS (
  SELECT *, sum(new_session::INT) OVER (PARTITION BY run_id, user_id ORDER BY event_time, event_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_seq
  FROM flagged
),
sessions AS (SELECT *, user_id || '-' || session_seq AS derived_session_id FROM sess)"""

SESSIONIZE_EVENTS = "WITH " + SESSIONS_CTE + """
SELECT run_id, event_id, user_id, event_time, event_type, session_id, session_seq::BIGINT AS session_seq,
  derived_session_id FROM sessions"""

SUMMARY_CTE = SESSIONS_CTE + """,
summary AS (
  SELECT run_id, derived_session_id, any_value(user_id) AS user_id, min(event_time) AS session_start,
    max(event_time) AS session_end,
    (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1e6 AS duration_sec,
    count(*) AS events,
    count(*) FILTER (WHERE event_type = 'view') AS views,
    count(*) FILTER (WHERE event_type = 'search') AS searches,
    count(*) FILTER (WHERE event_type = 'add_to_cart') AS carts,
    count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
    round(sum(amount) FILTER (WHERE event_type = 'purchase'), 2) AS purchase_amount,
    count(*) FILTER (WHERE event_type = 'purchase') > 0 AS converted
  FROM sessions GROUP BY ALL
)"""

SESSION_SUMMARY = "WITH " + SUMMARY_CTE + "\nSELECT * FROM summary"

SESSION_CONVERSION_DAILY = "WITH " + SUMMARY_CTE + """
SELECT run_id, (session_start AT TIME ZONE 'UTC')::DATE AS session_date, count(*) AS sessions,
  count(*) FILTER (WHERE converted) AS converted_sessions,
  round(count(*) FILTER (WHERE converted) * 100.0 / count(*), 2) AS conversion_pct,
  avg(events) AS avg_events, avg(duration_sec) AS avg_duration_sec
FROM summary GROUP BY ALL"""

SESSION_FUNNEL = "WITH " + SESSIONS_CTE + """,
o AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, derived_session_id ORDER BY event_time, event_id) AS pos
  FROM sessions
),
s0 AS (
  SELECT run_id, derived_session_id, (min(event_time) AT TIME ZONE 'UTC')::DATE AS session_date,
    min(pos) FILTER (WHERE event_type = 'view') AS p1
  FROM o GROUP BY ALL
),
s1 AS (
  SELECT s0.*, (SELECT min(pos) FROM o WHERE o.run_id = s0.run_id AND o.derived_session_id = s0.derived_session_id
      AND o.event_type = 'search' AND o.pos > s0.p1) AS p2 FROM s0
),
s2 AS (
  SELECT s1.*, (SELECT min(pos) FROM o WHERE o.run_id = s1.run_id AND o.derived_session_id = s1.derived_session_id
      AND o.event_type = 'add_to_cart' AND o.pos > s1.p2) AS p3 FROM s1
),
s3 AS (
  SELECT s2.*, (SELECT min(pos) FROM o WHERE o.run_id = s2.run_id AND o.derived_session_id = s2.derived_session_id
      AND o.event_type = 'purchase' AND o.pos > s2.p3) AS p4 FROM s2
),
c AS (
  SELECT run_id, session_date, count(p1) AS c1, count(p2) AS c2, count(p3) AS c3, count(p4) AS c4
  FROM s3 GROUP BY ALL
),
steps AS (
  SELECT run_id, session_date, 'view' AS step_name, c1 AS sessions, NULL::BIGINT AS prev FROM c
  UNION ALL SELECT run_id, session_date, 'search', c2, c1 FROM c
  UNION ALL SELECT run_id, session_date, 'add_to_cart', c3, c2 FROM c
  UNION ALL SELECT run_id, session_date, 'purchase', c4, c3 FROM c
)
SELECT run_id, session_date, step_name, sessions, prev AS prev_step_sessions,
  round((sessions::DOUBLE / nullif(prev, 0)) * 100, 2) AS conversion_rate_from_prev
FROM steps"""

STEP_TRANSITION_MATRIX = "WITH " + SESSIONS_CTE + """,
o AS (
  SELECT *, lead(event_type) OVER (PARTITION BY run_id, derived_session_id ORDER BY event_time, event_id) AS nxt,
    lag(event_type) OVER (PARTITION BY run_id, derived_session_id ORDER BY event_time, event_id) AS prv
  FROM sessions
),
moves AS (
  SELECT run_id, coalesce(prv, 'start') AS from_step, event_type AS to_step FROM o
  UNION ALL SELECT run_id, event_type, 'end' FROM o WHERE nxt IS NULL
),
c AS (SELECT run_id, from_step, to_step, count(*) AS transitions FROM moves GROUP BY ALL)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY run_id, from_step) AS share FROM c"""

CART_ABANDONMENT_DAILY = "WITH " + SESSIONS_CTE + """,
o AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, derived_session_id ORDER BY event_time, event_id) AS pos
  FROM sessions
),
s AS (
  SELECT run_id, derived_session_id, (min(event_time) AT TIME ZONE 'UTC')::DATE AS session_date,
    max(pos) FILTER (WHERE event_type = 'add_to_cart') AS last_cart,
    max(pos) FILTER (WHERE event_type = 'purchase') AS last_purchase
  FROM o GROUP BY ALL
)
SELECT run_id, session_date, count(*) AS cart_sessions,
  count(*) FILTER (WHERE last_purchase IS NULL OR last_purchase < last_cart) AS abandoned_sessions,
  round(count(*) FILTER (WHERE last_purchase IS NULL OR last_purchase < last_cart) * 100.0 / count(*), 2)
    AS abandonment_pct
FROM s WHERE last_cart IS NOT NULL GROUP BY ALL"""

MAPPING_CTE = """
mapped AS (
  SELECT run_id, DATE '2026-04-20' + (row_number() OVER (ORDER BY run_id) - 1)::INTEGER AS snapshot_date
  FROM (SELECT run_id FROM run_registry UNION SELECT run_id FROM raw_events) k
  WHERE run_id IN (SELECT run_id FROM run_registry WHERE in_report)
)"""

RUN_SNAPSHOT_MAPPING = "WITH " + MAPPING_CTE + "\nSELECT * FROM mapped"

FUNNEL_RUNS_EXPORT = "WITH " + FUNNEL_CTE + "," + MAPPING_CTE + """
SELECT f.run_id, m.snapshot_date, f.event_date, f.step_name, f.user_count, f.prev_step_user_count,
  f.conversion_rate_from_prev
FROM funnel f JOIN mapped m USING (run_id)"""

RULE_SUMMARY_RUNS_EXPORT = "WITH " + _ALERTS + "," + MAPPING_CTE + f"""
SELECT a.run_id, m.snapshot_date, a.event_date, a.rule_name, {_RULE_MEASURES}, {_AMOUNT}
FROM alerts a JOIN mapped m USING (run_id) GROUP BY ALL"""

TOP_USERS_RUNS_EXPORT = "WITH " + _ALERTS + "," + MAPPING_CTE + f""",
scores AS (SELECT run_id, event_date, user_id, {_SCORES} FROM alerts GROUP BY ALL)
SELECT s.run_id, m.snapshot_date, s.event_date,
  dense_rank() OVER (PARTITION BY s.run_id ORDER BY severity_score DESC, alert_count DESC,
    total_amount DESC) AS risk_rank,
  user_id, alert_count, rule_diversity, severity_score, total_amount
FROM scores s JOIN mapped m USING (run_id) QUALIFY risk_rank <= 5"""

RULE_TREND_DELTA = "WITH " + _ALERTS + "," + MAPPING_CTE + """,
rules AS (SELECT unnest(['multiple_purchase_short_time', 'high_amount_purchase',
  'country_changed_purchase']) AS rule_name),
counts AS (
  SELECT m.run_id, m.snapshot_date, r.rule_name,
    (SELECT count(*) FROM alerts a WHERE a.run_id = m.run_id AND a.rule_name = r.rule_name) AS alert_count
  FROM mapped m, rules r
),
w AS (
  SELECT *, lag(alert_count) OVER (PARTITION BY rule_name ORDER BY snapshot_date) AS prev_alert_count
  FROM counts
)
SELECT run_id, snapshot_date, rule_name, alert_count, prev_alert_count,
  alert_count - prev_alert_count AS delta,
  round((alert_count - prev_alert_count) * 100.0 / nullif(prev_alert_count, 0), 2) AS pct_change
FROM w"""

FUNNEL_RUN_DELTA = "WITH " + FUNNEL_CTE + "," + MAPPING_CTE + """,
ordered AS (SELECT *, lag(run_id) OVER (ORDER BY snapshot_date) AS prev_run_id FROM mapped),
per_step AS (
  SELECT run_id, step_name, count(*) AS days, avg(conversion_rate_from_prev) AS avg_conversion
  FROM funnel WHERE conversion_rate_from_prev IS NOT NULL GROUP BY ALL
)
SELECT o.run_id, o.snapshot_date, p.step_name, p.days, p.avg_conversion,
  q.avg_conversion AS prev_avg_conversion, p.avg_conversion - q.avg_conversion AS delta
FROM ordered o JOIN per_step p ON p.run_id = o.run_id
  LEFT JOIN per_step q ON q.run_id = o.prev_run_id AND q.step_name = p.step_name"""

# Every reference query, by job name.
BY_JOB = {
    "silver_build": SILVER_BUILD,
    "funnel_mart_build": FUNNEL_MART_BUILD,
    "validation_quarantine": VALIDATION_QUARANTINE,
    "data_quality_summary": DATA_QUALITY_SUMMARY,
    "duplicate_delivery_report": DUPLICATE_DELIVERY_REPORT,
    "offset_gap_audit": OFFSET_GAP_AUDIT,
    "late_event_report": LATE_EVENT_REPORT,
    "partition_skew_report": PARTITION_SKEW_REPORT,
    "run_inventory": RUN_INVENTORY,
    "silver_row_counts": SILVER_ROW_COUNTS,
    "bronze_tail": BRONZE_TAIL,
    "latest_funnel_report": LATEST_FUNNEL_REPORT,
    "funnel_mart_preview": FUNNEL_MART_PREVIEW,
    "alert_mart_preview": ALERT_MART_PREVIEW,
    "latest_rule_summary": LATEST_RULE_SUMMARY,
    "latest_rule_volume": LATEST_RULE_VOLUME,
    "user_risk_scores": USER_RISK_SCORES,
    "latest_top_suspicious_users": LATEST_TOP_SUSPICIOUS_USERS,
    "user_risk_rolling_7d": USER_RISK_ROLLING_7D,
    "alert_coverage": ALERT_COVERAGE,
    "country_change_trace": COUNTRY_CHANGE_TRACE,
    "funnel_by_country": FUNNEL_BY_COUNTRY,
    "funnel_weekly": FUNNEL_WEEKLY,
    "fraud_alerts_all_profiles": FRAUD_ALERTS_ALL_PROFILES,
    "purchase_gap_distribution": PURCHASE_GAP_DISTRIBUTION,
    "user_country_history": USER_COUNTRY_HISTORY,
    "daily_shop_kpis": DAILY_SHOP_KPIS,
    "daily_user_activity": DAILY_USER_ACTIVITY,
    "top_products_daily": TOP_PRODUCTS_DAILY,
    "country_mix_daily": COUNTRY_MIX_DAILY,
    "top_active_users": TOP_ACTIVE_USERS,
    "time_to_first_purchase": TIME_TO_FIRST_PURCHASE,
    "sessionize_events": SESSIONIZE_EVENTS,
    "session_summary": SESSION_SUMMARY,
    "session_conversion_daily": SESSION_CONVERSION_DAILY,
    "session_funnel": SESSION_FUNNEL,
    "step_transition_matrix": STEP_TRANSITION_MATRIX,
    "cart_abandonment_daily": CART_ABANDONMENT_DAILY,
    "run_snapshot_mapping": RUN_SNAPSHOT_MAPPING,
    "funnel_runs_export": FUNNEL_RUNS_EXPORT,
    "rule_summary_runs_export": RULE_SUMMARY_RUNS_EXPORT,
    "top_users_runs_export": TOP_USERS_RUNS_EXPORT,
    "rule_trend_delta": RULE_TREND_DELTA,
    "funnel_run_delta": FUNNEL_RUN_DELTA,
}

# Review verdicts.
LATEST_VERDICT_CTE = """
verdicts AS (
  SELECT run_id, event_id,
    arg_max(review_id, (reviewed_at, review_id)) AS review_id,
    max(reviewed_at) AS reviewed_at,
    arg_max(outcome, (reviewed_at, review_id)) AS outcome,
    arg_max(outcome, (reviewed_at, review_id)) IN ('confirmed_fraud', 'chargeback') AS is_fraud,
    count(*) AS reviews,
    count(DISTINCT outcome IN ('confirmed_fraud', 'chargeback')) > 1 AS flipped
  FROM case_outcomes GROUP BY ALL
)"""

CASE_OUTCOME_LATEST = "WITH " + LATEST_VERDICT_CTE + "\nSELECT * FROM verdicts"

ALERT_OUTCOME_JOIN = "WITH " + _ALERTS + "," + LATEST_VERDICT_CTE + """
SELECT a.run_id, a.alert_id, a.event_id, a.event_date, a.user_id, a.rule_name, a.severity,
  v.outcome, v.is_fraud, v.reviewed_at
FROM alerts a LEFT JOIN verdicts v USING (run_id, event_id)"""

RAPID_GAP_THRESHOLD_SWEEP = "WITH " + history_cte() + "," + LATEST_VERDICT_CTE + """,
ths AS (SELECT unnest([30, 60, 120, 300, 600, 1800, 3600, 21600])::BIGINT AS threshold_sec),
hits AS (
  SELECT t.threshold_sec, h.run_id, h.user_id, v.is_fraud
  FROM ths t JOIN history h ON h.prev_event_time IS NOT NULL AND h.gap_sec <= t.threshold_sec
  LEFT JOIN verdicts v USING (run_id, event_id)
)
SELECT t.threshold_sec, count(h.run_id) AS alerts,
  count(DISTINCT h.run_id || '|' || h.user_id) AS alerted_users,
  count(h.is_fraud) AS labeled, count(*) FILTER (WHERE h.is_fraud) AS fraud,
  count(*) FILTER (WHERE h.is_fraud)::DOUBLE / nullif(count(h.is_fraud), 0) AS precision
FROM ths t LEFT JOIN hits h USING (threshold_sec) GROUP BY t.threshold_sec"""

RULE_BACKTEST = (
    FRAUD_ALERTS_ALL_PROFILES.replace("\nSELECT profile, run_id, sha256", ",\nprofile_alerts AS (SELECT profile, run_id, sha256", 1)
    .rstrip()
    + "),\n" + LATEST_VERDICT_CTE.strip() + """,
labeled AS (
  SELECT s.run_id, s.event_id, v.is_fraud FROM silver s JOIN verdicts v USING (run_id, event_id)
  WHERE s.event_type = 'purchase'
),
grid AS (
  SELECT profile, unnest(CASE WHEN country_rule
    THEN ['multiple_purchase_short_time', 'high_amount_purchase', 'country_changed_purchase', 'any']
    ELSE ['multiple_purchase_short_time', 'high_amount_purchase', 'any'] END) AS rule_name
  FROM rule_profiles
),
hit AS (
  SELECT DISTINCT g.profile, g.rule_name, l.run_id, l.event_id, l.is_fraud
  FROM grid g JOIN profile_alerts a ON a.profile = g.profile AND (g.rule_name = 'any' OR a.rule_name = g.rule_name)
  JOIN labeled l ON l.run_id = a.run_id AND l.event_id = a.event_id
),
total AS (SELECT count(*) FILTER (WHERE is_fraud) AS labeled_fraud FROM labeled)
SELECT g.profile, g.rule_name, count(h.event_id) AS alerted_labeled,
  count(*) FILTER (WHERE h.is_fraud) AS true_positives, any_value(t.labeled_fraud) AS labeled_fraud,
  count(*) FILTER (WHERE h.is_fraud)::DOUBLE / nullif(count(h.event_id), 0) AS precision,
  count(*) FILTER (WHERE h.is_fraud)::DOUBLE / nullif(any_value(t.labeled_fraud), 0) AS recall
FROM grid g LEFT JOIN hit h USING (profile, rule_name) CROSS JOIN total t GROUP BY g.profile, g.rule_name"""
)

# Streams: the topic's records as bronze rows of the run 'stream'.
_STREAM_BRONZE = """
raw_events AS (
  SELECT 'stream' AS run_id, topic, "partition", "offset", "timestamp" AS kafka_timestamp,
    decode(key) AS message_key, decode(value) AS raw_json
  FROM topic_records
)"""

BRONZE_STREAM_INGEST = "WITH " + _STREAM_BRONZE + "\nSELECT * FROM raw_events"
STREAMING_SILVER_INGEST = "WITH " + _STREAM_BRONZE + "," + SILVER_CTE + "\nSELECT * FROM silver"
STREAMING_FUNNEL_COUNTS = "WITH " + _STREAM_BRONZE + "," + FUNNEL_CTE + "\nSELECT * FROM funnel"
STREAMING_HOURLY_EVENT_COUNTS = "WITH " + _STREAM_BRONZE + "," + SILVER_CTE + """
SELECT run_id, date_trunc('hour', event_time AT TIME ZONE 'UTC') AS hour_start, event_type,
  count(*) AS events, count(DISTINCT user_id) AS users
FROM silver GROUP BY ALL"""
STREAMING_SESSION_WINDOWS = "WITH " + _STREAM_BRONZE + "," + SUMMARY_CTE + "\nSELECT * FROM summary"

SILVER_UPSERT_BATCHES = SILVER_BUILD
BRONZE_COMPACTION = "SELECT * FROM raw_events"
RUN_BUILD_MANIFEST = "WITH " + FUNNEL_CTE + "," + alerts_cte().split("WITH", 1)[-1].split(SILVER_CTE, 1)[-1].lstrip(",") + """,
runs AS (SELECT DISTINCT run_id FROM raw_events)
SELECT r.run_id,
  (SELECT count(*) FROM silver s WHERE s.run_id = r.run_id) AS clean_rows,
  (SELECT count(*) FROM funnel f WHERE f.run_id = r.run_id) AS funnel_rows,
  (SELECT count(*) FROM alerts a WHERE a.run_id = r.run_id) AS alert_rows,
  (SELECT count(DISTINCT event_date) FROM silver s WHERE s.run_id = r.run_id) AS event_dates
FROM runs r"""

SILVER_PREVIEW = "WITH " + SILVER_CTE + """
SELECT *, count(*) OVER (PARTITION BY run_id) AS run_clean_rows FROM silver
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY event_time, event_id) <= 20"""

BY_JOB.update({
    "silver_preview": SILVER_PREVIEW,
    "case_outcome_latest": CASE_OUTCOME_LATEST,
    "alert_outcome_join": ALERT_OUTCOME_JOIN,
    "rapid_gap_threshold_sweep": RAPID_GAP_THRESHOLD_SWEEP,
    "rule_backtest": RULE_BACKTEST,
    "bronze_stream_ingest": BRONZE_STREAM_INGEST,
    "streaming_silver_ingest": STREAMING_SILVER_INGEST,
    "streaming_funnel_counts": STREAMING_FUNNEL_COUNTS,
    "streaming_hourly_event_counts": STREAMING_HOURLY_EVENT_COUNTS,
    "streaming_session_windows": STREAMING_SESSION_WINDOWS,
    "silver_upsert_batches": SILVER_UPSERT_BATCHES,
    "bronze_compaction": BRONZE_COMPACTION,
    "run_build_manifest": RUN_BUILD_MANIFEST,
})
