"""DuckDB statements of what the queries compute, over tables registered as views by name.

They restate each query's rules in plain SQL, independently of the Spark
plans, so that tests can compare the two on the same tables. Time stamps are
returned as UTC wall-clock TIMESTAMPs, like Spark with a UTC session. The
default 'now' of the views is the newest record time, as in the jobs.
"""

# Shared steps: decode, validate and split into legs.
BASE = r"""
raw AS (
    SELECT "partition", "offset", "timestamp", value, try(decode(value)) AS txt FROM transfer_messages
), checked AS (
    SELECT *, CASE WHEN json_valid(txt) THEN txt END AS j FROM raw
), objects AS (
    SELECT *, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS o FROM checked
), parsed AS (
    SELECT "partition", "offset", "timestamp", value, o IS NOT NULL AS is_object,
        json_extract_string(o, '$.msg_entity') AS msg_entity,
        json_extract_string(o, '$.app_type') AS app_type,
        json_extract_string(o, '$.send_entity') AS send_entity,
        json_extract_string(o, '$.receive_entity') AS receive_entity,
        json_extract_string(o, '$.send_id') AS send_id,
        json_extract_string(o, '$.receive_id') AS receive_id,
        CASE
            WHEN json_type(o, '$.amount') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT', 'UHUGEINT')
                THEN json_extract(o, '$.amount')::DOUBLE
            WHEN json_type(o, '$.amount') = 'VARCHAR' THEN CASE json_extract_string(o, '$.amount')
                WHEN 'NaN' THEN 'NaN'::DOUBLE WHEN 'Infinity' THEN 'Infinity'::DOUBLE
                WHEN '-Infinity' THEN '-Infinity'::DOUBLE END
        END AS amount,
        json_extract_string(o, '$.date') AS date,
        json_extract_string(o, '$.tx_type') AS tx_type,
        json_extract_string(o, '$.tx_id') AS tx_id,
        timezone('UTC', "timestamp") AS kafka_ts
    FROM objects
), timed AS (
    SELECT *, CASE
        WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
            THEN timezone('UTC', try_cast(date AS TIMESTAMPTZ))
        WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN try_cast(date AS DATE)::TIMESTAMP
    END AS event_time
    FROM parsed
), classified AS (
    SELECT *, CASE
        WHEN NOT is_object THEN 'unparseable'
        WHEN event_time IS NULL THEN 'bad_time'
        WHEN amount IS NULL OR isnan(amount) OR isinf(amount) OR amount <= 0 THEN 'bad_amount'
        ELSE 'valid' END AS outcome
    FROM timed
), valid AS (
    SELECT "partition", "offset", msg_entity, app_type, send_entity, receive_entity, send_id, receive_id,
        amount, date, tx_type, tx_id, kafka_ts, event_time
    FROM classified WHERE outcome = 'valid'
), legs AS (
    SELECT send_id AS user_id, 'sent' AS direction, receive_id AS counterparty, amount, event_time, tx_id,
        send_entity, receive_entity, tx_type, kafka_ts FROM valid
    UNION ALL
    SELECT receive_id, 'received', send_id, amount, event_time, tx_id,
        send_entity, receive_entity, tx_type, kafka_ts FROM valid
), now_ AS (
    SELECT max(timezone('UTC', "timestamp")) AS as_of FROM transfer_messages
), lifetime AS (
    SELECT user_id, direction, sum(amount) / count(*) AS lifetime_avg_amount, count(*) AS lifetime_tx_count,
        sum(amount) AS lifetime_total_amount, count(DISTINCT counterparty) AS lifetime_distinct_counterparties
    FROM legs GROUP BY user_id, direction
), scored AS (
    SELECT l.user_id, l.direction, l.counterparty, l.amount, l.event_time, l.tx_id, t.lifetime_avg_amount,
        l.amount / CASE WHEN t.lifetime_avg_amount = 0 THEN 1 ELSE t.lifetime_avg_amount END AS anomaly_score
    FROM legs l LEFT JOIN lifetime t
        ON l.user_id IS NOT DISTINCT FROM t.user_id AND l.direction = t.direction
), banded AS (
    SELECT *, CASE WHEN anomaly_score >= 5 THEN 'high' WHEN anomaly_score >= 2 THEN 'elevated'
        ELSE 'normal' END AS severity
    FROM scored
), opening AS (
    SELECT user_id, coalesce(max(opening_balance), 0) AS opening_balance
    FROM accounts WHERE user_id IS NOT NULL GROUP BY user_id
), balances AS (
    SELECT l.user_id,
        row_number() OVER w AS seq, l.direction, l.counterparty, l.amount, l.event_time, l.tx_id,
        coalesce(o.opening_balance, 0) AS opening_balance,
        coalesce(o.opening_balance, 0) + coalesce(sum(CASE WHEN l.direction = 'sent' THEN -l.amount
            ELSE l.amount END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS balance_before,
        coalesce(o.opening_balance, 0) + sum(CASE WHEN l.direction = 'sent' THEN -l.amount
            ELSE l.amount END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance_after
    FROM legs l LEFT JOIN opening o USING (user_id)
    WHERE l.user_id IS NOT NULL
    WINDOW w AS (PARTITION BY l.user_id ORDER BY l.event_time, l.tx_id NULLS FIRST,
        CASE WHEN l.direction = 'sent' THEN 0 ELSE 1 END, l.amount, l.counterparty NULLS FIRST)
), recent AS (
    SELECT user_id, direction, counterparty, amount, event_time, tx_id, send_entity, receive_entity, tx_type,
        kafka_ts AS ingested_at
    FROM legs
)
"""


def _with(body: str) -> str:
    return "WITH " + BASE.strip() + "\n" + body.strip()


PARSE_MESSAGES = _with("""
SELECT "partition", "offset", msg_entity, app_type, send_entity, receive_entity, send_id, receive_id, amount,
    date, tx_type, tx_id, kafka_ts, event_time FROM classified
""")

VALID_TRANSFERS = _with("SELECT * FROM valid")

REJECTED_MESSAGES = _with("""
SELECT "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", value, outcome AS reason
FROM classified WHERE outcome <> 'valid'
""")

MESSAGE_QUALITY_REPORT = _with("""
SELECT o.outcome, coalesce(c.records, 0) AS records
FROM (VALUES ('valid'), ('unparseable'), ('bad_time'), ('bad_amount')) o(outcome)
LEFT JOIN (SELECT outcome, count(*) AS records FROM classified GROUP BY outcome) c USING (outcome)
""")

TRANSFER_LEGS = _with("SELECT * FROM legs")

RECENT_LEGS = _with("SELECT * FROM recent")

SELF_TRANSFERS = _with("""
SELECT "partition", "offset", tx_id, send_id AS user_id, amount, event_time FROM valid
WHERE send_id IS NOT NULL AND send_id = receive_id
""")

DUPLICATE_TX_IDS = _with("""
SELECT tx_id, count(*) AS copies,
    count(DISTINCT row(msg_entity, app_type, send_entity, receive_entity, send_id, receive_id, amount, date,
        tx_type, tx_id)) = 1 AS identical,
    min(kafka_ts) AS first_seen, max(kafka_ts) AS last_seen
FROM valid WHERE tx_id IS NOT NULL GROUP BY tx_id HAVING count(*) > 1
""")

UNKNOWN_ACCOUNTS = _with("""
SELECT user_id, count(*) AS legs, sum(amount) AS volume, min(event_time) AS first_seen
FROM legs WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM accounts WHERE user_id IS NOT NULL)
GROUP BY user_id
""")

LIFETIME_METRICS = _with("""
SELECT user_id, direction, lifetime_avg_amount, lifetime_tx_count, lifetime_total_amount,
    lifetime_distinct_counterparties, (SELECT as_of FROM now_) AS processed_at
FROM lifetime
""")

ANOMALY_SCORES = _with("SELECT * FROM banded")

ELEVATED_LEGS = _with("SELECT * FROM banded WHERE severity IN ('high', 'elevated')")

HIGH_BAND_USERS = _with("""
SELECT user_id, count(*) FILTER (WHERE severity = 'high') AS high_legs,
    count(*) FILTER (WHERE severity = 'elevated') AS elevated_legs, max(anomaly_score) AS max_score
FROM banded WHERE user_id IS NOT NULL AND severity IN ('high', 'elevated') GROUP BY user_id
""")

PEAK_HOUR_FLAG = _with("""
SELECT "partition", "offset", tx_id, event_time, hour(event_time)::INTEGER AS hour,
    (hour(event_time) >= 9 AND hour(event_time) < 12) OR (hour(event_time) >= 17 AND hour(event_time) < 20) AS peak
FROM valid
""")

PEAK_HOUR_VOLUME = _with("""
SELECT peak, count(*) AS transfers, sum(amount) AS volume, sum(amount) / count(*) AS avg_amount
FROM (SELECT amount, (hour(event_time) >= 9 AND hour(event_time) < 12)
        OR (hour(event_time) >= 17 AND hour(event_time) < 20) AS peak FROM valid)
GROUP BY peak
""")

RUNNING_BALANCE = _with("SELECT * FROM balances")

INSUFFICIENT_FUNDS = _with("""
SELECT user_id, seq, tx_id, event_time, amount, balance_before, amount - balance_before AS shortfall
FROM balances WHERE direction = 'sent' AND amount > balance_before
""")

UNFUNDED_BY_USER = _with("""
SELECT user_id, count(*) AS unfunded_legs, sum(amount) AS unfunded_amount,
    max(amount - balance_before) AS worst_shortfall, min(event_time) AS first_unfunded
FROM balances WHERE direction = 'sent' AND amount > balance_before GROUP BY user_id
""")

CLOSING_BALANCES = _with("""
SELECT u.user_id, coalesce(o.opening_balance, 0) AS opening_balance,
    coalesce(t.sent_total, 0) AS sent_total, coalesce(t.received_total, 0) AS received_total,
    coalesce(t.legs, 0) AS legs,
    coalesce(o.opening_balance, 0) - coalesce(t.sent_total, 0) + coalesce(t.received_total, 0) AS closing_balance
FROM (SELECT user_id FROM opening UNION SELECT user_id FROM legs WHERE user_id IS NOT NULL) u
LEFT JOIN opening o USING (user_id)
LEFT JOIN (SELECT user_id, sum(amount) FILTER (WHERE direction = 'sent') AS sent_total,
        sum(amount) FILTER (WHERE direction = 'received') AS received_total, count(*) AS legs
    FROM legs WHERE user_id IS NOT NULL GROUP BY user_id) t USING (user_id)
""")

DAILY_KPIS = _with("""
SELECT event_time::DATE AS day, count(*) AS legs, count(DISTINCT user_id) AS active_users,
    sum(amount) AS total_amount, max(amount) AS max_amount,
    count(*) FILTER (WHERE direction = 'sent') AS transfer_count,
    coalesce(sum(amount) FILTER (WHERE direction = 'sent'), 0) AS transfer_volume
FROM legs GROUP BY 1
""")

DIRECTION_TOTALS_BY_DAY = _with("""
SELECT day, sent_legs, received_legs, sent_total, received_total,
    sent_legs = received_legs AND abs(sent_total - received_total) < 0.005 AS balanced
FROM (SELECT event_time::DATE AS day,
        count(*) FILTER (WHERE direction = 'sent') AS sent_legs,
        count(*) FILTER (WHERE direction = 'received') AS received_legs,
        coalesce(sum(amount) FILTER (WHERE direction = 'sent'), 0) AS sent_total,
        coalesce(sum(amount) FILTER (WHERE direction = 'received'), 0) AS received_total
    FROM legs GROUP BY 1)
""")

DAILY_TOP_USERS = _with("""
SELECT day, position::INTEGER AS position, user_id, volume FROM (
    SELECT day, user_id, volume, row_number() OVER (PARTITION BY day ORDER BY volume DESC, user_id) AS position
    FROM (SELECT event_time::DATE AS day, user_id, sum(amount) AS volume FROM legs
          WHERE user_id IS NOT NULL GROUP BY 1, 2))
WHERE position <= 10
""")

HOURLY_ACTIVITY_TIMELINE = _with("""
SELECT s.bucket_start, coalesce(b.tx_count, 0) AS tx_count, coalesce(b.volume, 0) AS volume
FROM (SELECT unnest(generate_series(min(date_trunc('hour', event_time)), max(date_trunc('hour', event_time)),
        INTERVAL 1 HOUR)) AS bucket_start FROM legs) s
LEFT JOIN (SELECT date_trunc('hour', event_time) AS bucket_start, count(*) AS tx_count, sum(amount) AS volume
    FROM legs GROUP BY 1) b USING (bucket_start)
""")

FLATTEN_WINDOW = """
SELECT user_id, direction, avg_amount, tx_count, total_amount, distinct_counterparties, window_name,
    timezone('UTC', processed_at) AS processed_at,
    timezone('UTC', "window"."start") AS window_start, timezone('UTC', "window"."end") AS window_end
FROM window_metrics
"""

LATEST_LIFETIME_SNAPSHOT = """
SELECT DISTINCT user_id, direction, lifetime_avg_amount, lifetime_tx_count, lifetime_total_amount,
    lifetime_distinct_counterparties, timezone('UTC', processed_at) AS processed_at, batch_id
FROM lifetime_snapshots
QUALIFY rank() OVER (PARTITION BY user_id, direction ORDER BY processed_at DESC, batch_id DESC) = 1
"""

CURRENT_WINDOW_METRICS = """
SELECT DISTINCT window_name, user_id, direction, timezone('UTC', "window"."start") AS window_start,
    timezone('UTC', "window"."end") AS window_end, avg_amount, tx_count, total_amount, distinct_counterparties,
    timezone('UTC', processed_at) AS processed_at
FROM window_metrics WHERE "window" IS NOT NULL
QUALIFY rank() OVER (PARTITION BY window_name, user_id, direction
    ORDER BY "window"."end" DESC, processed_at DESC) = 1
"""


def _sliding(name: str, size_seconds: int, slide_seconds: int, closed: bool = False) -> str:
    n = size_seconds // slide_seconds
    cut = ""
    if closed:
        cut = (f"WHERE make_timestamp((w * {slide_seconds} + {size_seconds}) * 1000000::BIGINT) "
               "<= (SELECT max(event_time) FROM legs) - INTERVAL 10 MINUTE")
    return _with(f"""
SELECT user_id, direction, make_timestamp(w * {slide_seconds} * 1000000::BIGINT) AS window_start,
    make_timestamp((w * {slide_seconds} + {size_seconds}) * 1000000::BIGINT) AS window_end,
    total_amount / tx_count AS avg_amount, tx_count, total_amount, distinct_counterparties,
    '{name}' AS window_name
FROM (
    SELECT user_id, direction, w, count(*) AS tx_count, sum(amount) AS total_amount,
        count(DISTINCT counterparty) AS distinct_counterparties
    FROM (SELECT *, unnest(generate_series(idx - {n - 1}, idx)) AS w
          FROM (SELECT *, floor(epoch_us(event_time) / {slide_seconds * 1_000_000})::BIGINT AS idx FROM legs))
    GROUP BY user_id, direction, w)
{cut}
""")


SLIDING_METRICS_3_HOURS = _sliding("3_hours", 3 * 3600, 60)
SLIDING_METRICS_7_DAYS = _sliding("7_days", 7 * 86400, 3600)
SLIDING_METRICS_3_WEEKS = _sliding("3_weeks", 21 * 86400, 6 * 3600)
SLIDING_METRICS_3_MONTHS = _sliding("3_months", 90 * 86400, 86400)
CLOSED_WINDOW_METRICS = _sliding("7_days", 7 * 86400, 3600, closed=True)

# Dashboard views as of the newest record time, 10-second horizon, default sizes.
_VIEWS = r"""
, params AS (SELECT as_of, as_of - INTERVAL 10 SECOND AS since FROM now_
), loaded AS (
    SELECT r.* FROM recent r, params p WHERE r.ingested_at <= p.as_of
), live AS (
    SELECT r.* FROM recent r, params p WHERE r.ingested_at BETWEEN p.since AND p.as_of
), newest AS (
    SELECT * FROM loaded ORDER BY ingested_at DESC, tx_id ASC NULLS FIRST, direction ASC LIMIT 30
), slice AS (
    SELECT * FROM live UNION ALL SELECT * FROM newest WHERE NOT EXISTS (SELECT 1 FROM live)
), users AS (
    SELECT row_number() OVER (ORDER BY last_seen DESC, user_id)::INTEGER AS position, user_id, last_seen
    FROM (SELECT user_id, max(ingested_at) AS last_seen FROM loaded WHERE user_id IS NOT NULL GROUP BY user_id)
    QUALIFY position <= 20
), snapshot AS (
    SELECT user_id, direction, lifetime_avg_amount, lifetime_tx_count, lifetime_total_amount,
        lifetime_distinct_counterparties, timezone('UTC', processed_at) AS processed_at
    FROM lifetime_snapshots
    QUALIFY row_number() OVER (PARTITION BY user_id, direction ORDER BY processed_at DESC, batch_id DESC) = 1
), flat AS (
    SELECT user_id, direction, avg_amount, tx_count, total_amount, distinct_counterparties, window_name,
        timezone('UTC', processed_at) AS processed_at,
        timezone('UTC', "window"."start") AS window_start, timezone('UTC', "window"."end") AS window_end
    FROM window_metrics
)
"""


def _view(body: str) -> str:
    return "WITH " + BASE.strip() + "\n" + _VIEWS.strip() + "\n" + body.strip()


TRAILING_ACTIVITY = _view("SELECT * FROM live")

ACTIVITY_FALLBACK = _view("SELECT * FROM slice")

ACTIVITY_KPIS = _view("""
SELECT count(*) AS legs, count(DISTINCT user_id) AS active_users, coalesce(sum(amount), 0) AS total_amount,
    coalesce(max(amount), 0) AS max_amount, count(*) FILTER (WHERE direction = 'sent') AS transfer_count,
    coalesce(sum(amount) FILTER (WHERE direction = 'sent'), 0) AS transfer_volume
FROM slice
""")

ACTIVITY_TIMELINE = _view("""
SELECT make_timestamp(k * 1000000) AS bucket_start, coalesce(b.tx_count, 0) AS tx_count, coalesce(b.volume, 0) AS volume
FROM (SELECT unnest(generate_series(min(s), max(s))) AS k
      FROM (SELECT floor(epoch_us(ingested_at) / 1000000)::BIGINT AS s FROM slice) HAVING count(*) > 0) spine
LEFT JOIN (SELECT floor(epoch_us(ingested_at) / 1000000)::BIGINT AS k, count(*) AS tx_count, sum(amount) AS volume
           FROM slice GROUP BY 1) b USING (k)
""")

VOLUME_BY_DIRECTION = _view("SELECT direction, sum(amount) AS volume FROM slice GROUP BY direction")

LAST_ACTIVE_USERS = _view("SELECT * FROM users")

ACTIVE_USER_LEGS = _view("SELECT * FROM loaded WHERE user_id IN (SELECT user_id FROM users)")

ACTIVE_USER_WINDOWS = _view("SELECT * FROM flat WHERE user_id IN (SELECT user_id FROM users)")

TOP_USERS_BY_VOLUME = _view("""
SELECT row_number() OVER (ORDER BY volume DESC, user_id)::INTEGER AS position, user_id, volume
FROM (SELECT user_id, sum(amount) AS volume FROM slice WHERE user_id IS NOT NULL GROUP BY user_id)
QUALIFY position <= 10
""")

ACTIVITY_FEED = _view("""
SELECT row_number() OVER (ORDER BY ingested_at DESC, tx_id ASC NULLS FIRST, direction)::INTEGER AS position,
    ingested_at, event_time, user_id, direction, counterparty, amount, tx_id
FROM slice QUALIFY position <= 50
""")

ENRICH_LIFETIME = _view("""
SELECT r.*, s.lifetime_avg_amount, s.lifetime_tx_count, s.lifetime_total_amount,
    s.lifetime_distinct_counterparties, s.processed_at
FROM recent r LEFT JOIN snapshot s ON r.user_id IS NOT DISTINCT FROM s.user_id AND r.direction = s.direction
""")

SCORED_FEED = _view("""
SELECT position, user_id, direction, counterparty, amount, event_time, tx_id, ingested_at, lifetime_avg_amount,
    anomaly_score,
    CASE WHEN anomaly_score >= 5 THEN 'high' WHEN anomaly_score >= 2 THEN 'elevated' ELSE 'normal' END AS severity
FROM (
    SELECT row_number() OVER (ORDER BY l.ingested_at DESC, l.tx_id ASC NULLS FIRST, l.direction)::INTEGER AS position,
        l.user_id, l.direction, l.counterparty, l.amount, l.event_time, l.tx_id, l.ingested_at,
        s.lifetime_avg_amount,
        l.amount / CASE WHEN s.lifetime_avg_amount = 0 THEN 1 ELSE s.lifetime_avg_amount END AS anomaly_score
    FROM loaded l LEFT JOIN snapshot s ON l.user_id IS NOT DISTINCT FROM s.user_id AND l.direction = s.direction
    WHERE l.user_id IN (SELECT user_id FROM users)
    QUALIFY position <= 40)
""")

WINDOW_PANEL = _view("""
SELECT window_name, row_number() OVER (PARTITION BY window_name ORDER BY processed_at DESC NULLS LAST,
        window_end DESC NULLS LAST, user_id ASC NULLS FIRST, direction ASC NULLS FIRST)::INTEGER AS position,
    user_id, direction, window_start, window_end, avg_amount, tx_count, total_amount, distinct_counterparties,
    processed_at
FROM flat WHERE user_id IN (SELECT user_id FROM users)
QUALIFY position <= 30
""")

USER_RISK_PROFILE = _with("""
SELECT t.user_id, t.sent_count, t.sent_total, t.received_count, t.received_total,
    coalesce(b.high_legs, 0) AS high_legs, coalesce(b.elevated_legs, 0) AS elevated_legs,
    coalesce(u.unfunded_legs, 0) AS unfunded_legs, u.closing_balance
FROM (SELECT user_id, count(*) FILTER (WHERE direction = 'sent') AS sent_count,
        coalesce(sum(amount) FILTER (WHERE direction = 'sent'), 0) AS sent_total,
        count(*) FILTER (WHERE direction = 'received') AS received_count,
        coalesce(sum(amount) FILTER (WHERE direction = 'received'), 0) AS received_total
      FROM legs WHERE user_id IS NOT NULL GROUP BY user_id) t
LEFT JOIN (SELECT user_id, count(*) FILTER (WHERE severity = 'high') AS high_legs,
        count(*) FILTER (WHERE severity = 'elevated') AS elevated_legs
      FROM banded WHERE user_id IS NOT NULL GROUP BY user_id) b USING (user_id)
LEFT JOIN (SELECT user_id, count(*) FILTER (WHERE direction = 'sent' AND amount > balance_before) AS unfunded_legs,
        arg_max(balance_after, seq) AS closing_balance
      FROM balances GROUP BY user_id) u USING (user_id)
""")

LEDGER_CONSERVATION_CHECK = _with("""
SELECT opening_total, closing_total, closing_total - opening_total AS net_change, expected_change,
    abs(closing_total - opening_total - expected_change) <= 0.005 AS balanced
FROM (SELECT sum(opening_balance) AS opening_total, sum(closing_balance) AS closing_total FROM (
        SELECT coalesce(o.opening_balance, 0) AS opening_balance,
            coalesce(o.opening_balance, 0) - coalesce(t.sent_total, 0) + coalesce(t.received_total, 0)
                AS closing_balance
        FROM (SELECT user_id FROM opening UNION SELECT user_id FROM legs WHERE user_id IS NOT NULL) u
        LEFT JOIN opening o USING (user_id)
        LEFT JOIN (SELECT user_id, sum(amount) FILTER (WHERE direction = 'sent') AS sent_total,
                sum(amount) FILTER (WHERE direction = 'received') AS received_total
            FROM legs WHERE user_id IS NOT NULL GROUP BY user_id) t USING (user_id))),
    (SELECT coalesce(sum(amount) FILTER (WHERE send_id IS NULL AND receive_id IS NOT NULL), 0)
        - coalesce(sum(amount) FILTER (WHERE receive_id IS NULL AND send_id IS NOT NULL), 0) AS expected_change
     FROM valid)
""")

BY_QUERY = {
    "parse_messages": PARSE_MESSAGES,
    "valid_transfers": VALID_TRANSFERS,
    "rejected_messages": REJECTED_MESSAGES,
    "message_quality_report": MESSAGE_QUALITY_REPORT,
    "transfer_legs": TRANSFER_LEGS,
    "recent_legs": RECENT_LEGS,
    "self_transfers": SELF_TRANSFERS,
    "duplicate_tx_ids": DUPLICATE_TX_IDS,
    "unknown_accounts": UNKNOWN_ACCOUNTS,
    "lifetime_metrics": LIFETIME_METRICS,
    "anomaly_scores": ANOMALY_SCORES,
    "elevated_legs": ELEVATED_LEGS,
    "high_band_users": HIGH_BAND_USERS,
    "peak_hour_flag": PEAK_HOUR_FLAG,
    "peak_hour_volume": PEAK_HOUR_VOLUME,
    "running_balance": RUNNING_BALANCE,
    "insufficient_funds": INSUFFICIENT_FUNDS,
    "unfunded_by_user": UNFUNDED_BY_USER,
    "closing_balances": CLOSING_BALANCES,
    "daily_kpis": DAILY_KPIS,
    "direction_totals_by_day": DIRECTION_TOTALS_BY_DAY,
    "daily_top_users": DAILY_TOP_USERS,
    "hourly_activity_timeline": HOURLY_ACTIVITY_TIMELINE,
    "flatten_window": FLATTEN_WINDOW,
    "latest_lifetime_snapshot": LATEST_LIFETIME_SNAPSHOT,
    "current_window_metrics": CURRENT_WINDOW_METRICS,
    "sliding_metrics_3_hours": SLIDING_METRICS_3_HOURS,
    "sliding_metrics_7_days": SLIDING_METRICS_7_DAYS,
    "sliding_metrics_3_weeks": SLIDING_METRICS_3_WEEKS,
    "sliding_metrics_3_months": SLIDING_METRICS_3_MONTHS,
    "closed_window_metrics": CLOSED_WINDOW_METRICS,
    "trailing_activity": TRAILING_ACTIVITY,
    "activity_fallback": ACTIVITY_FALLBACK,
    "activity_kpis": ACTIVITY_KPIS,
    "activity_timeline": ACTIVITY_TIMELINE,
    "volume_by_direction": VOLUME_BY_DIRECTION,
    "last_active_users": LAST_ACTIVE_USERS,
    "active_user_legs": ACTIVE_USER_LEGS,
    "active_user_windows": ACTIVE_USER_WINDOWS,
    "top_users_by_volume": TOP_USERS_BY_VOLUME,
    "activity_feed": ACTIVITY_FEED,
    "enrich_lifetime": ENRICH_LIFETIME,
    "scored_feed": SCORED_FEED,
    "window_panel": WINDOW_PANEL,
    "user_risk_profile": USER_RISK_PROFILE,
    "ledger_conservation_check": LEDGER_CONSERVATION_CHECK,
}
