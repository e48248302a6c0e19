"""DuckDB reference SQL for the ingest queries. Generated ids and exact message serialization are excluded."""

from strongroom.plans.sql import MESSAGES, STAGED, integer, validate_messages

POSITIONS = """positions AS (
    FROM consumer_offsets
    QUALIFY row_number() OVER (PARTITION BY group_id, src_partition ORDER BY committed_at DESC, next_offset DESC) = 1
)"""

PUBLISH_EVENTS = """
SELECT event_id, event_type,
    replace(strftime(event_ts::TIMESTAMP, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS timestamp_text,
    list_count([*COLUMNS(*)])::INTEGER AS key_count
FROM (SELECT COLUMNS(*)::VARCHAR FROM app_events)
"""

STAGE_RESUME_FROM_OFFSETS = f"""
WITH {MESSAGES}, {POSITIONS}
SELECT src_partition, src_offset, event_type, event_time AS event_dts, false AS is_processed
FROM messages LEFT JOIN (FROM positions WHERE group_id = 'stage_loader_group') USING (src_partition)
WHERE reason IS NULL AND (next_offset IS NULL OR src_offset >= next_offset)
"""

STAGE_TO_DATABASE = f"""
WITH {MESSAGES}
SELECT src_partition, src_offset, event_type, event_time AS event_dts, false AS is_processed,
    f_event_id AS event_id, f_city AS city, f_action_value AS action_value
FROM messages WHERE reason IS NULL
"""

STAGE_ARCHIVE = """
SELECT if(is_processed AND load_dts < TIMESTAMP '2024-03-09', 'archive', 'stage') AS store_name,
    load_dts::DATE AS load_date, count(*) AS row_count, count(*) FILTER (NOT is_processed) AS pending_rows,
    min(id) AS min_id, max(id) AS max_id, coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
FROM stg_events GROUP BY ALL
"""

DECODE_MESSAGES = f"""
WITH {MESSAGES}
SELECT src_partition, src_offset, object IS NOT NULL AS is_object, f_event_id AS event_id, event_type,
    f_timestamp AS timestamp_text, f_user_id AS user_id, f_platform AS platform, f_content_id AS content_id,
    f_action_type AS action_type, f_action_value AS action_value, f_subscription_level AS subscription_level,
    f_city AS city, f_version AS platform_version, f_is_stable AS is_stable,
    'user_id' IN keys AS has_user_id, 'content_id' IN keys AS has_content_id, 'platform' IN keys AS has_platform
FROM messages
"""

MESSAGE_DEAD_LETTERS = f"""
WITH {MESSAGES}
SELECT src_partition, src_offset, broker_ts, reason, octet_length(message) AS message_bytes,
    md5(message) AS message_md5
FROM messages WHERE reason IS NOT NULL
"""

_TYPED = f"WITH {STAGED} SELECT id, f_event_id AS event_id, event_time AS event_dts"

TYPED_LOGINS = f"""
{_TYPED}, {integer("f_user_id")} AS user_id, f_platform AS platform
FROM staged WHERE event_type = 'LOGIN'
"""

TYPED_ACTIONS = f"""
{_TYPED}, {integer("f_user_id")} AS user_id, {integer("f_content_id")} AS content_id,
    f_action_type AS action_type, f_action_value AS action_value
FROM staged WHERE event_type = 'ACTION'
"""

TYPED_PROFILE_UPDATES = f"""
{_TYPED}, {integer("f_user_id")} AS user_id, f_subscription_level AS subscription_level, f_city AS city
FROM staged WHERE event_type = 'PROFILE_UPDATE'
"""

TYPED_PLATFORM_UPDATES = f"""
{_TYPED}, f_platform AS platform, f_version AS platform_version,
    CASE f_is_stable WHEN 'true' THEN true WHEN 'false' THEN false END AS is_stable
FROM staged WHERE event_type = 'PLATFORM_UPDATE'
"""

PENDING_GATE = """
SELECT count(*) > 0 AS has_pending, count(*) AS pending_rows, min(id) AS first_id, max(id) AS last_id,
    min(load_dts) AS oldest_load_dts, (SELECT count(*) FROM stg_events WHERE is_processed IS NULL) AS unflagged_rows
FROM stg_events WHERE NOT is_processed
"""

PAYLOAD_KEY_PROFILE = f"""
WITH {STAGED},
entries AS (
    SELECT id, event_type, type_rows, unnest(keys) AS key_name, unnest(vals) AS val,
        unnest(list_reverse(json_type(object, '$.*'))) AS kind, generate_subscripts(keys, 1) AS from_end
    FROM (SELECT *, count(*) OVER (PARTITION BY event_type) AS type_rows FROM staged)
)
SELECT event_type, key_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(kind)
        ELSE 'number' END AS json_type,
    count(*) AS row_count, min(id) AS first_id, count(*) / min(type_rows) AS share,
    max(length(val)) FILTER (kind = 'VARCHAR') AS max_length
FROM (FROM entries QUALIFY from_end = min(from_end) OVER (PARTITION BY id, key_name))
GROUP BY ALL
"""

STAGE_LATENESS_DAILY = """
SELECT load_dts::DATE AS load_date, event_type, count(*) AS row_count,
    count(*) FILTER (delay < 0) AS early_rows, count(*) FILTER (delay > 300) AS late_rows,
    count(*) FILTER (event_dts < latest_before) AS out_of_order_rows,
    median(delay) AS median_delay, max(delay) AS max_delay
FROM (
    SELECT *, (epoch_us(load_dts) - epoch_us(event_dts)) / 1e6 AS delay,
        max(event_dts) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
    FROM stg_events WHERE event_dts IS NOT NULL AND load_dts IS NOT NULL
)
GROUP BY ALL
"""

CONSUMER_LAG = f"""
WITH {POSITIONS}
SELECT group_id, src_partition, next_offset, max(src_offset) + 1 AS end_offset,
    count(*) FILTER (unread) AS unread_messages,
    coalesce(sum(octet_length(message)) FILTER (unread), 0)::BIGINT AS unread_bytes,
    min(broker_ts) FILTER (unread) AS oldest_unread
FROM (
    SELECT *, next_offset IS NULL OR src_offset >= next_offset AS unread
    FROM (SELECT *, unnest((SELECT list(DISTINCT group_id) FROM consumer_offsets)) AS group_id FROM topic_messages)
    LEFT JOIN positions USING (group_id, src_partition)
)
GROUP BY ALL
"""

TOPIC_OFFSET_GAPS = """
SELECT src_partition, lag(src_offset) OVER w + 1 AS first_missing, src_offset - 1 AS last_missing,
    src_offset - lag(src_offset) OVER w - 1 AS missing_count, lag(broker_ts) OVER w AS before_ts,
    broker_ts AS after_ts
FROM topic_messages
WINDOW w AS (PARTITION BY src_partition ORDER BY src_offset)
QUALIFY missing_count > 0
"""

DEAD_LETTER_REPLAY = f"""
WITH {MESSAGES},
letters AS (SELECT DISTINCT src_partition, src_offset, reason AS own FROM messages WHERE reason IS NOT NULL),
chosen AS (
    SELECT *, reason IS NULL AS sound FROM {validate_messages("message_repairs")}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY src_partition, src_offset ORDER BY sound DESC, if(sound, repair_id, -repair_id)
    )
)
SELECT src_partition, src_offset, CASE WHEN sound THEN 'staged' WHEN NOT sound THEN 'refused' ELSE 'unrepaired' END
    AS status, repair_id, if(sound IS NULL, own, reason) AS reason, if(sound, payload, NULL) AS payload,
    if(sound, f_event_id, NULL) AS event_id, if(sound, event_type, NULL) AS event_type,
    if(sound, event_time, NULL) AS event_dts, if(sound, false, NULL) AS is_processed
FROM letters LEFT JOIN chosen USING (src_partition, src_offset)
"""
