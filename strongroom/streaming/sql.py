"""DuckDB reference SQL for the streaming queries. Generated ids and load timestamps are excluded."""

from strongroom.marts.sql import LATEST_PROFILES
from strongroom.plans.sql import (
    LISTED_COLUMNS,
    STAGEABLE,
    first_candidates,
    sessions,
    scd2_versions,
)
from strongroom.vault.sql import profile_observations

_KEPT = f"""{STAGEABLE},
kept AS (
    SELECT event_type, event_hk, user_hk, event_time AS event_dts, f_action_type AS action_type FROM stageable
    WHERE loadable AND event_type IN ('LOGIN', 'ACTION') AND user_hk IS NOT NULL AND event_time IS NOT NULL
    QUALIFY id = min(id) OVER (PARTITION BY event_type, f_event_id)
)"""

PUBLISH_AND_STAGE = """
SELECT * RENAME (event_ts AS event_dts), false AS is_processed
FROM app_events WHERE event_ts IS NOT NULL AND length(event_type) <= 50
"""

STAGE_TOPIC_STREAM = f"""
WITH {STAGEABLE}
SELECT src_partition, src_offset, event_type, payload, event_time AS event_dts, false AS is_processed FROM stageable
"""

TOPIC_TO_VAULT_STREAM = f"""
WITH {STAGEABLE}
SELECT {LISTED_COLUMNS}, if(is_active, NULL, 'airflow_etl') AS rec_src FROM {first_candidates("stageable")}
"""

STREAM_LINK_REDELIVERY = f"""
WITH {STAGEABLE},
offered AS (
    SELECT 't_link_user_' || lower(event_type) AS link_table, event_hk AS link_hk, count(*) OVER w AS deliveries,
        user_hk, event_time
    FROM stageable WHERE loadable AND event_type IN ('LOGIN', 'ACTION')
    WINDOW w AS (PARTITION BY event_type, event_hk) QUALIFY id = min(id) OVER w
),
stored(link_table, link_hk, user_hk, event_dts, held) AS (
    SELECT 't_link_user_login', login_hk, user_hk, event_dts, true FROM t_link_user_login
    UNION ALL SELECT 't_link_user_action', action_hk, user_hk, event_dts, true FROM t_link_user_action
)
SELECT link_table, link_hk, deliveries, held IS NULL AS is_new, if(held, s.user_hk, o.user_hk) AS user_hk,
    if(held, event_dts, event_time) AS event_dts
FROM offered o LEFT JOIN stored s USING (link_table, link_hk)
"""

STREAM_LATE_PROFILE_HISTORY = f"""
WITH {STAGEABLE}
{scd2_versions(profile_observations("stageable"), "user_hk", "subscription_level, city", "valid_from, id")}
"""

STREAM_CURRENT_PROFILE = f"""
WITH {STAGEABLE}
SELECT user_hk, f_subscription_level AS subscription_level, f_city AS city, event_time AS updated_at,
    count(*) OVER (PARTITION BY user_hk) AS updates
FROM stageable WHERE loadable AND event_type = 'PROFILE_UPDATE' AND event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_hk ORDER BY event_time DESC, id DESC) = 1
"""

STREAM_EVENT_COUNTS = f"""
WITH {STAGEABLE}
SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, event_type, count(*) AS messages,
    count(DISTINCT f_event_id) AS event_ids,
    count(*) FILTER (broker_ts > event_time + INTERVAL 5 MINUTE) AS late_messages
FROM stageable WHERE event_time IS NOT NULL GROUP BY ALL
"""

STREAM_USER_SESSIONS = f"""
WITH {_KEPT}
SELECT user_hk, min(event_dts) AS session_start, max(event_dts) AS session_end,
    count(*) FILTER (event_type = 'LOGIN') AS logins, count(*) FILTER (event_type = 'ACTION') AS actions
FROM {sessions("kept")} GROUP BY user_hk, session_no
"""

STREAM_LOGIN_CONVERSION = f"""
WITH {_KEPT}, purchases AS (FROM kept WHERE event_type = 'ACTION' AND action_type = 'purchase')
SELECT l.event_hk AS login_hk, l.user_hk, l.event_dts AS login_dts, count(p.event_hk) AS purchases,
    min(p.event_dts) AS first_purchase_dts
FROM kept l LEFT JOIN purchases p
    ON l.user_hk = p.user_hk AND p.event_dts BETWEEN l.event_dts AND l.event_dts + INTERVAL 30 MINUTE
WHERE l.event_type = 'LOGIN' GROUP BY ALL
"""

STREAM_ENRICH_ACTIONS = f"""
WITH {STAGEABLE}, {LATEST_PROFILES}
SELECT src_partition, src_offset, user_hk, content_hk, f_action_type AS action_type, event_time AS event_dts,
    (user_hk IN (SELECT user_hk FROM hub_user)) IS TRUE AS known_user,
    (content_hk IN (SELECT content_hk FROM hub_content)) IS TRUE AS known_content, subscription_level, city
FROM stageable LEFT JOIN latest USING (user_hk) WHERE loadable AND event_type = 'ACTION'
"""
