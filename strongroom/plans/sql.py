"""Reference implementation of the model in DuckDB SQL.

Each package has a `sql` module that defines each query's expected result as a single statement over views named
after the tables. The statements are independent of the Spark code, so the tests can compare the two. This module
provides their shared common table expressions.
"""

EVENT_KEYS = (
    "event_id event_type timestamp user_id platform content_id action_type action_value subscription_level city "
    "version is_stable"
).split()

OPEN_END = "TIMESTAMP '9999-12-31'"


def format_timestamp(expr: str) -> str:
    return f"strftime({expr}, '%Y-%m-%d %H:%M:%S.%f')"


def integer(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') THEN try_cast({expr} AS INTEGER)::BIGINT END"


def number(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
        AND isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END"""


def parse_events(source: str) -> str:
    """Build a subquery that parses `payload` into its `keys`, an `f_<key>` column per field and `event_time`."""
    fields = ", ".join(
        f"vals[list_position(keys, '{key}')] AS f_{key}" for key in EVENT_KEYS
    )
    return rf"""(
        SELECT *, try_cast(regexp_extract(f_timestamp,
            '^(\d{{4}}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?)(Z|[+-]\d\d:\d\d)?$', 1
        ) AS TIMESTAMP) AS event_time
        FROM (
            SELECT *, {fields}
            FROM (
                SELECT *, coalesce(list_reverse(json_keys(object)), []) AS keys,
                    list_reverse(json_extract_string(object, '$.*')) AS vals
                FROM (SELECT *, CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload END AS object FROM {source})
            )
        )
    )"""


def validate_events(source: str) -> str:
    """Build a subquery that validates parsed events, adding a `problems` list, a `loadable` flag and hashes."""
    return f"""(
        SELECT *, len(problems) = 0 AS loadable,
            md5(f_event_id) AS event_hk, md5(f_user_id) AS user_hk, md5(f_content_id) AS content_hk,
            md5(f_platform) AS platform_hk, md5(concat(f_subscription_level, f_city)) AS profile_diff,
            md5(concat(f_version, f_is_stable)) AS platform_diff
        FROM (
            SELECT *, list_filter([
                ('user_id', CASE
                    WHEN NOT 'user_id' IN keys THEN if(event_type = 'PROFILE_UPDATE', 'missing', NULL)
                    WHEN f_user_id IS NULL THEN 'null_value'
                    WHEN {integer("f_user_id")} IS NULL THEN 'not_integer' END),
                ('content_id', CASE
                    WHEN NOT 'content_id' IN keys THEN NULL
                    WHEN f_content_id IS NULL THEN 'null_value'
                    WHEN {integer("f_content_id")} IS NULL THEN 'not_integer' END),
                ('platform', CASE
                    WHEN 'platform' IN keys AND f_platform IS NULL THEN 'null_value'
                    WHEN length(f_platform) > 50 THEN 'too_long' END),
                ('event_id', if(event_type IN ('LOGIN', 'ACTION') AND f_event_id IS NULL, 'missing', NULL)),
                ('timestamp', if(event_type IN ('LOGIN', 'ACTION', 'PROFILE_UPDATE')
                    AND f_timestamp IS NOT NULL AND event_time IS NULL, 'bad_timestamp', NULL)),
                ('action_type', if(event_type = 'ACTION' AND length(f_action_type) > 50, 'too_long', NULL)),
                ('subscription_level',
                    if(event_type = 'PROFILE_UPDATE' AND length(f_subscription_level) > 20, 'too_long', NULL)),
                ('city', if(event_type = 'PROFILE_UPDATE' AND length(f_city) > 50, 'too_long', NULL))
            ], lambda found: found[2] IS NOT NULL) AS problems
            FROM {source}
        )
    )"""


def validate_messages(source: str) -> str:
    """Build a subquery that parses messages and sets a rejection `reason` on those that can't be staged."""
    return f"""(
        SELECT *, f_event_type AS event_type, CASE
            WHEN coalesce(octet_length(message), 0) = 0 THEN 'empty'
            WHEN payload IS NULL THEN 'not_utf8'
            WHEN NOT json_valid(payload) THEN 'not_json'
            WHEN object IS NULL THEN 'not_object'
            WHEN NOT 'event_type' IN keys THEN 'no_event_type'
            WHEN NOT 'timestamp' IN keys THEN 'no_timestamp'
            WHEN length(f_event_type) > 50 THEN 'long_event_type'
            WHEN f_timestamp IS NOT NULL AND event_time IS NULL THEN 'bad_timestamp' END AS reason
        FROM {parse_events(f"(SELECT *, try(decode(message)) AS payload FROM {source})")}
    )"""


def offers(events: str) -> str:
    """Build a subquery of each loadable event's candidate rows for the regular load, with the event's `id`."""
    return f"""(
        SELECT id, 'hub_user' AS vault_table, user_hk AS row_key, user_hk, {integer("f_user_id")} AS user_id
        FROM {events} WHERE loadable AND 'user_id' IN keys
        UNION ALL BY NAME
        SELECT id, 'hub_content' AS vault_table, content_hk AS row_key, content_hk,
            {integer("f_content_id")} AS content_id
        FROM {events} WHERE loadable AND 'content_id' IN keys
        UNION ALL BY NAME
        SELECT id, 'hub_platform' AS vault_table, platform_hk AS row_key, platform_hk, f_platform AS platform_name
        FROM {events} WHERE loadable AND 'platform' IN keys
        UNION ALL BY NAME
        SELECT id, 't_link_user_login' AS vault_table, event_hk AS row_key, user_hk, platform_hk,
            event_time AS event_dts
        FROM {events} WHERE loadable AND event_type = 'LOGIN'
        UNION ALL BY NAME
        SELECT id, 't_link_user_action' AS vault_table, event_hk AS row_key, user_hk, content_hk,
            f_action_type AS action_type, f_action_value AS action_value, event_time AS event_dts
        FROM {events} WHERE loadable AND event_type = 'ACTION'
        UNION ALL BY NAME
        SELECT id, 'sat_user_profile' AS vault_table, user_hk || ':' || profile_diff AS row_key, user_hk,
            profile_diff AS hash_diff, f_subscription_level AS subscription_level, f_city AS city,
            event_time AS valid_from, true AS is_active
        FROM {events} WHERE loadable AND event_type = 'PROFILE_UPDATE'
    )"""


def first_candidates(events: str) -> str:
    return f"(FROM {offers(events)} QUALIFY id = min(id) OVER (PARTITION BY vault_table, row_key))"


def scd2_versions(
    source: str, key: str, attributes: str, order_by: str, extra_columns: str = ""
) -> str:
    """Build an SCD Type 2 query over `source`, which must have `key`, `hash_diff`, `attributes` and `valid_from`."""
    return f"""
        SELECT {key}, row_number() OVER w AS version_no, hash_diff, {attributes}, valid_from,
            {format_timestamp(f"coalesce(lead(valid_from) OVER w, {OPEN_END})")} AS valid_to,
            lead(valid_from) OVER w IS NULL AS is_active, {extra_columns}
        FROM (
            FROM {source}
            QUALIFY hash_diff IS DISTINCT FROM lag(hash_diff) OVER (PARTITION BY {key} ORDER BY {order_by})
        )
        WINDOW w AS (PARTITION BY {key} ORDER BY {order_by})"""


STAGED = f"staged AS {validate_events(parse_events('stg_events'))}"
PENDING = f"{STAGED}, pending AS (FROM staged WHERE NOT is_processed)"
MESSAGES = f"messages AS {validate_messages('topic_messages')}"
_NUMBERED_MESSAGES = """(
    SELECT *, row_number() OVER (ORDER BY broker_ts, src_partition, src_offset) AS id
    FROM messages WHERE reason IS NULL
)"""
STAGEABLE = f"{MESSAGES}, stageable AS {validate_events(_NUMBERED_MESSAGES)}"

DEDUPLICATE_BY_EVENT_ID = (
    "QUALIFY f_event_id IS NULL OR id = min(id) OVER (PARTITION BY f_event_id)"
)

STORED_KEYS = """stored_keys(vault_table, row_key) AS (
    SELECT 'hub_user', user_hk FROM hub_user
    UNION ALL SELECT 'hub_content', content_hk FROM hub_content
    UNION ALL SELECT 'hub_platform', platform_hk FROM hub_platform
    UNION ALL SELECT 't_link_user_login', login_hk FROM t_link_user_login
    UNION ALL SELECT 't_link_user_action', action_hk FROM t_link_user_action
    UNION ALL SELECT 'sat_user_profile', user_hk || ':' || hash_diff FROM sat_user_profile
)"""

LISTED_COLUMNS = """vault_table, row_key, user_hk, content_hk, platform_hk, user_id, content_id, platform_name,
    action_type, action_value, subscription_level, city, event_dts, valid_from, is_active"""


def sessions(events: str) -> str:
    """Build a subquery that sessionizes `events` by `user_hk` and `event_dts`, adding `session_no`."""
    return f"""(
        SELECT *, sum(opens) OVER (PARTITION BY user_hk ORDER BY event_dts)::BIGINT AS session_no
        FROM (
            SELECT *, if(event_dts <= lag(event_dts) OVER w + INTERVAL 30 MINUTE, 0, 1) AS opens
            FROM {events} WINDOW w AS (PARTITION BY user_hk ORDER BY event_dts)
        )
    )"""
