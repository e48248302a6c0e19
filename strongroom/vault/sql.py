"""DuckDB reference SQL for the vault queries."""

from strongroom.plans.sql import (
    LISTED_COLUMNS,
    DEDUPLICATE_BY_EVENT_ID,
    OPEN_END,
    PENDING,
    STAGED,
    STORED_KEYS,
    first_candidates,
    offers,
    format_timestamp,
    scd2_versions,
)

_STAMP = """if(is_active, NULL, TIMESTAMP '2024-05-01') AS load_dts, if(is_active, NULL, 'airflow_etl') AS rec_src"""
_INSERTED = f"""{PENDING}, {STORED_KEYS},
inserted AS (
    SELECT *, {_STAMP} FROM {first_candidates("pending")} ANTI JOIN stored_keys USING (vault_table, row_key)
)"""
_SIZES = f"""{_INSERTED},
sizes AS (
    SELECT vault_table, count(*) FILTER (NOT is_new) AS rows_before, count(is_new) AS rows_after
    FROM (
        SELECT vault_table, false AS is_new FROM stored_keys
        UNION ALL SELECT vault_table, true FROM inserted
        UNION ALL SELECT unnest(['hub_user', 'hub_content', 'hub_platform', 't_link_user_login',
            't_link_user_action', 'sat_user_profile']), NULL
    )
    GROUP BY ALL
)"""
_SOUND_PLATFORM_UPDATE = """loadable AND event_type = 'PLATFORM_UPDATE' AND f_platform IS NOT NULL
    AND event_time IS NOT NULL AND coalesce(length(f_version), 0) <= 20
    AND coalesce(f_is_stable, 'true') IN ('true', 'false')"""


def profile_observations(events: str) -> str:
    return f"""(
        SELECT id, user_hk, profile_diff AS hash_diff, f_subscription_level AS subscription_level, f_city AS city,
            event_time AS valid_from, 'stage' AS origin
        FROM {events} WHERE loadable AND event_type = 'PROFILE_UPDATE' AND event_time IS NOT NULL
        {DEDUPLICATE_BY_EVENT_ID}
    )"""


def _post_load_sql(table: str, columns: str) -> str:
    return f"""
        WITH {_INSERTED}
        SELECT *, false AS is_new FROM {table}
        UNION ALL SELECT {columns}, true FROM inserted WHERE vault_table = '{table}'"""


VAULT_LOAD_INCREMENTAL = (
    f"WITH {_INSERTED} SELECT {LISTED_COLUMNS}, load_dts, rec_src FROM inserted"
)

VAULT_REBUILD_FROM_STAGE = (
    f"WITH {STAGED} SELECT {LISTED_COLUMNS}, {_STAMP} FROM {first_candidates('staged')}"
)

VAULT_RELOAD_LOST_EVENTS = f"""
WITH {STAGED}, {STORED_KEYS}, processed AS (FROM staged WHERE is_processed)
SELECT {LISTED_COLUMNS}, {_STAMP} FROM {first_candidates("processed")} ANTI JOIN stored_keys USING (vault_table, row_key)
"""

VAULT_LOAD_RETRY = f"""
WITH {_SIZES}
SELECT *, rows_after AS distinct_keys, (SELECT count(*) FROM pending) AS pending_at_stop,
    (SELECT count(*) FROM pending WHERE NOT loadable) AS quarantined, 0::BIGINT AS pending_after
FROM sizes
"""

VAULT_LOAD_STRICT = f"""
WITH {_SIZES}, bad AS (FROM pending WHERE NOT loadable)
SELECT attempt, vault_table, if(failed, 'failed', 'ok') AS status,
    if(failed, (SELECT count(*) FROM bad), 0) AS bad_rows, if(failed, (SELECT min(id) FROM bad), NULL) AS first_bad_id,
    if(failed, rows_before, rows_after) AS row_count, if(failed, (SELECT count(*) FROM pending), 0) AS pending_after
FROM (SELECT *, attempt = 1 AND EXISTS (FROM bad) AS failed FROM (SELECT *, unnest([1, 2]) AS attempt FROM sizes))
"""

LOAD_HUB_USER = _post_load_sql("hub_user", "user_hk, user_id, load_dts, rec_src")
LOAD_HUB_CONTENT = _post_load_sql(
    "hub_content", "content_hk, content_id, load_dts, rec_src"
)
LOAD_HUB_PLATFORM = _post_load_sql(
    "hub_platform", "platform_hk, platform_name, load_dts, rec_src"
)
LOAD_LINK_LOGIN = _post_load_sql(
    "t_link_user_login", "row_key, user_hk, platform_hk, event_dts, load_dts, rec_src"
)
LOAD_LINK_ACTION = _post_load_sql(
    "t_link_user_action",
    "row_key, user_hk, content_hk, action_type, action_value, event_dts, load_dts, rec_src",
)

_PROFILES_AFTER_LOAD = _post_load_sql(
    "sat_user_profile",
    f"user_hk, hash_diff, subscription_level, city, valid_from, {OPEN_END}, is_active",
)
LOAD_SAT_USER_PROFILE = f"SELECT * REPLACE ({format_timestamp('valid_to')} AS valid_to) FROM ({_PROFILES_AFTER_LOAD})"

LOAD_SAT_PLATFORM = f"""
WITH {PENDING},
offered AS (
    SELECT platform_hk, platform_diff AS hash_diff, f_version, f_is_stable = 'true', event_time,
        {format_timestamp(OPEN_END)}, true AS is_active, true AS is_new
    FROM pending WHERE {_SOUND_PLATFORM_UPDATE}
    QUALIFY id = min(id) OVER (PARTITION BY platform_hk, platform_diff)
)
SELECT * REPLACE ({format_timestamp("valid_to")} AS valid_to), false AS is_new FROM sat_platform
UNION ALL FROM offered ANTI JOIN sat_platform USING (platform_hk, hash_diff)
"""

MARK_PROCESSED = """
SELECT id, event_type, event_dts, load_dts, if(marked_now, true, is_processed) AS is_processed, marked_now
FROM (
    SELECT *, is_processed IS FALSE AND (load_dts IS NULL OR load_dts < TIMESTAMP '2024-03-20') AS marked_now
    FROM stg_events
)
"""

HUBS_TO_DATABASE = f"""
WITH {_INSERTED}
SELECT vault_table AS hub_name, row_key AS hub_hk,
    coalesce(user_id::VARCHAR, content_id::VARCHAR, platform_name) AS business_key, load_dts, rec_src
FROM inserted WHERE vault_table LIKE 'hub%'
UNION ALL SELECT 'hub_user', user_hk, user_id::VARCHAR, load_dts, rec_src FROM hub_user
UNION ALL SELECT 'hub_content', content_hk, content_id::VARCHAR, load_dts, rec_src FROM hub_content
UNION ALL SELECT 'hub_platform', platform_hk, platform_name, load_dts, rec_src FROM hub_platform
"""

PROFILE_HISTORY_SCD2 = f"""
WITH {STAGED}
{scd2_versions(profile_observations("staged"), "user_hk", "subscription_level, city", "valid_from, id")}
"""

PLATFORM_HISTORY_SCD2 = f"""
WITH {STAGED},
observations AS (
    SELECT id, platform_hk, platform_diff AS hash_diff, f_version AS current_version,
        f_is_stable = 'true' AS is_stable, event_time AS valid_from
    FROM staged WHERE {_SOUND_PLATFORM_UPDATE} {DEDUPLICATE_BY_EVENT_ID}
)
{scd2_versions("observations", "platform_hk", "current_version, is_stable", "valid_from, id")}
"""

PROFILE_SCD2_MERGE = f"""
WITH {PENDING},
observations AS (
    SELECT user_hk, hash_diff, subscription_level, city, valid_from, 'stored' AS origin
    FROM sat_user_profile WHERE valid_from IS NOT NULL
    UNION ALL BY NAME FROM {profile_observations("pending")}
)
{scd2_versions("observations", "user_hk", "subscription_level, city", "valid_from, id NULLS FIRST, hash_diff", "origin")}
"""

CLOSE_SATELLITE_VERSIONS = f"""
SELECT satellite, hub_hk, hash_diff, valid_from,
    {format_timestamp(f"if(lead(hash_diff) OVER w IS NULL, {OPEN_END}, lead(valid_from) OVER w)")} AS valid_to,
    lead(hash_diff) OVER w IS NULL AS is_active
FROM (
    SELECT 'sat_user_profile' AS satellite, user_hk AS hub_hk, hash_diff, valid_from FROM sat_user_profile
    UNION ALL SELECT 'sat_platform', platform_hk, hash_diff, valid_from FROM sat_platform
)
WINDOW w AS (PARTITION BY satellite, hub_hk ORDER BY valid_from NULLS FIRST, hash_diff)
"""

USER_PLATFORM_EFFECTIVITY = f"""
WITH logins AS (
    SELECT *, platform_hk AS hash_diff, event_dts AS valid_from FROM t_link_user_login
    WHERE user_hk IS NOT NULL AND platform_hk IS NOT NULL AND event_dts IS NOT NULL
)
SELECT * RENAME (hash_diff AS platform_hk) FROM ({scd2_versions("logins", "user_hk", "login_hk", "valid_from, login_hk")})
"""

HUB_KEY_TRACKING = f"""
WITH {STAGED}, {STORED_KEYS}
SELECT vault_table AS hub_name, row_key AS hub_hk, count(held) > 0 AS in_hub, count(id) AS mentions,
    min(load_dts) AS first_seen, max(load_dts) AS last_seen
FROM (SELECT vault_table, row_key, id, load_dts FROM {offers("staged")} JOIN stg_events USING (id))
FULL JOIN (SELECT *, true AS held FROM stored_keys) USING (vault_table, row_key)
WHERE vault_table LIKE 'hub%' GROUP BY ALL
"""

VAULT_USER_SAMPLE = """
WITH logins AS (FROM t_link_user_login WHERE user_hk[1] IN ('0', '1', '2', '3')),
actions AS (FROM t_link_user_action WHERE user_hk[1] IN ('0', '1', '2', '3'))
SELECT 'hub_user' AS vault_table, user_hk AS row_key FROM hub_user WHERE user_hk[1] IN ('0', '1', '2', '3')
UNION ALL SELECT 'sat_user_profile', user_hk || ':' || hash_diff
    FROM sat_user_profile WHERE user_hk[1] IN ('0', '1', '2', '3')
UNION ALL SELECT 't_link_user_login', login_hk FROM logins
UNION ALL SELECT 't_link_user_action', action_hk FROM actions
UNION ALL SELECT 'hub_content', content_hk FROM hub_content SEMI JOIN actions USING (content_hk)
UNION ALL SELECT 'hub_platform', platform_hk FROM hub_platform SEMI JOIN logins USING (platform_hk)
UNION ALL SELECT 'sat_platform', platform_hk || ':' || hash_diff FROM sat_platform SEMI JOIN logins USING (platform_hk)
"""

_ROW_KEYS = {
    "hub_user": "user_hk",
    "hub_content": "content_hk",
    "hub_platform": "platform_hk",
    "t_link_user_login": "login_hk",
    "t_link_user_action": "action_hk",
    "sat_user_profile": "user_hk || ':' || hash_diff",
    "sat_platform": "platform_hk || ':' || hash_diff",
}
_KEYED = (
    f"SELECT '{table}' AS vault_table, {key} AS row_key, * FROM {table}"
    for table, key in _ROW_KEYS.items()
)
STORED_ROWS = f"""stored_rows AS (
    SELECT * EXCLUDE (login_hk, action_hk, hash_diff) FROM ({" UNION ALL BY NAME ".join(_KEYED)})
)"""

VAULT_TO_DATABASE = f"""
WITH {_INSERTED}, {STORED_ROWS},
fitting AS (
    FROM (
        SELECT *, 1 AS delivery_no FROM stored_rows
        UNION ALL BY NAME
        SELECT {LISTED_COLUMNS}, load_dts, rec_src, if(is_active, {OPEN_END}, NULL) AS valid_to, 2 AS delivery_no
        FROM inserted
    )
    WHERE greatest(0, length(platform_name), length(action_type), length(city), length(rec_src)) <= 50
        AND greatest(0, length(subscription_level), length(current_version)) <= 20
)
SELECT * REPLACE ({format_timestamp("valid_to")} AS valid_to) FROM fitting
WHERE vault_table != 'sat_platform'
    OR platform_hk IN (SELECT row_key FROM fitting WHERE vault_table = 'hub_platform' AND delivery_no = 1)
"""
