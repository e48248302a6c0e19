"""DuckDB SQL equivalents of the audit queries."""

from string import ascii_lowercase, ascii_uppercase

from strongroom.ingest.sql import POSITIONS
from strongroom.plans.sql import EVENT_KEYS, MESSAGES, STAGED, STORED_KEYS, offers

STAGE_CONSTRAINT_CHECK = f"""
WITH {STAGED}
SELECT id, found[1] AS field_name, event_type, found[2] AS problem
FROM (SELECT id, event_type, unnest(problems) AS found FROM staged)
"""

STAGE_REJECTIONS_DAILY = f"""
WITH {STAGED}
SELECT load_date, event_type, found[1] AS field_name, found[2] AS problem, count(*) AS bad_rows, min(id) AS first_id,
    count(*) / min(all_rows) AS share
FROM (
    SELECT *, unnest(problems) AS found
    FROM (
        SELECT *, load_dts::DATE AS load_date, count(*) OVER (PARTITION BY load_dts::DATE, event_type) AS all_rows
        FROM staged
    )
)
GROUP BY ALL
"""

STAGE_VAULT_RECONCILIATION = f"""
WITH {STAGED}, {STORED_KEYS}, processed AS (FROM staged WHERE is_processed)
SELECT vault_table, row_key, count(*) AS stage_rows, min(id) AS first_id
FROM {offers("processed")} ANTI JOIN stored_keys USING (vault_table, row_key)
GROUP BY ALL
"""

_ALL_FIELDS = ", ".join(f"f_{key}" for key in EVENT_KEYS)
REPEATED_EVENT_IDS = f"""
WITH {STAGED}
SELECT f_event_id AS event_id, count(*) AS deliveries, count(DISTINCT [{_ALL_FIELDS}]) AS variants,
    min(id) AS first_id, max(id) AS last_id, if(variants = 1, 'redelivery', 'conflict') AS verdict
FROM staged WHERE f_event_id IS NOT NULL GROUP BY f_event_id HAVING deliveries > 1
"""

HASH_DIFF_COLLISIONS = f"""
WITH {STAGED}
SELECT user_hk, subscription_level, city, md5(concat(subscription_level, city)) AS hash_diff,
    count(*) OVER (PARTITION BY user_hk, concat(subscription_level, city)) AS pair_count,
    bool_or(stored) AS in_satellite, count(*) FILTER (NOT stored) AS stage_rows
FROM (
    SELECT user_hk, subscription_level, city, true AS stored FROM sat_user_profile
    UNION ALL
    SELECT user_hk, f_subscription_level, f_city, false FROM staged WHERE loadable AND event_type = 'PROFILE_UPDATE'
)
GROUP BY user_hk, subscription_level, city QUALIFY pair_count > 1
"""

VAULT_ORPHANS = " UNION ALL ".join(
    f"""
    SELECT '{child}' AS child_table, '{hub}_hk' AS key_column, {hub}_hk AS missing_hk, count(*) AS orphan_rows,
        min({time_column}) AS first_seen
    FROM {child} ANTI JOIN hub_{hub} USING ({hub}_hk) WHERE {hub}_hk IS NOT NULL GROUP BY {hub}_hk"""
    for child, hub, time_column in (
        ("t_link_user_login", "user", "event_dts"),
        ("t_link_user_login", "platform", "event_dts"),
        ("t_link_user_action", "user", "event_dts"),
        ("t_link_user_action", "content", "event_dts"),
        ("sat_user_profile", "user", "valid_from"),
        ("sat_platform", "platform", "valid_from"),
    )
)

HUB_SAME_AS_LINKS = f"""
SELECT hub_name, hk AS duplicate_hk, first(hk) OVER (w ORDER BY load_dts NULLS LAST, hk) AS master_hk, business_key,
    count(*) OVER w AS group_size
FROM (
    SELECT 'hub_user' AS hub_name, user_hk AS hk, user_id::VARCHAR AS business_key, load_dts FROM hub_user
    UNION ALL SELECT 'hub_content', content_hk, content_id::VARCHAR, load_dts FROM hub_content
    UNION ALL SELECT 'hub_platform', platform_hk,
        translate(trim(platform_name, ' '), '{ascii_uppercase}', '{ascii_lowercase}'), load_dts FROM hub_platform
)
WHERE business_key IS NOT NULL
WINDOW w AS (PARTITION BY hub_name, business_key)
QUALIFY hk != master_hk
"""

VAULT_HASH_AUDIT = """
FROM (
    SELECT 'hub_user', user_hk, user_hk, md5(user_id::VARCHAR) FROM hub_user
    UNION ALL SELECT 'hub_content', content_hk, content_hk, md5(content_id::VARCHAR) FROM hub_content
    UNION ALL SELECT 'hub_platform', platform_hk, platform_hk, md5(platform_name) FROM hub_platform
    UNION ALL SELECT 'sat_user_profile', user_hk, hash_diff, md5(concat(subscription_level, city)) FROM sat_user_profile
    UNION ALL SELECT 'sat_platform', platform_hk, hash_diff, md5(concat(current_version, is_stable)) FROM sat_platform
) AS hashes(vault_table, hub_hk, stored_hash, expected_hash)
WHERE stored_hash IS DISTINCT FROM expected_hash
"""

_LOADS = " UNION ALL ".join(
    f"SELECT '{table}' AS vault_table, rec_src, load_dts::DATE AS load_date, load_dts FROM {table}"
    for table in (
        "hub_user",
        "hub_content",
        "hub_platform",
        "t_link_user_login",
        "t_link_user_action",
    )
)
VAULT_GROWTH_DAILY = f"""
SELECT vault_table, rec_src, load_date, count(*) AS rows_added, count(DISTINCT load_dts) AS runs,
    sum(count(*)) OVER (PARTITION BY vault_table, rec_src ORDER BY load_date NULLS FIRST)::BIGINT AS rows_so_far
FROM ({_LOADS}) GROUP BY vault_table, rec_src, load_date
"""

_ALL_FIELDS = f"to_json([{', '.join(f'f_{key}' for key in EVENT_KEYS)}]) AS fields"

TOPIC_STAGE_RECONCILIATION = f"""
WITH {MESSAGES}, {STAGED}, {POSITIONS},
copies AS (
    SELECT {_ALL_FIELDS}, count(*) AS found, min(id) AS first_id FROM staged WHERE object IS NOT NULL GROUP BY ALL
)
SELECT src_partition, src_offset, f_event_id AS event_id, coalesce(found, 0) AS stage_rows, first_id,
    if(src_offset < next_offset, if(found > 0, 'staged', 'lost'), if(found > 0, 'will_repeat', 'unread')) AS status
FROM (SELECT *, {_ALL_FIELDS} FROM messages WHERE reason IS NULL)
LEFT JOIN copies USING (fields)
LEFT JOIN (FROM positions WHERE group_id = 'stage_loader_group') USING (src_partition)
"""
