"""DuckDB reference queries that define the expected results of the exact marts."""

from strongroom.plans.sql import DEDUPLICATE_BY_EVENT_ID, STAGED, number, sessions

_PROFILES = """profiles AS (
    FROM sat_user_profile WHERE valid_from IS NOT NULL
    QUALIFY hash_diff = max(hash_diff) OVER (PARTITION BY user_hk, valid_from)
)"""
_PROFILED_ACTIONS = f"""{_PROFILES},
profiled AS (
    SELECT a.*, subscription_level, city, valid_from
    FROM t_link_user_action a ASOF LEFT JOIN profiles p ON a.user_hk = p.user_hk AND a.event_dts >= p.valid_from
)"""
_EVENTS = """events AS (
    FROM (
        SELECT user_hk, event_dts, true AS is_login, NULL AS action_type FROM t_link_user_login
        UNION ALL SELECT user_hk, event_dts, false, action_type FROM t_link_user_action
    )
    WHERE user_hk IS NOT NULL AND event_dts IS NOT NULL
)"""
_PURCHASES = """purchases AS (
    SELECT DISTINCT user_hk, content_hk FROM t_link_user_action
    WHERE action_type = 'purchase' AND user_hk IS NOT NULL AND content_hk IS NOT NULL
)"""

LATEST_PROFILES = """latest AS (
    SELECT *, count(*) OVER (PARTITION BY user_hk) AS profiles FROM sat_user_profile
    QUALIFY row_number() OVER (PARTITION BY user_hk ORDER BY valid_from DESC NULLS LAST, hash_diff DESC) = 1
)"""

CURRENT_USER_DIMENSION = f"""
WITH {LATEST_PROFILES}
SELECT user_hk, user_id, load_dts AS first_loaded, subscription_level, city, valid_from,
    coalesce(profiles, 0) AS profile_count
FROM hub_user LEFT JOIN latest USING (user_hk)
"""

PROFILE_POINT_IN_TIME = f"""
WITH {_PROFILES},
snapshots AS (
    SELECT user_hk, unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-03-11', INTERVAL 7 DAY)) AS taken
    FROM hub_user
)
SELECT s.user_hk, taken::DATE AS snapshot_date, hash_diff, valid_from
FROM snapshots s ASOF LEFT JOIN profiles p ON s.user_hk = p.user_hk AND taken >= valid_from
"""

SUBSCRIBERS_DAILY = """
WITH in_force AS (
    FROM (
        SELECT *, unnest(generate_series(DATE '2024-01-01', DATE '2024-03-10', INTERVAL 1 DAY))::DATE AS snapshot_date
        FROM sat_user_profile
    )
    WHERE valid_from < snapshot_date + INTERVAL 1 DAY
    QUALIFY row_number() OVER (PARTITION BY user_hk, snapshot_date ORDER BY valid_from DESC, hash_diff DESC) = 1
)
SELECT snapshot_date, subscription_level, count(*) AS users,
    count(*) / sum(count(*)) OVER (PARTITION BY snapshot_date) AS share
FROM in_force GROUP BY snapshot_date, subscription_level
"""

SUBSCRIPTION_TRANSITIONS = f"""
WITH {STAGED},
observations AS (
    FROM staged
    WHERE loadable AND event_type = 'PROFILE_UPDATE' AND event_time IS NOT NULL AND f_subscription_level IS NOT NULL
    {DEDUPLICATE_BY_EVENT_ID}
)
SELECT date_trunc('week', event_time)::DATE AS week_start, from_level, f_subscription_level AS to_level,
    count(*) AS transitions, count(DISTINCT f_user_id) AS users
FROM (
    SELECT *, lag(f_subscription_level) OVER (PARTITION BY f_user_id ORDER BY event_time, id) AS from_level
    FROM observations
)
WHERE from_level != f_subscription_level GROUP BY ALL
"""

ACTIONS_WITH_PROFILE = f"""
WITH {_PROFILED_ACTIONS}
SELECT action_hk, user_hk, user_id, content_id, action_type, event_dts, subscription_level, city,
    valid_from AS profile_from
FROM profiled LEFT JOIN hub_user USING (user_hk) LEFT JOIN hub_content USING (content_hk)
"""

ACTION_CUBE = f"""
WITH {_PROFILED_ACTIONS}
SELECT grouping(action_type, subscription_level, city)::INTEGER AS rolled_up, action_type, subscription_level, city,
    count(*) AS actions, count(DISTINCT user_hk) AS users, coalesce(sum({number("action_value")}), 0) AS value_sum
FROM profiled GROUP BY CUBE (action_type, subscription_level, city) HAVING count(*) > 0
"""

ACTIONS_WITH_LOGIN_PLATFORM = """
WITH logins AS (
    FROM t_link_user_login WHERE event_dts IS NOT NULL
    QUALIFY login_hk = max(login_hk) OVER (PARTITION BY user_hk, event_dts)
)
SELECT action_hk, a.user_hk, a.event_dts, login_hk, l.event_dts AS login_dts, platform_name
FROM t_link_user_action a
ASOF LEFT JOIN logins l ON a.user_hk = l.user_hk AND a.event_dts >= l.event_dts
LEFT JOIN hub_platform USING (platform_hk)
"""

LOGINS_BY_PLATFORM_VERSION = """
WITH releases AS (FROM sat_platform QUALIFY hash_diff = max(hash_diff) OVER (PARTITION BY platform_hk, valid_from))
SELECT event_dts::DATE AS event_date, l.platform_hk, current_version, is_stable, platform_name,
    count(*) AS logins, count(DISTINCT user_hk) AS users
FROM t_link_user_login l
ASOF LEFT JOIN releases r ON l.platform_hk = r.platform_hk AND event_dts >= valid_from
LEFT JOIN hub_platform h ON l.platform_hk = h.platform_hk
WHERE l.platform_hk IS NOT NULL AND event_dts IS NOT NULL GROUP BY ALL
"""

USER_CONTENT_BRIDGE = """
SELECT user_hk, content_hk, user_id, content_id, count(*) AS actions,
    count(*) FILTER (action_type = 'purchase') AS purchases, min(event_dts) AS first_dts, max(event_dts) AS last_dts,
    list(action_type ORDER BY event_dts DESC NULLS LAST, action_hk DESC)[1] AS last_action_type
FROM t_link_user_action LEFT JOIN hub_user USING (user_hk) LEFT JOIN hub_content USING (content_hk)
WHERE user_hk IS NOT NULL AND content_hk IS NOT NULL GROUP BY ALL
"""

USER_ACTIVITY_SUMMARY = f"""
WITH {_EVENTS},
main AS (
    SELECT user_hk, platform_hk FROM t_link_user_login WHERE platform_hk IS NOT NULL GROUP BY user_hk, platform_hk
    QUALIFY row_number() OVER (PARTITION BY user_hk ORDER BY count(*) DESC, platform_hk) = 1
),
bought AS (FROM t_link_user_action WHERE action_type = 'purchase')
SELECT u.user_hk, user_id,
    (SELECT count(*) FROM t_link_user_login WHERE user_hk = u.user_hk) AS logins,
    (SELECT count(*) FROM t_link_user_action WHERE user_hk = u.user_hk) AS actions,
    (SELECT count(DISTINCT content_hk) FROM t_link_user_action WHERE user_hk = u.user_hk) AS contents,
    (SELECT count(*) FROM bought WHERE user_hk = u.user_hk) AS purchases,
    (SELECT coalesce(sum({number("action_value")}), 0) FROM bought WHERE user_hk = u.user_hk) AS purchase_value,
    (SELECT count(DISTINCT event_dts::DATE) FROM events WHERE user_hk = u.user_hk) AS active_days,
    (SELECT max(event_dts) FROM events WHERE user_hk = u.user_hk) AS last_seen,
    platform_name AS main_platform
FROM hub_user u LEFT JOIN main USING (user_hk) LEFT JOIN hub_platform USING (platform_hk)
"""

ACTIVE_USERS_ROLLING = f"""
WITH {_EVENTS},
active AS (SELECT DISTINCT user_hk, event_dts::DATE AS day FROM events),
firsts AS (SELECT min(day) AS day FROM active GROUP BY user_hk)
SELECT day AS event_date, count(*) AS users_1d,
    (SELECT count(DISTINCT user_hk) FROM active WHERE day BETWEEN a.day - 6 AND a.day) AS users_7d,
    (SELECT count(DISTINCT user_hk) FROM active WHERE day BETWEEN a.day - 27 AND a.day) AS users_28d,
    (SELECT count(*) FROM firsts WHERE day = a.day) AS new_users
FROM active a GROUP BY day
"""

USER_SESSIONS = f"""
WITH {_EVENTS}
SELECT user_hk, session_no, min(event_dts) AS session_start, max(event_dts) AS session_end,
    count(*) FILTER (is_login) AS logins, count(*) FILTER (NOT is_login) AS actions,
    count(*) FILTER (action_type = 'purchase') AS purchases
FROM {sessions("events")} GROUP BY ALL
"""

WEEKLY_RETENTION = """
WITH weeks AS (
    SELECT user_hk, date_trunc('week', event_dts)::DATE AS week, min(week) OVER (PARTITION BY user_hk) AS cohort_week
    FROM t_link_user_login WHERE user_hk IS NOT NULL AND event_dts IS NOT NULL
),
cohorts AS (SELECT cohort_week, count(DISTINCT user_hk) AS cohort_users FROM weeks GROUP BY ALL)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS week_no, cohort_users,
    count(DISTINCT user_hk) AS active_users, active_users / cohort_users AS retention
FROM weeks JOIN cohorts USING (cohort_week) GROUP BY cohort_week, week_no, cohort_users
"""

PURCHASE_FUNNEL = """
WITH steps AS (
    FROM t_link_user_action WHERE user_hk IS NOT NULL AND content_hk IS NOT NULL AND event_dts IS NOT NULL
),
viewed AS (SELECT user_hk, content_hk, min(event_dts) AS viewed_at FROM steps WHERE action_type = 'view' GROUP BY ALL),
clicked AS (
    SELECT user_hk, content_hk, min(event_dts) AS clicked_at FROM steps JOIN viewed USING (user_hk, content_hk)
    WHERE action_type = 'click' AND event_dts >= viewed_at GROUP BY ALL
),
bought AS (
    SELECT user_hk, content_hk, min(event_dts) AS bought_at FROM steps JOIN clicked USING (user_hk, content_hk)
    WHERE action_type = 'purchase' AND event_dts >= clicked_at GROUP BY ALL
)
SELECT content_hk, count(*) AS viewers, count(clicked_at) AS clickers, count(bought_at) AS buyers,
    buyers / viewers AS conversion
FROM viewed LEFT JOIN clicked USING (user_hk, content_hk) LEFT JOIN bought USING (user_hk, content_hk)
GROUP BY content_hk
"""

TOP_CONTENT_DAILY = """
SELECT event_date, action_type,
    row_number() OVER (PARTITION BY event_date, action_type ORDER BY users DESC, actions DESC, content_hk)::INTEGER
        AS rank_no,
    content_hk, content_id, users, actions
FROM (
    SELECT event_dts::DATE AS event_date, action_type, content_hk, count(DISTINCT user_hk) AS users, count(*) AS actions
    FROM t_link_user_action
    WHERE content_hk IS NOT NULL AND event_dts IS NOT NULL AND action_type IN ('view', 'click', 'like', 'purchase')
    GROUP BY ALL
) LEFT JOIN hub_content USING (content_hk)
QUALIFY rank_no <= 10
"""

CONTENT_BOUGHT_TOGETHER = f"""
WITH {_PURCHASES}, counted AS (SELECT *, count(*) OVER (PARTITION BY content_hk) AS buyers FROM purchases)
SELECT a.content_hk AS content_a, b.content_hk AS content_b, count(*) AS common_buyers, a.buyers AS buyers_a,
    b.buyers AS buyers_b, count(*) / (a.buyers + b.buyers - count(*)) AS jaccard
FROM counted a JOIN counted b ON a.user_hk = b.user_hk AND a.content_hk < b.content_hk
GROUP BY a.content_hk, b.content_hk, a.buyers, b.buyers HAVING count(*) > 1
"""
