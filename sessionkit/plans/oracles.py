"""DuckDB statements of what the jobs return, written independently of them.

Each statement runs over the tables registered as views under their names
(``app_messages``, ``session_store``, ``rollup_store``, ``offset_commits``)
and returns the same columns as the job of the same name in ``jobs``.
Timestamps come out as naive UTC. Tests compare each job with its statement.
"""

from __future__ import annotations

# Valid events: JSON objects with an integer (or digit-string) 32-bit user id,
# a string device and an exact yyyy-MM-ddTHH:mm:ss.SSS event time.
CLASSIFIED_MESSAGES_SQL = r"""
SELECT msg_partition, msg_offset, timezone('UTC', msg_timestamp) AS msg_timestamp, value,
       user_id, action, event_time_raw, event_time, device,
       CASE WHEN NOT is_obj THEN 'malformed'
            WHEN user_id IS NULL THEN 'no_user'
            WHEN device IS NULL THEN 'no_device'
            WHEN event_time IS NULL THEN 'no_event_time' END AS reason
FROM (
  SELECT *,
         CASE WHEN is_obj AND json_type(value, '$.user_id') IN ('BIGINT', 'UBIGINT')
                   THEN TRY_CAST(json_extract_string(value, '$.user_id') AS INTEGER)
              WHEN is_obj AND json_type(value, '$.user_id') = 'VARCHAR'
                   AND regexp_full_match(json_extract_string(value, '$.user_id'), '[0-9]+')
                   THEN TRY_CAST(json_extract_string(value, '$.user_id') AS INTEGER) END AS user_id,
         CASE WHEN is_obj AND json_type(value, '$.action') = 'VARCHAR'
                   THEN json_extract_string(value, '$.action') END AS action,
         CASE WHEN is_obj AND json_type(value, '$.device') = 'VARCHAR'
                   THEN json_extract_string(value, '$.device') END AS device,
         CASE WHEN is_obj AND json_type(value, '$.event_time_raw') = 'VARCHAR'
                   THEN json_extract_string(value, '$.event_time_raw') END AS event_time_raw,
         CASE WHEN is_obj AND json_type(value, '$.event_time_raw') = 'VARCHAR'
                   AND regexp_full_match(json_extract_string(value, '$.event_time_raw'),
                       '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}')
                   THEN try_strptime(json_extract_string(value, '$.event_time_raw'), '%Y-%m-%dT%H:%M:%S.%g')
              END AS event_time
  FROM (
    SELECT *, COALESCE(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) AS is_obj
    FROM app_messages
  )
)
"""

VALID_EVENTS_SQL = f"""
SELECT msg_partition, msg_offset, msg_timestamp, user_id, action, event_time_raw, event_time, device
FROM ({CLASSIFIED_MESSAGES_SQL}) WHERE reason IS NULL
"""

DECODED_EVENTS_SQL = f"""
SELECT msg_partition, msg_offset, user_id, action, event_time_raw, event_time, device
FROM ({VALID_EVENTS_SQL})
"""

QUARANTINED_MESSAGES_SQL = f"""
SELECT msg_partition, msg_offset, msg_timestamp, value, reason
FROM ({CLASSIFIED_MESSAGES_SQL}) WHERE reason IS NOT NULL
"""

REJECTS_PER_PARTITION_REASON_SQL = f"""
SELECT msg_partition, reason, COUNT(*)::BIGINT AS messages
FROM ({QUARANTINED_MESSAGES_SQL}) GROUP BY ALL
"""


def _sessions_of(events_sql: str) -> str:
    return f"""
SELECT user_id,
       CAST(user_id AS VARCHAR) || '_' || strftime(w, '%Y%m%d%H%M%S') AS session_id,
       w AS session_start, w + INTERVAL 5 MINUTE AS session_end, device,
       '5 MINUTE' AS session_duration,
       COALESCE(bool_or(action = 'login'), false) AS did_login,
       COALESCE(bool_or(action = 'purchase'), false) AS did_purchase,
       COUNT(*)::BIGINT AS total_actions
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, event_time) AS w FROM ({events_sql}))
GROUP BY user_id, device, w
"""


SESSIONS_FROM_TOPIC_SQL = _sessions_of(VALID_EVENTS_SQL)

ACTIONS_PER_WINDOW_SQL = f"""
SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, action, COUNT(*)::BIGINT AS events
FROM ({VALID_EVENTS_SQL}) GROUP BY ALL
"""

DEVICE_ACTION_MIX_SQL = f"""
SELECT device, action, COUNT(*)::BIGINT AS events, COUNT(DISTINCT user_id)::BIGINT AS users
FROM ({VALID_EVENTS_SQL}) GROUP BY ALL
"""

HOURLY_ACTIVE_USERS_SQL = f"""
SELECT date_trunc('hour', event_time) AS hour, COUNT(DISTINCT user_id)::BIGINT AS users,
       COUNT(*)::BIGINT AS events
FROM ({VALID_EVENTS_SQL}) GROUP BY ALL
"""

TOP_TEN_USERS_PER_DAY_SQL = f"""
SELECT day, rank::INTEGER AS rank, user_id, events FROM (
  SELECT day, user_id, events,
         row_number() OVER (PARTITION BY day ORDER BY events DESC, user_id ASC) AS rank
  FROM (SELECT CAST(event_time AS DATE) AS day, user_id, COUNT(*)::BIGINT AS events
        FROM ({VALID_EVENTS_SQL}) GROUP BY ALL)
) WHERE rank <= 10
"""

DEVICE_SHARE_PER_WINDOW_SQL = f"""
SELECT window_start, device, events, events / SUM(events) OVER (PARTITION BY window_start) AS share
FROM (SELECT time_bucket(INTERVAL 30 MINUTE, event_time) AS window_start, device, COUNT(*)::BIGINT AS events
      FROM ({VALID_EVENTS_SQL}) GROUP BY ALL)
"""

USER_FIRST_LAST_SEEN_SQL = f"""
SELECT user_id, MIN(event_time) AS first_event, MAX(event_time) AS last_event,
       COUNT(*)::BIGINT AS events, COUNT(DISTINCT device)::BIGINT AS devices,
       COUNT(DISTINCT CAST(event_time AS DATE))::BIGINT AS active_days
FROM ({VALID_EVENTS_SQL}) GROUP BY user_id
"""

SESSION_ACTION_COUNTS_SQL = f"""
SELECT user_id, device, time_bucket(INTERVAL 5 MINUTE, event_time) AS session_start, action,
       COUNT(*)::BIGINT AS events
FROM ({VALID_EVENTS_SQL}) GROUP BY ALL
"""

USER_DAILY_SESSIONS_SQL = f"""
SELECT user_id, CAST(session_start AS DATE) AS day, COUNT(*)::BIGINT AS sessions,
       COUNT(*) FILTER (WHERE did_login)::BIGINT AS login_sessions,
       COUNT(*) FILTER (WHERE did_purchase)::BIGINT AS purchase_sessions,
       SUM(total_actions)::BIGINT AS actions
FROM ({SESSIONS_FROM_TOPIC_SQL}) GROUP BY ALL
"""

MULTI_DEVICE_USERS_SQL = f"""
SELECT user_id, time_bucket(INTERVAL 30 MINUTE, session_start) AS window_start,
       COUNT(DISTINCT device)::BIGINT AS devices, SUM(total_actions)::BIGINT AS actions
FROM ({SESSIONS_FROM_TOPIC_SQL}) GROUP BY ALL HAVING COUNT(DISTINCT device) >= 2
"""

PURCHASE_SESSION_SHARE_SQL = f"""
SELECT time_bucket(INTERVAL 30 MINUTE, session_start) AS window_start, COUNT(*)::BIGINT AS sessions,
       COUNT(*) FILTER (WHERE did_purchase)::BIGINT AS purchase_sessions,
       (COUNT(*) FILTER (WHERE did_purchase)) / COUNT(*) AS share
FROM ({SESSIONS_FROM_TOPIC_SQL}) GROUP BY ALL
"""

DUPLICATE_PAYLOADS_SQL = """
SELECT value, COUNT(*)::BIGINT AS copies, timezone('UTC', MIN(msg_timestamp)) AS first_seen,
       timezone('UTC', MAX(msg_timestamp)) AS last_seen
FROM app_messages WHERE value IS NOT NULL GROUP BY value HAVING COUNT(*) >= 2
"""

PAYLOAD_EXTRA_FIELDS_SQL = f"""
SELECT field, COUNT(*)::BIGINT AS messages, MIN(msg_timestamp) AS first_seen FROM (
  SELECT DISTINCT msg_partition, msg_offset, msg_timestamp, unnest(json_keys(value)) AS field
  FROM ({CLASSIFIED_MESSAGES_SQL}) WHERE reason IS DISTINCT FROM 'malformed'
) WHERE field NOT IN ('user_id', 'action', 'event_time_raw', 'device') GROUP BY field
"""

PARTITION_THROUGHPUT_SQL = """
SELECT msg_partition, date_trunc('hour', timezone('UTC', msg_timestamp)) AS hour,
       COUNT(*)::BIGINT AS messages, COUNT(*) FILTER (WHERE value IS NULL)::BIGINT AS null_values,
       COALESCE(SUM(octet_length(encode(value))), 0)::BIGINT AS payload_bytes,
       MIN(msg_offset) AS first_offset, MAX(msg_offset) AS last_offset
FROM app_messages GROUP BY ALL
"""

COMMIT_REGRESSIONS_SQL = """
SELECT group_id, msg_partition, commit_time, committed_offset, previous_offset,
       previous_offset - committed_offset AS reread
FROM (
  SELECT group_id, msg_partition, timezone('UTC', commit_time) AS commit_time, committed_offset,
         lag(committed_offset) OVER (PARTITION BY group_id, msg_partition
                                     ORDER BY commit_time, committed_offset) AS previous_offset
  FROM (SELECT DISTINCT * FROM offset_commits)
) WHERE committed_offset < previous_offset
"""

CURRENT_COMMITS_SQL = """
SELECT group_id, msg_partition, committed_offset, commit_time FROM (
  SELECT group_id, msg_partition, committed_offset, timezone('UTC', commit_time) AS commit_time,
         row_number() OVER (PARTITION BY group_id, msg_partition
                            ORDER BY commit_time DESC, committed_offset DESC) AS rn
  FROM offset_commits
) WHERE rn = 1
"""

PARTITION_LAG_SQL = f"""
SELECT c.group_id, c.msg_partition, c.committed_offset, c.commit_time, e.end_offset,
       e.end_offset - c.committed_offset AS lag
FROM ({CURRENT_COMMITS_SQL}) c
LEFT JOIN (SELECT msg_partition, MAX(msg_offset) + 1 AS end_offset FROM app_messages GROUP BY ALL) e
USING (msg_partition)
"""

RESUMED_SESSIONS_SQL = _sessions_of(
    f"""
SELECT v.* FROM ({VALID_EVENTS_SQL}) v
JOIN ({CURRENT_COMMITS_SQL}) c ON c.group_id = 'sessionizer' AND c.msg_partition = v.msg_partition
WHERE v.msg_offset >= c.committed_offset
"""
)

STORED_SESSIONS_SQL = """
SELECT user_id, session_id, timezone('UTC', session_start) AS session_start,
       timezone('UTC', session_end) AS session_end, device, session_duration,
       did_login, did_purchase, total_actions
FROM session_store
"""


def _device_rollup_of(sessions_sql: str, width: str = "INTERVAL 30 MINUTE") -> str:
    return f"""
SELECT user_id, w AS window_start, w + {width} AS window_end, device,
       SUM(total_actions)::BIGINT AS actions,
       COUNT(*) FILTER (WHERE did_purchase)::BIGINT AS purchase_sessions,
       COUNT(*) FILTER (WHERE did_login)::BIGINT AS login_sessions
FROM (SELECT *, time_bucket({width}, session_start) AS w FROM ({sessions_sql}))
GROUP BY user_id, w, device
"""


def _user_rollup_of(sessions_sql: str, rule: str, width: str = "INTERVAL 30 MINUTE") -> str:
    test = "= 1" if rule == "exactly_one" else ">= 1"
    return f"""
SELECT user_id, window_start, window_end,
       to_json(map(list(device ORDER BY device), list(actions ORDER BY device)))::VARCHAR
           AS action_made_from_each_device,
       SUM(actions)::BIGINT AS actions,
       CASE WHEN MAX(purchase_sessions) {test} THEN 'Yes' ELSE 'No' END AS any_purchase,
       CASE WHEN MAX(login_sessions) {test} THEN 'Yes' ELSE 'No' END AS any_login
FROM ({_device_rollup_of(sessions_sql, width)})
GROUP BY user_id, window_start, window_end
"""


DEVICE_ROLLUP_SQL = _device_rollup_of(STORED_SESSIONS_SQL)
USER_ROLLUP_EXACTLY_ONE_SQL = _user_rollup_of(STORED_SESSIONS_SQL, "exactly_one")
USER_ROLLUP_ANY_SQL = _user_rollup_of(STORED_SESSIONS_SQL, "any")
USER_ROLLUP_HOURLY_SQL = _user_rollup_of(STORED_SESSIONS_SQL, "any", "INTERVAL 1 HOUR")
USER_ROLLUP_DAILY_SQL = _user_rollup_of(STORED_SESSIONS_SQL, "any", "INTERVAL 1 DAY")

ROLLUP_BALANCE_SQL = f"""
SELECT e.window_start, e.events, s.session_actions, r.rollup_actions,
       (e.events IS NOT DISTINCT FROM s.session_actions
        AND e.events IS NOT DISTINCT FROM r.rollup_actions) AS balanced
FROM (SELECT time_bucket(INTERVAL 30 MINUTE, event_time) AS window_start, COUNT(*)::BIGINT AS events
      FROM ({VALID_EVENTS_SQL}) GROUP BY ALL) e
LEFT JOIN (SELECT time_bucket(INTERVAL 30 MINUTE, session_start) AS window_start,
                  SUM(total_actions)::BIGINT AS session_actions
           FROM ({SESSIONS_FROM_TOPIC_SQL}) GROUP BY ALL) s USING (window_start)
LEFT JOIN (SELECT window_start, SUM(actions)::BIGINT AS rollup_actions
           FROM ({_user_rollup_of(SESSIONS_FROM_TOPIC_SQL, "any")}) GROUP BY ALL) r USING (window_start)
"""

SESSION_ID_COLLISIONS_SQL = """
SELECT session_id, COUNT(*)::BIGINT AS sessions, list_sort(list(DISTINCT device)) AS devices
FROM session_store WHERE session_id IS NOT NULL GROUP BY session_id HAVING COUNT(*) >= 2
"""

SESSION_STORE_VALIDATION_SQL = f"""
SELECT user_id, device, session_start, session_end, rule FROM (
  SELECT user_id, device, session_start, session_end, unnest([
    CASE WHEN NOT (session_end = session_start + INTERVAL 5 MINUTE
                   AND epoch_us(session_start) % 300000000 = 0) THEN 'bad_window' END,
    CASE WHEN session_id IS DISTINCT FROM
              CAST(user_id AS VARCHAR) || '_' || strftime(session_start, '%Y%m%d%H%M%S') THEN 'bad_id' END,
    CASE WHEN session_duration IS DISTINCT FROM '5 MINUTE' THEN 'bad_label' END,
    CASE WHEN did_login IS NULL OR did_purchase IS NULL OR total_actions IS NULL THEN 'null_value' END,
    CASE WHEN total_actions < 1 THEN 'bad_count' END]) AS rule
  FROM ({STORED_SESSIONS_SQL})
) WHERE rule IS NOT NULL
"""

STORE_RECONCILIATION_SQL = f"""
SELECT s.user_id, s.device, s.session_start, s.session_end,
       s.did_login AS stored_login, s.did_purchase AS stored_purchase, s.total_actions AS stored_actions,
       c.did_login AS computed_login, c.did_purchase AS computed_purchase, c.total_actions AS computed_actions
FROM ({STORED_SESSIONS_SQL}) s JOIN ({SESSIONS_FROM_TOPIC_SQL}) c
  USING (user_id, device, session_start, session_end)
WHERE s.did_login IS DISTINCT FROM c.did_login OR s.did_purchase IS DISTINCT FROM c.did_purchase
   OR s.total_actions IS DISTINCT FROM c.total_actions
"""

SESSION_STORE_DAILY_SQL = f"""
SELECT CAST(session_start AS DATE) AS day, device, COUNT(*)::BIGINT AS sessions,
       COUNT(*) FILTER (WHERE did_login)::BIGINT AS login_sessions,
       COUNT(*) FILTER (WHERE did_purchase)::BIGINT AS purchase_sessions,
       COALESCE(SUM(total_actions), 0)::BIGINT AS actions
FROM ({STORED_SESSIONS_SQL}) GROUP BY ALL
"""


def _merged_store_of(updates_sql: str) -> str:
    return f"""
SELECT * FROM ({STORED_SESSIONS_SQL}) s
WHERE NOT EXISTS (SELECT 1 FROM ({updates_sql}) u
                  WHERE u.user_id = s.user_id AND u.device = s.device
                    AND u.session_start = s.session_start AND u.session_end = s.session_end)
UNION ALL
SELECT * FROM ({updates_sql})
"""


BACKFILL_UPSERT_SQL = _merged_store_of(SESSIONS_FROM_TOPIC_SQL)
BACKFILL_CHANGES_SQL = f"""
SELECT n.user_id, n.device, n.session_start, n.session_end,
       CASE WHEN s.user_id IS NULL THEN 'inserted' ELSE 'updated' END AS change,
       s.session_id AS old_session_id, n.session_id AS new_session_id,
       s.did_login AS old_did_login, n.did_login AS new_did_login,
       s.did_purchase AS old_did_purchase, n.did_purchase AS new_did_purchase,
       s.total_actions AS old_total_actions, n.total_actions AS new_total_actions
FROM ({SESSIONS_FROM_TOPIC_SQL}) n
LEFT JOIN ({STORED_SESSIONS_SQL}) s USING (user_id, device, session_start, session_end)
WHERE s.user_id IS NULL
   OR s.session_id IS DISTINCT FROM n.session_id OR s.session_duration IS DISTINCT FROM n.session_duration
   OR s.did_login IS DISTINCT FROM n.did_login OR s.did_purchase IS DISTINCT FROM n.did_purchase
   OR s.total_actions IS DISTINCT FROM n.total_actions
"""
BACKFILL_RANGE_SQL = _merged_store_of(
    f"""SELECT * FROM ({SESSIONS_FROM_TOPIC_SQL})
        WHERE session_start >= TIMESTAMP '2026-03-02 00:00:00' AND session_start < TIMESTAMP '2026-03-03 00:00:00'"""
)

CLOSED_SESSIONS_SQL = f"""
SELECT * FROM ({SESSIONS_FROM_TOPIC_SQL})
WHERE session_end <= (SELECT MAX(event_time) FROM ({VALID_EVENTS_SQL})) - INTERVAL 5 SECOND
"""

CLOSED_ACTION_COUNTS_SQL = f"""
SELECT * FROM ({ACTIONS_PER_WINDOW_SQL})
WHERE window_start + INTERVAL 5 MINUTE <= (SELECT MAX(event_time) FROM ({VALID_EVENTS_SQL})) - INTERVAL 5 SECOND
"""

CLOSED_ACTIVE_USERS_SQL = f"""
SELECT window_start, COUNT(DISTINCT user_id)::BIGINT AS users, COUNT(*)::BIGINT AS events
FROM (SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, user_id FROM ({VALID_EVENTS_SQL}))
WHERE window_start + INTERVAL 5 MINUTE <= (SELECT MAX(event_time) FROM ({VALID_EVENTS_SQL})) - INTERVAL 5 SECOND
GROUP BY window_start
"""

STREAMED_STORE_SQL = _merged_store_of(CLOSED_SESSIONS_SQL)
CLOSED_ROLLUP_WINDOWS_SQL = f"""
SELECT * FROM ({_user_rollup_of(SESSIONS_FROM_TOPIC_SQL, "any")})
WHERE window_end <= (SELECT MAX(event_time) FROM ({VALID_EVENTS_SQL})) - INTERVAL 5 SECOND
"""
STREAMED_STORE_ROLLUP_SQL = _user_rollup_of(STREAMED_STORE_SQL, "exactly_one")

STORED_ROLLUP_SQL = """
SELECT user_id, timezone('UTC', window_start) AS window_start, timezone('UTC', window_end) AS window_end,
       action_made_from_each_device, actions, any_purchase, any_login
FROM rollup_store
"""

DISTINCT_ROLLUP_ROWS_SQL = f"SELECT DISTINCT * FROM ({STORED_ROLLUP_SQL})"

ROLLUP_RANGE_SQL = f"""
SELECT * FROM ({STORED_ROLLUP_SQL})
WHERE window_start >= TIMESTAMP '2026-03-01 00:00:00' AND window_start < TIMESTAMP '2026-03-02 00:00:00'
"""


def _windows_replaced(new_sql: str) -> str:
    return f"""
SELECT * FROM ({STORED_ROLLUP_SQL}) o
WHERE o.window_start NOT IN (SELECT DISTINCT window_start FROM ({new_sql}))
UNION ALL
SELECT * FROM ({new_sql})
"""


ROLLUP_OVERWRITE_DYNAMIC_SQL = _windows_replaced(USER_ROLLUP_EXACTLY_ONE_SQL)
ROLLUP_INCREMENTAL_RANGE_SQL = _windows_replaced(
    _user_rollup_of(
        f"""SELECT * FROM ({STORED_SESSIONS_SQL})
            WHERE session_start >= TIMESTAMP '2026-03-02 00:00:00' AND session_start < TIMESTAMP '2026-03-03 00:00:00'""",
        "exactly_one",
    )
)

# Arrival-order watermark: the greatest earlier event time minus 5 seconds.
ANNOTATED_LATENESS_SQL = f"""
SELECT *, watermark IS NOT NULL AND window_end <= watermark AS late FROM (
  SELECT msg_partition, msg_offset, user_id, device, event_time, msg_timestamp,
         MAX(event_time) OVER (ORDER BY msg_timestamp, msg_partition, msg_offset
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 5 SECOND AS watermark,
         time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 5 MINUTE AS window_end
  FROM ({VALID_EVENTS_SQL})
)
"""

LATE_ARRIVALS_SQL = f"""
SELECT msg_partition, msg_offset, user_id, device, event_time, msg_timestamp, watermark, window_end
FROM ({ANNOTATED_LATENESS_SQL}) WHERE late
"""

LATE_SHARE_PER_WINDOW_SQL = f"""
SELECT window_end - INTERVAL 5 MINUTE AS window_start, COUNT(*)::BIGINT AS events,
       COUNT(*) FILTER (WHERE late)::BIGINT AS late_events
FROM ({ANNOTATED_LATENESS_SQL}) GROUP BY ALL
"""

EXPORTED_ACTIONS_SQL = f"SELECT user_id, action FROM ({VALID_EVENTS_SQL})"

DEVICE_NAME_VARIANTS_SQL = f"""
SELECT folded, device, events FROM (
  SELECT device, events, folded, COUNT(*) OVER (PARTITION BY folded) AS spellings FROM (
    SELECT device, COUNT(*)::BIGINT AS events,
           lower(regexp_replace(trim(regexp_replace(nfc_normalize(device), '\\s+', ' ', 'g')), '\\s+', ' ', 'g'))
               AS folded
    FROM ({VALID_EVENTS_SQL}) GROUP BY device
  )
) WHERE spellings >= 2
"""

EVENTS_WITH_VISIT_SQL = f"""
SELECT *, SUM(starts) OVER (PARTITION BY user_id ORDER BY event_time, msg_partition, msg_offset
                            ROWS UNBOUNDED PRECEDING) AS visit
FROM (
  SELECT *, CASE WHEN event_time - lag(event_time) OVER w < INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
  FROM ({VALID_EVENTS_SQL}) WINDOW w AS (PARTITION BY user_id ORDER BY event_time, msg_partition, msg_offset)
)
"""

INACTIVITY_SESSIONS_SQL = f"""
SELECT user_id, MIN(event_time) AS visit_start, MAX(event_time) AS visit_end, COUNT(*)::BIGINT AS events,
       COUNT(DISTINCT device)::BIGINT AS devices, COALESCE(bool_or(action = 'login'), false) AS did_login,
       COALESCE(bool_or(action = 'purchase'), false) AS did_purchase
FROM ({EVENTS_WITH_VISIT_SQL}) GROUP BY user_id, visit
"""

ACTION_TRANSITIONS_SQL = f"""
SELECT action, next_action, transitions, transitions / SUM(transitions) OVER (PARTITION BY action) AS share
FROM (
  SELECT action, next_action, COUNT(*)::BIGINT AS transitions FROM (
    SELECT action, lead(action) OVER w AS next_action, lead(event_time) OVER w AS next_time
    FROM ({EVENTS_WITH_VISIT_SQL})
    WINDOW w AS (PARTITION BY user_id, visit ORDER BY event_time, msg_partition, msg_offset)
  ) WHERE next_time IS NOT NULL GROUP BY ALL
)
"""

AD_CLICK_ATTRIBUTION_SQL = f"""
WITH e AS MATERIALIZED ({VALID_EVENTS_SQL}),
purchases AS (SELECT row_number() OVER () AS n, * FROM e WHERE action = 'purchase')
SELECT p.msg_partition, p.msg_offset, p.user_id, p.event_time AS purchase_time,
       c.event_time AS click_time, c.device AS click_device
FROM purchases p LEFT JOIN e c
  ON c.user_id = p.user_id AND c.action = 'ad_click'
 AND c.event_time BETWEEN p.event_time - INTERVAL 24 HOUR AND p.event_time
QUALIFY row_number() OVER (PARTITION BY p.n ORDER BY c.event_time DESC, c.msg_partition DESC, c.msg_offset DESC) = 1
"""

PURCHASE_FUNNEL_SQL = f"""
WITH e AS MATERIALIZED (SELECT *, CAST(event_time AS DATE) AS day FROM ({VALID_EVENTS_SQL})),
viewed AS (SELECT day, user_id, MIN(event_time) AS t FROM e WHERE action = 'view_product' GROUP BY ALL),
carted AS (SELECT e.day, e.user_id, MIN(event_time) AS t FROM e JOIN viewed v
           ON e.day = v.day AND e.user_id = v.user_id AND event_time >= t WHERE action = 'add_to_cart' GROUP BY ALL),
bought AS (SELECT DISTINCT e.day, e.user_id FROM e JOIN carted c
           ON e.day = c.day AND e.user_id = c.user_id AND event_time >= t WHERE action = 'purchase')
SELECT day, viewers, carters, buyers, CASE WHEN viewers > 0 THEN buyers / viewers END AS conversion
FROM (SELECT day, (SELECT COUNT(*) FROM viewed v WHERE v.day = d.day)::BIGINT AS viewers,
             (SELECT COUNT(*) FROM carted c WHERE c.day = d.day)::BIGINT AS carters,
             (SELECT COUNT(*) FROM bought b WHERE b.day = d.day)::BIGINT AS buyers
      FROM (SELECT DISTINCT day FROM e) d)
"""

USER_RETENTION_SQL = f"""
WITH e AS MATERIALIZED (SELECT DISTINCT user_id, CAST(event_time AS DATE) AS day FROM ({VALID_EVENTS_SQL})),
cohorts AS (SELECT user_id, MIN(day) AS cohort_day FROM e GROUP BY ALL),
sizes AS (SELECT cohort_day, COUNT(*)::BIGINT AS cohort_users FROM cohorts GROUP BY ALL)
SELECT cohort_day, (day - cohort_day)::INTEGER AS day_offset, COUNT(*)::BIGINT AS users, cohort_users,
       COUNT(*) / cohort_users AS share
FROM e JOIN cohorts USING (user_id) JOIN sizes USING (cohort_day)
GROUP BY cohort_day, cohort_users, day - cohort_day
"""

# What correcting late data does to the roll-up: windows of sessions that the
# backfill would insert or update come from the merged table, others stay.
LATE_DATA_CORRECTION_SQL = f"""
WITH affected AS (
  SELECT DISTINCT time_bucket(INTERVAL 30 MINUTE, session_start) AS window_start FROM ({BACKFILL_CHANGES_SQL})
)
SELECT * FROM ({STORED_ROLLUP_SQL}) WHERE window_start NOT IN (FROM affected)
UNION ALL
SELECT * FROM ({_user_rollup_of(BACKFILL_UPSERT_SQL, "exactly_one")}) WHERE window_start IN (FROM affected)
"""

ROLLUP_WITHOUT_ERASED_USERS_SQL = f"SELECT * FROM ({STORED_ROLLUP_SQL}) WHERE user_id <> 4242"

UNIFIED_DEVICES_SQL = f"""
WITH backfilled AS MATERIALIZED ({BACKFILL_UPSERT_SQL}),
folded AS (
  SELECT device, count(*) AS rows,
         lower(regexp_replace(trim(regexp_replace(nfc_normalize(device), '\\s+', ' ', 'g')), '\\s+', ' ', 'g'))
             AS folded
  FROM backfilled GROUP BY device
),
named AS (
  SELECT device, first_value(device) OVER (PARTITION BY folded ORDER BY rows DESC, encode(device)) AS common
  FROM folded
)
SELECT user_id, min(session_id) AS session_id, session_start, session_end, common AS device,
       min(session_duration) AS session_duration, bool_or(did_login) AS did_login,
       bool_or(did_purchase) AS did_purchase, sum(total_actions)::BIGINT AS total_actions
FROM backfilled JOIN named USING (device)
GROUP BY user_id, common, session_start, session_end
"""

# Times that only their writing keeps from being accepted, cut to whole milliseconds.
REPAIRED_EVENTS_SQL = rf"""
SELECT msg_partition, msg_offset, user_id, action, event_time, device
FROM (
  SELECT * EXCLUDE (event_time), try_strptime(
           replace(event_time_raw[1:19], ' ', 'T') || '.' || rpad(regexp_extract(event_time_raw, '\.([0-9]+)', 1), 3, '0')[1:3],
           '%Y-%m-%dT%H:%M:%S.%g') AS event_time
  FROM ({CLASSIFIED_MESSAGES_SQL})
  WHERE reason = 'no_event_time' AND regexp_full_match(event_time_raw,
      '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]{{1,9}})?Z?')
) WHERE event_time IS NOT NULL
"""

CLEAN_MESSAGE_EVENTS_SQL = f"""
SELECT user_id::VARCHAR AS msg_key, user_id, action, event_time_raw, event_time, device
FROM (SELECT DISTINCT ON (value) * FROM ({CLASSIFIED_MESSAGES_SQL}) WHERE reason IS NULL)
"""

ABANDONED_CARTS_SQL = f"""
WITH e AS (SELECT DISTINCT user_id, action, event_time FROM ({VALID_EVENTS_SQL})
           WHERE action IN ('add_to_cart', 'purchase'))
SELECT user_id, event_time AS cart_time, event_time + INTERVAL 60 MINUTE AS due_time
FROM e AS cart
WHERE action = 'add_to_cart'
  AND event_time + INTERVAL 60 MINUTE <= (SELECT MAX(event_time) FROM ({VALID_EVENTS_SQL})) - INTERVAL 5 SECOND
  AND NOT EXISTS (SELECT 1 FROM e WHERE e.user_id = cart.user_id
                    AND e.event_time <= cart.event_time + INTERVAL 60 MINUTE
                    AND (e.event_time > cart.event_time OR e.event_time = cart.event_time AND e.action = 'purchase'))
"""

# Events count until an hour after their session's end; the clock is the lesser of event and arrival time.
CORRECTED_SESSIONS_SQL = f"""
SELECT * FROM ({_sessions_of(f"""
  SELECT * FROM ({VALID_EVENTS_SQL})
  WHERE msg_timestamp < time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 65 MINUTE""")})
WHERE session_end <= (SELECT max(least(event_time, msg_timestamp)) FROM ({VALID_EVENTS_SQL})) - INTERVAL 5 SECOND
"""

ARCHIVED_SESSIONS_SQL = f"""
SELECT session_start::DATE AS day, * FROM ({BACKFILL_UPSERT_SQL}) WHERE session_start < TIMESTAMP '2026-03-04'
"""

ACTIVE_USERS_PER_RANGE_SQL = f"""
WITH midnights AS (SELECT unnest(generate_series(TIMESTAMP '2026-03-02', TIMESTAMP '2026-03-09', INTERVAL 1 DAY)) AS at)
SELECT a.at AS range_start, b.at AS range_end, count(user_id) AS events, count(DISTINCT user_id) AS users
FROM midnights a JOIN midnights b ON a.at < b.at
LEFT JOIN ({VALID_EVENTS_SQL}) e ON e.event_time >= a.at AND e.event_time < b.at
GROUP BY ALL
"""

# Expected-result SQL per job name in ``jobs``.
ORACLE_SQL = {
    "decode_messages": DECODED_EVENTS_SQL,
    "stream_ingest_events": DECODED_EVENTS_SQL,
    "quarantine_messages": QUARANTINED_MESSAGES_SQL,
    "reject_reason_counts": REJECTS_PER_PARTITION_REASON_SQL,
    "action_counts_per_window": ACTIONS_PER_WINDOW_SQL,
    "device_action_mix": DEVICE_ACTION_MIX_SQL,
    "hourly_active_users": HOURLY_ACTIVE_USERS_SQL,
    "top_users_per_day": TOP_TEN_USERS_PER_DAY_SQL,
    "device_share_per_window": DEVICE_SHARE_PER_WINDOW_SQL,
    "user_first_last_seen": USER_FIRST_LAST_SEEN_SQL,
    "session_kpis": SESSIONS_FROM_TOPIC_SQL,
    "session_action_counts": SESSION_ACTION_COUNTS_SQL,
    "user_daily_sessions": USER_DAILY_SESSIONS_SQL,
    "multi_device_users": MULTI_DEVICE_USERS_SQL,
    "purchase_session_share": PURCHASE_SESSION_SHARE_SQL,
    "duplicate_payloads": DUPLICATE_PAYLOADS_SQL,
    "payload_extra_fields": PAYLOAD_EXTRA_FIELDS_SQL,
    "partition_throughput": PARTITION_THROUGHPUT_SQL,
    "commit_regressions": COMMIT_REGRESSIONS_SQL,
    "partition_lag_report": PARTITION_LAG_SQL,
    "resume_from_commits": RESUMED_SESSIONS_SQL,
    "session_store_scan": STORED_SESSIONS_SQL,
    "device_rollup": DEVICE_ROLLUP_SQL,
    "user_rollup_exactly_one": USER_ROLLUP_EXACTLY_ONE_SQL,
    "session_rollup_job": USER_ROLLUP_EXACTLY_ONE_SQL,
    "user_rollup": USER_ROLLUP_ANY_SQL,
    "user_rollup_daily": USER_ROLLUP_DAILY_SQL,
    "user_rollup_hourly": USER_ROLLUP_HOURLY_SQL,
    "rollup_balance_check": ROLLUP_BALANCE_SQL,
    "session_id_collisions": SESSION_ID_COLLISIONS_SQL,
    "session_store_validation": SESSION_STORE_VALIDATION_SQL,
    "store_reconciliation": STORE_RECONCILIATION_SQL,
    "session_store_daily_summary": SESSION_STORE_DAILY_SQL,
    "backfill_sessions_upsert": BACKFILL_UPSERT_SQL,
    "backfill_sessions_range": BACKFILL_RANGE_SQL,
    "backfill_changes": BACKFILL_CHANGES_SQL,
    "stream_session_kpis": CLOSED_SESSIONS_SQL,
    "stream_action_counts": CLOSED_ACTION_COUNTS_SQL,
    "stream_active_users": CLOSED_ACTIVE_USERS_SQL,
    "stream_sessions_to_store": STREAMED_STORE_SQL,
    "stream_user_rollup": CLOSED_ROLLUP_WINDOWS_SQL,
    "messages_to_rollup": STREAMED_STORE_ROLLUP_SQL,
    "rollup_store_compaction": DISTINCT_ROLLUP_ROWS_SQL,
    "rollup_range_read": ROLLUP_RANGE_SQL,
    "rollup_overwrite_dynamic": ROLLUP_OVERWRITE_DYNAMIC_SQL,
    "rollup_incremental_range": ROLLUP_INCREMENTAL_RANGE_SQL,
    "late_arrival_report": LATE_ARRIVALS_SQL,
    "late_share_per_window": LATE_SHARE_PER_WINDOW_SQL,
    "export_actions_csv": EXPORTED_ACTIONS_SQL,
    "device_name_variants": DEVICE_NAME_VARIANTS_SQL,
    "inactivity_sessions": INACTIVITY_SESSIONS_SQL,
    "action_transitions": ACTION_TRANSITIONS_SQL,
    "ad_click_attribution": AD_CLICK_ATTRIBUTION_SQL,
    "purchase_funnel": PURCHASE_FUNNEL_SQL,
    "user_retention": USER_RETENTION_SQL,
    "late_data_correction": LATE_DATA_CORRECTION_SQL,
    "erase_users": ROLLUP_WITHOUT_ERASED_USERS_SQL,
    "unify_devices": UNIFIED_DEVICES_SQL,
    "archive_sessions": ARCHIVED_SESSIONS_SQL,
    "stream_abandoned_carts": ABANDONED_CARTS_SQL,
}
