"""Expected results, stated as SQL for DuckDB.

Each constant is a complete query over views named after the tables
(``action_log``, ``abtest_log``, ``click_pv``, ...).  They are written
independently of the Spark code, with DuckDB's own JSON functions and window
functions, and the tests compare each Spark query with its statement.
Times are epoch milliseconds from ``epoch_us(ts) // 1000``; calendar dates in
China Standard Time use its fixed UTC+8 offset.
"""

# Parsed user-action messages: every level read once, with the reject reason.
_ACTIONS = """
a0 AS (
  SELECT value, src_part, seq, arrival_ts, epoch_us(arrival_ts) // 1000 AS arrival_ms,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN true ELSE false END AS v_ok
  FROM action_log
), a1 AS (
  SELECT *, CASE WHEN v_ok THEN json_extract_string(value, '$.project') END AS project,
            CASE WHEN v_ok THEN json_extract_string(value, '$.content') END AS c_text
  FROM a0
), a2 AS (
  SELECT *, CASE WHEN json_valid(c_text) AND json_type(c_text) = 'OBJECT' THEN true ELSE false END AS c_ok FROM a1
), a3 AS (
  SELECT *, CASE WHEN c_ok THEN json_extract_string(c_text, '$.properties') END AS p_text,
            CASE WHEN c_ok THEN json_extract_string(c_text, '$.event') END AS action,
            CASE WHEN c_ok THEN json_extract_string(c_text, '$.time') END AS time_text
  FROM a2
), a4 AS (
  SELECT *, CASE WHEN json_valid(p_text) AND json_type(p_text) = 'OBJECT' THEN true ELSE false END AS p_ok FROM a3
), parsed AS (
  SELECT *, CASE WHEN p_ok THEN json_extract_string(p_text, '$.userId') END AS user_id,
            CASE WHEN p_ok THEN json_extract_string(p_text, '$.article_id') END AS article_id,
            CASE WHEN NOT v_ok THEN 'malformed_json'
                 WHEN c_text IS NULL OR c_text = '' THEN 'missing_content'
                 WHEN NOT c_ok THEN 'malformed_json'
                 WHEN p_text IS NULL THEN 'missing_properties'
                 WHEN NOT p_ok THEN 'malformed_json' END AS reject_reason
  FROM a4
), accepted AS (
  SELECT * FROM parsed WHERE reject_reason IS NULL
), clicks AS (
  SELECT * FROM accepted WHERE user_id IS NOT NULL AND article_id IS NOT NULL AND action = 'AppClick'
)"""

# Own and inherited event time of every action message.
_TIMED = """
, owned AS (
  SELECT *, project = 'newsearn' AND c_ok AND time_text IS NOT NULL AS has_time,
         CASE WHEN regexp_full_match(time_text, '[+-]?[0-9]+') THEN try_cast(time_text AS BIGINT) END AS parsed_ms
  FROM parsed
), owned2 AS (
  SELECT *, CASE WHEN has_time THEN parsed_ms END AS own_ms,
         coalesce(has_time AND parsed_ms IS NULL, false) AS bad_time
  FROM owned
), timed AS (
  SELECT *, CASE WHEN NOT bad_time THEN coalesce(
           last_value(own_ms IGNORE NULLS) OVER (PARTITION BY src_part ORDER BY seq
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) END AS event_ms
  FROM owned2
)"""

# Counted rows of the event-time count with each row's arrival-batch watermark
# (window 1000 ms, batch 200 ms); late when window end <= base - delay.
_LATENESS = """
, counted AS (
  SELECT *, (event_ms // 1000) * 1000 AS ws_ms, arrival_ms // 200 AS batch
  FROM timed
  WHERE event_ms IS NOT NULL AND contains(value, 'newsearn') AND contains(value, 'AppClick')
    AND reject_reason IS NULL AND user_id IS NOT NULL
), batch_max AS (
  SELECT arrival_ms // 200 AS batch, max(event_ms) AS bmax FROM timed GROUP BY 1
), batch_base AS (
  SELECT batch, max(bmax) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm_base
  FROM batch_max
), classified AS (
  SELECT c.*, b.wm_base, coalesce(c.ws_ms + 1000 <= b.wm_base - 1000, false) AS late
  FROM counted c JOIN batch_base b USING (batch)
)"""

# Content-recommendation assignments.
_EXPERIMENTS = """
e0 AS (
  SELECT value, src_part, seq, arrival_ts, epoch_us(arrival_ts) // 1000 AS arrival_ms,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN true ELSE false END AS v_ok
  FROM abtest_log
), experiments AS (
  SELECT *, CASE WHEN v_ok THEN json_extract_string(value, '$.userid') END AS user_id,
            CASE WHEN v_ok THEN json_extract_string(value, '$.domain_name') END AS domain_name,
            CASE WHEN v_ok THEN json_extract_string(value, '$.experiment_name') END AS experiment_name
  FROM e0 WHERE v_ok
), assignments AS (
  SELECT * FROM experiments WHERE domain_name = '内容推荐'
)"""

ACTION_TOPIC_ROWS = """
SELECT value, src_part, seq, arrival_ts FROM action_log"""

PARSED_ACTIONS = "WITH" + _ACTIONS + """
SELECT user_id, article_id, action, src_part, seq, arrival_ts FROM accepted"""

REJECTED_ACTIONS = "WITH" + _ACTIONS + """
SELECT value, src_part, seq, arrival_ts, reject_reason FROM parsed WHERE reject_reason IS NOT NULL"""

PARSED_EXPERIMENTS = "WITH" + _EXPERIMENTS + """
SELECT user_id, domain_name, experiment_name, src_part, seq, arrival_ts FROM experiments"""

REJECTED_EXPERIMENTS = """
SELECT value, src_part, seq, arrival_ts, 'malformed_json' AS reject_reason FROM abtest_log
WHERE NOT (CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN true ELSE false END)"""

RAW_WITH_BOTH_TERMS = """
SELECT value, src_part, seq, arrival_ts FROM action_log
WHERE contains(value, 'newsearn') AND contains(value, 'AppClick')"""

VALID_CLICKS = "WITH" + _ACTIONS + """
SELECT user_id, article_id, action, src_part, seq, arrival_ts FROM clicks"""

ACTIONS_WITH_USER = "WITH" + _ACTIONS + """
SELECT user_id, article_id, action, src_part, seq, arrival_ts FROM accepted WHERE user_id IS NOT NULL"""

CONTENT_RECOMMENDATION_ASSIGNMENTS = "WITH" + _EXPERIMENTS + """
SELECT user_id, domain_name, experiment_name, src_part, seq, arrival_ts FROM assignments"""

INHERITED_EVENT_TIME = "WITH" + _ACTIONS + _TIMED + """
SELECT value, src_part, seq, arrival_ts, event_ms FROM timed"""

EVENT_TIME_COUNTS = "WITH" + _ACTIONS + _TIMED + _LATENESS + """
SELECT epoch_ms(ws_ms) AS window_start, epoch_ms(ws_ms + 1000) AS window_end, user_id, count(*) AS cnt
FROM classified WHERE NOT late GROUP BY ws_ms, user_id"""

LATE_CLICKS = "WITH" + _ACTIONS + _TIMED + _LATENESS + """
SELECT value, src_part, seq, arrival_ts, event_ms, user_id, epoch_ms(ws_ms) AS window_start
FROM classified WHERE late"""

LOSS_BY_DELAY = "WITH" + _ACTIONS + _TIMED + _LATENESS + """
, delays AS (SELECT unnest([0, 1000, 10000, 60000, 600000])::BIGINT AS delay_ms)
SELECT d.delay_ms, count(j.seq) AS counted,
       count(j.seq) FILTER (WHERE j.ws_ms + 1000 <= j.wm_base - d.delay_ms) AS dropped,
       CASE WHEN count(j.seq) = 0 THEN 0.0 ELSE
         (count(j.seq) FILTER (WHERE j.ws_ms + 1000 <= j.wm_base - d.delay_ms))::DOUBLE / count(j.seq) END AS dropped_share
FROM delays d CROSS JOIN classified j GROUP BY d.delay_ms"""

BACKFILL_CLICK_WINDOWS = "WITH" + _ACTIONS + _TIMED + _LATENESS + """
SELECT epoch_ms(ws_ms) AS window_start, epoch_ms(ws_ms + 1000) AS window_end, user_id, count(*) AS cnt
FROM counted GROUP BY ws_ms, user_id"""

ACTION_STAT_TEXT = "WITH" + _ACTIONS + _TIMED + _LATENESS + """
SELECT epoch_ms(ws_ms) AS window_start, user_id,
       'ActionStat{userId=''' || user_id || ''', count=' || count(*) || '}' AS text
FROM classified WHERE NOT late GROUP BY ws_ms, user_id"""

ARRIVAL_TIME_COUNTS = "WITH" + _ACTIONS + """
SELECT epoch_ms((arrival_ms // 5000) * 5000) AS window_start, epoch_ms((arrival_ms // 5000) * 5000 + 5000) AS window_end,
       user_id, count(*) AS cnt
FROM clicks GROUP BY arrival_ms // 5000, user_id"""

KEY_VALUE_PAIRS = "WITH" + _ACTIONS + """
SELECT user_id AS key, CAST(count(*) AS VARCHAR) AS value, epoch_ms((arrival_ms // 5000) * 5000) AS window_start
FROM clicks GROUP BY arrival_ms // 5000, user_id"""

RUNNING_COUNTS = "WITH" + _ACTIONS + """
SELECT user_id, count(*) AS cnt FROM clicks GROUP BY user_id"""

RUNNING_COUNT_CHANGELOG = "WITH" + _ACTIONS + """
, per_batch AS (
  SELECT user_id, arrival_ms // 5000 AS batch, count(*) AS n FROM clicks GROUP BY 1, 2
), totals AS (
  SELECT *, sum(n) OVER (PARTITION BY user_id ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS new_cnt
  FROM per_batch
)
SELECT epoch_ms(batch * 5000) AS batch_start, true AS is_add, user_id, new_cnt::BIGINT AS cnt FROM totals
UNION ALL
SELECT epoch_ms(batch * 5000), false, user_id, (new_cnt - n)::BIGINT FROM totals WHERE new_cnt > n"""

WINDOW_JOIN = "WITH" + _ACTIONS + "," + _EXPERIMENTS + """
SELECT c.user_id AS userid, c.article_id, c.action, a.experiment_name AS exp_name,
       epoch_ms((c.arrival_ms // 10000) * 10000) AS window_start
FROM clicks c JOIN assignments a
  ON c.user_id = a.user_id AND c.arrival_ms // 10000 = a.arrival_ms // 10000"""

HISTORY_JOIN = "WITH" + _ACTIONS + "," + _EXPERIMENTS + """
SELECT c.user_id AS userid, c.article_id, c.action, a.experiment_name AS exp_name
FROM clicks c JOIN assignments a ON c.user_id = a.user_id"""

USER_ACTION_TEXT = "WITH" + _ACTIONS + """
SELECT 'UserAction{userId=''' || coalesce(user_id, 'null') || ''', articleId=''' || coalesce(article_id, 'null')
       || ''', action=''' || coalesce(action, 'null') || '''}' AS text, src_part, seq
FROM accepted"""

EXPERIMENT_TEXT = "WITH" + _EXPERIMENTS + """
SELECT 'Experiment{userId=''' || coalesce(user_id, 'null') || ''', domainName=''' || coalesce(domain_name, 'null')
       || ''', experimentName=''' || coalesce(experiment_name, 'null') || '''}' AS text, src_part, seq
FROM experiments"""

JOIN_RESULT_TEXT = "WITH" + _ACTIONS + "," + _EXPERIMENTS + """
SELECT '(true,JoinResult{userId=''' || c.user_id || ''', articleId=''' || coalesce(c.article_id, 'null')
       || ''', action=''' || coalesce(c.action, 'null') || ''', expName=''' || coalesce(a.experiment_name, 'null') || '''})' AS text
FROM clicks c JOIN assignments a ON c.user_id = a.user_id"""

OFFSET_COVERAGE = """
SELECT topic, src_part, count(*) AS n_rows, count(DISTINCT seq) AS offsets, min(seq) AS first_seq, max(seq) AS last_seq,
       max(seq) - min(seq) + 1 - count(DISTINCT seq) AS missing, count(*) - count(DISTINCT seq) AS replayed,
       max(arrival_ts) AS last_arrival
FROM (SELECT 'action_log' AS topic, * FROM action_log UNION ALL SELECT 'abtest_log', * FROM abtest_log)
GROUP BY topic, src_part"""

DUPLICATE_MESSAGES = """
WITH t AS (SELECT 'action_log' AS topic, * FROM action_log UNION ALL SELECT 'abtest_log', * FROM abtest_log),
rows AS (SELECT topic, count(*) AS n_rows FROM t GROUP BY topic),
dist AS (SELECT topic, count(*) AS distinct_rows FROM (SELECT DISTINCT topic, value, src_part, seq, arrival_ts FROM t) GROUP BY topic),
spv AS (SELECT topic, count(*) AS n FROM (SELECT DISTINCT topic, src_part, seq, value FROM t WHERE value IS NOT NULL) GROUP BY topic),
pv AS (SELECT topic, count(*) AS n FROM (SELECT DISTINCT topic, src_part, value FROM t WHERE value IS NOT NULL) GROUP BY topic)
SELECT rows.topic, n_rows, distinct_rows, n_rows - distinct_rows AS replayed_rows,
       coalesce(spv.n, 0) - coalesce(pv.n, 0) AS retried_values
FROM rows JOIN dist USING (topic) LEFT JOIN spv USING (topic) LEFT JOIN pv USING (topic)"""

REJECTS_PER_HOUR = "WITH" + _ACTIONS + _TIMED + """
, rej AS (
  SELECT 'action_log' AS topic, reject_reason, arrival_ms FROM parsed WHERE reject_reason IS NOT NULL
  UNION ALL
  SELECT 'action_log', 'bad_time', arrival_ms FROM timed WHERE reject_reason IS NULL AND bad_time
  UNION ALL
  SELECT 'abtest_log', 'malformed_json', epoch_us(arrival_ts) // 1000 FROM abtest_log
  WHERE NOT (CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN true ELSE false END)
)
SELECT topic, reject_reason, epoch_ms((arrival_ms // 3600000) * 3600000) AS hour, count(*) AS rejects
FROM rej GROUP BY topic, reject_reason, arrival_ms // 3600000"""

CLICKS_PER_EXPERIMENT = "WITH" + _ACTIONS + "," + _EXPERIMENTS + """
, assigned AS (
  SELECT DISTINCT experiment_name AS exp_name, user_id FROM assignments
  WHERE user_id IS NOT NULL AND experiment_name IS NOT NULL
), per_user AS (SELECT user_id, count(*) AS n FROM clicks GROUP BY user_id)
SELECT exp_name, count(*) AS assigned_users, count(p.n) AS clicking_users, coalesce(sum(p.n), 0)::BIGINT AS clicks
FROM assigned LEFT JOIN per_user p USING (user_id) GROUP BY exp_name"""

MULTI_EXPERIMENT_USERS = "WITH" + _EXPERIMENTS + """
SELECT user_id, count(DISTINCT experiment_name) AS n_experiments, list_sort(list(DISTINCT experiment_name)) AS experiments
FROM assignments WHERE user_id IS NOT NULL AND experiment_name IS NOT NULL
GROUP BY user_id HAVING count(DISTINCT experiment_name) >= 2"""

LATEST_ASSIGNMENT = "WITH" + _EXPERIMENTS + """
SELECT user_id, arg_max_null(experiment_name, (arrival_ts, src_part, seq)) AS experiment_name,
       max(arrival_ts) AS assigned_at, count(*) AS n_assignments
FROM assignments WHERE user_id IS NOT NULL GROUP BY user_id"""

ASSIGNMENT_INTERVALS = "WITH" + _EXPERIMENTS + """
, ordered AS (
  SELECT user_id, experiment_name, arrival_ts,
         lag(experiment_name) OVER w AS prev_name, row_number() OVER w AS rn
  FROM assignments WHERE user_id IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY arrival_ts, src_part, seq)
), starts AS (
  SELECT * FROM ordered WHERE rn = 1 OR prev_name IS DISTINCT FROM experiment_name
)
SELECT user_id, experiment_name, arrival_ts AS valid_from,
       lead(arrival_ts) OVER (PARTITION BY user_id ORDER BY rn) AS valid_to
FROM starts"""

ACTION_MIX_PER_HOUR = "WITH" + _ACTIONS + _TIMED + """
SELECT epoch_ms((event_ms // 3600000) * 3600000) AS window_start, action, count(*) AS actions,
       count(DISTINCT user_id) AS users
FROM timed WHERE reject_reason IS NULL AND event_ms IS NOT NULL
GROUP BY event_ms // 3600000, action"""

ARTICLE_CLICKS_PER_HOUR = "WITH" + _ACTIONS + """
SELECT epoch_ms((arrival_ms // 3600000) * 3600000) AS window_start, article_id, count(*) AS clicks,
       count(DISTINCT user_id) AS users
FROM clicks GROUP BY arrival_ms // 3600000, article_id"""

DAILY_USER_CLICKS = "WITH" + _ACTIONS + """
SELECT CAST(epoch_ms(arrival_ms + 28800000) AS DATE) AS dt, user_id, count(*) AS clicks,
       count(DISTINCT article_id) AS articles
FROM clicks GROUP BY 1, user_id"""

HOURLY_CLICKERS = "WITH" + _ACTIONS + """
SELECT epoch_ms((arrival_ms // 3600000) * 3600000) AS hour, count(*) AS clicks, count(DISTINCT user_id) AS users
FROM clicks GROUP BY arrival_ms // 3600000"""

LATE_CLICKS_PER_BATCH = "WITH" + _ACTIONS + _TIMED + _LATENESS + """
SELECT epoch_ms(batch * 200) AS batch_start, count(*) AS late_rows FROM classified WHERE late GROUP BY batch"""

# Window-join rows shaped to the 'exp_exposure' definition: integers from
# trimmed decimal text, absent columns null.
_TRIMMED = "trim({0}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"
_AS_INT = "CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN try_cast({t} AS {ty}) END"
EXPOSURE_ROWS = "WITH" + _ACTIONS + "," + _EXPERIMENTS + """
, pairs AS (
  SELECT c.user_id AS userid, c.article_id, c.action, a.experiment_name AS exp_name
  FROM clicks c JOIN assignments a
    ON c.user_id = a.user_id AND c.arrival_ms // 10000 = a.arrival_ms // 10000
)
SELECT """ + _AS_INT.format(t=_TRIMMED.format("userid"), ty="BIGINT") + """ AS userid, exp_name,
       """ + _AS_INT.format(t=_TRIMMED.format("article_id"), ty="INTEGER") + """ AS article_id, action,
       NULL::BOOLEAN AS is_click, NULL::DOUBLE AS weight, NULL::SMALLINT AS slot, NULL::BLOB AS payload
FROM pairs"""

TOP_ARTICLES_PER_CHINA_DAY = "WITH" + _ACTIONS + """
, per AS (
  SELECT CAST(epoch_ms(arrival_ms + 28800000) AS DATE) AS dt, article_id, count(*) AS clicks_approx
  FROM clicks GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY dt ORDER BY clicks_approx DESC, article_id) AS rank FROM per
)
SELECT dt, CAST(rank AS INTEGER) AS rank, article_id, clicks_approx FROM ranked WHERE rank <= 10"""

TOP_CLICKERS = "WITH" + _ACTIONS + """
, per_user AS (SELECT user_id, count(*) AS clicks FROM clicks GROUP BY user_id),
total AS (SELECT count(*) AS n FROM clicks)
SELECT CAST(row_number() OVER (ORDER BY clicks DESC, user_id) AS INTEGER) AS rank, user_id, clicks,
       clicks::DOUBLE / (SELECT n FROM total) AS share
FROM per_user ORDER BY clicks DESC, user_id LIMIT 20"""

CLICK_PV_AFTER_JOB = "WITH" + _ACTIONS + _TIMED + _LATENESS + """
, windows AS (SELECT ws_ms, user_id, count(*) AS cnt FROM classified WHERE NOT late GROUP BY ws_ms, user_id),
latest AS (SELECT user_id, arg_max(cnt, ws_ms) AS cnt FROM windows GROUP BY user_id)
SELECT p.userid, CASE WHEN l.user_id IS NOT NULL THEN l.cnt ELSE p.cnt END AS cnt
FROM click_pv p LEFT JOIN latest l ON p.userid = l.user_id
UNION ALL
SELECT user_id, cnt FROM latest WHERE user_id NOT IN (SELECT userid FROM click_pv)"""

CLICK_CACHE_AFTER_JOB = "WITH" + _ACTIONS + """
, windows AS (SELECT arrival_ms // 5000 AS w, user_id, count(*) AS cnt FROM clicks GROUP BY 1, 2)
SELECT user_id AS key, CAST(arg_max(cnt, w) AS VARCHAR) AS value FROM windows GROUP BY user_id"""

LAST_ACTION_CELLS = "WITH" + _ACTIONS + """
, rows AS (
  SELECT * FROM accepted WHERE contains(value, 'AppClick') AND user_id IS NOT NULL AND user_id <> ''
), latest AS (
  SELECT user_id, arg_max('UserAction{userId=''' || user_id || ''', articleId=''' || coalesce(article_id, 'null')
         || ''', action=''' || coalesce(action, 'null') || '''}', (arrival_ts, src_part, seq)) AS value
  FROM rows GROUP BY user_id
)
SELECT row_key, family, qualifier, value FROM user_action
WHERE NOT (family = 'app' AND qualifier = 'action' AND row_key IN (SELECT user_id FROM latest))
UNION ALL
SELECT user_id, 'app', 'action', value FROM latest"""

CLICK_EXP_AFTER_JOB = "WITH" + _ACTIONS + "," + _EXPERIMENTS + """
, pairs AS (
  SELECT CASE WHEN regexp_full_match(trim(c.user_id, ' \t\n\r'), '[+-]?[0-9]+') THEN try_cast(trim(c.user_id, ' \t\n\r') AS BIGINT) END AS userid,
         CASE WHEN regexp_full_match(trim(c.article_id, ' \t\n\r'), '[+-]?[0-9]+') THEN try_cast(trim(c.article_id, ' \t\n\r') AS BIGINT) END AS article_id,
         a.experiment_name AS exp_name, c.action
  FROM clicks c JOIN assignments a
    ON c.user_id = a.user_id AND c.arrival_ms // 10000 = a.arrival_ms // 10000
), fresh AS (
  SELECT DISTINCT ON (userid, article_id, exp_name) userid, article_id, exp_name, action FROM pairs
  WHERE userid IS NOT NULL AND article_id IS NOT NULL AND exp_name IS NOT NULL
)
SELECT userid, article_id, exp_name, action FROM click_exp
UNION ALL
SELECT f.* FROM fresh f ANTI JOIN click_exp e USING (userid, article_id, exp_name)"""

DAILY_ATTRIBUTION_FOLDER = "WITH" + _ACTIONS + "," + _EXPERIMENTS + """
SELECT c.user_id AS userid, c.article_id, c.action, a.experiment_name AS exp_name,
       CAST(epoch_ms(greatest(c.arrival_ms, a.arrival_ms) + 28800000) AS DATE) AS dt
FROM clicks c JOIN assignments a
  ON c.user_id = a.user_id AND c.arrival_ms // 10000 = a.arrival_ms // 10000"""

DAILY_ATTRIBUTION_REPORT = "WITH" + _ACTIONS + "," + _EXPERIMENTS + """
, rows AS (
  SELECT c.user_id AS userid, c.article_id, a.experiment_name AS exp_name,
         CAST(epoch_ms(greatest(c.arrival_ms, a.arrival_ms) + 28800000) AS DATE) AS dt
  FROM clicks c JOIN assignments a
    ON c.user_id = a.user_id AND c.arrival_ms // 10000 = a.arrival_ms // 10000
)
SELECT dt, exp_name, count(*) AS pairs, count(DISTINCT userid) AS users, count(DISTINCT article_id) AS articles
FROM rows GROUP BY dt, exp_name"""

ATTRIBUTION_CHANGELOG = "WITH" + _ACTIONS + "," + _EXPERIMENTS + """
SELECT true AS is_add, c.user_id AS userid, c.article_id, c.action, a.experiment_name AS exp_name
FROM clicks c JOIN assignments a ON c.user_id = a.user_id"""

ROSTER_NAMED_CAEL = """
SELECT name, sex, age FROM roster WHERE name = 'Cael'"""

ROSTER_NAMED_CRIS = """
SELECT name, sex, age FROM roster WHERE name = 'Cris'"""

USER_VISITS = "WITH" + _ACTIONS + _TIMED + """
, marked AS (
  SELECT *, user_id IS NOT NULL AND article_id IS NOT NULL AND coalesce(action = 'AppClick', false) AS is_click,
         event_ms - lag(event_ms) OVER (PARTITION BY user_id ORDER BY event_ms) AS pause_ms
  FROM timed WHERE reject_reason IS NULL AND user_id IS NOT NULL AND event_ms IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (WHERE pause_ms IS NULL OR pause_ms > 1800000)
              OVER (PARTITION BY user_id ORDER BY event_ms RANGE UNBOUNDED PRECEDING) AS visit
  FROM marked
)
SELECT user_id, min(event_ms), max(event_ms), count(*), count(*) FILTER (WHERE is_click), count(DISTINCT article_id)
FROM numbered GROUP BY user_id, visit"""

_UNIQUE_CLICKS = _ACTIONS + _TIMED + """
, unique_clicks AS (
  SELECT DISTINCT ON (src_part, value) user_id, article_id, event_ms, src_part, seq, arrival_ts
  FROM timed
  WHERE reject_reason IS NULL AND user_id IS NOT NULL AND article_id IS NOT NULL AND action = 'AppClick'
  ORDER BY src_part, value, seq
)"""

UNIQUE_CLICKS = "WITH" + _UNIQUE_CLICKS + """
SELECT *, (arrival_ts + INTERVAL 8 HOUR)::DATE AS dt FROM unique_clicks"""

NEXT_ARTICLES = "WITH" + _UNIQUE_CLICKS + """
, steps AS (
  SELECT user_id, article_id, lead(article_id) OVER later AS next_article_id, lead(event_ms) OVER later - event_ms AS pause_ms
  FROM unique_clicks WHERE event_ms IS NOT NULL
  WINDOW later AS (PARTITION BY user_id ORDER BY event_ms, arrival_ts, src_part, seq)
), counted AS (
  SELECT article_id, next_article_id, count(DISTINCT user_id) AS users
  FROM steps WHERE next_article_id <> article_id AND pause_ms <= 1800000 GROUP BY ALL
)
SELECT article_id, row_number() OVER (PARTITION BY article_id ORDER BY users DESC, next_article_id) AS rank, next_article_id, users
FROM counted QUALIFY rank <= 10"""

USER_RETENTION = "WITH" + _ACTIONS + """
, days AS (
  SELECT DISTINCT user_id, (arrival_ts + INTERVAL 8 HOUR)::DATE AS day FROM clicks
), cohorts AS (
  SELECT user_id, min(day) AS first_day FROM days GROUP BY 1
), sizes AS (
  SELECT first_day, count(*) AS cohort_users FROM cohorts GROUP BY 1
)
SELECT first_day, day - first_day AS day_n, cohort_users, count(*) AS users, count(*) / cohort_users AS retention
FROM days JOIN cohorts USING (user_id) JOIN sizes USING (first_day) GROUP BY first_day, day, cohort_users"""

EXPERIMENT_CLICK_RATES = "WITH" + _ACTIONS + "," + _EXPERIMENTS + """
, acted AS (
  SELECT user_id, action, arrival_ts, (arrival_ts + INTERVAL 8 HOUR)::DATE AS dt
  FROM accepted WHERE user_id IS NOT NULL AND article_id IS NOT NULL AND action IN ('AppClick', 'AppView')
), newest AS (
  SELECT user_id, arrival_ts, experiment_name FROM assignments WHERE user_id IS NOT NULL AND experiment_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, arrival_ts ORDER BY src_part DESC, seq DESC) = 1
)
SELECT dt, experiment_name, count(*) FILTER (WHERE action = 'AppView') AS views, count(*) FILTER (WHERE action = 'AppClick') AS clicks,
       count(DISTINCT user_id), clicks / nullif(views, 0)
FROM acted ASOF LEFT JOIN newest USING (user_id, arrival_ts) GROUP BY dt, experiment_name"""

EXPERIMENT_CLICK_LIFT = "WITH" + _ACTIONS + "," + _EXPERIMENTS + """
, given AS (
  SELECT DISTINCT experiment_name, user_id, arrival_ts FROM assignments WHERE user_id IS NOT NULL AND experiment_name IS NOT NULL
), numbered AS (
  SELECT row_number() OVER () AS click, user_id, arrival_ts FROM clicks
), met AS (
  SELECT experiment_name, count(DISTINCT click) AS clicks FROM given g JOIN numbered c
    ON g.user_id = c.user_id AND c.arrival_ts >= g.arrival_ts AND c.arrival_ts < g.arrival_ts + INTERVAL 24 HOUR
  GROUP BY 1
)
SELECT experiment_name, count(DISTINCT user_id), coalesce(any_value(clicks), 0), coalesce(any_value(clicks), 0) / count(DISTINCT user_id)
FROM given LEFT JOIN met USING (experiment_name) GROUP BY 1"""

CLICKS_AROUND_HANDOVER = "WITH" + _ACTIONS + """
, handover AS (
  SELECT src_part, max(seq) AS last_seq FROM action_log WHERE arrival_ts < TIMESTAMPTZ '2026-03-09 00:00:00+00' GROUP BY 1
)
SELECT user_id, count(*) FILTER (WHERE coalesce(seq <= last_seq, false)), count(*) FILTER (WHERE NOT coalesce(seq <= last_seq, false)), count(*)
FROM clicks LEFT JOIN handover USING (src_part) GROUP BY 1"""

# What Spark's watermark may count of each window, at least and at most: it moves between
# micro-batches only, so it never lies beyond the times of the rows before a click.
LIVE_COUNT_BOUNDS = "WITH" + _ACTIONS + _TIMED + _LATENESS + """
, reached AS (
  SELECT src_part, seq, arrival_ts, max(event_ms) OVER (ORDER BY arrival_ts, src_part, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_ms
  FROM timed
), first_reached AS (
  SELECT src_part, seq, min(coalesce(before_ms, -1)) AS before_ms FROM reached GROUP BY ALL
)
SELECT epoch_ms(ws_ms), epoch_ms(ws_ms + 1000), user_id, count(*) FILTER (WHERE before_ms = -1 OR ws_ms + 1000 > before_ms - 1000) AS least,
       count(*) AS most, count(*) FILTER (WHERE NOT late) AS by_rule
FROM classified JOIN first_reached USING (src_part, seq) GROUP BY ws_ms, user_id"""

RUNNING_COUNTS_TWICE = "WITH" + _ACTIONS + """
SELECT user_id, count(*), count(*) FROM clicks GROUP BY 1"""

TRENDING_ARTICLES = "WITH" + _ACTIONS + """
, hourly AS (
  SELECT article_id, arrival_ms // 3600000 AS h, count(*) AS clicks FROM clicks GROUP BY ALL
), compared AS (
  SELECT h, article_id, clicks, coalesce((SELECT sum(clicks) FROM hourly b WHERE b.article_id = a.article_id AND b.h BETWEEN a.h - 24 AND a.h - 1), 0)::BIGINT AS day_before
  FROM hourly a
)
SELECT epoch_ms(h * 3600000), row_number() OVER (PARTITION BY h ORDER BY 24 * clicks - day_before DESC, article_id) AS rank, article_id, clicks, day_before
FROM compared WHERE 24 * clicks > day_before QUALIFY rank <= 10"""

EXPERIMENT_SIGNIFICANCE = "WITH" + _ACTIONS + "," + _EXPERIMENTS + """
, single AS (
  SELECT user_id, min(experiment_name) AS exp_name, min(arrival_ts) AS since FROM assignments
  WHERE user_id IS NOT NULL AND experiment_name IS NOT NULL GROUP BY 1 HAVING count(DISTINCT experiment_name) = 1
), counted AS (
  SELECT s.user_id, exp_name, count(c.user_id) AS n FROM single s
  LEFT JOIN clicks c ON c.user_id = s.user_id AND c.arrival_ts >= since AND c.arrival_ts < since + INTERVAL 24 HOUR GROUP BY ALL
), compared AS (
  SELECT exp_name, count(*) AS users, avg(n) AS mean_clicks,
         (SELECT avg(n) FROM counted o WHERE o.exp_name <> e.exp_name) AS other_mean,
         sqrt((SELECT var_samp(n) FROM counted) * (1 / count(*) + 1 / nullif((SELECT count(*) FROM counted o WHERE o.exp_name <> e.exp_name), 0))) AS std_error
  FROM counted e GROUP BY 1
)
SELECT *, (mean_clicks - other_mean) / nullif(std_error, 0) FROM compared"""

VISIT_FUNNEL = "WITH" + _ACTIONS + _TIMED + """
, marked AS (
  SELECT *, event_ms - lag(event_ms) OVER (PARTITION BY user_id ORDER BY event_ms) AS pause_ms
  FROM timed WHERE reject_reason IS NULL AND user_id IS NOT NULL AND event_ms IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (WHERE pause_ms IS NULL OR pause_ms > 1800000) OVER (PARTITION BY user_id ORDER BY event_ms RANGE UNBOUNDED PRECEDING) AS visit
  FROM marked
), told AS (
  SELECT user_id, visit, min(event_ms) AS start_ms,
         string_agg(CASE action WHEN 'AppView' THEN 'v' WHEN 'AppClick' THEN 'c' WHEN 'AppShare' THEN 's' ELSE '-' END, '' ORDER BY event_ms, arrival_ts, src_part, seq) AS story
  FROM numbered GROUP BY ALL
), reached AS (
  SELECT *, (epoch_ms(start_ms) + INTERVAL 8 HOUR)::DATE AS dt,
         CASE WHEN story LIKE '%v%c%s%' THEN 3 WHEN story LIKE '%v%c%' THEN 2 WHEN story LIKE '%v%' THEN 1 ELSE 0 END AS last_step
  FROM told WHERE start_ms BETWEEN -62135596800000 AND 253402300799999
), days AS (
  SELECT DISTINCT dt FROM reached
)
SELECT dt, step, [NULL, 'AppView', 'AppClick', 'AppShare'][step + 1], count(user_id), count(DISTINCT user_id)
FROM days CROSS JOIN range(4) steps(step) LEFT JOIN reached USING (dt) WHERE last_step >= step GROUP BY ALL
UNION ALL
SELECT dt, step, [NULL, 'AppView', 'AppClick', 'AppShare'][step + 1], 0, 0
FROM days CROSS JOIN range(4) steps(step) WHERE NOT EXISTS (FROM reached r WHERE r.dt = days.dt AND last_step >= step)"""

MESSAGE_FIELDS = "WITH" + _ACTIONS + "," + _EXPERIMENTS + """
, levels AS (
  SELECT 'action_log' AS topic, 'message' AS level, value AS object, arrival_ts FROM parsed WHERE v_ok
  UNION ALL SELECT 'action_log', 'content', c_text, arrival_ts FROM parsed WHERE c_ok
  UNION ALL SELECT 'action_log', 'properties', p_text, arrival_ts FROM parsed WHERE p_ok
  UNION ALL SELECT 'abtest_log', 'message', value, arrival_ts FROM experiments
), fields AS (
  SELECT topic, level, arrival_ts, f.key AS field,
         CASE f.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS kind
  FROM levels, json_each(object) f
)
SELECT topic, level, field, kind, count(*), min(arrival_ts), max(arrival_ts) FROM fields GROUP BY ALL"""

VIEW_OUTCOMES = "WITH" + _ACTIONS + """
, views AS (
  SELECT row_number() OVER () AS view, * FROM accepted WHERE user_id IS NOT NULL AND article_id IS NOT NULL AND action = 'AppView'
)
SELECT any_value(v.user_id), any_value(v.article_id), any_value(v.src_part), any_value(v.seq), any_value(v.arrival_ts), min(c.arrival_ts)
FROM views v LEFT JOIN clicks c
  ON c.user_id = v.user_id AND c.article_id = v.article_id AND c.arrival_ts >= v.arrival_ts AND c.arrival_ts < v.arrival_ts + INTERVAL 30 MINUTE
GROUP BY view"""

RESTATED_DAYS = "WITH" + _ACTIONS + _TIMED + """
, dated AS (
  SELECT user_id, (epoch_ms(event_ms) + INTERVAL 8 HOUR)::DATE AS event_day, (arrival_ts + INTERVAL 8 HOUR)::DATE AS known_day
  FROM timed WHERE reject_reason IS NULL AND user_id IS NOT NULL AND article_id IS NOT NULL AND action = 'AppClick'
    AND event_ms BETWEEN -62135596800000 AND 253402300799999
), runs AS (
  SELECT event_day, known_day, count(*) AS new_clicks FROM dated GROUP BY ALL
)
SELECT r.event_day, r.known_day, any_value(new_clicks), count(*), count(DISTINCT user_id)
FROM runs r JOIN dated d ON d.event_day = r.event_day AND d.known_day <= r.known_day GROUP BY 1, 2"""
