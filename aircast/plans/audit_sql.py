"""Reference SQL (DuckDB dialect) of the audits; see ``oracle_sql``."""

from aircast.plans.oracle_sql import (ACTIVE_SUBSCRIPTIONS_SQL, BAND_CASE, CURRENT_SUBSCRIPTIONS_SQL, HOLDOUT_SPLIT_SQL,
                                      SEASONAL_NAIVE_CTE, SERIES_CTE, SILVER_READINGS_SQL)

ALERT_OUTCOMES_SQL = SERIES_CTE + """,
a AS (SELECT DISTINCT ward_id, forecast_date AS ds FROM alert_ledger),
o AS (SELECT ward_id, ds, y > 35 AS bad FROM ts WHERE y IS NOT NULL),
days AS (SELECT ward_id, ds FROM a UNION
         SELECT ward_id, ds FROM o WHERE ds BETWEEN (SELECT min(ds) FROM a) AND (SELECT max(ds) FROM a)),
j AS (SELECT d.ward_id, a.ds IS NOT NULL AS alerted, o.ds IS NOT NULL AS seen, coalesce(o.bad, false) AS bad
      FROM days d LEFT JOIN a ON a.ward_id = d.ward_id AND a.ds = d.ds
      LEFT JOIN o ON o.ward_id = d.ward_id AND o.ds = d.ds),
c AS (SELECT ward_id, count(*) FILTER (alerted) AS alerted_days, count(*) FILTER (alerted AND bad) AS hits,
             count(*) FILTER (alerted AND seen AND NOT bad) AS false_alarms,
             count(*) FILTER (alerted AND NOT seen) AS unobserved, count(*) FILTER (NOT alerted AND bad) AS misses
      FROM j GROUP BY ward_id)
SELECT *, CASE WHEN hits + false_alarms > 0 THEN hits / (hits + false_alarms) END AS precision FROM c"""

DUPLICATE_SMS_SQL = """
SELECT resident_id, forecast_date, count(DISTINCT r.alert_key || '/' || message_id) AS messages,
       count(DISTINCT r.alert_key) AS alert_keys, count(DISTINCT subscription_id) AS subscriptions,
       min(delivery_ts) AS first_ts, max(delivery_ts) AS last_ts
FROM delivery_receipts r JOIN alert_ledger l ON r.alert_key = l.alert_key
WHERE delivery_status = 'DELIVERED' AND message_id IS NOT NULL AND resident_id IS NOT NULL
GROUP BY resident_id, forecast_date HAVING count(DISTINCT r.alert_key || '/' || message_id) > 1"""

OPTED_OUT_BUT_ACTIVE_SQL = f"""
SELECT a.subscription_id, a.resident_id, a.ward_id, a.phone_e164_masked,
       count(DISTINCT CASE WHEN failure_reason = 'OPT_OUT_DETECTED' THEN audit_id END) AS opt_outs,
       count(DISTINCT CASE WHEN failure_reason = 'UNKNOWN_NUMBER' THEN audit_id END) AS unknown_numbers,
       max(delivery_ts) AS last_rejected_at
FROM ({ACTIVE_SUBSCRIPTIONS_SQL}) a
JOIN alert_ledger l ON l.subscription_id = a.subscription_id AND l.phone_e164 = a.phone_e164_raw
JOIN delivery_receipts r ON r.alert_key = l.alert_key
WHERE delivery_status = 'FAILED' AND failure_reason IN ('OPT_OUT_DETECTED', 'UNKNOWN_NUMBER') GROUP BY ALL"""

SEND_LOG_REPORT_SQL = """
SELECT run_id, dry_run, min(logged_at) AS first_at, max(logged_at) AS last_at,
       count(DISTINCT alert_key) FILTER (action = 'COMPOSED') AS composed,
       count(DISTINCT alert_key) FILTER (action = 'SENT') AS sent,
       count(DISTINCT alert_key) FILTER (action = 'SKIPPED') AS skipped,
       count(DISTINCT alert_key) FILTER (action = 'COMPOSED' AND alert_key NOT IN (
         SELECT alert_key FROM send_log WHERE dry_run = false AND action = 'SENT')) AS never_sent
FROM send_log GROUP BY run_id, dry_run"""

FEED_TIMELINESS_SQL = f"""
WITH s AS ({SILVER_READINGS_SQL}),
w AS (SELECT ward_id, min(reading_date) AS a, max(reading_date) AS b FROM s GROUP BY ward_id),
d AS (SELECT CAST(unnest(generate_series(min(a), max(b), INTERVAL 1 DAY)) AS DATE) AS reading_date FROM w),
r AS (SELECT reading_date, (reading_date + INTERVAL 30 HOUR) AT TIME ZONE 'Europe/London' AS run_at FROM d)
SELECT r.reading_date, r.run_at, count(w.ward_id) AS expected,
       count(*) FILTER (s.ingested_at <= r.run_at) AS on_time, count(*) FILTER (s.ingested_at > r.run_at) AS late,
       count(*) FILTER (w.ward_id IS NOT NULL AND s.ward_id IS NULL) AS missing
FROM r LEFT JOIN w ON r.reading_date BETWEEN w.a AND w.b
LEFT JOIN s ON s.ward_id = w.ward_id AND s.reading_date = r.reading_date GROUP BY ALL"""

ALERT_LINEAGE_SQL = """
WITH a AS (SELECT DISTINCT alert_key, ward_id, created_at FROM alert_ledger),
j AS (SELECT a.*, v.version, v.model_family, v.run_id,
             row_number() OVER (PARTITION BY a.alert_key, a.ward_id, a.created_at ORDER BY v.version DESC NULLS LAST) AS n
      FROM a LEFT JOIN model_versions v
      ON v.name = 'ward_' || lower(a.ward_id) || '_champion' AND v.created_at <= a.created_at)
SELECT j.* EXCLUDE n, r.start_time AS trained_at, r.run_purpose, r.branch, r.git_commit
FROM j LEFT JOIN model_runs r ON r.run_id = j.run_id WHERE n = 1"""

PURGE_REVOKED_CONTACTS_SQL = f"""
WITH gone AS (SELECT resident_id FROM ({CURRENT_SUBSCRIPTIONS_SQL}) GROUP BY resident_id
              HAVING count(*) = count(*) FILTER (opt_in_status = 'REVOKED'))
SELECT l.* REPLACE (CASE WHEN g.resident_id IS NULL THEN phone_e164 END AS phone_e164,
                    CASE WHEN g.resident_id IS NULL THEN phone_masked END AS phone_masked)
FROM alert_ledger l LEFT JOIN gone g ON g.resident_id = l.resident_id"""

BAND_REFRESH_IMPACT_SQL = SEASONAL_NAIVE_CTE + f""",
b AS (SELECT ward_id, {BAND_CASE.format(v='yhat')} AS band,
             1 + len(list_filter([10, 20, 30, 40, 50, 56, 62, 68, 75], lambda u: u < yhat)) AS new_band FROM fc),
m AS (SELECT a.*, band, new_band, band >= 4 AND band >= daqi_threshold AS now,
             new_band >= 4 AND new_band >= daqi_threshold AS new
      FROM ({ACTIVE_SUBSCRIPTIONS_SQL}) a JOIN b ON a.ward_id = b.ward_id WHERE daqi_threshold IS NOT NULL),
p AS (SELECT ward_id, resident_id, bool_or(now) AS had, bool_or(new) AS has FROM m GROUP BY ALL)
SELECT ward_id, count(*) FILTER (now) AS alerts_now, count(*) FILTER (new) AS alerts_new,
       count(*) FILTER (now AND new AND band <> new_band) AS rebanded,
       (SELECT count(*) FROM p WHERE p.ward_id = m.ward_id AND has AND NOT had) AS residents_gained,
       (SELECT count(*) FROM p WHERE p.ward_id = m.ward_id AND had AND NOT has) AS residents_lost
FROM m WHERE now OR new GROUP BY ward_id"""

LAST_VALUE_BAKEOFF_SQL = f"""
WITH s AS (SELECT * FROM ({HOLDOUT_SPLIT_SQL}) WHERE y IS NOT NULL),
t AS (SELECT ward_id, list(y ORDER BY ds) AS ys, max(ds) AS origin FROM s WHERE is_train GROUP BY ward_id),
p AS (SELECT s.ward_id, m.model, s.y, CASE m.model WHEN 'LastValue' THEN ys[-1]
             ELSE ys[len(ys) - 6 + CAST((s.ds - origin - 1) % 7 AS INTEGER)] END AS yhat
      FROM s JOIN t ON t.ward_id = s.ward_id CROSS JOIN (VALUES ('SeasonalNaive'), ('LastValue')) m(model)
      WHERE NOT is_train AND len(ys) >= 7),
e AS (SELECT ward_id, model, avg(abs(y - yhat)) AS mae,
             100 * avg(abs(y - yhat) / CASE WHEN abs(y) + abs(yhat) = 0 THEN 1 ELSE (abs(y) + abs(yhat)) / 2 END) AS smape
      FROM p GROUP BY ward_id, model)
SELECT w.ward_id, m.model, coalesce(smape, 'inf'::DOUBLE) AS smape_backtest, coalesce(mae, 'inf'::DOUBLE) AS mae_backtest,
       mae IS NULL AS failed
FROM (SELECT DISTINCT ward_id FROM s) w CROSS JOIN (VALUES ('SeasonalNaive'), ('LastValue')) m(model)
LEFT JOIN e ON e.ward_id = w.ward_id AND e.model = m.model"""
