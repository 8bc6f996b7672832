"""Reference SQL (DuckDB dialect) stating what the report queries return.

Each constant is a self-contained query over views named after the landed tables.
The test suite runs it in DuckDB and compares with the Spark plan of the same name.
Rounding goes through the shortest decimal text of a double, half away from zero,
which is how Spark rounds doubles.
"""

# Silver readings: typed landed rows, NULL keys dropped, earliest arrival per ward and day.
SILVER_READINGS_SQL = r"""
WITH typed AS (
  SELECT ward_id, ward_name,
    CASE WHEN regexp_matches(reading_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
         THEN CAST(try_strptime(reading_date, '%Y-%m-%d') AS DATE) END AS reading_date,
    CASE WHEN regexp_matches(trim(pm25_ugm3), '^-?[0-9]+(\.[0-9]+)?$') THEN CAST(trim(pm25_ugm3) AS DOUBLE) END AS pm25,
    CASE WHEN regexp_matches(trim(no2_ugm3), '^-?[0-9]+(\.[0-9]+)?$') THEN CAST(trim(no2_ugm3) AS DOUBLE) END AS no2,
    CASE WHEN regexp_matches(trim(o3_ugm3), '^-?[0-9]+(\.[0-9]+)?$') THEN CAST(trim(o3_ugm3) AS DOUBLE) END AS o3,
    _source_file, _line, _ingested_at
  FROM ward_readings)
SELECT ward_id, ward_name, reading_date, pm25, no2, o3, _ingested_at AS ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY ward_id, reading_date
                               ORDER BY _ingested_at, _source_file, _line, ward_name NULLS FIRST,
                                        pm25 NULLS FIRST, no2 NULLS FIRST, o3 NULLS FIRST) AS rn
  FROM typed WHERE ward_id IS NOT NULL AND reading_date IS NOT NULL) WHERE rn = 1
"""

SERIES_CTE = f"""WITH silver AS ({SILVER_READINGS_SQL}),
ts AS (SELECT ward_id, ward_name, reading_date AS ds, pm25 AS y, no2, o3 FROM silver)
"""

WARD_DAILY_SERIES_SQL = SERIES_CTE + "SELECT * FROM ts"

WARD_COVERAGE_SQL = SERIES_CTE + """
SELECT ward_id, ward_name, count(*) AS days, min(ds) AS first_day, max(ds) AS last_day
FROM ts GROUP BY ward_id, ward_name"""


def _round(expr: str, places: int) -> str:
    return (f"CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38, 12)), {places}) AS DOUBLE)")


WARD_DISTRIBUTION_SQL = SERIES_CTE + f"""
SELECT ward_name, {_round('avg(y)', 2)} AS mean_pm25, {_round('stddev_samp(y)', 2)} AS sd_pm25,
       {_round('max(y)', 2)} AS max_pm25
FROM ts GROUP BY ward_name"""

SERIES_LENGTHS_SQL = SERIES_CTE + """
SELECT ward_id, count(*) AS n_rows, count(y) AS n_obs FROM ts GROUP BY ward_id"""

SERIES_GAPS_SQL = SERIES_CTE + """
SELECT ward_id, CAST(prev + 1 AS DATE) AS gap_start, CAST(ds - 1 AS DATE) AS gap_end,
       CAST(ds - prev - 1 AS INTEGER) AS days
FROM (SELECT ward_id, ds, lag(ds) OVER (PARTITION BY ward_id ORDER BY ds) AS prev FROM ts)
WHERE ds - prev > 1"""

SERIES_PROFILE_MONTHLY_SQL = SERIES_CTE + """
SELECT ward_id, CAST(date_trunc('month', ds) AS DATE) AS month, count(*) AS n,
       count(*) - count(y) AS n_null, avg(y) AS mean_y, stddev_samp(y) AS sd_y,
       min(y) AS min_y, max(y) AS max_y
FROM ts GROUP BY 1, 2"""

BAND_CASE = """CASE WHEN {v} IS NULL THEN 1 WHEN {v} <= 11 THEN 1 WHEN {v} <= 23 THEN 2
  WHEN {v} <= 35 THEN 3 WHEN {v} <= 41 THEN 4 WHEN {v} <= 47 THEN 5 WHEN {v} <= 53 THEN 6
  WHEN {v} <= 58 THEN 7 WHEN {v} <= 64 THEN 8 WHEN {v} <= 70 THEN 9 ELSE 10 END"""
LABEL_CASE = """CASE WHEN {b} <= 3 THEN 'Low' WHEN {b} <= 6 THEN 'Moderate'
  WHEN {b} <= 9 THEN 'High' ELSE 'Very High' END"""

WARD_BAND_DAYS_SQL = SERIES_CTE + f"""
SELECT ward_id, band, {LABEL_CASE.format(b='band')} AS label, count(*) AS days,
       min(ds) AS first_day, max(ds) AS last_day
FROM (SELECT ward_id, ds, {BAND_CASE.format(v='y')} AS band FROM ts WHERE y IS NOT NULL)
GROUP BY ward_id, band"""

WORST_WARDS_30D_SQL = SERIES_CTE + f"""
SELECT CAST(row_number() OVER (ORDER BY m DESC, ward_id) AS INTEGER) AS rank, ward_id,
       {_round('m', 1)} AS mean_pm25, n_days
FROM (SELECT ward_id, avg(y) AS m, count(*) AS n_days FROM ts
      WHERE y IS NOT NULL AND ds >= DATE '2025-12-02' GROUP BY ward_id)
ORDER BY m DESC, ward_id LIMIT 10"""

LAST_OBS_CTE = SERIES_CTE + """,
last7 AS (SELECT ward_id, ds, y, CAST(count(*) OVER (PARTITION BY ward_id) - rn + 1 AS INTEGER) AS pos
  FROM (SELECT ward_id, ds, y, row_number() OVER (PARTITION BY ward_id ORDER BY ds DESC) AS rn
        FROM ts WHERE y IS NOT NULL) WHERE rn <= 7)
"""

LAST_OBSERVATIONS_SQL = LAST_OBS_CTE + "SELECT * FROM last7"

SEASONAL_NAIVE_CTE = LAST_OBS_CTE + """,
k AS (SELECT ward_id, count(*) AS k, max(ds) AS last_ds FROM last7 GROUP BY ward_id),
fc AS (SELECT k.ward_id, CAST(k.last_ds + CAST(s.step AS INTEGER) AS DATE) AS ds, CAST(s.step AS INTEGER) AS step, l.y AS yhat
  FROM k CROSS JOIN range(1, 8) AS s(step)
  JOIN last7 l ON l.ward_id = k.ward_id AND l.pos = ((s.step - 1) % k.k) + 1)
"""

FORECAST_BREACHES_SQL = SEASONAL_NAIVE_CTE + f"""
SELECT ward_id, ds, yhat AS yhat_pm25, band AS daqi_band, {LABEL_CASE.format(b='band')} AS daqi_label
FROM (SELECT *, {BAND_CASE.format(v='yhat')} AS band FROM fc) WHERE band >= 4"""

HOLDOUT_SPLIT_SQL = SERIES_CTE + """
SELECT ward_id, ds, y, ds <= c.cutoff AS is_train, c.cutoff
FROM ts, (SELECT CAST(max(ds) - 28 AS DATE) AS cutoff FROM ts) c"""

# Current residents and subscriptions, and the active subscriptions built from them.
CURRENT_RESIDENTS_SQL = """
SELECT resident_id, ward_id, phone_e164, preferred_language, _ingested_at AS ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY resident_id ORDER BY _ingested_at DESC,
     _source_file DESC, ward_id NULLS FIRST, phone_e164 NULLS FIRST, preferred_language NULLS FIRST) AS rn
  FROM resident_feed WHERE resident_id IS NOT NULL) WHERE rn = 1"""

CURRENT_SUBSCRIPTIONS_SQL = r"""
SELECT subscription_id, resident_id, ward_id, opt_in_status, daqi_threshold, opt_in_at,
       _ingested_at AS ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY subscription_id ORDER BY _ingested_at DESC,
     _source_file DESC, resident_id NULLS FIRST, ward_id NULLS FIRST, opt_in_status NULLS FIRST,
     daqi_threshold NULLS FIRST, opt_in_at NULLS FIRST) AS rn
  FROM (SELECT subscription_id, resident_id, ward_id, opt_in_status,
          CASE WHEN regexp_matches(trim(daqi_threshold), '^[0-9]+$') THEN TRY_CAST(trim(daqi_threshold) AS INTEGER) END AS daqi_threshold,
          CASE WHEN regexp_matches(opt_in_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
               THEN try_strptime(opt_in_at, '%Y-%m-%d %H:%M:%S') END AS opt_in_at,
          _source_file, _ingested_at
        FROM subscription_feed
        WHERE resident_id IS NOT NULL AND ward_id IS NOT NULL AND subscription_id IS NOT NULL))
  WHERE rn = 1"""

ACTIVE_SUBSCRIPTIONS_SQL = f"""
WITH subs AS ({CURRENT_SUBSCRIPTIONS_SQL}), res AS ({CURRENT_RESIDENTS_SQL})
SELECT s.subscription_id, s.resident_id, s.ward_id, s.daqi_threshold, r.preferred_language,
       r.phone_e164 AS phone_e164_raw,
       CASE WHEN r.phone_e164 IS NULL THEN NULL
            WHEN regexp_matches(r.phone_e164, '(\\+[0-9]{{2}} ?[0-9]{{4}} ?[0-9]{{3}})[0-9]{{3}}')
            THEN regexp_replace(r.phone_e164, '(\\+[0-9]{{2}} ?[0-9]{{4}} ?[0-9]{{3}})[0-9]{{3}}', '\\1***', 'g')
            ELSE '***' END AS phone_e164_masked
FROM subs s JOIN res r ON s.resident_id = r.resident_id AND s.ward_id = r.ward_id
WHERE s.opt_in_status = 'ACTIVE'"""

SUBSCRIPTION_HEALTH_SQL = f"""
SELECT ward_id, count(*) AS active_subs, count(DISTINCT resident_id) AS distinct_residents,
       avg(daqi_threshold) AS mean_threshold
FROM ({ACTIVE_SUBSCRIPTIONS_SQL}) GROUP BY ward_id"""

NAIVE_ALERTS_NEXT_WEEK_SQL = SEASONAL_NAIVE_CTE + f""",
br AS (SELECT ward_id, ds, yhat, {BAND_CASE.format(v='yhat')} AS band FROM fc),
act AS ({ACTIVE_SUBSCRIPTIONS_SQL})
SELECT sha256(concat_ws('|', a.subscription_id, a.ward_id, strftime(b.ds, '%Y-%m-%d'), CAST(b.band AS VARCHAR))) AS alert_key,
       a.subscription_id, a.resident_id, a.ward_id, b.ds AS forecast_date, b.yhat AS yhat_pm25,
       b.band AS daqi_band, {LABEL_CASE.format(b='b.band')} AS daqi_label,
       a.phone_e164_raw AS phone_e164, a.phone_e164_masked AS phone_masked, a.preferred_language
FROM act a JOIN br b ON a.ward_id = b.ward_id
WHERE b.band >= 4 AND b.band >= a.daqi_threshold"""

PENDING_ALERTS_SQL = """
SELECT l.* FROM alert_ledger l WHERE NOT EXISTS (
  SELECT 1 FROM delivery_receipts r WHERE r.alert_key = l.alert_key)"""

ORPHAN_RECEIPTS_SQL = """
SELECT r.* FROM delivery_receipts r WHERE NOT EXISTS (
  SELECT 1 FROM alert_ledger l WHERE l.alert_key = r.alert_key)"""

DELIVERY_EVENTS_SQL = """
SELECT r.audit_id, r.alert_key, r.message_id, r.delivery_status, r.delivery_ts, r.latency_ms,
       r.failure_reason, r.sent_at, l.subscription_id, l.resident_id, l.ward_id, l.forecast_date,
       l.daqi_band, l.daqi_label, l.phone_masked, l.preferred_language
FROM delivery_receipts r JOIN alert_ledger l ON r.alert_key = l.alert_key"""

DELIVERY_KPIS_24H_SQL = f"""
SELECT count(*) AS n_dispatched, count(DISTINCT resident_id) AS n_residents,
       count(DISTINCT ward_id) AS n_wards, {_round('avg(latency_ms)', 0)} AS avg_latency_ms,
       {_round("100.0 * count(*) FILTER (WHERE delivery_status = 'DELIVERED') / nullif(count(*), 0)", 1)} AS pct_delivered
FROM ({DELIVERY_EVENTS_SQL})
WHERE delivery_ts >= TIMESTAMPTZ '2026-01-01 12:00:00+00' - INTERVAL 24 HOUR"""

DELIVERY_THROUGHPUT_60M_SQL = """
SELECT date_trunc('minute', delivery_ts) AS minute, delivery_status, count(*) AS n
FROM delivery_receipts
WHERE delivery_ts >= TIMESTAMPTZ '2026-01-01 12:00:00+00' - INTERVAL 60 MINUTE
GROUP BY 1, 2"""

ALERTS_BY_WARD_SQL = f"""
SELECT ward_id, count(*) AS n_alerts, count(DISTINCT resident_id) AS n_residents,
       max(daqi_band) AS worst_band
FROM ({DELIVERY_EVENTS_SQL}) GROUP BY ward_id"""

DELIVERY_SUMMARY_SQL = f"""
SELECT delivery_status, count(*) AS n, {_round('avg(latency_ms)', 0)} AS avg_latency_ms,
       min(delivery_ts) AS first_ts, max(delivery_ts) AS last_ts
FROM delivery_receipts GROUP BY delivery_status"""

AUDIT_LOG_RECENT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY delivery_ts DESC NULLS LAST, audit_id, alert_key NULLS FIRST,
         subscription_id NULLS FIRST, ward_id NULLS FIRST, forecast_date NULLS FIRST, daqi_band NULLS FIRST,
         phone_masked NULLS FIRST, message_id NULLS FIRST, delivery_status NULLS FIRST,
         daqi_label NULLS FIRST, latency_ms NULLS FIRST, failure_reason NULLS FIRST) AS INTEGER) AS rank,
       delivery_ts, ward_id, daqi_band, daqi_label, phone_masked AS phone, message_id,
       delivery_status, latency_ms, failure_reason
FROM ({DELIVERY_EVENTS_SQL})
ORDER BY rank LIMIT 200"""

RETRY_CANDIDATES_SQL = """
WITH k AS (SELECT DISTINCT alert_key FROM alert_ledger),
r AS (SELECT alert_key,
        bool_or(delivery_status = 'DELIVERED') AS delivered,
        count(DISTINCT CASE WHEN delivery_status = 'FAILED' THEN audit_id END) AS attempts,
        max(CASE WHEN delivery_status = 'FAILED' THEN delivery_ts END) AS last_failed_at
      FROM delivery_receipts GROUP BY alert_key)
SELECT r.alert_key, r.attempts, r.last_failed_at,
       r.last_failed_at + to_minutes(CAST(pow(2, r.attempts) AS BIGINT)) AS due_at
FROM k JOIN r USING (alert_key)
WHERE NOT coalesce(r.delivered, false) AND r.attempts BETWEEN 1 AND 3
  AND r.last_failed_at + to_minutes(CAST(pow(2, r.attempts) AS BIGINT)) <= TIMESTAMPTZ '2026-01-01 12:00:00+00'"""

SAMPLE_PENDING_ALERTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY sha256('seed-1|' || alert_key), alert_key) AS INTEGER) AS rank, alert_key
FROM (SELECT DISTINCT alert_key FROM ({PENDING_ALERTS_SQL}))
ORDER BY sha256('seed-1|' || alert_key), alert_key LIMIT 60"""

ALERTS_CREATED_SINCE_SQL = """
SELECT * FROM alert_ledger
WHERE created_at >= (SELECT max(created_at) FROM alert_ledger) + INTERVAL 1 MINUTE - INTERVAL 5 MINUTE"""

SEARCH_RUNS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY start_time DESC, run_id) AS INTEGER) AS rank, run_id,
       run_owner, ward_id, branch, smape, mae, start_time
FROM model_runs WHERE model = 'Prophet' ORDER BY start_time DESC, run_id LIMIT 200"""

ARCHIVE_OLD_RUNS_SQL = """
SELECT * FROM model_runs WHERE start_time < TIMESTAMPTZ '2025-07-01 12:00:00+00'"""

LATEST_BAKEOFF_CTE = """
WITH c AS (SELECT *, CAST(start_time AT TIME ZONE 'UTC' AS DATE) AS d FROM model_runs WHERE run_purpose = 'bakeoff'),
c2 AS (SELECT *, max(d) OVER (PARTITION BY ward_id) AS last_d FROM c),
kept AS (SELECT ward_id, model, run_id,
    CASE WHEN smape IS NULL OR isnan(smape) OR isinf(smape) THEN 'inf'::DOUBLE ELSE smape END AS smape,
    CASE WHEN mae IS NULL OR isnan(mae) OR isinf(mae) THEN 'inf'::DOUBLE ELSE mae END AS mae
  FROM (SELECT *, row_number() OVER (PARTITION BY ward_id, model ORDER BY start_time DESC, run_id) AS rn
        FROM c2 WHERE d = last_d) WHERE rn = 1)
"""

CHAMPIONS_FROM_LATEST_RUNS_SQL = LATEST_BAKEOFF_CTE + """
SELECT ward_id, model, smape AS smape_backtest, mae AS mae_backtest, run_id, all_failed FROM (
  SELECT *, row_number() OVER (PARTITION BY ward_id ORDER BY smape, model) AS rn,
         min(smape) OVER (PARTITION BY ward_id) = 'inf'::DOUBLE AS all_failed FROM kept) WHERE rn = 1"""

BAKEOFF_LEADERBOARD_SQL = LATEST_BAKEOFF_CTE + """
SELECT ward_id, model, smape, mae, run_id,
       CAST(row_number() OVER (PARTITION BY ward_id ORDER BY smape, model) AS INTEGER) AS rank FROM kept"""

FREEZE_CHAMPIONS_SQL = """
SELECT name, version, model_family, smape_backtest, run_id, created_at,
       TIMESTAMPTZ '2026-01-01 12:00:00+00' AS frozen_at FROM (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY coalesce(alias = 'champion', false) DESC,
                                                        version DESC) AS rn
  FROM model_versions) WHERE rn = 1"""

FEED_QUALITY_REPORT_SQL = r"""
WITH typed AS (
  SELECT ward_id, _source_file, _ingested_at,
    CASE WHEN regexp_matches(reading_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
         THEN CAST(try_strptime(reading_date, '%Y-%m-%d') AS DATE) END AS reading_date,
    CASE WHEN regexp_matches(trim(pm25_ugm3), '^-?[0-9]+(\.[0-9]+)?$') THEN CAST(trim(pm25_ugm3) AS DOUBLE) END AS pm25,
    CASE WHEN regexp_matches(trim(no2_ugm3), '^-?[0-9]+(\.[0-9]+)?$') THEN CAST(trim(no2_ugm3) AS DOUBLE) END AS no2
  FROM ward_readings)
SELECT _source_file AS source_file, min(_ingested_at) AS ingested_at, count(*) AS rows,
       count(*) FILTER (WHERE ward_id IS NULL) AS null_ward,
       count(*) FILTER (WHERE reading_date IS NULL) AS null_date,
       count(*) FILTER (WHERE NOT coalesce(pm25 BETWEEN 0 AND 500, false)) AS bad_pm25,
       count(*) FILTER (WHERE NOT coalesce(no2 BETWEEN 0 AND 500, false)) AS bad_no2
FROM typed GROUP BY _source_file"""

REALERT_BAND_CHANGES_SQL = """
WITH k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY alert_key ORDER BY created_at,
                            subscription_id NULLS FIRST, forecast_date NULLS FIRST, daqi_band NULLS FIRST) AS rn
                          FROM alert_ledger) WHERE rn = 1)
SELECT subscription_id, forecast_date, count(DISTINCT alert_key) AS n_alerts,
       arg_min(daqi_band, (created_at, alert_key)) AS first_band,
       arg_min(daqi_band, (-epoch_us(created_at), alert_key)) AS last_band,
       min(daqi_band) AS min_band, max(daqi_band) AS max_band
FROM k GROUP BY subscription_id, forecast_date HAVING count(DISTINCT daqi_band) >= 2"""

SEASONAL_NAIVE_FORECAST_SQL = SEASONAL_NAIVE_CTE + f"""
SELECT ward_id, ds, step, yhat AS yhat_pm25, 'SeasonalNaive' AS model,
       {{'band': band, 'label': {LABEL_CASE.format(b='band')}}} AS daqi
FROM (SELECT *, {BAND_CASE.format(v='yhat')} AS band FROM fc)"""

HOLDOUT_NAIVE_SCORES_SQL = SERIES_CTE + """,
split AS (SELECT ward_id, ds, y, ds <= (SELECT max(ds) - 28 FROM ts) AS is_train FROM ts WHERE y IS NOT NULL),
tr AS (SELECT * FROM split WHERE is_train), te AS (SELECT * FROM split WHERE NOT is_train),
season AS (SELECT ward_id, ds, y, count(*) OVER (PARTITION BY ward_id) - rn + 1 AS pos
  FROM (SELECT *, row_number() OVER (PARTITION BY ward_id ORDER BY ds DESC) AS rn FROM tr) WHERE rn <= 7),
last_tr AS (SELECT ward_id, max(ds) AS last_ds, count(*) AS k FROM season GROUP BY ward_id),
n_tr AS (SELECT ward_id, count(*) AS n_train FROM tr GROUP BY ward_id),
n_te AS (SELECT ward_id, count(*) AS n_test, max(ds) AS last_test FROM te GROUP BY ward_id),
paired AS (SELECT te.ward_id, te.y, s.y AS yhat FROM te JOIN last_tr l USING (ward_id)
  JOIN season s ON s.ward_id = te.ward_id AND s.pos = ((te.ds - l.last_ds - 1) % l.k) + 1
  WHERE l.k >= 7),
sc AS (SELECT ward_id,
    100 * avg(abs(y - yhat) / CASE WHEN (abs(y) + abs(yhat)) / 2 = 0 THEN 1 ELSE (abs(y) + abs(yhat)) / 2 END) AS smape,
    avg(abs(y - yhat)) AS mae FROM paired GROUP BY ward_id),
w AS (SELECT ward_id, coalesce(n_train, 0) AS n_train, coalesce(n_test, 0) AS n_test, last_test
      FROM n_tr FULL OUTER JOIN n_te USING (ward_id))
SELECT w.ward_id, 'SeasonalNaive' AS model,
  CASE WHEN w.n_train < 7 OR w.n_test = 0 THEN 'inf'::DOUBLE ELSE sc.smape END AS smape_backtest,
  CASE WHEN w.n_train < 7 OR w.n_test = 0 THEN 'inf'::DOUBLE ELSE sc.mae END AS mae_backtest,
  CAST(CASE WHEN w.n_train < 7 OR w.n_test = 0 THEN 0 ELSE w.last_test - l.last_ds END AS INTEGER) AS horizon,
  CAST(w.n_train AS INTEGER) AS n_train, CAST(w.n_test AS INTEGER) AS n_test,
  CASE WHEN w.n_train < 7 THEN 'too few training rows: ' || w.n_train || ', need 7'
       WHEN w.n_test = 0 THEN 'no holdout rows' END AS error
FROM w LEFT JOIN last_tr l USING (ward_id) LEFT JOIN sc USING (ward_id)"""

LAG_TRAINING_WINDOWS_SQL = SERIES_CTE + """,
o AS (SELECT ward_id, ds, y, row_number() OVER (PARTITION BY ward_id ORDER BY ds) - 1 AS t,
             count(*) OVER (PARTITION BY ward_id) AS n FROM ts WHERE y IS NOT NULL),
a AS (SELECT ward_id, list(y ORDER BY ds) AS ys, list(ds ORDER BY ds) AS dss, max(n) AS n FROM o GROUP BY ward_id)
SELECT ward_id, dss[t + 1] AS target_start, ys[t - 27:t] AS lags, ys[t + 1:t + 7] AS targets
FROM (SELECT *, unnest(range(28, CAST(n - 6 AS BIGINT))) AS t FROM a)"""

CONSENT_AUDIT_SQL = f"""
WITH kept AS (SELECT * FROM subscription_feed
              WHERE resident_id IS NOT NULL AND ward_id IS NOT NULL AND subscription_id IS NOT NULL),
cand AS (SELECT DISTINCT subscription_id FROM kept WHERE opt_in_status = 'ACTIVE'),
cur AS ({CURRENT_SUBSCRIPTIONS_SQL}), res AS ({CURRENT_RESIDENTS_SQL}),
j AS (SELECT c.subscription_id, c.resident_id, c.ward_id, c.opt_in_status, r.resident_id AS rid, r.ward_id AS rward
      FROM cur c JOIN cand USING (subscription_id) LEFT JOIN res r ON r.resident_id = c.resident_id)
SELECT subscription_id, resident_id, ward_id, reason FROM (
  SELECT *, CASE WHEN opt_in_status IS NULL THEN 'STATUS_NULL'
                 WHEN opt_in_status <> 'ACTIVE' THEN 'STATUS_' || opt_in_status
                 WHEN rid IS NULL THEN 'NO_RESIDENT'
                 WHEN rward IS DISTINCT FROM ward_id THEN 'WARD_MISMATCH' END AS reason FROM j)
WHERE reason IS NOT NULL"""

CONTACT_VIEW_SQL = f"""
SELECT subscription_id, resident_id, ward_id, daqi_threshold, preferred_language, phone_e164_masked
FROM ({ACTIVE_SUBSCRIPTIONS_SQL})"""

DELIVERY_EVENTS_WITH_SUBSCRIPTION_SQL = f"""
SELECT e.*, a.daqi_threshold FROM ({DELIVERY_EVENTS_SQL}) e
JOIN ({ACTIVE_SUBSCRIPTIONS_SQL}) a ON a.subscription_id = e.subscription_id"""

ALERTS_BY_THRESHOLD_SQL = f"""
SELECT daqi_threshold AS sensitivity_threshold, count(DISTINCT alert_key) AS n_alerts
FROM ({DELIVERY_EVENTS_WITH_SUBSCRIPTION_SQL}) GROUP BY daqi_threshold"""

DISCARDED_CORRECTIONS_SQL = r"""
WITH typed AS (
  SELECT ward_id, ward_name,
    CASE WHEN regexp_matches(reading_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
         THEN CAST(try_strptime(reading_date, '%Y-%m-%d') AS DATE) END AS reading_date,
    CASE WHEN regexp_matches(trim(pm25_ugm3), '^-?[0-9]+(\.[0-9]+)?$') THEN CAST(trim(pm25_ugm3) AS DOUBLE) END AS pm25,
    CASE WHEN regexp_matches(trim(no2_ugm3), '^-?[0-9]+(\.[0-9]+)?$') THEN CAST(trim(no2_ugm3) AS DOUBLE) END AS no2,
    CASE WHEN regexp_matches(trim(o3_ugm3), '^-?[0-9]+(\.[0-9]+)?$') THEN CAST(trim(o3_ugm3) AS DOUBLE) END AS o3,
    _source_file, _line, _ingested_at
  FROM ward_readings),
k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ward_id, reading_date
        ORDER BY _ingested_at, _source_file, _line, pm25 NULLS FIRST, no2 NULLS FIRST, o3 NULLS FIRST) AS rn
      FROM typed WHERE ward_id IS NOT NULL AND reading_date IS NOT NULL) WHERE rn = 1)
SELECT DISTINCT t.ward_id, t.reading_date, t._source_file AS source_file, t._line AS line,
       t._ingested_at AS ingested_at, t.pm25, t.no2, t.o3,
       k.pm25 AS kept_pm25, k.no2 AS kept_no2, k.o3 AS kept_o3
FROM typed t JOIN k ON t.ward_id = k.ward_id AND t.reading_date = k.reading_date
WHERE t.pm25 IS DISTINCT FROM k.pm25 OR t.no2 IS DISTINCT FROM k.no2 OR t.o3 IS DISTINCT FROM k.o3"""

MESSAGE_FEED_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY delivery_ts DESC NULLS LAST, audit_id, alert_key NULLS FIRST,
         subscription_id NULLS FIRST, ward_id NULLS FIRST, forecast_date NULLS FIRST, daqi_band NULLS FIRST,
         phone_masked NULLS FIRST, message_id NULLS FIRST, delivery_status NULLS FIRST,
         daqi_label NULLS FIRST, latency_ms NULLS FIRST, failure_reason NULLS FIRST) AS INTEGER) AS rank,
       strftime(delivery_ts, '%H:%M:%S') AS sent, ward_id,
       'Band ' || CAST(daqi_band AS VARCHAR) || ' (' || daqi_label || ')' AS daqi,
       phone_masked AS phone,
       'Air quality alert for ' || ward_id || ': DAQI band ' || CAST(daqi_band AS VARCHAR) || ' (' || daqi_label
         || ') forecast for ' || strftime(forecast_date, '%Y-%m-%d')
         || '. Sensitive groups should limit time outdoors.' AS body,
       delivery_status AS status
FROM ({DELIVERY_EVENTS_SQL}) ORDER BY rank LIMIT 12"""

ROSTER_REVIEW_SQL = """
WITH roster AS (SELECT DISTINCT model AS family FROM model_runs WHERE run_purpose = 'bakeoff' AND model IS NOT NULL),
w AS (SELECT model_family AS family,
        count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-10-01 00:00:00+00') AS q1,
        count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2025-10-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-01-01 00:00:00+00') AS q2,
        count(*) FILTER (WHERE created_at < TIMESTAMPTZ '2025-07-01 00:00:00+00') AS before
      FROM model_versions GROUP BY model_family)
SELECT r.family, coalesce(w.before, 0) AS wins_before FROM roster r LEFT JOIN w USING (family)
WHERE coalesce(w.q1, 0) = 0 AND coalesce(w.q2, 0) = 0"""

REGISTER_CHAMPION_VERSIONS_SQL = f"""
WITH ch AS ({CHAMPIONS_FROM_LATEST_RUNS_SQL}),
newest AS (SELECT name, max(version) AS max_v, arg_max(run_id, version) AS newest_run FROM model_versions GROUP BY name)
SELECT 'ward_' || lower(ch.ward_id) || '_champion' AS name, CAST(coalesce(n.max_v, 0) + 1 AS INTEGER) AS version,
       'champion' AS alias, ch.model AS model_family, CAST(ch.smape_backtest AS VARCHAR) AS smape_backtest, ch.run_id,
       TIMESTAMPTZ '2026-01-01 12:00:00+00' AS created_at
FROM ch LEFT JOIN newest n ON n.name = 'ward_' || lower(ch.ward_id) || '_champion'
WHERE NOT ch.all_failed AND (n.newest_run IS NULL OR n.newest_run <> ch.run_id)"""

RECORD_NEW_ALERTS_SQL = f"""
WITH na AS ({NAIVE_ALERTS_NEXT_WEEK_SQL})
SELECT DISTINCT *, TIMESTAMPTZ '2026-01-01 12:00:00+00' AS created_at FROM na
WHERE alert_key NOT IN (SELECT alert_key FROM alert_ledger)"""

DISPATCH_DUE_ALERTS_SQL = """
WITH due AS (SELECT alert_key, arg_min({'p': phone_e164, 'l': preferred_language, 'm': phone_masked,
                     'w': ward_id, 'd': forecast_date, 'b': daqi_band, 'bl': daqi_label},
                    (phone_e164 IS NOT NULL, phone_e164, preferred_language IS NOT NULL, preferred_language,
                     phone_masked IS NOT NULL, phone_masked, ward_id IS NOT NULL, ward_id, forecast_date,
                     daqi_band, daqi_label IS NOT NULL, daqi_label)) AS r
  FROM alert_ledger l
  WHERE NOT EXISTS (SELECT 1 FROM delivery_receipts x WHERE x.alert_key = l.alert_key)
    AND forecast_date >= DATE '2026-01-01'
  GROUP BY alert_key)
SELECT alert_key, r.p AS "to", r.m AS to_masked, r.w AS ward_id, strftime(r.d, '%Y-%m-%d') AS forecast_date,
       {'band': r.b, 'label': r.bl} AS daqi,
       CASE WHEN r.l = 'bn' THEN '[BN] ' ELSE '' END || 'Air quality alert for ' || r.w || ': DAQI band '
         || CAST(r.b AS VARCHAR) || ' (' || r.bl || ') forecast for ' || strftime(r.d, '%Y-%m-%d')
         || '. Sensitive groups should limit time outdoors.' AS body
FROM due"""

MULTI_POLLUTANT_NAIVE_INDEX_SQL = SERIES_CTE + """,
long AS (SELECT ward_id, ds, 'pm25' AS pollutant, y AS v FROM ts WHERE y IS NOT NULL
         UNION ALL SELECT ward_id, ds, 'no2', no2 FROM ts WHERE no2 IS NOT NULL
         UNION ALL SELECT ward_id, ds, 'o3', o3 FROM ts WHERE o3 IS NOT NULL),
last7 AS (SELECT ward_id, pollutant, ds, v, count(*) OVER (PARTITION BY ward_id, pollutant) - rn + 1 AS pos
  FROM (SELECT *, row_number() OVER (PARTITION BY ward_id, pollutant ORDER BY ds DESC) AS rn FROM long) WHERE rn <= 7),
k AS (SELECT ward_id, pollutant, count(*) AS k, max(ds) AS last_ds FROM last7 GROUP BY ward_id, pollutant),
fc AS (SELECT k.ward_id, k.pollutant, CAST(k.last_ds + CAST(s.step AS INTEGER) AS DATE) AS ds, l.v AS yhat
  FROM k CROSS JOIN range(1, 8) AS s(step)
  JOIN last7 l ON l.ward_id = k.ward_id AND l.pollutant = k.pollutant AND l.pos = ((s.step - 1) % k.k) + 1),
banded AS (SELECT fc.*, coalesce(
    (SELECT min(b.band) FROM band_scale b WHERE b.pollutant = fc.pollutant AND b.upper_ugm3 >= fc.yhat),
    (SELECT min(b.band) FROM band_scale b WHERE b.pollutant = fc.pollutant AND b.upper_ugm3 IS NULL)) AS band
  FROM fc),
wide AS (SELECT ward_id, ds,
    max(yhat) FILTER (WHERE pollutant = 'pm25') AS pm25, max(band) FILTER (WHERE pollutant = 'pm25') AS pm25_band,
    max(yhat) FILTER (WHERE pollutant = 'no2') AS no2, max(band) FILTER (WHERE pollutant = 'no2') AS no2_band,
    max(yhat) FILTER (WHERE pollutant = 'o3') AS o3, max(band) FILTER (WHERE pollutant = 'o3') AS o3_band
  FROM banded GROUP BY ward_id, ds)
SELECT w.*, greatest(pm25_band, no2_band, o3_band) AS overall_band,
       (SELECT min(label) FROM band_scale b WHERE b.pollutant = 'pm25'
          AND b.band = greatest(w.pm25_band, w.no2_band, w.o3_band)) AS overall_label
FROM wide w"""

RECEIPT_STATUS_PER_MINUTE_SQL = """
SELECT date_trunc('minute', delivery_ts) AS minute, delivery_status, count(*) AS n
FROM delivery_receipts WHERE delivery_ts IS NOT NULL GROUP BY 1, 2"""

WARD_EXCEEDANCE_STREAKS_SQL = SERIES_CTE + f""",
f AS (SELECT ward_id, ds, y, {BAND_CASE.format(v='y')} AS band FROM ts WHERE y IS NOT NULL),
g AS (SELECT *, ds - CAST(row_number() OVER (PARTITION BY ward_id ORDER BY ds) AS INTEGER) AS grp
      FROM f WHERE band >= 4)
SELECT ward_id, min(ds) AS streak_start, max(ds) AS streak_end, count(*) AS days,
       max(band) AS worst_band, max(y) AS peak_pm25
FROM g GROUP BY ward_id, grp"""

FAMILY_ACCURACY_BY_BAKEOFF_SQL = """
WITH c AS (SELECT *, CAST(start_time AT TIME ZONE 'UTC' AS DATE) AS bakeoff_date FROM model_runs
           WHERE run_purpose = 'bakeoff'),
k AS (SELECT ward_id, bakeoff_date, model,
        CASE WHEN smape IS NULL OR isnan(smape) OR isinf(smape) THEN 'inf'::DOUBLE ELSE smape END AS smape
      FROM (SELECT *, row_number() OVER (PARTITION BY ward_id, bakeoff_date, model
                                         ORDER BY start_time DESC, run_id) AS rn FROM c) WHERE rn = 1),
r AS (SELECT *, row_number() OVER (PARTITION BY ward_id, bakeoff_date ORDER BY smape, model) = 1 AS won FROM k)
SELECT bakeoff_date, model, count(*) AS n_wards,
       count(*) FILTER (WHERE smape = 'inf'::DOUBLE) AS n_failed,
       avg(smape) FILTER (WHERE smape < 'inf'::DOUBLE) AS mean_smape,
       count(*) FILTER (WHERE won AND smape < 'inf'::DOUBLE) AS wins
FROM r GROUP BY bakeoff_date, model"""

ALERT_FUNNEL_SQL = """
WITH pk AS (SELECT alert_key, bool_or(delivery_status = 'DELIVERED') AS d, bool_or(delivery_status = 'FAILED') AS f
            FROM delivery_receipts GROUP BY alert_key),
k AS (SELECT DISTINCT alert_key, forecast_date FROM alert_ledger),
j AS (SELECT k.*, pk.alert_key IS NOT NULL AS audited, coalesce(pk.d, false) AS d, coalesce(pk.f, false) AS f
      FROM k LEFT JOIN pk USING (alert_key))
SELECT forecast_date, count(DISTINCT alert_key) AS n_alerts,
       count(*) FILTER (WHERE audited) AS n_audited, count(*) FILTER (WHERE d) AS n_delivered,
       count(*) FILTER (WHERE audited AND NOT d AND f) AS n_failed_only,
       count(*) FILTER (WHERE audited AND NOT d AND NOT f) AS n_unresolved,
       count(*) FILTER (WHERE NOT audited) AS n_never_audited
FROM j GROUP BY forecast_date"""

APPEND_DELIVERY_RECEIPTS_SQL = """
SELECT audit_id, alert_key, message_id, delivery_status, delivery_ts, latency_ms, failure_reason, sent_at
FROM delivery_receipts"""
