"""Each audit agrees with its reference SQL run in DuckDB over the same tables."""

import pytest

from aircast.functions.daqi import PM25_UPPER_BOUNDS
from aircast.plans import audit_sql as q, audits, examples

from compare import assert_same, duck

CASES = [
    (audits.alert_outcomes, q.ALERT_OUTCOMES_SQL),
    (audits.duplicate_sms, q.DUPLICATE_SMS_SQL),
    (audits.opted_out_but_active, q.OPTED_OUT_BUT_ACTIVE_SQL),
    (audits.send_log_report, q.SEND_LOG_REPORT_SQL),
    (audits.feed_timeliness, q.FEED_TIMELINESS_SQL),
    (audits.alert_lineage, q.ALERT_LINEAGE_SQL),
    (audits.purge_revoked_contacts, q.PURGE_REVOKED_CONTACTS_SQL),
    (audits.band_refresh_impact, q.BAND_REFRESH_IMPACT_SQL),
    (examples.last_value_bakeoff, q.LAST_VALUE_BAKEOFF_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("plan,sql", CASES, ids=[plan.__name__ for plan, _ in CASES])
def test_audit(spark, data_dir, folder, plan, sql):
    found = plan(spark, f"{data_dir}/{folder}")
    assert not found.isEmpty()
    assert_same(found, duck(f"{data_dir}/{folder}"), sql)


def test_equal_bounds_change_nobodys_alerts(spark, sf001):
    same = audits.band_refresh_impact(spark, sf001, PM25_UPPER_BOUNDS)
    assert same.where("alerts_now <> alerts_new OR rebanded + residents_gained + residents_lost > 0").isEmpty()
