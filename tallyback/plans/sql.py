"""Plain DuckDB SQL of the backtest jobs, stating each result over the same tables.

Each constant computes one job's result directly from the input tables
(registered as views under their names) in the plainest form: history is
joined pair by pair and the latest version picked with ``row_number``.  The
tests compare each Spark job with its constant; the Spark jobs compute the
same values without forming those pairs.  Parameters are the defaults of
:class:`tallyback.policy.Policy`.
"""

from __future__ import annotations

AS_OF = "DATE '2022-06-30'"
START = "TIMESTAMP '2022-01-01 00:00:00'"
END = "TIMESTAMP '2022-04-15 00:00:00'"

# Latest first: the descending form of the version orders used by the jobs.
CURRENT_ORDER = """dbt_valid_from DESC, partner_id DESC NULLS LAST, invoiced_customer_id DESC NULLS LAST,
    payer_email_address DESC NULLS LAST, amount_requested_cent DESC NULLS LAST, created_at DESC NULLS LAST,
    due_date DESC NULLS LAST, paid_at DESC NULLS LAST, is_approved DESC NULLS LAST, is_paid DESC NULLS LAST,
    is_closed DESC NULLS LAST, description DESC NULLS LAST"""

HISTORY_ORDER = """b.dbt_valid_from DESC, (b.dbt_valid_to IS NULL) DESC, b.dbt_valid_to DESC NULLS LAST,
    b.is_closed DESC NULLS LAST, b.is_approved DESC NULLS LAST, b.is_paid DESC NULLS LAST,
    b.paid_at DESC NULLS LAST, b.due_date DESC NULLS LAST, b.amount_requested_cent DESC NULLS LAST,
    b.created_at DESC NULLS LAST, b.partner_id DESC NULLS LAST, b.invoiced_customer_id DESC NULLS LAST"""

PARTNER_ORDER = """b.dbt_valid_from DESC, (b.dbt_valid_to IS NULL) DESC, b.dbt_valid_to DESC NULLS LAST,
    b.is_suspended DESC NULLS LAST, b.payment_request_approval_policy DESC NULLS LAST,
    b.partner_name DESC NULLS LAST, b.created_at DESC NULLS LAST"""


def _labels(prefix: str = "") -> str:
    p = prefix
    dpd = ",\n    ".join(
        f"CASE WHEN date_diff('day', {p}due_date, coalesce(CAST({p}paid_at AS DATE), {AS_OF})) >= {n} "
        f"THEN 1 ELSE 0 END AS dpd{n}"
        for n in (30, 60, 90)
    )
    dpc = ",\n    ".join(
        f"CASE WHEN date_diff('day', CAST({p}created_at AS DATE), {AS_OF}) >= {n} AND {p}is_paid = false "
        f"THEN 1 ELSE 0 END AS dpc{n}"
        for n in (60, 90, 120)
    )
    return dpd + ",\n    " + dpc


CURRENT_CTE = f"""cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY payment_request_id ORDER BY {CURRENT_ORDER}) AS rn
    FROM payment_request_versions WHERE dbt_valid_to IS NULL) WHERE rn = 1)"""

COHORT_CTES = f"""{CURRENT_CTE},
ex AS (SELECT DISTINCT domain FROM domain_lists WHERE list_name = 'agency_excluded'),
fm AS (SELECT DISTINCT domain FROM domain_lists WHERE list_name = 'free_mail'),
win AS (
  SELECT *, CASE WHEN strpos(payer_email_address, '@') > 0 THEN split_part(payer_email_address, '@', 2) END
    AS payer_domain
  FROM cur WHERE is_closed = false AND created_at BETWEEN {START} AND {END}),
cohort AS (
  SELECT *, CAST(amount_requested_cent AS DOUBLE) / 100 AS amount,
    {_labels()}
  FROM win WHERE payer_domain IS NULL OR payer_domain NOT IN (SELECT domain FROM ex))"""

BUILD_COHORT_SQL = f"""WITH {COHORT_CTES}
SELECT payment_request_id, partner_id, invoiced_customer_id, payer_email_address, amount, created_at, due_date,
  is_paid, dpd30, dpd60, dpd90, dpc60, dpc90, dpc120
FROM cohort"""

LABEL_PAYMENT_OUTCOMES_SQL = f"""WITH {CURRENT_CTE}
SELECT payment_request_id, {_labels()}
FROM cur"""

AGENCY_PAYER_EXCLUSIONS_SQL = f"""WITH {COHORT_CTES}
SELECT ex.domain, count(*) AS invoice_count, CAST(sum(amount_requested_cent) AS DOUBLE) / 100 AS amount
FROM win JOIN ex ON win.payer_domain = ex.domain
GROUP BY ex.domain"""

FREE_MAIL_PAYER_FLAGS_SQL = f"""WITH {COHORT_CTES}
SELECT payment_request_id, payer_domain,
  coalesce(lower(payer_domain) IN (SELECT domain FROM fm), false) AS is_free_mail
FROM cohort"""

MATURED_COHORT_SQL = f"""WITH {COHORT_CTES}
SELECT payment_request_id, due_date, amount, dpd30, dpd60, dpd90
FROM cohort WHERE due_date <= {AS_OF} - 60"""

COHORT_VOLUME_BY_LABEL_SQL = f"""WITH {COHORT_CTES}
SELECT dpc120, CAST(sum(amount_requested_cent) AS DOUBLE) / 100 AS total_amount, count(*) AS request_count
FROM cohort GROUP BY dpc120"""

PARTNER_STATE_CTE = f"""pstate AS (
  SELECT a.payment_request_id, a.partner_id, b.is_suspended, b.payment_request_approval_policy,
    b.dbt_valid_from, b.dbt_valid_to
  FROM cohort a LEFT JOIN partner_versions b
    ON a.partner_id = b.partner_id
   AND CAST(b.dbt_valid_from AS DATE) < CAST(a.created_at AS DATE)
   AND CAST(b.created_at AS DATE) < CAST(a.created_at AS DATE)
  QUALIFY row_number() OVER (PARTITION BY a.payment_request_id ORDER BY {PARTNER_ORDER}) = 1)"""

PARTNER_STATE_AT_REQUEST_SQL = f"""WITH {COHORT_CTES},
{PARTNER_STATE_CTE}
SELECT * FROM pstate"""


def _history_cte(name: str, key: str, lag: int) -> str:
    cut = "CAST(a.created_at AS DATE)" + (f" - {lag}" if lag else "")
    return f"""{name} AS (
  SELECT a.payment_request_id AS rid, CAST(a.created_at AS DATE) AS d, b.*,
    coalesce(b.is_closed = false AND b.is_approved = true, false) AS appr,
    coalesce(b.is_closed = false AND b.is_approved = true AND b.is_paid = false, false) AS opn
  FROM cohort a JOIN payment_request_versions b
    ON a.{key} = b.{key}
   AND CAST(b.dbt_valid_from AS DATE) < {cut}
   AND CAST(b.created_at AS DATE) < {cut}
  QUALIFY row_number() OVER (PARTITION BY a.payment_request_id, b.payment_request_id ORDER BY {HISTORY_ORDER}) = 1)"""


def _late(n: int) -> str:
    return f"date_diff('day', due_date, coalesce(CAST(paid_at AS DATE), d)) >= {n}"


def _exposure_sql(key: str) -> str:
    aged = ",\n    ".join(
        f"sum(CASE WHEN opn AND date_diff('day', CAST(created_at AS DATE), d) > {n} THEN amount_requested_cent END)"
        f" AS dpc{n}_c"
        for n in (90, 120)
    )
    late = ",\n    ".join(
        f"sum(CASE WHEN opn AND {_late(n)} THEN 1 ELSE 0 END) AS dpd{n}_n,\n    "
        f"sum(CASE WHEN opn AND {_late(n)} THEN amount_requested_cent ELSE 0 END) AS dpd{n}_c"
        for n in (0, 30, 60)
    )
    rates = ",\n  ".join(
        f"CAST(g.dpc{n}_c AS DOUBLE) / 100 AS dpc{n}" for n in (90, 120)
    )
    aged_rates = ",\n  ".join(
        f"CAST(g.dpc{n}_c AS DOUBLE) / CAST(nullif(g.open_c, 0) AS DOUBLE) AS dpc{n}_rate" for n in (90, 120)
    )
    counts = ",\n  ".join(f"CAST(coalesce(g.dpd{n}_n, 0) AS BIGINT) AS dpd{n}_count" for n in (0, 30, 60))
    shares = ",\n  ".join(
        f"CASE WHEN g.open_c IS NOT NULL THEN CAST(g.dpd{n}_c AS DOUBLE) / CAST(nullif(g.open_c, 0) AS DOUBLE) END"
        f" AS dpd{n}_plus_rate"
        for n in (0, 30, 60)
    )
    return f"""WITH {COHORT_CTES},
{_history_cte("hist", key, 0)},
agg AS (
  SELECT rid,
    sum(amount_requested_cent) AS req_c,
    sum(CASE WHEN appr THEN amount_requested_cent END) AS appr_c,
    sum(CASE WHEN opn THEN amount_requested_cent END) AS open_c,
    {aged},
    {late}
  FROM hist GROUP BY rid),
checks AS (
SELECT c.payment_request_id, c.{key},
  CAST(g.req_c AS DOUBLE) / 100 AS total_requested,
  CAST(g.appr_c AS DOUBLE) / 100 AS total_approved,
  CAST(g.open_c AS DOUBLE) / 100 AS total_outstanding,
  {rates},
  {aged_rates},
  {counts},
  {shares}
FROM cohort c LEFT JOIN agg g ON g.rid = c.payment_request_id)"""


def _limit(rules) -> str:
    whens = " ".join(
        f"WHEN dpd{d}_count >= {c} AND dpd{d}_plus_rate >= {r} THEN 0" for d, c, r in rules
    )
    return f"CAST(CASE {whens} ELSE 50000 END AS BIGINT) AS limit_with_history"


PARTNER_LIMIT = _limit([(60, 2, 0.20), (30, 2, 0.25), (0, 3, 0.90)])
CLIENT_LIMIT = _limit([(60, 2, 0.15), (30, 2, 0.20), (0, 3, 0.75)])

PARTNER_CHECKS_BODY = _exposure_sql("partner_id")
CLIENT_CHECKS_BODY = _exposure_sql("invoiced_customer_id")

PARTNER_EXPOSURE_SQL = f"""{PARTNER_CHECKS_BODY}
SELECT payment_request_id, partner_id, total_requested, total_approved, total_outstanding FROM checks"""

PARTNER_AGING_SQL = f"""{PARTNER_CHECKS_BODY}
SELECT payment_request_id, partner_id, dpc90, dpc120, dpc90_rate, dpc120_rate FROM checks"""

PARTNER_DELINQUENCY_SQL = f"""{PARTNER_CHECKS_BODY}
SELECT payment_request_id, partner_id, dpd0_count, dpd30_count, dpd60_count, dpd0_plus_rate, dpd30_plus_rate,
  dpd60_plus_rate FROM checks"""

PARTNER_LIMIT_SQL = f"""{PARTNER_CHECKS_BODY}
SELECT payment_request_id, partner_id, {PARTNER_LIMIT} FROM checks"""

CLIENT_EXPOSURE_SQL = f"""{CLIENT_CHECKS_BODY}
SELECT payment_request_id, invoiced_customer_id, total_requested, total_approved, total_outstanding FROM checks"""

CLIENT_AGING_SQL = f"""{CLIENT_CHECKS_BODY}
SELECT payment_request_id, invoiced_customer_id, dpc90, dpc120, dpc90_rate, dpc120_rate FROM checks"""

CLIENT_DELINQUENCY_SQL = f"""{CLIENT_CHECKS_BODY}
SELECT payment_request_id, invoiced_customer_id, dpd0_count, dpd30_count, dpd60_count, dpd0_plus_rate,
  dpd30_plus_rate, dpd60_plus_rate FROM checks"""

CLIENT_LIMIT_SQL = f"""{CLIENT_CHECKS_BODY}
SELECT payment_request_id, invoiced_customer_id, {CLIENT_LIMIT} FROM checks"""

SINGLE_PARTNER_EXPOSURE_SQL = f"""{PARTNER_CHECKS_BODY}
SELECT payment_request_id, partner_id, total_requested, total_approved, total_outstanding FROM checks
WHERE partner_id = 1001"""


def _track_cte(name: str, key: str, lag: int) -> str:
    return f"""{_history_cte(name + "_h", key, lag)},
{name}_g AS (
  SELECT rid,
    sum(amount_requested_cent) AS req_c,
    sum(CASE WHEN appr THEN amount_requested_cent END) AS appr_c,
    count(CASE WHEN appr THEN payment_request_id END) AS appr_n,
    sum(CASE WHEN appr AND {_late(30)} THEN amount_requested_cent ELSE 0 END) AS late_c
  FROM {name}_h GROUP BY rid),
{name} AS (
  SELECT c.payment_request_id, c.{key},
    CAST(g.req_c AS DOUBLE) / 100 AS total_requested,
    CAST(g.appr_c AS DOUBLE) / 100 AS total_approved,
    CAST(coalesce(g.appr_n, 0) AS BIGINT) AS total_approved_count,
    CASE WHEN g.appr_c IS NOT NULL THEN CAST(g.late_c AS DOUBLE) / CAST(nullif(g.appr_c, 0) AS DOUBLE) END
      AS dpd30_plus_rate
  FROM cohort c LEFT JOIN {name}_g g ON g.rid = c.payment_request_id)"""


def _segment(has: str, rate: str) -> str:
    return f"""CASE WHEN NOT ({has}) THEN 'No History'
    WHEN coalesce({rate}, 0) < 0.15 THEN 'Bucket 1'
    WHEN coalesce({rate}, 0) < 0.30 THEN 'Bucket 2'
    WHEN coalesce({rate}, 0) < 1.01 THEN 'Bucket 3' END"""


TRACK_CTES = f"""{COHORT_CTES},
{_track_cte("ptrack", "partner_id", 65)},
{_track_cte("ctrack", "invoiced_customer_id", 60)}"""

PARTNER_TRACK_RECORD_SQL = f"""WITH {COHORT_CTES},
{_track_cte("ptrack", "partner_id", 65)}
SELECT * FROM ptrack"""

CLIENT_TRACK_RECORD_SQL = f"""WITH {COHORT_CTES},
{_track_cte("ctrack", "invoiced_customer_id", 60)}
SELECT * FROM ctrack"""

PARTNER_SEGMENT_SQL = f"""WITH {COHORT_CTES},
{_track_cte("ptrack", "partner_id", 65)}
SELECT payment_request_id, partner_id, coalesce(total_approved, 0) > 2 AS partner_has_history,
  {_segment("coalesce(total_approved, 0) > 2", "dpd30_plus_rate")} AS partner_segmentation
FROM ptrack"""

CLIENT_SEGMENT_SQL = f"""WITH {COHORT_CTES},
{_track_cte("ctrack", "invoiced_customer_id", 60)}
SELECT payment_request_id, invoiced_customer_id, coalesce(total_approved, 0) > 2 AS client_has_history,
  {_segment("coalesce(total_approved, 0) > 2", "dpd30_plus_rate")} AS client_segmentation
FROM ctrack"""

SEGMENT_BY_APPROVED_COUNT_SQL = f"""WITH {TRACK_CTES}
SELECT p.payment_request_id,
  {_segment("p.total_approved_count > 2", "p.dpd30_plus_rate")} AS partner_segmentation,
  {_segment("c.total_approved_count > 2", "c.dpd30_plus_rate")} AS client_segmentation
FROM ptrack p JOIN ctrack c USING (payment_request_id)"""


def _checks_cte(name: str, key: str) -> str:
    body = _exposure_sql(key).split(f"WITH {COHORT_CTES},\n", 1)[1]
    return body.replace("hist AS (", f"{name}_hist AS (").replace("FROM hist ", f"FROM {name}_hist ").replace(
        "agg AS (", f"{name}_agg AS ("
    ).replace("LEFT JOIN agg g", f"LEFT JOIN {name}_agg g").replace("checks AS (", f"{name} AS (")


DECISION_CTES = f"""{TRACK_CTES},
{PARTNER_STATE_CTE},
{_checks_cte("pchecks", "partner_id")},
{_checks_cte("cchecks", "invoiced_customer_id")},
feat AS (
  SELECT c.payment_request_id, c.amount, c.amount_requested_cent, c.payer_email_address, c.payer_domain,
    c.due_date, c.is_paid, c.dpd30, c.dpd60, c.dpd90, c.dpc60, c.dpc90, c.dpc120,
    s.is_suspended, s.payment_request_approval_policy,
    pc.dpc90_rate AS dpc90_rate_partner, pc.dpc120_rate AS dpc120_rate_partner,
    cc.dpc90_rate AS dpc90_rate_client, cc.dpc120_rate AS dpc120_rate_client,
    coalesce(pt.total_approved, 0) > 2 AS partner_has_history,
    coalesce(ct.total_approved, 0) > 2 AS client_has_history,
    {_segment("coalesce(pt.total_approved, 0) > 2", "pt.dpd30_plus_rate")} AS partner_segmentation,
    {_segment("coalesce(ct.total_approved, 0) > 2", "ct.dpd30_plus_rate")} AS client_segmentation
  FROM cohort c
  LEFT JOIN pstate s USING (payment_request_id)
  LEFT JOIN pchecks pc USING (payment_request_id)
  LEFT JOIN cchecks cc USING (payment_request_id)
  LEFT JOIN ptrack pt USING (payment_request_id)
  LEFT JOIN ctrack ct USING (payment_request_id)),
chk AS (
  SELECT *,
    CASE WHEN is_suspended = true THEN 'Fail' ELSE 'Pass' END AS partner_suspended_check,
    CASE WHEN dpc90_rate_client > 0.15 THEN 'Fail' ELSE 'Pass' END AS current_dpc90_rate_check_client,
    CASE WHEN dpc120_rate_client > 0.05 THEN 'Fail' ELSE 'Pass' END AS current_dpc120_rate_check_client,
    CASE WHEN dpc90_rate_partner > 0.15 THEN 'Fail' ELSE 'Pass' END AS current_dpc90_rate_check_partner,
    CASE WHEN dpc120_rate_partner > 0.05 THEN 'Fail' ELSE 'Pass' END AS current_dpc120_rate_check_partner,
    CASE WHEN payment_request_approval_policy = 'always_manual_review' THEN 'Fail' ELSE 'Pass' END
      AS partner_always_manual_check,
    CASE WHEN partner_has_history = false THEN 'Fail' ELSE 'Pass' END AS partner_has_history_check,
    CASE WHEN client_has_history = false THEN 'Fail' ELSE 'Pass' END AS client_has_history_check
  FROM feat),
hc AS (
  SELECT *,
    CASE WHEN partner_suspended_check = 'Fail' THEN 'partner_suspended_check'
      WHEN current_dpc90_rate_check_client = 'Fail' THEN 'current_dpc90_rate_check_client'
      WHEN current_dpc120_rate_check_client = 'Fail' THEN 'current_dpc120_rate_check_client'
      WHEN current_dpc90_rate_check_partner = 'Fail' THEN 'current_dpc90_rate_check_partner'
      WHEN current_dpc120_rate_check_partner = 'Fail' THEN 'current_dpc120_rate_check_partner'
      WHEN partner_always_manual_check = 'Fail' THEN 'partner_always_manual_check'
      ELSE 'Pass' END AS hardcut_check
  FROM chk),
fd AS (
  SELECT *,
    CASE WHEN hardcut_check = 'Pass' AND (
        (partner_segmentation = 'Bucket 1' AND client_segmentation IN ('Bucket 1', 'Bucket 2'))
        OR (client_segmentation = 'Bucket 1' AND partner_segmentation IN ('Bucket 1', 'Bucket 2', 'No History'))
        OR (partner_segmentation = 'Bucket 1' AND client_segmentation = 'No History'
            AND NOT coalesce(lower(payer_domain) IN (SELECT domain FROM fm), false)))
      THEN 'Auto Approve' ELSE 'Manual review' END AS auto_decision
  FROM hc),
excl AS (SELECT payment_request_id FROM cohort ORDER BY payment_request_id LIMIT 2),
rep AS (SELECT * FROM fd WHERE payment_request_id NOT IN (SELECT payment_request_id FROM excl))"""

HARDCUT_CHECKS_SQL = f"""WITH {DECISION_CTES}
SELECT payment_request_id, partner_suspended_check, current_dpc90_rate_check_client,
  current_dpc120_rate_check_client, current_dpc90_rate_check_partner, current_dpc120_rate_check_partner,
  partner_always_manual_check, partner_has_history_check, client_has_history_check, hardcut_check
FROM hc"""

FINAL_DECISION_SQL = f"""WITH {DECISION_CTES}
SELECT payment_request_id, hardcut_check, partner_segmentation, client_segmentation, auto_decision FROM fd"""

DECISION_OUTCOMES_SQL = f"""WITH {DECISION_CTES}
SELECT auto_decision, dpd30, CAST(sum(payment_request_id) AS DOUBLE) / 100 AS total_volume,
  count(*) AS request_count
FROM rep GROUP BY auto_decision, dpd30"""

DECISION_OUTCOMES_BY_AMOUNT_SQL = f"""WITH {DECISION_CTES}
SELECT auto_decision, dpd30, CAST(sum(amount_requested_cent) AS DOUBLE) / 100 AS total_volume,
  count(*) AS request_count
FROM rep GROUP BY auto_decision, dpd30"""


def _loss(weight: str) -> str:
    return f"""WITH {DECISION_CTES}
SELECT auto_decision,
  CAST(sum(CASE WHEN dpd30 = 1 THEN {weight} ELSE 0 END) AS DOUBLE) / CAST(nullif(sum({weight}), 0) AS DOUBLE)
    AS dpd30_rate,
  CAST(sum(CASE WHEN dpd60 = 1 THEN {weight} ELSE 0 END) AS DOUBLE) / CAST(nullif(sum({weight}), 0) AS DOUBLE)
    AS dpd60_rate,
  CAST(sum({weight}) AS DOUBLE) / 100 AS total_volume,
  count(*) AS request_count
FROM rep WHERE due_date <= {AS_OF} - 60
GROUP BY auto_decision"""


DECISION_LOSS_RATES_SQL = _loss("payment_request_id")
DECISION_LOSS_RATES_BY_AMOUNT_SQL = _loss("amount_requested_cent")

POLICY_BACKTEST_RUN_SQL = DECISION_LOSS_RATES_SQL

HARDCUT_REPORT_SQL = f"""WITH {DECISION_CTES},
r AS (
  SELECT hardcut_check, count(DISTINCT payment_request_id) AS total_pr,
    sum(amount_requested_cent) AS t,
    sum(CASE WHEN dpd60 = 1 THEN amount_requested_cent ELSE 0 END) AS d60,
    sum(CASE WHEN dpd90 = 1 THEN amount_requested_cent ELSE 0 END) AS d90,
    sum(CASE WHEN dpd90 = 1 AND is_paid = false THEN amount_requested_cent ELSE 0 END) AS d90u,
    sum(CASE WHEN dpc120 = 1 THEN amount_requested_cent ELSE 0 END) AS c120
  FROM hc GROUP BY hardcut_check)
SELECT hardcut_check, total_pr, CAST(t AS DOUBLE) / 100 AS total_requested,
  CAST(d60 AS DOUBLE) / 100 AS total_dpd60_amt, CAST(d90 AS DOUBLE) / 100 AS total_dpd90_amt,
  CAST(d60 AS DOUBLE) / CAST(nullif(t, 0) AS DOUBLE) AS dpd_60_rate,
  CAST(d90 AS DOUBLE) / CAST(nullif(t, 0) AS DOUBLE) AS dpd_90_rate,
  CAST(d90u AS DOUBLE) / CAST(nullif(t, 0) AS DOUBLE) AS dpd_90_unpaid_rate,
  CAST(c120 AS DOUBLE) / 100 AS dpc_120_unpaid,
  CAST(c120 AS DOUBLE) / CAST(nullif(t, 0) AS DOUBLE) AS dpc_120_unpaid_rate
FROM r"""

SEGMENT_MATRIX_COUNTS_SQL = f"""WITH {DECISION_CTES}
SELECT partner_segmentation, client_segmentation, count(*) AS request_count,
  count(*) FILTER (WHERE hardcut_check = 'Pass') AS hardcut_pass_count,
  count(*) FILTER (WHERE auto_decision = 'Auto Approve') AS auto_count,
  CAST(sum(amount_requested_cent) AS DOUBLE) / 100 AS amount
FROM fd GROUP BY partner_segmentation, client_segmentation"""

COHORT_PARTNER_SUMMARY_SQL = f"""WITH {DECISION_CTES}
SELECT c.partner_id, count(*) AS request_count, CAST(sum(c.amount_requested_cent) AS DOUBLE) / 100 AS amount,
  count(*) FILTER (WHERE f.auto_decision = 'Auto Approve') AS auto_count,
  CAST(coalesce(sum(CASE WHEN f.auto_decision = 'Auto Approve' THEN c.amount_requested_cent END), 0) AS DOUBLE)
    / 100 AS auto_amount,
  CAST(sum(CASE WHEN c.dpd30 = 1 THEN c.amount_requested_cent ELSE 0 END) AS DOUBLE)
    / CAST(nullif(sum(c.amount_requested_cent), 0) AS DOUBLE) AS dpd30_rate
FROM cohort c JOIN fd f USING (payment_request_id)
GROUP BY c.partner_id"""

APPROVAL_OVERRIDE_SQL = f"""WITH {DECISION_CTES}
SELECT payment_request_id, auto_decision,
  CASE WHEN is_suspended = true THEN 'Manual review'
    WHEN payment_request_approval_policy = 'always_automatic_approval' THEN 'Auto Approve'
    ELSE auto_decision END AS decision_with_override
FROM fd"""

STAGE_COVERAGE_SQL = f"""WITH {COHORT_CTES},
{PARTNER_STATE_CTE},
{_checks_cte("pchecks", "partner_id")},
{_checks_cte("cchecks", "invoiced_customer_id")}
SELECT 'cohort' AS stage, count(DISTINCT payment_request_id) AS requests FROM cohort
UNION ALL SELECT 'partner_state', count(DISTINCT payment_request_id) FROM pstate WHERE dbt_valid_from IS NOT NULL
UNION ALL SELECT 'partner_exposure', count(DISTINCT payment_request_id) FROM pchecks
  WHERE total_requested IS NOT NULL
UNION ALL SELECT 'client_exposure', count(DISTINCT payment_request_id) FROM cchecks
  WHERE total_requested IS NOT NULL"""

PARTNER_EXPOSURE_GLOBAL_SCOPE_SQL = f"""WITH {COHORT_CTES},
h AS (SELECT DISTINCT payment_request_id, partner_id, amount_requested_cent, created_at, is_approved, is_paid,
        is_closed, dbt_valid_from, dbt_valid_to FROM payment_request_versions),
pairs AS (
  SELECT a.payment_request_id AS rid, b.*,
    row_number() OVER (PARTITION BY b.payment_request_id ORDER BY
      coalesce(CAST(b.dbt_valid_to AS DATE), CAST(a.created_at AS DATE)) DESC, a.created_at DESC,
      a.payment_request_id DESC, b.dbt_valid_from DESC, (b.dbt_valid_to IS NULL) DESC,
      b.dbt_valid_to DESC NULLS LAST, b.amount_requested_cent DESC NULLS LAST, b.created_at DESC NULLS LAST,
      b.is_approved DESC NULLS LAST, b.is_paid DESC NULLS LAST, b.is_closed DESC NULLS LAST) AS rn
  FROM cohort a JOIN h b
    ON a.partner_id = b.partner_id
   AND CAST(b.dbt_valid_from AS DATE) < CAST(a.created_at AS DATE)
   AND CAST(b.created_at AS DATE) < CAST(a.created_at AS DATE)),
g AS (
  SELECT rid, sum(amount_requested_cent) AS req_c,
    sum(CASE WHEN is_closed = false AND is_approved = true THEN amount_requested_cent END) AS appr_c,
    sum(CASE WHEN is_closed = false AND is_approved = true AND is_paid = false THEN amount_requested_cent END)
      AS open_c
  FROM pairs WHERE rn = 1 GROUP BY rid)
SELECT c.payment_request_id, c.partner_id, CAST(g.req_c AS DOUBLE) / 100 AS total_requested,
  CAST(g.appr_c AS DOUBLE) / 100 AS total_approved, CAST(g.open_c AS DOUBLE) / 100 AS total_outstanding
FROM cohort c LEFT JOIN g ON g.rid = c.payment_request_id"""
