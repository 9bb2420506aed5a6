"""Expected results of the exact jobs, stated as SQL (DuckDB dialect).

Each constant is one self-contained query over the landed tables registered as
views under their own names. The tests run them next to the Spark jobs and
compare the results as bags. They are written independently of the Spark
plans: windows and ``NOT EXISTS`` where the jobs use aggregates and anti-joins.
"""

from __future__ import annotations

from .. import config as C


def _quote(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


AS_OF = C.DEFAULT_CONFIG.as_of.isoformat()
ACCOUNT_COLS = ", ".join(C.ACCOUNT_COLUMNS)
REPORT_ACCOUNT_COLS = ", ".join(C.REPORT_ACCOUNT_COLUMNS)
CONTACT_COLS = ", ".join(C.CONTACT_COLUMNS)

_WS = r"^\s+|\s+$"


def day_sql(x: str) -> str:
    """Day-first date text (slash or dash, unpadded allowed) to a DATE, else NULL."""
    parts = []
    for sep in ("/", "-"):
        pat = rf"^\s*([0-9]{{1,2}}){sep}([0-9]{{1,2}}){sep}([0-9]{{4}})"
        parts.append(
            f"WHEN regexp_matches({x}, '{pat}') THEN try(make_date("
            f"CAST(regexp_extract({x}, '{pat}', 3) AS BIGINT), "
            f"CAST(regexp_extract({x}, '{pat}', 2) AS BIGINT), "
            f"CAST(regexp_extract({x}, '{pat}', 1) AS BIGINT)))")
    return "(CASE " + " ".join(parts) + " END)"


def id_sql(x: str) -> str:
    """Whole-number text (sign, fraction, exponent allowed) to a BIGINT, else NULL."""
    t = f"regexp_replace({x}, '{_WS}', '', 'g')"
    d = f"try_cast({t} AS DECIMAL(38,18))"
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?') "
            f"AND {d} = floor({d}) AND {d} BETWEEN -9223372036854775808 AND 9223372036854775807 "
            f"THEN CAST({d} AS BIGINT) END)")


def cutoff_sql(x: str) -> str:
    pat = "^.*Al ([0-9]{2}) del Mes"
    t = f"regexp_replace({x}, '{_WS}', '', 'g')"
    d = f"try_cast({t} AS DECIMAL(38,18))"
    return (f"(CASE WHEN regexp_matches({x}, '{pat}') "
            f"THEN CAST(regexp_extract({x}, '{pat}', 1) AS INTEGER) "
            f"WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?') "
            f"AND {d} = floor({d}) AND {d} BETWEEN -2147483648 AND 2147483647 "
            f"THEN CAST({d} AS INTEGER) END)")


def promise_status_sql(x: str) -> str:
    d = day_sql(x)
    return (f"(CASE WHEN {x} IS NULL THEN 'Sin promesa' "
            f"WHEN {d} < DATE '{AS_OF}' THEN 'Promesa rota' "
            f"WHEN {d} = DATE '{AS_OF}' THEN 'Promesa Hoy' "
            f"WHEN {d} > DATE '{AS_OF}' THEN 'Promesa pendiente' END)")


def _ageing(s: str, t: str, p: str) -> str:
    return f"""(CASE
      WHEN {p} AND {t} = 0 THEN 'NORMALIZA'
      WHEN {p} AND {t} < {s} THEN 'MEJORA'
      WHEN {p} AND {t} = {s} THEN 'MANTIENE'
      WHEN {p} AND {t} > {s} THEN 'DETERIORA'
      WHEN NOT {p} AND {t} >= 0 AND {t} <= {s} AND {s} <= 7 AND {s} - {t} = 0 THEN 'POR VENCER'
      WHEN NOT {p} AND {t} >= 0 AND {t} <= {s} AND {s} <= 7 AND {s} - {t} = 1 THEN 'MANTIENE'
      WHEN NOT {p} AND {t} >= 0 AND {t} <= {s} AND {s} <= 7 AND {s} - {t} >= 2 THEN 'MEJORA'
      WHEN NOT {p} AND {t} > {s} THEN 'DETERIORA' END)"""


_BAND = ("(CASE WHEN overdue_period <= 149767.50 THEN 'Monto Bajo' "
         "WHEN overdue_period > 149767.50 AND overdue_period < 416235.00 THEN 'Monto Medio' "
         "WHEN overdue_period >= 416235.00 THEN 'Monto Alto' END)")

_PRIORITY = "(CASE " + " ".join(
    f"WHEN risk = '{r}' AND amount_band = '{b}' THEN '{p}'"
    for (r, b), p in C.PRIORITY_MATRIX.items()) + " END)"

# Shared common table expressions, from the run extract to the report.
_BASE = f"""
files AS (
  SELECT extract_name, max(extracted_at) AS t FROM account_snapshots
  WHERE lower(extract_name) LIKE '%.xlsx' AND NOT starts_with(extract_name, '~$')
  GROUP BY extract_name),
run_extract AS (
  SELECT * FROM account_snapshots
  WHERE extract_name = (SELECT extract_name FROM files ORDER BY t DESC, extract_name LIMIT 1)),
cands AS (
  SELECT {ACCOUNT_COLS} FROM run_extract
  WHERE client_type IN ({_quote(C.CLIENT_TYPES)}) AND campaign = 'MORA 0 CR'
    AND portfolio_type = 'M' AND age_today > 0),
next_registry AS (
  SELECT {ACCOUNT_COLS} FROM overdue_registry
  UNION ALL
  SELECT * FROM cands c WHERE NOT EXISTS (
    SELECT 1 FROM overdue_registry r WHERE r.member_id IS NOT DISTINCT FROM c.member_id)),
cohort AS (
  SELECT * REPLACE (
    coalesce(age_start, 0) AS age_start, coalesce(age_today, 0) AS age_today,
    CASE WHEN coalesce(age_today, 0) = 1 THEN 'CSSMORA1CORTE5' ELSE 'CSS MORA 2' END AS campaign,
    CASE WHEN coalesce(age_today, 0) = 1 THEN 'agent_a' ELSE 'agent_b' END AS assignee,
    'CSS' AS actor)
  FROM next_registry),
eligible AS (
  SELECT {REPORT_ACCOUNT_COLS} FROM run_extract
  WHERE client_type IN ({_quote(C.CLIENT_TYPES)})
    AND member_status IN ({_quote(C.MEMBER_STATUSES)})
    AND campaign IN ({_quote(C.WORKLIST_CAMPAIGNS + C.OTHER_ELIGIBLE_CAMPAIGNS)})
  UNION ALL
  SELECT {REPORT_ACCOUNT_COLS} FROM cohort),
dedup AS (SELECT DISTINCT {CONTACT_COLS} FROM contact_log),
scored AS (
  SELECT d.*, m.response_rank, m.contacted, m.direct_contact, m.effective
  FROM dedup d LEFT JOIN response_map m ON d.response = m.response),
keyed AS (
  SELECT *, {id_sql('debtor_id')} AS member_id, {day_sql('contact_date')} AS contact_day,
         {day_sql('promise_date')} AS promise_day
  FROM scored),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY
      response_rank ASC NULLS LAST, contact_day DESC NULLS LAST, contact_date DESC NULLS LAST,
      promise_day ASC NULLS LAST, response ASC NULLS LAST, action ASC NULLS LAST,
      nonpayment_reason ASC NULLS LAST, promise_date ASC NULLS LAST,
      contacted DESC NULLS LAST, direct_contact DESC NULLS LAST, effective DESC NULLS LAST) AS rn,
    count(*) OVER (PARTITION BY member_id) AS contact_count,
    CASE WHEN count(contact_day) OVER (PARTITION BY member_id) = count(*) OVER (PARTITION BY member_id)
         THEN max(contact_day) OVER (PARTITION BY member_id) END AS last_contact_date
  FROM keyed),
summary AS (
  SELECT member_id, last_contact_date, promise_date, {promise_status_sql('promise_date')} AS promise_status,
         action, response, nonpayment_reason, contacted, direct_contact, effective, contact_count
  FROM ranked WHERE rn = 1),
classified AS (
  SELECT e.* EXCLUDE (cday), e.cday AS cutoff_day, k.due_day,
         CASE WHEN k.due_day IS NULL THEN NULL ELSE {C.DEFAULT_CONFIG.as_of.day} >= k.due_day END AS cutoff_passed
  FROM (SELECT *, {cutoff_sql('cutoff_text')} AS cday FROM eligible) e
  LEFT JOIN cutoff_calendar k ON e.cday = k.cutoff_day),
aged AS (
  SELECT *, {_ageing('age_start', 'age_today', 'cutoff_passed')} AS ageing_status, {_BAND} AS amount_band
  FROM classified),
risked AS (
  SELECT a.*, coalesce(r.risk, 'Riesgo bajo') AS risk
  FROM aged a LEFT JOIN (SELECT segment, risk FROM segment_risk WHERE valid_month = '{AS_OF[:7]}') r
    ON a.segment = r.segment),
prioritised AS (SELECT *, {_PRIORITY} AS work_priority FROM risked),
attached AS (
  SELECT p.*, s.last_contact_date, s.promise_date, s.promise_status, s.action,
         CASE WHEN s.response IS NULL OR s.response = '' THEN 'SIN_GESTION' ELSE s.response END AS response,
         s.nonpayment_reason, s.contacted, s.direct_contact, s.effective, s.contact_count
  FROM prioritised p LEFT JOIN summary s ON p.member_id IS NOT DISTINCT FROM s.member_id),
attached_lines AS (
  SELECT p.*, s.last_contact_date, s.promise_date, s.promise_status, s.action,
         CASE WHEN s.response IS NULL OR s.response = '' THEN 'SIN_GESTION' ELSE s.response END AS response,
         s.nonpayment_reason, s.contacted, s.direct_contact, s.effective, s.contact_count,
         CASE WHEN (s.effective = 1) AND NOT coalesce(p.ageing_status IN ('DETERIORA', 'POR VENCER'), false)
              THEN 1 ELSE 0 END AS promise_kept
  FROM aged p LEFT JOIN summary s ON p.member_id IS NOT DISTINCT FROM s.member_id),
roster_files AS (
  SELECT programme, file_name, max(file_modified) AS t FROM programme_rosters
  WHERE lower(file_name) LIKE '%.xlsx' AND NOT starts_with(file_name, '~$')
  GROUP BY programme, file_name),
roster_pick AS (
  SELECT programme, file_name FROM (
    SELECT *, row_number() OVER (PARTITION BY programme ORDER BY t DESC, file_name) AS rn
    FROM roster_files) WHERE rn = 1),
rosters AS (
  SELECT r.programme, r.file_name, r.sheet_name, r.member_id FROM programme_rosters r
  JOIN roster_pick p ON r.programme = p.programme AND r.file_name = p.file_name
  WHERE r.programme <> 'financial_relief' OR r.sheet_name = 'DATOS SIMULADOR'),
flagged AS (
  SELECT a.*,
    CASE WHEN (a.effective = 1) AND NOT coalesce(a.ageing_status IN ('DETERIORA', 'POR VENCER'), false)
         THEN 1 ELSE 0 END AS promise_kept,
    CASE WHEN a.age_start <= 4 THEN a.age_start WHEN a.age_start > 4 THEN 4 END AS capped_age,
    CASE WHEN EXISTS (SELECT 1 FROM rosters r WHERE r.programme = 'restructuring'
                      AND r.member_id IS NOT DISTINCT FROM a.member_id) THEN 'SI' ELSE 'NO' END AS in_programme_a,
    CASE WHEN EXISTS (SELECT 1 FROM rosters r WHERE r.programme = 'fee_reversal'
                      AND r.member_id IS NOT DISTINCT FROM a.member_id) THEN 'SI' ELSE 'NO' END AS in_programme_b,
    'NO' AS in_relief
  FROM attached a),
distinct_rows AS (SELECT DISTINCT * FROM flagged),
worklist AS (
  SELECT *,
    CASE WHEN DATE '{AS_OF}' - last_contact_date <= 4 THEN 'GESTIONADO' ELSE 'SIN_GESTION' END AS contact_recency,
    CASE WHEN overdue_today > 0 AND overdue_today <= 3000 THEN 'SI'
         WHEN overdue_today > 3000 THEN 'NO' END AS small_balance,
    CASE WHEN response = 'SIN_GESTION' THEN 0 ELSE 1 END AS worked
  FROM distinct_rows WHERE campaign IN ({_quote(C.WORKLIST_CAMPAIGNS)})),
latest_adm AS (
  SELECT {id_sql('member_id')} AS member_id, max(admitted_at) AS admitted_at
  FROM admissions GROUP BY 1),
tenured AS (
  SELECT w.*, CAST(floor((DATE '{AS_OF}' - CAST(l.admitted_at AS DATE)) / 30) AS BIGINT) AS tenure_months
  FROM worklist w LEFT JOIN latest_adm l ON w.member_id IS NOT DISTINCT FROM l.member_id),
profile_file AS (
  SELECT file_name FROM (SELECT file_name, max(file_modified) AS t FROM member_profiles
    WHERE lower(file_name) LIKE '%.xlsx' AND NOT starts_with(file_name, '~$') GROUP BY file_name)
  ORDER BY t DESC, file_name LIMIT 1),
profiles AS (
  SELECT {id_sql('member_id')} AS member_id, profile_group FROM member_profiles
  WHERE file_name = (SELECT file_name FROM profile_file)),
report AS (
  SELECT t.member_id, t.member_name, t.region, t.zone, t.client_type, t.cutoff_text,
    t.member_status, t.age_start, t.age_today, t.overdue_collected, t.overdue_period,
    t.campaign, t.auto_debit, t.reported_tenure, t.member_age, t.phone_home,
    t.phone_mailing, t.phone_family, t.phone_mobile, t.phone_office, t.email, t.assignee,
    t.segment, t.assistant, t.overdue_today, t.cutoff_day, t.cutoff_passed, t.ageing_status,
    t.amount_band, t.risk, t.work_priority, t.last_contact_date, t.promise_date,
    t.promise_status, t.action, t.response, t.nonpayment_reason, t.contacted,
    t.direct_contact, t.effective, t.contact_count, t.promise_kept, t.capped_age,
    t.in_programme_a, t.in_programme_b, t.in_relief, t.contact_recency, t.small_balance,
    t.worked, t.oldest_item, t.due_day, t.tenure_months,
    CASE WHEN t.tenure_months BETWEEN 1 AND 6 THEN '0 - 6 meses'
         WHEN t.tenure_months BETWEEN 7 AND 12 THEN '6 meses - 1 año'
         WHEN t.tenure_months BETWEEN 13 AND 36 THEN '1 año - 3 años'
         WHEN t.tenure_months BETWEEN 37 AND 60 THEN '3 años - 5 años'
         ELSE 'Mas de 5 Años' END AS tenure_band,
    p.profile_group
  FROM tenured t LEFT JOIN profiles p ON t.member_id IS NOT DISTINCT FROM p.member_id)
"""


def _q(body: str) -> str:
    return "WITH " + _BASE.strip() + "\n" + body.strip()


NEWLY_OVERDUE_CANDIDATES = _q("SELECT * FROM cands")
KNOWN_MEMBER_EXCLUSION = _q("""
SELECT * FROM cands c WHERE NOT EXISTS (
  SELECT 1 FROM overdue_registry r WHERE r.member_id IS NOT DISTINCT FROM c.member_id)""")
NEXT_REGISTRY = _q("SELECT * FROM next_registry")
COHORT_REASSIGNMENT = _q("SELECT * FROM cohort")
ELIGIBLE_PORTFOLIO = _q("SELECT * FROM eligible")
CHANNEL_WORKLIST = _q(f"SELECT * FROM eligible WHERE campaign IN ({_quote(C.WORKLIST_CAMPAIGNS)})")
LATEST_EXTRACT = _q("SELECT * FROM run_extract")
CUTOFF_DAY_PARSE = _q(f"""
SELECT cutoff_text, {cutoff_sql('cutoff_text')} AS cutoff_day, count(*) AS n
FROM eligible GROUP BY cutoff_text""")
CUTOFF_PASSED_FLAG = _q("SELECT DISTINCT cutoff_day, due_day, cutoff_passed FROM classified")
AGEING_STATUS = _q("""
SELECT age_start, age_today, cutoff_passed, ageing_status, count(*) AS n
FROM aged GROUP BY ALL""")
AMOUNT_BAND = _q(f"SELECT overdue_period, {_BAND} AS amount_band, count(*) AS n FROM eligible GROUP BY ALL")
RISK_LEVEL = _q(f"""
SELECT e.segment, coalesce(r.risk, 'Riesgo bajo') AS risk
FROM (SELECT DISTINCT segment FROM eligible) e
LEFT JOIN (SELECT segment, risk FROM segment_risk WHERE valid_month = '{AS_OF[:7]}') r
  ON e.segment = r.segment""")
WORK_PRIORITY = _q("SELECT risk, amount_band, work_priority, count(*) AS n FROM prioritised GROUP BY ALL")
CAPPED_AGE = _q("""
SELECT age_start, CASE WHEN age_start <= 4 THEN age_start WHEN age_start > 4 THEN 4 END AS capped_age,
       count(*) AS n FROM eligible GROUP BY ALL""")
SMALL_BALANCE = _q("""
SELECT overdue_today, CASE WHEN overdue_today > 0 AND overdue_today <= 3000 THEN 'SI'
       WHEN overdue_today > 3000 THEN 'NO' END AS small_balance, count(*) AS n
FROM eligible GROUP BY ALL""")
CONTACT_DEDUP = _q("SELECT * FROM dedup")
SCORED_CONTACTS = _q("SELECT * FROM scored")
CONTACT_DATE_PARSE = (f"SELECT contact_date, {day_sql('contact_date')} AS contact_day "
                      "FROM (SELECT DISTINCT contact_date FROM contact_log)")
DEBTOR_ID_NORMALISE = (f"SELECT debtor_id, {id_sql('debtor_id')} AS member_id "
                       "FROM (SELECT DISTINCT debtor_id FROM contact_log)")
PROMISE_STATUS = (f"SELECT promise_date, {day_sql('promise_date')} AS promise_day, "
                  f"{promise_status_sql('promise_date')} AS promise_status "
                  "FROM (SELECT DISTINCT promise_date FROM contact_log)")
BEST_CONTACT_PER_DEBTOR = _q("""
SELECT member_id, contact_date, promise_date, response, action, nonpayment_reason, response_rank
FROM ranked WHERE rn = 1""")
DEBTOR_LAST_CONTACT = _q("SELECT member_id, last_contact_date FROM summary")
DEBTOR_CONTACT_COUNT = _q("SELECT member_id, count(*) AS contact_count FROM keyed GROUP BY member_id")
CONTACT_SUMMARY = _q("SELECT * FROM summary")
ATTACH_CONTACTS = _q("""
SELECT member_id, last_contact_date, promise_date, promise_status, action, response,
       nonpayment_reason, contacted, direct_contact, effective, contact_count FROM attached_lines""")
UNMAPPED_RESPONSES = _q(f"""
SELECT response, count(*) AS contacts, count(DISTINCT {id_sql('debtor_id')}) AS debtors
FROM dedup d WHERE NOT EXISTS (SELECT 1 FROM response_map m WHERE m.response = d.response)
GROUP BY response""")
CONTACT_LOG_QUARANTINE = _q(f"""
SELECT * FROM (
  SELECT d.*, {id_sql('debtor_id')} IS NULL AS bad_id, {day_sql('contact_date')} IS NULL AS bad_date,
         NOT EXISTS (SELECT 1 FROM response_map m WHERE m.response = d.response) AS unmapped
  FROM dedup d) WHERE bad_id OR bad_date OR unmapped""")
PROMISE_KEPT = _q("SELECT effective, ageing_status, promise_kept, count(*) AS n FROM attached_lines GROUP BY ALL")
CONTACT_RECENCY = _q(f"""
SELECT DISTINCT last_contact_date,
  CASE WHEN DATE '{AS_OF}' - last_contact_date <= 4 THEN 'GESTIONADO' ELSE 'SIN_GESTION' END AS contact_recency
FROM attached_lines""")
WORKED_FLAG = _q("""
SELECT response, CASE WHEN response = 'SIN_GESTION' THEN 0 ELSE 1 END AS worked, count(*) AS n
FROM attached_lines GROUP BY ALL""")
PROGRAMME_FLAGS = _q("""
SELECT DISTINCT member_id, in_programme_a, in_programme_b, in_relief FROM flagged""")
LATEST_ADMISSION = _q("SELECT * FROM latest_adm")
TENURE_MONTHS = _q(f"""
SELECT e.member_id,
  CAST(floor((DATE '{AS_OF}' - CAST(l.admitted_at AS DATE)) / 30) AS BIGINT) AS tenure_months
FROM (SELECT DISTINCT member_id FROM eligible WHERE campaign IN ({_quote(C.WORKLIST_CAMPAIGNS)})) e
LEFT JOIN latest_adm l ON e.member_id IS NOT DISTINCT FROM l.member_id""")
TENURE_BAND = f"""
SELECT DISTINCT tenure_months,
  CASE WHEN tenure_months BETWEEN 1 AND 6 THEN '0 - 6 meses'
       WHEN tenure_months BETWEEN 7 AND 12 THEN '6 meses - 1 año'
       WHEN tenure_months BETWEEN 13 AND 36 THEN '1 año - 3 años'
       WHEN tenure_months BETWEEN 37 AND 60 THEN '3 años - 5 años'
       ELSE 'Mas de 5 Años' END AS tenure_band
FROM ({TENURE_MONTHS})"""
ATTACH_PROFILE = _q(f"""
SELECT e.member_id, p.profile_group
FROM (SELECT member_id FROM eligible WHERE campaign IN ({_quote(C.WORKLIST_CAMPAIGNS)})) e
LEFT JOIN profiles p ON e.member_id IS NOT DISTINCT FROM p.member_id""")
LATEST_ROSTER_SELECT = _q("SELECT * FROM rosters")
LATEST_PROFILE_SELECT = _q("""
SELECT member_id, profile_group, file_name FROM member_profiles
WHERE file_name = (SELECT file_name FROM profile_file)""")
DAILY_WORKLIST_REPORT = _q("SELECT * FROM report")
DATED_REPORT_PUBLISH = _q(f"SELECT *, DATE '{AS_OF}' AS report_date FROM report")
AGEING_STATUS_BY_CAMPAIGN = _q("""
SELECT campaign, ageing_status, count(*) AS accounts, count(DISTINCT member_id) AS members,
       CAST(sum(overdue_today) AS DECIMAL(28,2)) AS overdue_today
FROM report GROUP BY ALL""")
WORKLIST_BY_ASSIGNEE = _q("""
SELECT assignee, work_priority, count(*) AS accounts, count(DISTINCT member_id) AS members,
       CAST(sum(overdue_today) AS DECIMAL(28,2)) AS overdue_today,
       count(*) FILTER (WHERE contact_recency = 'SIN_GESTION') AS not_recent
FROM report GROUP BY ALL""")
REGION_COLLECTION_SUMMARY = _q("""
SELECT region, zone, count(*) AS accounts, count(DISTINCT member_id) AS members,
       CAST(sum(overdue_today) AS DECIMAL(28,2)) AS overdue_today,
       count(*) FILTER (WHERE worked = 1) AS worked,
       count(*) FILTER (WHERE promise_kept = 1) AS kept
FROM report GROUP BY ALL""")
CONTACT_COVERAGE_BY_CAMPAIGN = _q("""
SELECT campaign, count(*) AS accounts, count(*) FILTER (WHERE contact_recency = 'GESTIONADO') AS recent,
       (count(*) FILTER (WHERE contact_recency = 'GESTIONADO'))::DOUBLE / count(*) AS coverage
FROM report GROUP BY campaign""")
PROMISE_DUE_TODAY_LIST = _q("""
SELECT DISTINCT member_id, assignee, campaign, promise_date, overdue_today
FROM report WHERE promise_status = 'Promesa Hoy'""")
BROKEN_PROMISE_FOLLOWUP = _q("""
SELECT DISTINCT member_id, assignee, campaign, promise_date, last_contact_date, overdue_today
FROM report WHERE promise_status = 'Promesa rota' AND contact_recency = 'SIN_GESTION'""")
AGENT_CONTACT_OUTCOMES = _q(f"""
SELECT agent, count(*) AS contacts, count(DISTINCT {id_sql('debtor_id')}) AS debtors,
  avg(CASE WHEN contacted = 1 THEN 1.0 ELSE 0.0 END)::DOUBLE AS contacted_rate,
  avg(CASE WHEN direct_contact = 1 THEN 1.0 ELSE 0.0 END)::DOUBLE AS direct_rate,
  avg(CASE WHEN effective = 1 THEN 1.0 ELSE 0.0 END)::DOUBLE AS effective_rate
FROM scored GROUP BY agent""")
CONTACT_INTENSITY_HISTOGRAM = _q("SELECT contact_count, count(*) AS debtors FROM summary GROUP BY 1")
TOP_CONTACTED_DEBTORS = _q("""
SELECT CAST(row_number() OVER (ORDER BY contact_count DESC, member_id ASC NULLS LAST) AS INTEGER) AS rank,
       member_id, contact_count
FROM summary ORDER BY rank LIMIT 20""")
WEEKLY_RESPONSE_MIX = _q("""
SELECT CAST(date_trunc('week', contact_day) AS DATE) AS week_start, response_rank, count(*) AS contacts
FROM keyed WHERE contact_day IS NOT NULL GROUP BY ALL""")
CONTACT_LOAD_LAG = f"""
SELECT channel, CAST(CAST(loaded_at AS DATE) - {day_sql('contact_date')} AS INTEGER) AS lag_days,
       count(*) AS rows
FROM contact_log WHERE {day_sql('contact_date')} IS NOT NULL GROUP BY ALL"""
RESPONSE_MAP_DUPLICATES = """
SELECT response, count(*) AS copies, count(DISTINCT response_rank) AS ranks
FROM response_map GROUP BY response HAVING count(*) >= 2"""
EXTRACT_QUALITY_PROFILE = """
SELECT extract_name, count(*) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM account_snapshots s2
     WHERE s2.extract_name = s.extract_name)) AS distinct_rows,
  count(*) FILTER (WHERE member_id IS NULL) AS null_member_ids,
  count(DISTINCT member_id) AS members,
  (SELECT count(*) FROM (SELECT member_id FROM account_snapshots s3
     WHERE s3.extract_name = s.extract_name AND member_id IS NOT NULL
     GROUP BY member_id HAVING count(*) >= 2)) AS multi_line_members
FROM account_snapshots s GROUP BY extract_name"""
SEGMENT_RISK_DRIFT = _q("""
SELECT segment, old_risk, new_risk,
  (SELECT count(*) FROM run_extract x WHERE x.segment = d.segment) AS lines
FROM (
  SELECT coalesce(o.segment, n.segment) AS segment, o.risk_min AS old_risk, n.risk_min AS new_risk,
         o.risks AS old_set, n.risks AS new_set
  FROM (SELECT segment, min(risk) AS risk_min, list_sort(list_distinct(list({'r': risk}))) AS risks
        FROM segment_risk WHERE valid_month = '2025-06' GROUP BY segment) o
  FULL JOIN (SELECT segment, min(risk) AS risk_min, list_sort(list_distinct(list({'r': risk}))) AS risks
        FROM segment_risk WHERE valid_month = '2025-07' GROUP BY segment) n
  ON o.segment = n.segment) d
WHERE coalesce(old_set, []) IS DISTINCT FROM coalesce(new_set, [])""")
REGISTRY_COHORT_STATUS = _q("""
SELECT x.campaign, count(DISTINCT m.member_id) AS members
FROM (SELECT DISTINCT member_id FROM overdue_registry WHERE member_id IS NOT NULL) m
LEFT JOIN run_extract x ON m.member_id = x.member_id
GROUP BY x.campaign""")

# Per-day extracts, shared by the day-over-day views.
_DAILY = """
day_files AS (
  SELECT snapshot_date, extract_name, max(extracted_at) AS t FROM account_snapshots
  WHERE lower(extract_name) LIKE '%.xlsx' GROUP BY ALL),
day_pick AS (
  SELECT snapshot_date, extract_name FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot_date ORDER BY t DESC, extract_name) AS rn
    FROM day_files) WHERE rn = 1),
daily AS (
  SELECT s.* FROM account_snapshots s JOIN day_pick p
    ON s.snapshot_date = p.snapshot_date AND s.extract_name = p.extract_name),
buckets AS (
  SELECT snapshot_date, member_id, max(age_today) AS bucket FROM daily
  WHERE member_id IS NOT NULL AND age_today IS NOT NULL GROUP BY ALL),
days AS (
  SELECT snapshot_date, CAST(row_number() OVER (ORDER BY snapshot_date) AS INTEGER) AS i
  FROM (SELECT DISTINCT snapshot_date FROM account_snapshots))
"""


def _d(body: str) -> str:
    return "WITH " + _DAILY.strip() + "\n" + body.strip()


ROLL_RATE_MATRIX = _d("""
SELECT b.snapshot_date, a.bucket AS from_bucket, b.bucket AS to_bucket, count(*) AS members
FROM buckets b JOIN days db ON b.snapshot_date = db.snapshot_date
JOIN days da ON da.i = db.i - 1
JOIN buckets a ON a.snapshot_date = da.snapshot_date AND a.member_id = b.member_id
GROUP BY ALL""")
ARREARS_STREAK = _d("""
, last_day AS (SELECT max(i) AS li FROM days),
positive AS (
  SELECT b.member_id, d.i, row_number() OVER (PARTITION BY b.member_id ORDER BY d.i DESC) AS rn
  FROM buckets b JOIN days d USING (snapshot_date) WHERE b.bucket > 0),
today AS (SELECT b.member_id FROM buckets b JOIN days d USING (snapshot_date) WHERE d.i = (SELECT li FROM last_day))
SELECT t.member_id,
  CAST((SELECT count(*) FROM positive p WHERE p.member_id = t.member_id
        AND p.i = (SELECT li FROM last_day) - p.rn + 1) AS INTEGER) AS streak_days
FROM today t""")
DAILY_AGEING_TREND = _d(f"""
, lines AS (
  SELECT d.*, k.due_day,
    CASE WHEN k.due_day IS NULL THEN NULL ELSE day(d.snapshot_date) >= k.due_day END AS passed
  FROM daily d LEFT JOIN cutoff_calendar k ON {cutoff_sql('d.cutoff_text')} = k.cutoff_day
  WHERE d.client_type IN ({_quote(C.CLIENT_TYPES)}) AND d.member_status IN ({_quote(C.MEMBER_STATUSES)})
    AND d.campaign IN ({_quote(C.WORKLIST_CAMPAIGNS + C.OTHER_ELIGIBLE_CAMPAIGNS)}))
SELECT snapshot_date, {_ageing('age_start', 'age_today', 'passed')} AS ageing_status,
       count(*) AS accounts, CAST(sum(overdue_today) AS DECIMAL(28,2)) AS overdue_today
FROM lines GROUP BY ALL""")

PROMISE_FOLLOW_THROUGH = _d(_q("").replace("WITH ", ", ", 1).strip() + f"""
, promises AS (
  SELECT agent, member_id, contact_day, promise_day FROM (
    SELECT agent, {id_sql('debtor_id')} AS member_id, {day_sql('contact_date')} AS contact_day,
           {day_sql('promise_date')} AS promise_day FROM dedup)
  WHERE member_id IS NOT NULL AND promise_day > contact_day),
judged AS (
  SELECT p.agent, a.bucket AS bucket_then, b.bucket AS bucket_due FROM promises p
  JOIN buckets a ON a.member_id = p.member_id AND a.snapshot_date = p.contact_day
  JOIN buckets b ON b.member_id = p.member_id AND b.snapshot_date = p.promise_day)
SELECT agent, count(*) AS promises,
  count(*) FILTER (WHERE bucket_due < bucket_then OR bucket_due = 0) AS kept,
  (count(*) FILTER (WHERE bucket_due < bucket_then OR bucket_due = 0))::DOUBLE / count(*) AS kept_rate
FROM judged GROUP BY agent""")

_REPLAY = f"""
, cand_rows AS (
  SELECT snapshot_date, {ACCOUNT_COLS} FROM daily
  WHERE client_type IN ({_quote(C.CLIENT_TYPES)}) AND campaign = 'MORA 0 CR'
    AND portfolio_type = 'M' AND age_today > 0),
first_day AS (SELECT member_id, min(snapshot_date) AS d FROM cand_rows GROUP BY member_id),
added AS (
  SELECT c.* FROM cand_rows c JOIN first_day f
    ON c.member_id IS NOT DISTINCT FROM f.member_id AND c.snapshot_date = f.d
  WHERE NOT EXISTS (SELECT 1 FROM overdue_registry r WHERE r.member_id IS NOT DISTINCT FROM c.member_id))
"""
REGISTRY_BACKFILL = _d(_REPLAY + f"""
SELECT {ACCOUNT_COLS} FROM overdue_registry UNION ALL SELECT {ACCOUNT_COLS} FROM added""")
REGISTRY_GROWTH_BY_DAY = _d(_REPLAY + """
SELECT d.snapshot_date, count(a.snapshot_date) AS rows_added,
       count(DISTINCT a.member_id) + max(CASE WHEN a.snapshot_date IS NOT NULL AND a.member_id IS NULL THEN 1 ELSE 0 END)
         AS members_added
FROM (SELECT DISTINCT snapshot_date FROM account_snapshots) d
LEFT JOIN added a ON a.snapshot_date = d.snapshot_date GROUP BY d.snapshot_date""")

CONTACT_STREAM_DEDUP = f"""
SELECT {CONTACT_COLS}, min(loaded_at) AS first_loaded_at FROM contact_log GROUP BY ALL"""
CONTACTS_PER_DAY_STREAM = f"""
WITH firsts AS (
  SELECT {CONTACT_COLS}, min(loaded_at) AS first_loaded_at FROM contact_log GROUP BY ALL),
dated AS (SELECT *, {day_sql('contact_date')} AS contact_day FROM firsts)
SELECT contact_day, channel, count(*) AS contacts FROM dated
WHERE contact_day IS NOT NULL
  AND first_loaded_at <= CAST(contact_day AS TIMESTAMP) + INTERVAL 11 DAY
GROUP BY ALL"""
REGISTRY_STREAM_UPDATE = f"""
WITH files AS (
  SELECT extract_name, max(extracted_at) AS t FROM account_snapshots
  WHERE lower(extract_name) LIKE '%.xlsx' AND NOT starts_with(extract_name, '~$')
  GROUP BY extract_name),
cands AS (
  SELECT s.*, f.t FROM account_snapshots s JOIN files f USING (extract_name)
  WHERE client_type IN ({_quote(C.CLIENT_TYPES)}) AND campaign = 'MORA 0 CR'
    AND portfolio_type = 'M' AND age_today > 0),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY member_id ORDER BY t, extract_name) AS r FROM cands)
SELECT {ACCOUNT_COLS} FROM overdue_registry
UNION ALL
SELECT {ACCOUNT_COLS} FROM ranked c WHERE r = 1 AND NOT EXISTS (
  SELECT 1 FROM overdue_registry g WHERE g.member_id IS NOT DISTINCT FROM c.member_id)"""

UNKNOWN_CUTOFF_DAYS = _q("""
SELECT cutoff_day, count(*) AS lines, count(DISTINCT member_id) AS members
FROM classified c WHERE NOT EXISTS (
  SELECT 1 FROM cutoff_calendar k WHERE k.cutoff_day IS NOT DISTINCT FROM c.cutoff_day)
GROUP BY cutoff_day""")
UNMATCHED_SEGMENTS = _q(f"""
SELECT segment, count(*) AS lines, count(DISTINCT member_id) AS members
FROM eligible e WHERE NOT EXISTS (
  SELECT 1 FROM segment_risk r WHERE r.valid_month = '{AS_OF[:7]}' AND r.segment = e.segment)
GROUP BY segment""")

# name of the job -> SQL stating its result
ARREARS_FORECAST = _d("""
, moves AS (
  SELECT a.bucket AS f, b.bucket AS t, CAST(count(*) AS DOUBLE) AS n
  FROM buckets b JOIN days db ON b.snapshot_date = db.snapshot_date
  JOIN days da ON da.i = db.i - 1
  JOIN buckets a ON a.snapshot_date = da.snapshot_date AND a.member_id = b.member_id GROUP BY ALL),
today AS (
  SELECT bucket, CAST(count(*) AS DOUBLE) AS n FROM buckets
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM account_snapshots) GROUP BY ALL),
every AS (SELECT f AS bucket FROM moves UNION SELECT t FROM moves UNION SELECT bucket FROM today),
rates AS (
  SELECT f, t, n / sum(n) OVER (PARTITION BY f) AS rate FROM moves
  UNION ALL SELECT bucket, bucket, 1 FROM every WHERE bucket NOT IN (SELECT f FROM moves)),
forecast AS (
  SELECT 0 AS days_ahead, e.bucket, coalesce(t.n, 0) AS members FROM every e LEFT JOIN today t USING (bucket)
  UNION ALL
  SELECT p.days_ahead + 1, e.bucket, sum(CASE WHEN r.t = e.bucket THEN p.members * r.rate ELSE 0 END)
  FROM forecast p JOIN rates r ON r.f = p.bucket CROSS JOIN every e
  WHERE p.days_ahead < 30 GROUP BY p.days_ahead, e.bucket)
SELECT * FROM forecast""").replace("WITH ", "WITH RECURSIVE ", 1)
SEGMENT_RISK_BACKTEST = _d("""
, pairs AS (
  SELECT DISTINCT a.snapshot_date, a.member_id, b.bucket > a.bucket AS worse, l.segment
  FROM buckets a JOIN days da ON a.snapshot_date = da.snapshot_date
  JOIN days db ON db.i = da.i + 1
  JOIN buckets b ON b.snapshot_date = db.snapshot_date AND a.member_id = b.member_id
  JOIN daily l ON l.snapshot_date = a.snapshot_date AND l.member_id = a.member_id),
risks AS (SELECT DISTINCT valid_month, segment, coalesce(risk, 'Riesgo bajo') AS risk FROM segment_risk)
SELECT strftime(p.snapshot_date, '%Y-%m') AS month, p.segment, coalesce(r.risk, 'Riesgo bajo') AS risk,
  count(*) AS member_days, count(*) FILTER (worse) AS worsened, count(*) FILTER (worse) / count(*) AS worsened_share
FROM pairs p LEFT JOIN risks r ON r.valid_month = strftime(p.snapshot_date, '%Y-%m') AND r.segment = p.segment
GROUP BY ALL""")
COLLECTED_BY_REACH = _q(f"""
, lines AS (
  SELECT DISTINCT {ACCOUNT_COLS} FROM run_extract
  WHERE client_type IN ({_quote(C.CLIENT_TYPES)}) AND member_status IN ({_quote(C.MEMBER_STATUSES)})
    AND campaign IN ({_quote(C.WORKLIST_CAMPAIGNS + C.OTHER_ELIGIBLE_CAMPAIGNS)})),
reached AS (
  SELECT l.campaign, {_BAND} AS amount_band, l.overdue_period AS due, l.overdue_collected AS paid,
    CASE WHEN s.effective = 1 THEN 'effective' WHEN s.direct_contact = 1 THEN 'direct'
         WHEN s.contacted = 1 THEN 'contacted' WHEN s.contact_count IS NOT NULL THEN 'attempted' ELSE 'none' END AS reach
  FROM lines l LEFT JOIN summary s ON l.member_id IS NOT DISTINCT FROM s.member_id)
SELECT campaign, amount_band, reach, count(*) AS accounts, sum(due) AS overdue_period, sum(paid) AS overdue_collected,
  CAST(sum(paid) AS DOUBLE) / nullif(CAST(sum(due) AS DOUBLE), 0) AS collected_share
FROM reached GROUP BY ALL""")
CONTACT_LIMIT_BREACHES = f"""
WITH dated AS (
  SELECT {id_sql('debtor_id')} AS member_id, {day_sql('contact_date')} AS contact_day, channel,
    response IN (SELECT response FROM response_map WHERE direct_contact = 1) AS direct
  FROM (SELECT DISTINCT {CONTACT_COLS} FROM contact_log)),
other AS (
  SELECT DISTINCT c.member_id, c.contact_day
  FROM (SELECT DISTINCT member_id, contact_day, channel FROM dated) c
  JOIN (SELECT DISTINCT member_id, contact_day, channel FROM dated WHERE direct) e
    ON e.member_id = c.member_id AND e.contact_day <= c.contact_day AND e.channel <> c.channel
    AND date_trunc('week', e.contact_day) = date_trunc('week', c.contact_day)),
judged AS (
  SELECT member_id, contact_day, count(*) AS contacts, coalesce(bool_or(direct), false) AND count(*) > 1 AS repeated,
    (member_id, contact_day) IN (SELECT (member_id, contact_day) FROM other) AS other_channel
  FROM dated WHERE member_id IS NOT NULL AND contact_day IS NOT NULL GROUP BY ALL)
SELECT * FROM judged WHERE repeated OR other_channel"""

BY_JOB = {
    "arrears_forecast": ARREARS_FORECAST,
    "segment_risk_backtest": SEGMENT_RISK_BACKTEST,
    "collected_by_reach": COLLECTED_BY_REACH,
    "contact_limit_breaches": CONTACT_LIMIT_BREACHES,
    "newly_overdue_candidates": NEWLY_OVERDUE_CANDIDATES,
    "known_member_exclusion": KNOWN_MEMBER_EXCLUSION,
    "cohort_registry_update": NEXT_REGISTRY,
    "cohort_reassignment": COHORT_REASSIGNMENT,
    "eligible_portfolio": ELIGIBLE_PORTFOLIO,
    "channel_worklist": CHANNEL_WORKLIST,
    "latest_extract_select": LATEST_EXTRACT,
    "cutoff_day_parse": CUTOFF_DAY_PARSE,
    "cutoff_passed_flag": CUTOFF_PASSED_FLAG,
    "ageing_status": AGEING_STATUS,
    "amount_band": AMOUNT_BAND,
    "risk_level": RISK_LEVEL,
    "work_priority": WORK_PRIORITY,
    "capped_age": CAPPED_AGE,
    "small_balance": SMALL_BALANCE,
    "contact_dedup": CONTACT_DEDUP,
    "scored_contacts": SCORED_CONTACTS,
    "contact_date_parse": CONTACT_DATE_PARSE,
    "debtor_id_normalise": DEBTOR_ID_NORMALISE,
    "promise_status": PROMISE_STATUS,
    "best_contact_per_debtor": BEST_CONTACT_PER_DEBTOR,
    "debtor_last_contact": DEBTOR_LAST_CONTACT,
    "debtor_contact_count": DEBTOR_CONTACT_COUNT,
    "contact_summary": CONTACT_SUMMARY,
    "attach_contacts": ATTACH_CONTACTS,
    "unmapped_responses": UNMAPPED_RESPONSES,
    "contact_log_quarantine": CONTACT_LOG_QUARANTINE,
    "promise_kept": PROMISE_KEPT,
    "contact_recency": CONTACT_RECENCY,
    "worked_flag": WORKED_FLAG,
    "programme_flags": PROGRAMME_FLAGS,
    "latest_admission": LATEST_ADMISSION,
    "tenure_months": TENURE_MONTHS,
    "tenure_band": TENURE_BAND,
    "attach_profile": ATTACH_PROFILE,
    "latest_roster_select": LATEST_ROSTER_SELECT,
    "latest_profile_select": LATEST_PROFILE_SELECT,
    "daily_worklist_report": DAILY_WORKLIST_REPORT,
    "dated_report_publish": DATED_REPORT_PUBLISH,
    "ageing_status_by_campaign": AGEING_STATUS_BY_CAMPAIGN,
    "worklist_by_assignee": WORKLIST_BY_ASSIGNEE,
    "region_collection_summary": REGION_COLLECTION_SUMMARY,
    "contact_coverage_by_campaign": CONTACT_COVERAGE_BY_CAMPAIGN,
    "promise_due_today_list": PROMISE_DUE_TODAY_LIST,
    "broken_promise_followup": BROKEN_PROMISE_FOLLOWUP,
    "agent_contact_outcomes": AGENT_CONTACT_OUTCOMES,
    "contact_intensity_histogram": CONTACT_INTENSITY_HISTOGRAM,
    "top_contacted_debtors": TOP_CONTACTED_DEBTORS,
    "weekly_response_mix": WEEKLY_RESPONSE_MIX,
    "contact_load_lag": CONTACT_LOAD_LAG,
    "response_map_duplicates": RESPONSE_MAP_DUPLICATES,
    "extract_quality_profile": EXTRACT_QUALITY_PROFILE,
    "segment_risk_drift": SEGMENT_RISK_DRIFT,
    "registry_cohort_status": REGISTRY_COHORT_STATUS,
    "roll_rate_matrix": ROLL_RATE_MATRIX,
    "arrears_streak": ARREARS_STREAK,
    "daily_ageing_trend": DAILY_AGEING_TREND,
    "registry_backfill": REGISTRY_BACKFILL,
    "registry_growth_by_day": REGISTRY_GROWTH_BY_DAY,
    "contact_stream_dedup": CONTACT_STREAM_DEDUP,
    "contact_stream_summary": CONTACT_SUMMARY,
    "contact_summary_incremental": CONTACT_SUMMARY,
    "contacts_per_day_stream": CONTACTS_PER_DAY_STREAM,
    "registry_stream_update": REGISTRY_STREAM_UPDATE,
    "unknown_cutoff_days": UNKNOWN_CUTOFF_DAYS,
    "unmatched_segments": UNMATCHED_SEGMENTS,
    "promise_follow_through": PROMISE_FOLLOW_THROUGH,
}
