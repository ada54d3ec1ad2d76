"""The results of several jobs stated in DuckDB SQL over the raw tables.

These statements are an independent second formulation of what the Spark
jobs compute (first load at 2025-01-10 00:00 UTC, report as-of 2024-12-31);
the test suite runs both and compares them. Each entry is a complete query
over views named like the raw tables.
"""

from __future__ import annotations

LOAD_TS = "TIMESTAMP '2025-01-10 00:00:00'"


def _date(col: str) -> str:
    """Month-first text date, else ISO, else NULL."""
    return f"coalesce(try_strptime({col}, '%m/%d/%Y'), try_strptime({col}, '%Y-%m-%d'))::DATE"


def _latest(name: str, source: str, key: str, columns: list[str], first: list[str]) -> str:
    """CTE ``name``: one row per non-NULL key (latest by ``first``, then the
    other columns, greatest first, NULL lowest) plus distinct keyless rows."""
    order = ", ".join(f"{c} DESC NULLS LAST" for c in first + [c for c in columns if c != key])
    cols = ", ".join(columns)
    return f"""{name} AS (
  SELECT {cols} FROM (
    SELECT {cols}, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS _rn
    FROM {source} WHERE {key} IS NOT NULL) WHERE _rn = 1
  UNION ALL
  SELECT DISTINCT {cols} FROM {source} WHERE {key} IS NULL)"""


TRX_COLUMNS = ["TransactionID", "SRC_TransactionID", "EncounterID", "PatientID", "ProviderID", "DeptID",
               "VisitDate", "ServiceDate", "PaidDate", "VisitType", "Amount", "AmountType", "PaidAmount",
               "ClaimID", "PayorID", "ProcedureCode", "ICDCode", "LineOfBusiness", "MedicaidID", "MedicareID",
               "SRC_InsertDate", "SRC_ModifiedDate", "Datasource", "is_quarantined"]

TRX_CONFORMED = f"""trx_conformed AS (
  SELECT t.TransactionID || '-' || t.Datasource AS TransactionID, t.TransactionID AS SRC_TransactionID,
    t.EncounterID, t.PatientID, t.ProviderID, t.DeptID,
    {_date('t.VisitDate')} AS VisitDate, {_date('t.ServiceDate')} AS ServiceDate, {_date('t.PaidDate')} AS PaidDate,
    t.VisitType, t.Amount, t.AmountType, t.PaidAmount, t.ClaimID, t.PayorID, t.ProcedureCode, t.ICDCode,
    t.LineOfBusiness, t.MedicaidID, t.MedicareID,
    {_date('t.InsertDate')} AS SRC_InsertDate, {_date('t.ModifiedDate')} AS SRC_ModifiedDate, t.Datasource,
    (t.EncounterID IS NULL OR t.PatientID IS NULL OR t.TransactionID IS NULL OR t.VisitDate IS NULL) AS is_quarantined
  FROM transactions t)"""

SILVER_TRX = (TRX_CONFORMED + ",\n" + _latest("trx_latest", "trx_conformed", "TransactionID", TRX_COLUMNS,
                                                ["SRC_ModifiedDate"]) + f""",
silver_trx AS (
  SELECT *, {LOAD_TS} AS audit_insertdate, {LOAD_TS} AS audit_modifieddate, true AS is_current FROM trx_latest)""")

PAT_COLUMNS = ["Patient_Key", "SRC_PatientID", "FirstName", "LastName", "MiddleName", "SSN", "PhoneNumber",
               "Gender", "DOB", "Address", "SRC_ModifiedDate", "Datasource", "is_quarantined"]

SILVER_PAT = f"""pat_raw AS (
  SELECT PatientID, FirstName, LastName, MiddleName, SSN, PhoneNumber, Gender, DOB, Address, ModifiedDate, Datasource
  FROM patients_hosa
  UNION ALL
  SELECT ID, F_Name, L_Name, M_Name, SSN, PhoneNumber, Gender, DOB, Address, Updated_Date, Datasource
  FROM patients_hosb),
pat_conformed AS (
  SELECT p.PatientID || '-' || p.Datasource AS Patient_Key, p.PatientID AS SRC_PatientID, p.FirstName, p.LastName,
    p.MiddleName, p.SSN, p.PhoneNumber, p.Gender, {_date('p.DOB')} AS DOB, p.Address,
    CAST({_date('p.ModifiedDate')} AS TIMESTAMP) AS SRC_ModifiedDate, p.Datasource,
    (p.PatientID IS NULL OR p.DOB IS NULL OR p.FirstName IS NULL OR lower(p.FirstName) = 'null') AS is_quarantined
  FROM pat_raw p),
""" + _latest("pat_latest", "pat_conformed", "Patient_Key", PAT_COLUMNS, ["SRC_ModifiedDate"]) + f""",
silver_pat AS (
  SELECT *, {LOAD_TS} AS inserted_date, {LOAD_TS} AS modified_date, true AS is_current FROM pat_latest)"""

ENC_COLUMNS = ["EncounterID", "SRC_EncounterID", "PatientID", "EncounterDate", "EncounterType", "ProviderID",
               "DepartmentID", "ProcedureCode", "SRC_InsertedDate", "SRC_ModifiedDate", "Datasource", "is_quarantined"]

SILVER_ENC = f"""enc_conformed AS (
  SELECT e.EncounterID || '-' || e.Datasource AS EncounterID, e.EncounterID AS SRC_EncounterID, e.PatientID,
    {_date('e.EncounterDate')} AS EncounterDate, e.EncounterType, e.ProviderID, e.DepartmentID, e.ProcedureCode,
    {_date('e.InsertedDate')} AS SRC_InsertedDate, {_date('e.ModifiedDate')} AS SRC_ModifiedDate, e.Datasource,
    (e.EncounterID IS NULL OR e.PatientID IS NULL) AS is_quarantined
  FROM encounters e),
""" + _latest("enc_latest", "enc_conformed", "EncounterID", ENC_COLUMNS, ["SRC_ModifiedDate"]) + f""",
silver_enc AS (
  SELECT *, {LOAD_TS} AS audit_insertdate, {LOAD_TS} AS audit_modifieddate, true AS is_current FROM enc_latest)"""

CLAIM_COLUMNS = ["ClaimID", "SRC_ClaimID", "TransactionID", "PatientID", "EncounterID", "ProviderID", "DeptID",
                 "ServiceDate", "ClaimDate", "PayorID", "ClaimAmount", "PaidAmount", "ClaimStatus", "PayorType",
                 "Deductible", "Coinsurance", "Copay", "SRC_InsertDate", "SRC_ModifiedDate", "Datasource",
                 "is_quarantined"]

CLAIMS_CONFORMED = f"""claims_tagged AS (
  SELECT *, CASE WHEN contains(source_file, 'hospital1') THEN 'hosa'
                 WHEN contains(source_file, 'hospital2') THEN 'hosb' END AS Datasource
  FROM claims),
claims_conformed AS (
  SELECT c.ClaimID || '-' || c.Datasource AS ClaimID, c.ClaimID AS SRC_ClaimID, c.TransactionID, c.PatientID,
    c.EncounterID, c.ProviderID, c.DeptID, {_date('c.ServiceDate')} AS ServiceDate, {_date('c.ClaimDate')} AS ClaimDate,
    c.PayorID, c.ClaimAmount, c.PaidAmount, c.ClaimStatus, c.PayorType, c.Deductible, c.Coinsurance, c.Copay,
    {_date('c.InsertDate')} AS SRC_InsertDate, {_date('c.ModifiedDate')} AS SRC_ModifiedDate, c.Datasource,
    (c.ClaimID IS NULL OR c.TransactionID IS NULL OR c.PatientID IS NULL OR c.ServiceDate IS NULL) AS is_quarantined
  FROM claims_tagged c)"""

SILVER_CLAIMS = CLAIMS_CONFORMED + ",\n" + _latest("claims_latest", "claims_conformed", "ClaimID", CLAIM_COLUMNS, ["SRC_ModifiedDate"]) + f""",
silver_claims AS (
  SELECT *, {LOAD_TS} AS audit_insertdate, {LOAD_TS} AS audit_modifieddate, true AS is_current FROM claims_latest)"""

CPT_COLUMNS = ["cpt_codes", "procedure_code_category", "procedure_code_descriptions", "code_status", "is_quarantined"]

SILVER_CPT = """cpt_conformed AS (
  SELECT CPT_Codes AS cpt_codes, Procedure_Code_Category AS procedure_code_category,
    Procedure_Code_Descriptions AS procedure_code_descriptions, Code_Status AS code_status,
    (CPT_Codes IS NULL OR Procedure_Code_Descriptions IS NULL) AS is_quarantined
  FROM cpt_codes),
""" + _latest("cpt_latest", "cpt_conformed", "cpt_codes", CPT_COLUMNS, []) + f""",
silver_cpt AS (
  SELECT *, {LOAD_TS} AS audit_insertdate, {LOAD_TS} AS audit_modifieddate, true AS is_current FROM cpt_latest)"""

SILVER_DEPT = """silver_dept AS (
  SELECT DeptID || '-' || Datasource AS Dept_Id, DeptID AS SRC_Dept_Id, Name, Datasource,
    (DeptID IS NULL OR Name IS NULL) AS is_quarantined
  FROM departments)"""

DIM_DEPT = SILVER_DEPT + """,
dim_dept AS (
  SELECT DISTINCT Dept_Id, SRC_Dept_Id, Name, Datasource AS datasource FROM silver_dept WHERE NOT is_quarantined)"""

DIM_PAT = SILVER_PAT + """,
dim_pat AS (
  SELECT Patient_Key AS patient_key, SRC_PatientID AS src_patientid, FirstName AS firstname, LastName AS lastname,
    MiddleName AS middlename, SSN AS ssn, PhoneNumber AS phonenumber, Gender AS gender, DOB AS dob,
    Address AS address, Datasource
  FROM silver_pat WHERE is_current AND NOT is_quarantined)"""

FACT = SILVER_TRX + f""",
fact AS (
  SELECT TransactionID, SRC_TransactionID, EncounterID, PatientID || '-' || Datasource AS FK_PatientID,
    CASE WHEN Datasource = 'hos-a' THEN 'H1-' || ProviderID ELSE 'H2-' || ProviderID END AS FK_ProviderID,
    DeptID || '-' || Datasource AS FK_DeptID, ICDCode, CAST(ProcedureCode AS VARCHAR) AS ProcedureCode, VisitType,
    ServiceDate, PaidDate, Amount, PaidAmount, AmountType, ClaimID, Datasource, {LOAD_TS} AS refreshed_at
  FROM silver_trx WHERE is_current AND NOT is_quarantined)"""

REP = FACT + ",\n" + DIM_DEPT + ",\n" + DIM_PAT + """,
rep AS (
  SELECT f.TransactionID, f.ClaimID, f.ServiceDate, f.PaidDate, f.Amount AS Charge_Amount,
    f.PaidAmount AS Paid_Amount, f.ProcedureCode, f.VisitType, f.AmountType, d.Name AS Department_Name,
    p.gender AS Patient_Gender, f.Datasource
  FROM fact f
  LEFT JOIN (SELECT Dept_Id, max(Name) AS Name FROM dim_dept GROUP BY 1) d ON d.Dept_Id = f.FK_DeptID
  LEFT JOIN (SELECT patient_key, max(gender) AS gender FROM dim_pat GROUP BY 1) p ON p.patient_key = f.FK_PatientID),
arm AS (
  SELECT *, CAST(CAST(Charge_Amount AS DECIMAL(20,2)) - CAST(Paid_Amount AS DECIMAL(20,2)) AS DECIMAL(20,2))
      AS Outstanding_Amount,
    CAST(datediff('day', ServiceDate, coalesce(PaidDate, DATE '2024-12-31')) AS INTEGER) AS Days_in_AR
  FROM rep),
arb AS (
  SELECT *, CASE WHEN Days_in_AR IS NULL THEN NULL WHEN Days_in_AR <= 30 THEN '0-30'
                 WHEN Days_in_AR <= 60 THEN '31-60' WHEN Days_in_AR <= 90 THEN '61-90' ELSE '>90' END AS AR_Bucket
  FROM arm)"""


RAW_TRX_COLUMNS = ['TransactionID', 'EncounterID', 'PatientID', 'ProviderID', 'DeptID', 'VisitDate', 'ServiceDate', 'PaidDate', 'VisitType', 'Amount', 'AmountType', 'PaidAmount', 'ClaimID', 'PayorID', 'ProcedureCode', 'ICDCode', 'LineOfBusiness', 'MedicaidID', 'MedicareID', 'InsertDate', 'ModifiedDate', 'Datasource']

def _latest_raw_transactions() -> str:
    """Latest raw version per (TransactionID, Datasource), both non-NULL."""
    order = ", ".join(f"{c} DESC NULLS LAST" for c in RAW_TRX_COLUMNS if c not in ("TransactionID", "Datasource"))
    return f"""SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY TransactionID, Datasource ORDER BY {_date('ModifiedDate')} DESC NULLS LAST,
    {order}) AS _rn
  FROM transactions WHERE TransactionID IS NOT NULL AND Datasource IS NOT NULL) WHERE _rn = 1"""


def _two_batch_history(conformed: str, name: str, cols: list[str]) -> str:
    """All history rows after loading batch 1 (modified before 2024-07-01) at
    2024-07-01 and batch 2 (the rest) at the load time, in closed form."""
    t1, t2 = "TIMESTAMP '2024-07-01 00:00:00'", LOAD_TS
    key = cols[0]
    changed = " OR ".join(f"coalesce(b1.{c} <> b2.{c}, false)" for c in cols[1:])
    k1 = f"(SELECT * FROM h1 WHERE {key} IS NOT NULL)"
    k2 = f"(SELECT * FROM h2 WHERE {key} IS NOT NULL)"
    b1c = ", ".join(f"b1.{c}" for c in cols)
    b2c = ", ".join(f"b2.{c}" for c in cols)
    plain = ", ".join(cols)
    ctes = (conformed + ",\n"
            + f"h1_rows AS (SELECT * FROM {name} WHERE SRC_ModifiedDate < DATE '2024-07-01'),\n"
            + f"h2_rows AS (SELECT * FROM {name} WHERE NOT coalesce(SRC_ModifiedDate < DATE '2024-07-01', false)),\n"
            + _latest("h1", "h1_rows", key, cols, ["SRC_ModifiedDate"]) + ",\n"
            + _latest("h2", "h2_rows", key, cols, ["SRC_ModifiedDate"]))
    body = f"""SELECT {b1c}, {t1} AS audit_insertdate,
  CASE WHEN b2.{key} IS NOT NULL AND ({changed}) THEN {t2} ELSE {t1} END AS audit_modifieddate,
  NOT coalesce(b2.{key} IS NOT NULL AND ({changed}), false) AS is_current
FROM {k1} b1 LEFT JOIN {k2} b2 ON b1.{key} = b2.{key}
UNION ALL
SELECT {b2c}, {t2}, {t2}, true
FROM {k2} b2 LEFT JOIN {k1} b1 ON b1.{key} = b2.{key}
WHERE b1.{key} IS NULL OR ({changed})
UNION ALL
SELECT {plain}, {t1}, {t1}, true FROM h1 WHERE {key} IS NULL
UNION ALL
SELECT *, {t2}, {t2}, true FROM (
  SELECT {plain} FROM h2 WHERE {key} IS NULL
  EXCEPT
  SELECT {plain} FROM h1 WHERE {key} IS NULL)"""
    return _with(ctes, body)


def _money(expr: str) -> str:
    return f"CAST(coalesce(sum(CAST({expr} AS DECIMAL(20,2))), 0) AS DECIMAL(20,2))"


def _with(ctes: str, body: str) -> str:
    return f"WITH {ctes}\n{body}"


CLAIMS_HISTORY = _two_batch_history(CLAIMS_CONFORMED, "claims_conformed", CLAIM_COLUMNS)

SQL = {
    "claims_history_two_batches": CLAIMS_HISTORY,
    "claim_status_churn": f"""WITH h AS (SELECT *, lower(trim(ClaimStatus)) AS st FROM ({CLAIMS_HISTORY}) WHERE ClaimID IS NOT NULL)
SELECT n.PayorID, o.st AS from_status, n.st AS to_status, count(*)::BIGINT AS changes,
  count(*)::DOUBLE / any_value(p.claims) AS share
FROM h o JOIN h n ON n.ClaimID = o.ClaimID AND n.is_current AND NOT o.is_current
JOIN (SELECT PayorID, count(*) AS claims FROM h WHERE is_current GROUP BY 1) p ON p.PayorID IS NOT DISTINCT FROM n.PayorID
WHERE o.st IS DISTINCT FROM n.st GROUP BY ALL""",
    "denials_by_reason": _with(SILVER_CLAIMS, """, d AS (
  SELECT ClaimID || CASE WHEN contains(source_file, 'hospital1') THEN '-hosa' WHEN contains(source_file, 'hospital2') THEN '-hosb' END AS k,
    upper(trim(ReasonCode)) AS reason, try_cast(DeniedAmount AS DECIMAL(20,2)) AS amount
  FROM (SELECT DISTINCT * FROM claim_denials))
SELECT c.PayorID, d.reason, count(DISTINCT k)::BIGINT AS claims,
  count(DISTINCT k) FILTER (lower(trim(c.ClaimStatus)) = 'denied')::BIGINT AS still_denied,
  count(DISTINCT k) FILTER (lower(trim(c.ClaimStatus)) IN ('paid', 'partially paid'))::BIGINT AS recovered,
  CAST(coalesce(sum(amount), 0) AS DECIMAL(20,2)) AS denied_amount
FROM d JOIN silver_claims c ON c.ClaimID = d.k GROUP BY ALL"""),
    "encounter_revenue_cycle": _with(SILVER_ENC + ",\n" + SILVER_TRX + ",\n" + SILVER_CLAIMS, f""", t AS (
  SELECT EncounterID, Datasource, count(*) AS n, count(PaidDate) AS p, {_money('Amount')} AS charge, {_money('PaidAmount')} AS paid,
    min(SRC_InsertDate) AS first_charge, max(PaidDate) AS last_paid FROM silver_trx WHERE NOT is_quarantined GROUP BY 1, 2),
c AS (SELECT EncounterID, replace(Datasource, 'hos', 'hos-') AS Datasource, count(*) AS n, min(ClaimDate) AS first_claim
  FROM silver_claims WHERE NOT is_quarantined GROUP BY 1, 2)
SELECT e.EncounterID, e.EncounterDate, coalesce(t.n, 0)::BIGINT AS lines, coalesce(c.n, 0)::BIGINT AS claims,
  coalesce(charge, 0)::DECIMAL(20,2) AS charge, coalesce(paid, 0)::DECIMAL(20,2) AS paid, first_charge AS charged_on,
  first_claim AS claimed_on, CASE WHEN t.n = t.p THEN last_paid END AS settled_on,
  CASE WHEN t.n IS NULL THEN 'uncharged' WHEN t.n = t.p THEN 'settled' WHEN c.n > 0 THEN 'claimed' ELSE 'charged' END AS stage
FROM silver_enc e LEFT JOIN t ON t.EncounterID = e.SRC_EncounterID AND t.Datasource = e.Datasource
LEFT JOIN c ON c.EncounterID = e.SRC_EncounterID AND c.Datasource = e.Datasource WHERE NOT e.is_quarantined"""),
    "silver_transactions": _with(SILVER_TRX, "SELECT * FROM silver_trx"),
    "silver_patients": _with(SILVER_PAT, "SELECT * FROM silver_pat"),
    "silver_encounters": _with(SILVER_ENC, "SELECT * FROM silver_enc"),
    "silver_claims": _with(SILVER_CLAIMS, "SELECT * FROM silver_claims"),
    "silver_cpt_codes": _with(SILVER_CPT, "SELECT * FROM silver_cpt"),
    "silver_departments": _with(SILVER_DEPT, "SELECT * FROM silver_dept"),
    "silver_providers": """SELECT *, (ProviderID IS NULL OR DeptID IS NULL) AS is_quarantined FROM (
  SELECT DISTINCT ProviderID, FirstName, LastName, Specialization, DeptID, CAST(NPI AS BIGINT) AS NPI, Datasource
  FROM providers)""",
    "gold_fact_transactions": _with(FACT, "SELECT * FROM fact"),
    "gold_dim_department": _with(DIM_DEPT, "SELECT * FROM dim_dept"),
    "gold_dim_patient": _with(DIM_PAT, "SELECT * FROM dim_pat"),
    "gold_dim_provider": """SELECT ProviderID, FirstName, LastName, DeptID || '-' || Datasource AS DeptID, NPI, Datasource
FROM (SELECT DISTINCT ProviderID, FirstName, LastName, Specialization, DeptID, CAST(NPI AS BIGINT) AS NPI, Datasource
      FROM providers) WHERE ProviderID IS NOT NULL AND DeptID IS NOT NULL""",
    "gold_dim_cpt_code": _with(SILVER_CPT, f"""SELECT cpt_codes, procedure_code_category, procedure_code_descriptions,
  code_status, {LOAD_TS} AS refreshed_at FROM silver_cpt WHERE is_current AND NOT is_quarantined"""),
    "reporting_table": _with(REP, "SELECT * FROM rep"),
    "ar_measures": _with(REP, "SELECT TransactionID, Outstanding_Amount, Days_in_AR, AR_Bucket FROM arb"),
    "kpi_overview": _with(REP, f"""SELECT {_money('Charge_Amount')} AS total_charges, {_money('Paid_Amount')} AS total_paid,
  CAST(coalesce(sum(Outstanding_Amount), 0) AS DECIMAL(20,2)) AS total_outstanding,
  CAST(count(DISTINCT ClaimID) AS BIGINT) AS total_claims FROM arm"""),
    "monthly_revenue": _with(REP, f"""SELECT coalesce(strftime(ServiceDate, '%Y-%m'), 'NaT') AS Month,
  {_money('Charge_Amount')} AS Charge_Amount, {_money('Paid_Amount')} AS Paid_Amount,
  CAST(coalesce(sum(Outstanding_Amount), 0) AS DECIMAL(20,2)) AS Outstanding_Amount
FROM arm GROUP BY 1"""),
    "ar_aging": _with(REP, """SELECT AR_Bucket, avg(Days_in_AR)::DOUBLE AS Days_in_AR, CAST(count(*) AS BIGINT) AS rows
FROM arb WHERE AR_Bucket IS NOT NULL GROUP BY 1"""),
    "pct_ar_over_90": _with(REP, """SELECT CASE WHEN coalesce(sum(Outstanding_Amount), 0) = 0 THEN NULL
  ELSE 100.0 * CAST(coalesce(sum(Outstanding_Amount) FILTER (WHERE Days_in_AR > 90), 0) AS DOUBLE)
       / CAST(sum(Outstanding_Amount) AS DOUBLE) END AS pct FROM arb"""),
    "outstanding_by_department": _with(REP, """SELECT Department_Name,
  CAST(coalesce(sum(Outstanding_Amount), 0) AS DECIMAL(20,2)) AS Outstanding_Amount
FROM arm WHERE Department_Name IS NOT NULL GROUP BY 1"""),
    "top_procedures": _with(REP, f"""SELECT CAST(row_number() OVER (ORDER BY Charge_Amount DESC, ProcedureCode) AS INTEGER) AS rank,
  ProcedureCode, Charge_Amount FROM (
  SELECT ProcedureCode, {_money('Charge_Amount')} AS Charge_Amount FROM rep
  WHERE ProcedureCode IS NOT NULL GROUP BY 1) ORDER BY rank LIMIT 10"""),
    "gender_by_department": _with(REP, """SELECT Department_Name, Patient_Gender, CAST(count(*) AS BIGINT) AS Count
FROM rep WHERE Department_Name IS NOT NULL AND Patient_Gender IS NOT NULL GROUP BY 1, 2"""),
    "payment_mix": _with(REP, f"""SELECT AmountType, Paid_Amount,
  CASE WHEN sum(Paid_Amount) OVER () = 0 THEN NULL
       ELSE CAST(Paid_Amount AS DOUBLE) / CAST(sum(Paid_Amount) OVER () AS DOUBLE) END AS share
FROM (SELECT AmountType, {_money('Paid_Amount')} AS Paid_Amount FROM rep WHERE AmountType IS NOT NULL GROUP BY 1)"""),
    "visit_type_financials": _with(REP, f"""SELECT VisitType, {_money('Charge_Amount')} AS Charge_Amount,
  {_money('Paid_Amount')} AS Paid_Amount, CAST(coalesce(sum(Outstanding_Amount), 0) AS DECIMAL(20,2)) AS Outstanding_Amount
FROM arm WHERE VisitType IS NOT NULL GROUP BY 1"""),
    "ar_aging_by_department": _with(REP, """SELECT Department_Name, AR_Bucket, CAST(count(*) AS BIGINT) AS rows,
  CAST(coalesce(sum(Outstanding_Amount), 0) AS DECIMAL(20,2)) AS Outstanding_Amount
FROM arb WHERE Department_Name IS NOT NULL AND AR_Bucket IS NOT NULL GROUP BY 1, 2"""),
    "collection_rate_by_department": _with(REP, f"""SELECT Department_Name, charge, paid,
  CASE WHEN charge = 0 THEN NULL ELSE CAST(paid AS DOUBLE) / CAST(charge AS DOUBLE) END AS rate FROM (
  SELECT Department_Name, {_money('Charge_Amount')} AS charge, {_money('Paid_Amount')} AS paid
  FROM rep WHERE Department_Name IS NOT NULL GROUP BY 1)"""),
    "month_end_ar_balance": _with(REP, """SELECT m.month_end,
  CAST(coalesce(sum(CAST(r.Charge_Amount AS DECIMAL(20,2))
      - CASE WHEN r.PaidDate <= m.month_end THEN CAST(r.Paid_Amount AS DECIMAL(20,2)) ELSE 0 END), 0)
      AS DECIMAL(20,2)) AS balance,
  CAST(count(r.TransactionID) FILTER (WHERE r.PaidDate IS NULL OR r.PaidDate > m.month_end) AS BIGINT) AS open_lines
FROM (SELECT CAST(last_day(d) AS DATE) AS month_end
      FROM range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(d)) m
LEFT JOIN rep r ON r.ServiceDate IS NOT NULL AND r.ServiceDate <= m.month_end
GROUP BY 1"""),
    "top_procedures_by_department": _with(REP, f"""SELECT Department_Name, rank, ProcedureCode, charge FROM (
  SELECT Department_Name, ProcedureCode, charge,
    CAST(row_number() OVER (PARTITION BY Department_Name ORDER BY charge DESC, ProcedureCode) AS INTEGER) AS rank
  FROM (SELECT Department_Name, ProcedureCode, {_money('Charge_Amount')} AS charge FROM rep
        WHERE Department_Name IS NOT NULL AND ProcedureCode IS NOT NULL GROUP BY 1, 2)) WHERE rank <= 5"""),
    "provider_charge_ranking": _with(FACT, f"""SELECT FK_DeptID, FK_ProviderID, charge,
  CAST(rank() OVER (PARTITION BY FK_DeptID ORDER BY charge DESC) AS INTEGER) AS rank FROM (
  SELECT FK_DeptID, FK_ProviderID, {_money('Amount')} AS charge FROM fact
  WHERE FK_DeptID IS NOT NULL AND FK_ProviderID IS NOT NULL GROUP BY 1, 2)"""),
    "days_to_payment_by_payor": _with(SILVER_TRX, """SELECT PayorID, CAST(count(*) AS BIGINT) AS paid_lines,
  avg(datediff('day', ServiceDate, PaidDate))::DOUBLE AS mean_days,
  CAST(max(datediff('day', ServiceDate, PaidDate)) AS INTEGER) AS max_days
FROM silver_trx WHERE is_current AND NOT is_quarantined AND ServiceDate IS NOT NULL AND PaidDate IS NOT NULL
  AND PayorID IS NOT NULL GROUP BY 1"""),
    "revenue_by_line_of_business_month": _with(SILVER_TRX, f"""SELECT strftime(ServiceDate, '%Y-%m') AS month,
  LineOfBusiness, CAST(count(*) AS BIGINT) AS lines, {_money('Amount')} AS charge, {_money('PaidAmount')} AS paid
FROM silver_trx WHERE is_current AND NOT is_quarantined AND ServiceDate IS NOT NULL AND LineOfBusiness IS NOT NULL
GROUP BY 1, 2"""),
    "late_charge_report": _with(SILVER_TRX, f"""SELECT Datasource, strftime(SRC_InsertDate, '%Y-%m') AS insert_month,
  CAST(count(*) AS BIGINT) AS lines, {_money('Amount')} AS charge,
  CAST(max(datediff('day', ServiceDate, SRC_InsertDate)) AS INTEGER) AS max_lag_days
FROM silver_trx WHERE is_current AND NOT is_quarantined AND ServiceDate IS NOT NULL AND SRC_InsertDate IS NOT NULL
  AND datediff('day', ServiceDate, SRC_InsertDate) > 30 GROUP BY 1, 2"""),
    "claims_current_status": _with(SILVER_CLAIMS, """SELECT ClaimID, lower(trim(ClaimStatus)) AS status, PayorID,
  TRY_CAST(PaidAmount AS DECIMAL(20,2)) AS paid FROM silver_claims WHERE is_current AND ClaimID IS NOT NULL"""),
    "denial_rate_by_payor": _with(SILVER_CLAIMS, """SELECT PayorID, CAST(count(*) AS BIGINT) AS claims,
  CAST(count(*) FILTER (WHERE lower(trim(ClaimStatus)) = 'denied') AS BIGINT) AS denied,
  CAST(count(*) FILTER (WHERE lower(trim(ClaimStatus)) = 'denied') AS DOUBLE) / count(*) AS rate
FROM silver_claims WHERE is_current AND ClaimID IS NOT NULL AND PayorID IS NOT NULL GROUP BY 1"""),
    "last_watermarks": """SELECT data_source, tablename, max(loaddate) AS last_loaddate, CAST(count(*) AS BIGINT) AS loads,
  CAST(sum(numberofrowscopied) AS BIGINT) AS rows_copied FROM load_logs GROUP BY 1, 2""",
    "incremental_extract_patients_hosb": f"""SELECT p.* FROM patients_hosb p
WHERE {_date('p.Updated_Date')} IS NULL
   OR (SELECT max(loaddate) FROM load_logs WHERE data_source = 'hos-b' AND tablename = 'dbo.patients') IS NULL
   OR {_date('p.Updated_Date')} >= CAST(timezone('UTC', (SELECT max(loaddate) FROM load_logs
        WHERE data_source = 'hos-b' AND tablename = 'dbo.patients')) AS DATE)""",
    "incremental_extract_transactions": f"""WITH since AS (
  SELECT data_source, CAST(timezone('UTC', max(loaddate)) AS DATE) AS since FROM load_logs
  WHERE tablename = 'dbo.transactions' GROUP BY 1)
SELECT t.* FROM transactions t LEFT JOIN since s ON s.data_source = t.Datasource
WHERE t.Datasource IS NOT NULL
  AND ({_date('t.ModifiedDate')} IS NULL OR s.since IS NULL OR {_date('t.ModifiedDate')} >= s.since)""",
    "bronze_duplicate_report": """SELECT TransactionID, Datasource, CAST(count(*) AS BIGINT) AS rows,
  CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM transactions t2
        WHERE t2.TransactionID = t.TransactionID AND t2.Datasource = t.Datasource)) AS BIGINT) AS distinct_rows,
  CAST(count(DISTINCT ModifiedDate) AS BIGINT) AS versions
FROM transactions t WHERE TransactionID IS NOT NULL AND Datasource IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1""",
    "encounters_without_transactions": _with(SILVER_ENC, """SELECT e.EncounterID FROM silver_enc e
WHERE e.is_current AND NOT e.is_quarantined AND NOT EXISTS (
  SELECT 1 FROM transactions t WHERE t.EncounterID = e.SRC_EncounterID AND t.Datasource = e.Datasource)"""),
    "patient_cross_site_match": _with(DIM_PAT, """, b AS (
  SELECT patient_key, Datasource, dob, regexp_replace(ssn, '[- ]', '', 'g') AS ssn9 FROM dim_pat
  WHERE dob IS NOT NULL)
SELECT a.patient_key AS patient_key_a, c.patient_key AS patient_key_b
FROM b a JOIN b c ON a.ssn9 = c.ssn9 AND a.dob = c.dob
WHERE a.Datasource = 'hos-a' AND c.Datasource = 'hos-b' AND regexp_full_match(a.ssn9, '[0-9]{9}')"""),
    "quarantine_review_patients": _with(SILVER_PAT, "SELECT * FROM silver_pat"),
    "transactions_history_two_batches": _two_batch_history(TRX_CONFORMED, "trx_conformed", TRX_COLUMNS),
    "transactions_change_stream": _latest_raw_transactions(),
    "daily_charges_stream": f"""WITH latest AS ({_latest_raw_transactions()}),
d AS (SELECT *, {_date('ServiceDate')} AS sd FROM latest)
SELECT sd AS service_date, Datasource, CAST(count(*) AS BIGINT) AS lines,
  CAST(sum(CAST(Amount AS DECIMAL(20,2))) AS DECIMAL(20,2)) AS charge,
  CAST(sum(CAST(PaidAmount AS DECIMAL(20,2))) AS DECIMAL(20,2)) AS paid
FROM d WHERE sd IS NOT NULL GROUP BY 1, 2""",
    "claims_landing_stream": _with(SILVER_CLAIMS, "SELECT * EXCLUDE (audit_insertdate, audit_modifieddate) FROM silver_claims"),
    "encounter_version_counts": _with(
        SILVER_ENC + ",\n"
        + "e1_rows AS (SELECT * FROM enc_conformed WHERE SRC_ModifiedDate < DATE '2024-07-01'),\n"
        + "e2_rows AS (SELECT * FROM enc_conformed WHERE NOT coalesce(SRC_ModifiedDate < DATE '2024-07-01', false)),\n"
        + _latest("e1", "e1_rows", "EncounterID", ENC_COLUMNS, ["SRC_ModifiedDate"]) + ",\n"
        + _latest("e2", "e2_rows", "EncounterID", ENC_COLUMNS, ["SRC_ModifiedDate"]) + """,
j AS (
  SELECT b1.SRC_EncounterID AS s1, b1.Datasource AS d1, b1.PatientID AS p1, b1.EncounterID IS NOT NULL AS has1,
    b2.SRC_EncounterID AS s2, b2.Datasource AS d2, b2.PatientID AS p2,
    b2.EncounterID IS NOT NULL AND (b1.EncounterID IS NULL OR (coalesce(b1.SRC_EncounterID <> b2.SRC_EncounterID, false) OR coalesce(b1.PatientID <> b2.PatientID, false) OR coalesce(b1.EncounterDate <> b2.EncounterDate, false) OR coalesce(b1.EncounterType <> b2.EncounterType, false) OR coalesce(b1.ProviderID <> b2.ProviderID, false) OR coalesce(b1.DepartmentID <> b2.DepartmentID, false) OR coalesce(b1.ProcedureCode <> b2.ProcedureCode, false) OR coalesce(b1.SRC_InsertedDate <> b2.SRC_InsertedDate, false) OR coalesce(b1.SRC_ModifiedDate <> b2.SRC_ModifiedDate, false) OR coalesce(b1.Datasource <> b2.Datasource, false) OR coalesce(b1.is_quarantined <> b2.is_quarantined, false))) AS ins2
  FROM (SELECT * FROM e1 WHERE EncounterID IS NOT NULL) b1
  FULL OUTER JOIN (SELECT * FROM e2 WHERE EncounterID IS NOT NULL) b2 ON b1.EncounterID = b2.EncounterID),
hist AS (
  SELECT s1 AS SRC_EncounterID, d1 AS Datasource, p1 AS PatientID FROM j WHERE has1
  UNION ALL SELECT s2, d2, p2 FROM j WHERE ins2
  UNION ALL SELECT SRC_EncounterID, Datasource, PatientID FROM (
    SELECT DISTINCT * FROM enc_conformed WHERE EncounterID IS NULL))""",
        "SELECT SRC_EncounterID, Datasource, CAST(count(PatientID) AS BIGINT) AS patients FROM hist GROUP BY 1, 2"),
    "patient_version_counts": _with(
        SILVER_PAT + ",\n"
        + "p1_rows AS (SELECT * FROM pat_conformed WHERE CAST(SRC_ModifiedDate AS DATE) < DATE '2024-07-01'),\n"
        + "p2_rows AS (SELECT * FROM pat_conformed\n"
        + "  WHERE NOT coalesce(CAST(SRC_ModifiedDate AS DATE) < DATE '2024-07-01', false)),\n"
        + _latest("p1", "p1_rows", "Patient_Key", PAT_COLUMNS, ["SRC_ModifiedDate"]) + ",\n"
        + _latest("p2", "p2_rows", "Patient_Key", PAT_COLUMNS, ["SRC_ModifiedDate"]),
        """SELECT coalesce(b1.Patient_Key, b2.Patient_Key) AS Patient_Key,
  CAST(CAST(b1.Patient_Key IS NOT NULL AS INTEGER)
       + CAST(b2.Patient_Key IS NOT NULL AND (b1.Patient_Key IS NULL OR CHANGED) AS INTEGER) AS BIGINT) AS versions
FROM (SELECT * FROM p1 WHERE Patient_Key IS NOT NULL) b1
FULL OUTER JOIN (SELECT * FROM p2 WHERE Patient_Key IS NOT NULL) b2 ON b1.Patient_Key = b2.Patient_Key
UNION ALL
SELECT NULL, CAST(count(*) AS BIGINT) FROM (
  SELECT DISTINCT * EXCLUDE (Patient_Key) FROM pat_conformed WHERE Patient_Key IS NULL) HAVING count(*) > 0""".replace(
            "CHANGED", "(coalesce(b1.SRC_PatientID <> b2.SRC_PatientID, false) OR coalesce(b1.FirstName <> b2.FirstName, false) OR coalesce(b1.LastName <> b2.LastName, false) OR coalesce(b1.MiddleName <> b2.MiddleName, false) OR coalesce(b1.SSN <> b2.SSN, false) OR coalesce(b1.PhoneNumber <> b2.PhoneNumber, false) OR coalesce(b1.Gender <> b2.Gender, false) OR coalesce(b1.DOB <> b2.DOB, false) OR coalesce(b1.Address <> b2.Address, false) OR coalesce(b1.SRC_ModifiedDate <> b2.SRC_ModifiedDate, false) OR coalesce(b1.Datasource <> b2.Datasource, false) OR coalesce(b1.is_quarantined <> b2.is_quarantined, false))")),
    "provider_npi_check": """WITH p AS (
  SELECT DISTINCT ProviderID, Datasource, CAST(NPI AS BIGINT) AS NPI FROM providers),
d AS (
  SELECT *, '80840' || substr(CAST(NPI AS VARCHAR), 1, 9) AS payload FROM p),
s AS (
  SELECT *, list_sum(list_transform(range(1, 15), lambda i:
      CASE WHEN (15 - i) % 2 = 1
           THEN CASE WHEN 2 * CAST(substr(payload, i, 1) AS INTEGER) > 9
                     THEN 2 * CAST(substr(payload, i, 1) AS INTEGER) - 9
                     ELSE 2 * CAST(substr(payload, i, 1) AS INTEGER) END
           ELSE CAST(substr(payload, i, 1) AS INTEGER) END)) AS luhn
  FROM d WHERE NPI BETWEEN 1000000000 AND 9999999999)
SELECT p.ProviderID, p.Datasource, p.NPI,
  CASE WHEN p.NPI IS NULL THEN 'missing'
       WHEN p.NPI < 1000000000 OR p.NPI > 9999999999 THEN 'not_10_digits'
       WHEN (10 - s.luhn % 10) % 10 <> p.NPI % 10 THEN 'bad_check_digit'
       ELSE 'ok' END AS status,
  p.NPI > 2147483647 AS over_int32
FROM p LEFT JOIN s ON s.ProviderID IS NOT DISTINCT FROM p.ProviderID
  AND s.Datasource IS NOT DISTINCT FROM p.Datasource AND s.NPI = p.NPI""",
    "payor_scorecard": _with(SILVER_CLAIMS + ",\n" + SILVER_TRX, f""", c AS (
  SELECT PayorID, count(*) AS claims, count(*) FILTER (WHERE lower(trim(ClaimStatus)) = 'denied') AS denied
  FROM silver_claims WHERE is_current AND ClaimID IS NOT NULL AND PayorID IS NOT NULL GROUP BY 1),
t AS (
  SELECT PayorID, count(*) AS lines, {_money('Amount')} AS charge, {_money('PaidAmount')} AS paid,
    avg(datediff('day', ServiceDate, PaidDate))::DOUBLE AS mean_days_to_payment
  FROM silver_trx WHERE is_current AND NOT is_quarantined AND PayorID IS NOT NULL GROUP BY 1)
SELECT coalesce(c.PayorID, t.PayorID) AS PayorID, CAST(coalesce(c.claims, 0) AS BIGINT) AS claims,
  CASE WHEN c.claims > 0 THEN CAST(c.denied AS DOUBLE) / c.claims END AS denial_rate,
  CAST(coalesce(t.lines, 0) AS BIGINT) AS lines, coalesce(t.charge, 0::DECIMAL(20,2)) AS charge,
  coalesce(t.paid, 0::DECIMAL(20,2)) AS paid,
  CASE WHEN t.charge <> 0 THEN CAST(t.paid AS DOUBLE) / CAST(t.charge AS DOUBLE) END AS collection_rate,
  t.mean_days_to_payment
FROM c FULL OUTER JOIN t ON c.PayorID = t.PayorID"""),
    "ar_aging_by_payor": _with(SILVER_TRX, """, a AS (
  SELECT PayorID, Amount, PaidAmount,
    datediff('day', ServiceDate, coalesce(PaidDate, DATE '2024-12-31')) AS d
  FROM silver_trx WHERE is_current AND NOT is_quarantined AND PayorID IS NOT NULL)
SELECT PayorID, CASE WHEN d <= 30 THEN '0-30' WHEN d <= 60 THEN '31-60' WHEN d <= 90 THEN '61-90' ELSE '>90' END
    AS AR_Bucket, CAST(count(*) AS BIGINT) AS rows,
  CAST(coalesce(sum(CAST(Amount AS DECIMAL(20,2)) - CAST(PaidAmount AS DECIMAL(20,2))), 0) AS DECIMAL(20,2))
    AS Outstanding_Amount
FROM a WHERE d IS NOT NULL GROUP BY 1, 2"""),
    "claim_transaction_reconciliation": _with(SILVER_CLAIMS + ",\n" + SILVER_TRX, """SELECT c.ClaimID,
  CASE WHEN t.SRC_TransactionID IS NULL THEN 'no_transaction'
       WHEN coalesce(TRY_CAST(c.ClaimAmount AS DECIMAL(20,2)) <> CAST(t.Amount AS DECIMAL(20,2)), true)
         THEN 'charge_mismatch'
       WHEN coalesce(TRY_CAST(c.PaidAmount AS DECIMAL(20,2)) <> CAST(t.PaidAmount AS DECIMAL(20,2)), true)
         THEN 'paid_mismatch'
       ELSE 'ok' END AS status
FROM silver_claims c
LEFT JOIN silver_trx t ON t.is_current AND t.SRC_TransactionID = c.TransactionID
  AND t.Datasource = CASE c.Datasource WHEN 'hosa' THEN 'hos-a' WHEN 'hosb' THEN 'hos-b' END
WHERE c.is_current AND c.ClaimID IS NOT NULL"""),
    "patients_as_of": _with(SILVER_PAT, f"""SELECT Patient_Key, FirstName, LastName, Address, PhoneNumber,
  CAST(SRC_ModifiedDate AS DATE) AS valid_from FROM (
  SELECT *, row_number() OVER (PARTITION BY Patient_Key ORDER BY SRC_ModifiedDate DESC NULLS LAST,
    {", ".join(c + " DESC NULLS LAST" for c in PAT_COLUMNS[1:])}) AS _rn
  FROM pat_conformed WHERE Patient_Key IS NOT NULL AND CAST(SRC_ModifiedDate AS DATE) <= DATE '2024-06-30')
WHERE _rn = 1"""),
    "changed_keys_report": _with(
        TRX_CONFORMED + ",\n"
        + "b1_rows AS (SELECT * FROM trx_conformed WHERE SRC_ModifiedDate < DATE '2024-07-01'),\n"
        + "b2_rows AS (SELECT * FROM trx_conformed WHERE NOT coalesce(SRC_ModifiedDate < DATE '2024-07-01', false)),\n"
        + _latest("b1", "b1_rows", "TransactionID", TRX_COLUMNS, ["SRC_ModifiedDate"]) + ",\n"
        + _latest("b2", "b2_rows", "TransactionID", TRX_COLUMNS, ["SRC_ModifiedDate"]),
        "SELECT * FROM (SELECT b1.TransactionID, concat_ws(',', "
        + ", ".join(f"CASE WHEN b1.{c} <> b2.{c} THEN '{c}' END" for c in TRX_COLUMNS[1:])
        + ") AS changed_columns FROM b1 JOIN b2 ON b1.TransactionID = b2.TransactionID) WHERE changed_columns <> ''"),
    "quarantine_summary": _with(
        ",\n".join([SILVER_PAT, SILVER_ENC, SILVER_TRX, SILVER_CLAIMS, SILVER_CPT, SILVER_DEPT]),
        """SELECT table_name, Datasource, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE is_quarantined) AS BIGINT) AS quarantined FROM (
  SELECT 'patients' AS table_name, Datasource, is_quarantined FROM silver_pat
  UNION ALL SELECT 'encounters', Datasource, is_quarantined FROM silver_enc
  UNION ALL SELECT 'transactions', Datasource, is_quarantined FROM silver_trx
  UNION ALL SELECT 'claims', Datasource, is_quarantined FROM silver_claims
  UNION ALL SELECT 'cpt_codes', NULL, is_quarantined FROM silver_cpt
  UNION ALL SELECT 'departments', Datasource, is_quarantined FROM silver_dept
  UNION ALL SELECT 'providers', Datasource, (ProviderID IS NULL OR DeptID IS NULL) FROM (
    SELECT DISTINCT ProviderID, FirstName, LastName, Specialization, DeptID, NPI, Datasource FROM providers))
GROUP BY 1, 2"""),
    "encounters_for_site": _with(SILVER_ENC, "SELECT * FROM silver_enc WHERE Datasource = 'hos-a'"),
    "patient_statements": _with(SILVER_TRX, """SELECT * FROM (
  SELECT patient_key, strftime(m, '%Y-%m') AS month,
    CAST(coalesce(sum(charged - paid) OVER (PARTITION BY patient_key ORDER BY m ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS DECIMAL(20,2)) AS opening,
    charged, paid, CAST(sum(charged - paid) OVER (PARTITION BY patient_key ORDER BY m) AS DECIMAL(20,2)) AS closing
  FROM (
    SELECT a.patient_key, c.m, CAST(coalesce(sum(e.charged), 0) AS DECIMAL(20,2)) AS charged, CAST(coalesce(sum(e.paid), 0) AS DECIMAL(20,2)) AS paid
    FROM (SELECT DISTINCT PatientID || '-' || Datasource AS patient_key FROM silver_trx WHERE NOT is_quarantined) a
    CROSS JOIN (SELECT CAST(d AS DATE) AS m FROM range(
      (SELECT date_trunc('month', least(min(ServiceDate), min(SRC_InsertDate), min(PaidDate))) FROM silver_trx), DATE '2025-01-01', INTERVAL 1 MONTH) t(d)) c
    LEFT JOIN (
      SELECT PatientID || '-' || Datasource AS patient_key, date_trunc('month', coalesce(ServiceDate, SRC_InsertDate)) AS m,
        CAST(Amount AS DECIMAL(20,2)) AS charged, 0 AS paid FROM silver_trx WHERE NOT is_quarantined
      UNION ALL
      SELECT PatientID || '-' || Datasource, date_trunc('month', coalesce(PaidDate, ServiceDate, SRC_InsertDate)), 0,
        CAST(PaidAmount AS DECIMAL(20,2)) FROM silver_trx WHERE NOT is_quarantined) e ON e.patient_key = a.patient_key AND e.m = c.m
    GROUP BY 1, 2))
WHERE opening <> 0 OR charged <> 0 OR paid <> 0"""),
    "collection_curve": _with(FACT, """SELECT month, age, charge, paid,
  CAST(sum(paid) OVER (PARTITION BY month ORDER BY age) AS DECIMAL(20,2)) AS collected,
  CASE WHEN charge <> 0 THEN CAST(sum(paid) OVER (PARTITION BY month ORDER BY age) AS DOUBLE) / CAST(charge AS DOUBLE) END AS share
FROM (
  SELECT strftime(m.m, '%Y-%m') AS month, CAST(a.age AS INTEGER) AS age,
    CAST(coalesce(sum(CAST(f.Amount AS DECIMAL(20,2))), 0) AS DECIMAL(20,2)) AS charge,
    CAST(coalesce(sum(CAST(f.PaidAmount AS DECIMAL(20,2))) FILTER (WHERE f.PaidDate <= DATE '2024-12-31'
      AND greatest(datediff('month', f.ServiceDate, f.PaidDate), 0) = a.age), 0) AS DECIMAL(20,2)) AS paid
  FROM (SELECT DISTINCT date_trunc('month', ServiceDate) AS m FROM fact WHERE ServiceDate <= DATE '2024-12-31') m
  JOIN range(0, 12000) a(age) ON a.age <= datediff('month', m.m, DATE '2024-12-31')
  JOIN fact f ON date_trunc('month', f.ServiceDate) = m.m
  GROUP BY 1, 2)"""),
    "charges_with_patient_at_service": _with(FACT + ",\n" + SILVER_PAT, f"""SELECT TransactionID, ServiceDate, LastName, Address, PhoneNumber,
  valid_from, valid_from > ServiceDate AS backfilled FROM (
  SELECT f.TransactionID, f.ServiceDate, p.LastName, p.Address, p.PhoneNumber, CAST(p.SRC_ModifiedDate AS DATE) AS valid_from,
    row_number() OVER (PARTITION BY f.TransactionID ORDER BY p.SRC_ModifiedDate > f.ServiceDate,
      CASE WHEN p.SRC_ModifiedDate > f.ServiceDate THEN p.SRC_ModifiedDate END, p.SRC_ModifiedDate DESC,
      {", ".join("p." + c + " DESC NULLS LAST" for c in PAT_COLUMNS[1:])}) AS _rn
  FROM fact f LEFT JOIN pat_conformed p ON p.Patient_Key = f.FK_PatientID AND p.SRC_ModifiedDate IS NOT NULL AND f.ServiceDate IS NOT NULL)
WHERE _rn = 1"""),
}
