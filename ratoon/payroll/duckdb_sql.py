"""DuckDB reference queries for the payroll results, implemented independently of the Spark code."""

from ratoon.functions.duckdb_sql import VALID_PERIOD_PREDICATE, money_sum, percent

TOTAL_PREMIUM = """(addin_premi_traksi + addin_premi_tetap + addin_premi_teknis + addin_premi_lainnya
    + addin_premi_supervisi + addin_premi_support + monthly_incentive)::DECIMAL(28,2)"""

_SHARES = ", ".join(
    f"sum(if(regexp_full_match(bpjs_def, '{code_pattern}'), {amount_col}, 0))::DECIMAL(28,2) AS {scheme_name}_{payer}"
    for scheme_name, code_pattern in {
        "jht": "JHT",
        "jkm": "JKM",
        "jp": "JP",
        "ks": "KS",
        "jkk": "JKK[1-4]",
    }.items()
    for payer, amount_col in {
        "company": "corporate_contribution",
        "employee": "employee_contribution",
    }.items()
)

_COMMON_CTES = f"""
WITH item AS (
    SELECT id AS item_id, name AS employee_name, addin_position_name AS job_position, addin_grade_name AS grade,
        addin_employment_statuses AS employee_type, addin_department_name AS department,
        work_location_name AS afdeling, addin_join_date AS join_date, addin_termination_date AS termination_date,
        addin_total_hk AS total_hk, addin_total_overtime_duration AS total_overtime_hours, addin_upah AS upah,
        back_pay AS rapel, addin_overtime AS overtime, addin_total_allowance AS total_allowance,
        addin_tunjangan_acting AS acting_allowance, addin_rupiah_mangkir AS potongan_mangkir,
        addin_pph21_deduction AS pph21, addin_loan_deduction AS loan_deduction, total_payable AS thp,
        db_name, member_id, periode, employee_id, overpayment, {TOTAL_PREMIUM} AS total_premi,
        if({VALID_PERIOD_PREDICATE}, try_cast(periode || '-01' AS DATE), NULL) AS month
    FROM payroll_data_items WHERE deleted_at IS NULL
), dated AS (FROM item WHERE member_id IS NOT NULL AND month IS NOT NULL
), member_month AS (FROM dated QUALIFY item_id = max(item_id) OVER (PARTITION BY member_id, month)
), detail AS (
    SELECT d.*, r.periode, r.id IS NOT NULL AS is_filed
    FROM bpjs_report_details d LEFT JOIN lookups r ON r.id = bpjs_report_id AND r.kind = 'bpjs_report'
    WHERE deleted_at IS NULL
), shares AS (SELECT periode, payroll_data_item_id, member_id, {_SHARES} FROM detail WHERE is_filed GROUP BY ALL
), summary AS (
    SELECT member_id, periode, payroll_data_item_id, jkk_company, jkm_company, ks_company,
        (jkk_company + jkm_company)::DECIMAL(28,2) AS total_jkk, ks_company AS total_bpjsks,
        (total_jkk + jht_employee + jp_employee)::DECIMAL(28,2) AS potongan_jamsostek,
        (total_bpjsks + ks_employee)::DECIMAL(28,2) AS potongan_bpjs_kesehatan
    FROM shares
), payslip AS (
    SELECT *, (loan_deduction::DECIMAL(27,2) + overpayment)::DECIMAL(28,2) AS potongan_pinjaman,
        (total_jkk + total_bpjsks + upah + rapel + total_premi + total_allowance + overtime)::DECIMAL(28,2)
            AS total_income,
        (potongan_mangkir + potongan_jamsostek + potongan_bpjs_kesehatan + potongan_pinjaman + pph21)::DECIMAL(28,2)
            AS total_potongan
    FROM item LEFT JOIN (SELECT payroll_data_item_id AS item_id, * FROM summary) USING (item_id, member_id, periode)
)
"""

PAYSLIPS = f"{_COMMON_CTES} SELECT * FROM payslip"

MONTHLY_PAYROLL = f"""{_COMMON_CTES}
SELECT periode, department, afdeling, employee_id, employee_name, employee_type, grade, join_date, termination_date,
    job_position, total_hk, total_overtime_hours, upah, rapel, acting_allowance, total_premi, total_allowance,
    overtime, total_jkk, total_bpjsks, total_income, potongan_mangkir, potongan_jamsostek, potongan_bpjs_kesehatan,
    potongan_pinjaman, pph21, total_potongan, thp
FROM payslip WHERE periode = '2023-12'
"""

CONTRIBUTION_PIVOT = f"{_COMMON_CTES} SELECT * FROM shares"
CONTRIBUTION_SUMMARY = f"{_COMMON_CTES} SELECT * FROM summary WHERE periode = '2023-12'"

COST_ROLLUP = f"""{_COMMON_CTES}
SELECT ['afdeling', 'department', 'periode'][1 + bit_count(grouping(department, afdeling))] AS level, periode,
    department, afdeling, count(*) AS items, count(DISTINCT member_id) AS members, {money_sum("upah")} AS wages,
    {money_sum("total_premi")} AS premiums, {money_sum("overtime")} AS overtime, {money_sum("thp")} AS thp
FROM item GROUP BY periode, ROLLUP (department, afdeling)
"""

YEAR_TO_DATE = f"""{_COMMON_CTES}
SELECT *, (sum(upah) OVER so_far)::DECIMAL(28,2) AS upah_ytd, (sum(pph21) OVER so_far)::DECIMAL(28,2) AS pph21_ytd,
    (sum(thp) OVER so_far)::DECIMAL(28,2) AS thp_ytd
FROM (SELECT member_id, periode, count(*) AS items, {money_sum("upah")} AS upah, {money_sum("pph21")} AS pph21,
          {money_sum("thp")} AS thp FROM dated GROUP BY 1, 2)
WINDOW so_far AS (PARTITION BY member_id, periode[:4] ORDER BY periode)
"""

PAY_CHANGES = f"""{_COMMON_CTES}, pay AS (
    SELECT member_id, periode, month, sum(thp)::DECIMAL(28,2) AS thp FROM dated GROUP BY 1, 2, 3
)
SELECT a.member_id, a.periode, a.thp, b.thp AS previous_thp, {percent("a.thp - b.thp", "b.thp")} AS change_percent
FROM pay a JOIN pay b ON a.member_id = b.member_id AND a.month = b.month + INTERVAL 1 MONTH
WHERE b.thp > 0 AND abs(a.thp - b.thp) * 5 > b.thp
"""

HEADCOUNT_MOVEMENT = f"""{_COMMON_CTES}, pair AS (
    SELECT month, a.item_id IS NOT NULL AS is_here, a.department AS now_in, b.item_id IS NOT NULL AS was_here,
        b.department AS was_in, is_here AND was_here AND now_in IS DISTINCT FROM was_in AS moved
    FROM member_month a
    FULL JOIN (SELECT * REPLACE ((month + INTERVAL 1 MONTH)::DATE AS month) FROM member_month) b
    USING (member_id, month)
)
SELECT strftime(month, '%Y-%m') AS periode, department, count(*) FILTER (is_now) AS headcount,
    count(*) FILTER (NOT was_here) AS joined, count(*) FILTER (is_now AND moved) AS moved_in,
    count(*) FILTER (NOT is_now AND moved) AS moved_out, count(*) FILTER (NOT is_here) AS departed
FROM (SELECT *, now_in AS department, true AS is_now FROM pair WHERE is_here
      UNION ALL SELECT *, was_in, false FROM pair WHERE was_here)
WHERE month BETWEEN '2022-12-01' AND '2023-12-01' GROUP BY 1, 2
"""

ASSIGNMENT_HISTORY = f"""{_COMMON_CTES}
SELECT member_id, min(periode) AS first_periode, max(periode) AS last_periode, count(*)::INT AS months,
    department, afdeling, grade
FROM (SELECT *, year(month) * 12 + month(month)
          - row_number() OVER (PARTITION BY member_id, department, afdeling, grade ORDER BY month) AS island
      FROM member_month)
GROUP BY member_id, department, afdeling, grade, island
"""

TAKE_HOME_RECONCILIATION = f"""{_COMMON_CTES}
SELECT item_id, periode, member_id, total_income, total_potongan, thp,
    (thp - total_income + total_potongan)::DECIMAL(28,2) AS difference,
    CASE sign(difference) WHEN 1 THEN 'overpaid' WHEN -1 THEN 'underpaid' ELSE 'unknown' END AS finding
FROM payslip WHERE difference IS DISTINCT FROM 0
"""

CONTRIBUTION_GAPS = f"""{_COMMON_CTES}
SELECT payroll_data_item_id AS item_id, d.member_id, d.periode,
    CASE WHEN i.id IS NULL THEN 'no_item' WHEN i.deleted_at IS NOT NULL THEN 'deleted_item'
        WHEN (i.member_id = d.member_id) IS NOT TRUE THEN 'wrong_member'
        WHEN (i.periode = d.periode) IS NOT TRUE THEN 'wrong_period' END AS problem,
    count(*) AS details,
    ({money_sum("corporate_contribution")} + {money_sum("employee_contribution")})::DECIMAL(28,2) AS amount
FROM detail d LEFT JOIN payroll_data_items i ON i.id = payroll_data_item_id
WHERE problem IS NOT NULL GROUP BY 1, 2, 3, 4
UNION ALL
SELECT item_id, member_id, periode, 'no_details', 0, 0 FROM item ANTI JOIN detail ON item_id = payroll_data_item_id
"""

PAYSLIP_EXCEPTIONS = _COMMON_CTES + " UNION ALL ".join(
    f"SELECT item_id, '{rule}' AS rule, member_id, periode, thp FROM item i WHERE {condition}"
    for rule, condition in {
        "bad_period": "month IS NULL",
        "negative_pay": "thp < 0",
        "paid_twice": """EXISTS (FROM dated d
            WHERE d.member_id = i.member_id AND d.periode = i.periode AND d.item_id <> i.item_id)""",
        "after_termination": "termination_date < month",
        "before_joining": "join_date > last_day(month)",
    }.items()
)

OVERTIME_OUTLIERS = f"""{_COMMON_CTES}, worked AS (
    SELECT item_id, periode, department, total_overtime_hours AS hours FROM item WHERE total_overtime_hours > 0
), centred AS (SELECT *, quantile_disc(hours, 0.5) OVER (PARTITION BY periode, department) AS median_hours FROM worked)
SELECT *, (quantile_disc(abs(hours - median_hours), 0.5) OVER (PARTITION BY periode, department))::DECIMAL(9,2)
    AS deviation_hours
FROM centred QUALIFY deviation_hours > 0 AND hours - median_hours > 5 * deviation_hours
"""

NAMED_ITEMS = f"""{_COMMON_CTES}
SELECT * EXCLUDE (db_name, member_id, periode, employee_id, overpayment, total_premi, month) FROM item
"""
ITEMS_DUE = f"{_COMMON_CTES} SELECT item_id, db_name, member_id, periode, thp FROM item WHERE periode = '2023-12'"
ACTIVE_DETAILS = (
    "SELECT * EXCLUDE (deleted_at) FROM bpjs_report_details WHERE deleted_at IS NULL"
)
ACCIDENT_DETAILS = f"{ACTIVE_DETAILS} AND regexp_full_match(bpjs_def, 'JKK[1-4]')"
REPORT_SHARES = f"{_COMMON_CTES} SELECT bpjs_report_id, periode, {_SHARES} FROM detail WHERE is_filed GROUP BY ALL"
MATCHED_CONTRIBUTIONS = f"""{_COMMON_CTES}
SELECT item_id, total_jkk, total_bpjsks, potongan_jamsostek, potongan_bpjs_kesehatan FROM payslip
"""
PAYSLIP_TOTALS = f"{_COMMON_CTES} SELECT item_id, total_premi, total_income, potongan_pinjaman, total_potongan FROM payslip"
