"""Reference SQL (DuckDB) for the monthly revenue targets, over the raw planning sheets."""

from .sqltext import exact_quotient_sql as q
from .sqltext import with_ctes

_MONTH_NUMBER = """CASE month
    WHEN 'January' THEN '01' WHEN 'February' THEN '02' WHEN 'March' THEN '03'
    WHEN 'April' THEN '04' WHEN 'May' THEN '05' WHEN 'June' THEN '06'
    WHEN 'July' THEN '07' WHEN 'August' THEN '08' WHEN 'September' THEN '09'
    WHEN 'October' THEN '10' WHEN 'November' THEN '11' WHEN 'December' THEN '12' END"""

DATE_STRING = f"CAST(year AS VARCHAR) || '-' || ({_MONTH_NUMBER}) || '-01'"

JOIN_SEASONALITY_TARGETS_SQL = """
SELECT s.year, s.month, s.rev_percentage, t.region, t.rev_target
FROM revenue_seasonality_raw s LEFT JOIN revenue_targets_raw t ON s.year = t.year
"""

_REVENUE = ("CAST(CAST(rev_percentage AS DECIMAL(12,9)) * CAST(CAST(rev_target AS HUGEINT) * 300 AS DECIMAL(24,0)) "
            "AS DECIMAL(38,9))")

SCALE_REVENUE_TARGET_SQL = with_ctes(("paired", JOIN_SEASONALITY_TARGETS_SQL), body=f"""
SELECT year, month, region, {_REVENUE} AS revenue_target FROM paired
""")

MONTHLY_REVENUE_TARGETS_SQL_BODY = f"""
SELECT year, {DATE_STRING} AS date, region, {_REVENUE} AS revenue_target FROM paired
"""

MONTHLY_CTES = (("paired", JOIN_SEASONALITY_TARGETS_SQL), ("monthly", MONTHLY_REVENUE_TARGETS_SQL_BODY))

MONTHLY_REVENUE_TARGETS_SQL = with_ctes(*MONTHLY_CTES, body="SELECT * FROM monthly")

MONTH_NAME_TO_DATE_STRING_SQL = f"SELECT year, month, {DATE_STRING} AS date FROM revenue_seasonality_raw"

SPLIT_REGIONAL_TARGET_SQL = with_ctes(*MONTHLY_CTES, body=f"""
SELECT year, date, region, revenue_target,
       CASE WHEN region = 'na' THEN {q('revenue_target', '2')} ELSE revenue_target END AS team_target
FROM monthly WHERE region IS NOT NULL
""")

CAST_TO_DATE_SQL = with_ctes(*MONTHLY_CTES, body="SELECT date, CAST(date AS DATE) AS month FROM monthly")

SHIFT_MONTH_BACK_SQL = with_ctes(*MONTHLY_CTES, body="""
SELECT m.month, CAST(k.k AS INTEGER) AS k, CAST(m.month - to_months(k.k) AS DATE) AS shifted
FROM (SELECT DISTINCT CAST(date AS DATE) AS month FROM monthly WHERE date IS NOT NULL) m
CROSS JOIN (SELECT unnest([1, 2, 3, 4]) AS k) k
""")
