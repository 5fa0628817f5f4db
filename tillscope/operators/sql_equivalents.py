"""The same results in plain SQL, for DuckDB over the tables as views.

Each constant states what one query returns, independently of the Spark
code, and is used to cross-check it. Views are named after the tables
(``line_exports``, ``feature_exports``, ``receipt_files``).
"""

from __future__ import annotations

from ..functions.text import WS

# Spellings of a true excise flag after trimming and lower-casing.
_TRUE = "('true', '1', 'yes')"
_NUM = rf"^{WS}*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+){WS}*$"
_NUM_CORE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _number(col: str) -> str:
    return (
        f"CASE WHEN regexp_matches({col}, '{_NUM}') "
        f"THEN TRY_CAST(regexp_extract({col}, '{_NUM_CORE}') AS DOUBLE) END AS {col}"
    )


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


COERCED_LINES_SQL = f"""
SELECT source_file, station, transaction_id, transaction_uid,
       CASE WHEN regexp_matches(transaction_datetime, '{_TIME}')
             AND CAST(substr(transaction_datetime, 18, 2) AS INTEGER) < 60
            THEN CAST(try_strptime(transaction_datetime, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END
         AS transaction_datetime,
       product_code,
       {_strip('product_name')} AS product_name,
       {_number('quantity')}, {_number('unit_price')}, {_number('line_total')}, {_number('line_discount')},
       is_excise
FROM line_exports
"""

FLAG_SPELLINGS_SQL = f"""
SELECT is_excise AS raw_value,
       coalesce(lower({_strip('is_excise')}) IN {_TRUE}, false) AS flag,
       count(*) AS rows
FROM line_exports GROUP BY is_excise
"""

DISTINCT_COERCED_LINES_SQL = f"SELECT DISTINCT * FROM ({COERCED_LINES_SQL}) c"

_COMPLETE = """transaction_uid IS NOT NULL AND transaction_datetime IS NOT NULL AND product_code IS NOT NULL
       AND product_name IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL
       AND line_total IS NOT NULL AND length(product_name) > 0"""

COMPLETE_LINES_SQL = f"""
SELECT transaction_uid, transaction_datetime, product_code, product_name, quantity, unit_price,
       line_total, line_discount, is_excise
FROM ({COERCED_LINES_SQL}) c WHERE {_COMPLETE}
"""

POSITIVE_QUANTITY_LINES_SQL = f"""
SELECT transaction_uid, product_code, CAST(trunc(quantity) AS BIGINT) AS quantity, unit_price, line_total
FROM ({COERCED_LINES_SQL}) c WHERE quantity > 0
"""

VALID_PRICE_LINES_SQL = f"""
SELECT transaction_uid, product_code, quantity, unit_price, line_total
FROM ({COERCED_LINES_SQL}) c WHERE unit_price >= 0 AND line_total >= 0
"""

YEAR_LINES_SQL = f"""
SELECT source_file, transaction_uid, transaction_datetime, product_code
FROM ({COERCED_LINES_SQL}) c
WHERE transaction_datetime >= TIMESTAMP '2025-01-01 00:00:00' AND transaction_datetime < TIMESTAMP '2026-01-01 00:00:00'
"""

_IN_YEAR = (
    "transaction_datetime >= TIMESTAMP '2025-01-01 00:00:00' "
    "AND transaction_datetime < TIMESTAMP '2026-01-01 00:00:00'"
)

CLEAN_LINES_SQL = f"""
SELECT source_file, station, transaction_id, transaction_uid, transaction_datetime, product_code, product_name,
       CAST(trunc(quantity) AS BIGINT) AS quantity, unit_price, line_total, line_discount,
       coalesce(lower({_strip('is_excise')}) IN {_TRUE}, false) AS is_excise
FROM ({DISTINCT_COERCED_LINES_SQL}) d
WHERE {_COMPLETE} AND quantity > 0 AND unit_price >= 0 AND line_total >= 0 AND {_IN_YEAR}
"""

CLEANING_AUDIT_SQL = f"""
WITH d AS ({DISTINCT_COERCED_LINES_SQL}),
graded AS (
  SELECT CASE WHEN NOT ({_COMPLETE}) THEN 'missing'
              WHEN NOT coalesce(quantity > 0, false) THEN 'quantity'
              WHEN NOT coalesce(unit_price >= 0 AND line_total >= 0, false) THEN 'price'
              WHEN NOT coalesce({_IN_YEAR}, false) THEN 'year' END AS reason
  FROM d)
SELECT (SELECT count(*) FROM line_exports) AS rows_in,
       (SELECT count(*) FROM line_exports) - count(*) AS duplicates_removed,
       count(*) FILTER (WHERE reason = 'missing') AS missing_removed,
       count(*) FILTER (WHERE reason = 'quantity') AS invalid_quantity_removed,
       count(*) FILTER (WHERE reason = 'price') AS invalid_price_removed,
       count(*) FILTER (WHERE reason = 'year') AS out_of_scope_year_removed,
       count(*) FILTER (WHERE reason IS NULL) AS rows_out
FROM graded
"""

CLEAN_LINE_COUNTS_SQL = f"""
SELECT count(*) AS lines, count(DISTINCT source_file) AS files,
       count(DISTINCT transaction_uid) AS receipts, count(DISTINCT product_code) AS products
FROM ({CLEAN_LINES_SQL}) c
"""

PRODUCT_SUMS_SQL = f"""
SELECT product_code, sum(quantity) AS total_quantity_sold, sum(line_total) AS total_revenue,
       coalesce(sum(line_discount), 0) AS total_discount, count(DISTINCT transaction_uid) AS transaction_count,
       count(*) FILTER (WHERE line_discount > 0) AS discounted_lines, count(*) AS line_count,
       bool_or(is_excise) AS is_excise,
       sum(line_total) / nullif(sum(quantity), 0) AS average_price
FROM ({CLEAN_LINES_SQL}) c GROUP BY product_code
"""

DOMINANT_NAMES_SQL = f"""
SELECT product_code, product_name, name_lines FROM (
  SELECT product_code, product_name, count(*) AS name_lines,
         row_number() OVER (PARTITION BY product_code ORDER BY count(*) DESC, product_name) AS rn
  FROM ({CLEAN_LINES_SQL}) c GROUP BY product_code, product_name) t
WHERE rn = 1
"""

PRODUCT_RATIOS_SQL = f"""
WITH a AS ({PRODUCT_SUMS_SQL}),
days AS (SELECT count(DISTINCT CAST(transaction_datetime AS DATE)) AS n FROM ({CLEAN_LINES_SQL}) c)
SELECT product_code,
       total_quantity_sold / transaction_count AS average_quantity_per_transaction,
       total_revenue / transaction_count AS revenue_per_transaction,
       discounted_lines / line_count AS discount_frequency,
       total_discount / line_count AS average_discount,
       transaction_count / greatest((SELECT n FROM days), 1) AS sales_frequency_per_day
FROM a
"""

_DAILY = f"""
SELECT product_code, CAST(transaction_datetime AS DATE) AS sale_date, sum(quantity) AS quantity
FROM ({CLEAN_LINES_SQL}) c GROUP BY 1, 2
"""

ACTIVE_DAYS_SQL = f"SELECT product_code, count(*) AS active_days FROM ({_DAILY}) d GROUP BY 1"

RECENCY_DAYS_SQL = f"""
WITH d AS ({_DAILY})
SELECT product_code, date_diff('day', max(sale_date), (SELECT max(sale_date) FROM d)) AS recency_days
FROM d GROUP BY 1
"""

MONTHLY_CV_SQL = f"""
WITH m AS (SELECT product_code, date_trunc('month', sale_date) AS month, sum(quantity) AS q FROM ({_DAILY}) d GROUP BY 1, 2)
SELECT product_code, coalesce(stddev_pop(q) / nullif(avg(q), 0), 0.0) AS monthly_cv FROM m GROUP BY 1
"""

WEEKEND_RATIO_SQL = f"""
SELECT product_code,
       coalesce(sum(CASE WHEN isodow(sale_date) >= 6 THEN quantity ELSE 0 END) / nullif(sum(quantity), 0), 0.0)
         AS weekend_ratio
FROM ({_DAILY}) d GROUP BY 1
"""

PRODUCT_FEATURES_SQL = f"""
SELECT a.product_code, n.product_name, a.total_quantity_sold, a.total_revenue, a.transaction_count, a.average_price,
       r.average_quantity_per_transaction, r.revenue_per_transaction, ad.active_days, cv.monthly_cv,
       r.discount_frequency, r.average_discount, r.sales_frequency_per_day, rd.recency_days, w.weekend_ratio,
       a.is_excise
FROM ({PRODUCT_SUMS_SQL}) a
LEFT JOIN ({DOMINANT_NAMES_SQL}) n USING (product_code)
LEFT JOIN ({PRODUCT_RATIOS_SQL}) r USING (product_code)
LEFT JOIN ({ACTIVE_DAYS_SQL}) ad USING (product_code)
LEFT JOIN ({MONTHLY_CV_SQL}) cv USING (product_code)
LEFT JOIN ({RECENCY_DAYS_SQL}) rd USING (product_code)
LEFT JOIN ({WEEKEND_RATIO_SQL}) w USING (product_code)
ORDER BY a.total_revenue DESC, a.product_code
"""

NAME_VARIANTS_SQL = f"""
WITH named AS (SELECT product_code, product_name, count(*) AS lines FROM ({CLEAN_LINES_SQL}) c GROUP BY 1, 2),
per_code AS (SELECT product_code, count(*) AS code_names FROM named GROUP BY 1 HAVING count(*) >= 2)
SELECT n.product_code, n.product_name, n.lines, n.product_name = d.product_name AS is_dominant, p.code_names
FROM named n JOIN per_code p USING (product_code) JOIN ({DOMINANT_NAMES_SQL}) d USING (product_code)
"""

TOP_PRODUCTS_BY_UNITS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_quantity_sold DESC, product_code) AS INTEGER) AS rank,
       product_code, product_name, total_quantity_sold
FROM ({PRODUCT_FEATURES_SQL}) f ORDER BY total_quantity_sold DESC, product_code LIMIT 15
"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, product_code) AS INTEGER) AS rank,
       product_code, product_name, total_quantity_sold, total_revenue, transaction_count
FROM ({PRODUCT_FEATURES_SQL}) f ORDER BY total_revenue DESC, product_code LIMIT 15
"""

STATION_DAYS_SQL = f"""
SELECT station, CAST(transaction_datetime AS DATE) AS sale_date, count(DISTINCT transaction_uid) AS receipts,
       count(*) AS lines, sum(quantity) AS quantity, sum(line_total) AS revenue,
       coalesce(sum(line_discount), 0) AS discount
FROM ({CLEAN_LINES_SQL}) c GROUP BY 1, 2
"""

PRODUCT_DAYS_SQL = f"""
SELECT product_code, CAST(transaction_datetime AS DATE) AS sale_date, count(*) AS lines,
       count(DISTINCT transaction_uid) AS receipts, sum(quantity) AS quantity, sum(line_total) AS revenue,
       isodow(CAST(transaction_datetime AS DATE)) >= 6 AS weekend
FROM ({CLEAN_LINES_SQL}) c GROUP BY 1, 2
"""

PRODUCT_MONTHS_SQL = f"""
SELECT product_code, CAST(date_trunc('month', transaction_datetime) AS DATE) AS month,
       sum(quantity) AS quantity, sum(line_total) AS revenue
FROM ({CLEAN_LINES_SQL}) c GROUP BY 1, 2
"""

_FEATURES = [
    "total_quantity_sold",
    "total_revenue",
    "transaction_count",
    "average_price",
    "average_quantity_per_transaction",
    "revenue_per_transaction",
    "active_days",
    "monthly_cv",
]

FEATURE_CHECKS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS feature, count(*) FILTER (WHERE {c} IS NULL) AS nulls,
       count(*) FILTER (WHERE isnan(CAST({c} AS DOUBLE))) AS nans,
       count(*) FILTER (WHERE isinf(CAST({c} AS DOUBLE))) AS infinities,
       count(*) FILTER (WHERE isfinite(CAST({c} AS DOUBLE)) AND {c} < 0) AS negatives,
       count(*) FILTER (WHERE {c} IS NULL OR isnan(CAST({c} AS DOUBLE)) OR isinf(CAST({c} AS DOUBLE))
                          OR (isfinite(CAST({c} AS DOUBLE)) AND {c} < 0)) = 0 AS valid
FROM feature_exports"""
    for c in _FEATURES
)

FEATURE_PAIR_CORRELATION_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS feature_a, '{b}' AS feature_b,
       CASE WHEN stddev_pop({a}) > 0 AND stddev_pop({b}) > 0
            THEN covar_pop({a}, {b}) / (stddev_pop({a}) * stddev_pop({b})) END AS r
FROM feature_exports"""
    for a in _FEATURES
    for b in _FEATURES
)

_LOGGED = ", ".join(f"ln(1 + CAST({c} AS DOUBLE)) AS {c}" for c in _FEATURES)
_STATS = ", ".join(
    f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}, max({c}) = min({c}) AS k_{c}" for c in _FEATURES
)
_Z = ", ".join(f"CASE WHEN k_{c} THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END" for c in _FEATURES)

SCALED_FEATURES_SQL = f"""
WITH l AS (SELECT product_code, {_LOGGED} FROM feature_exports),
s AS (SELECT {_STATS} FROM l)
SELECT product_code, [{_Z}] AS scaled FROM l, s
"""

SCALED_BOX_STATS_SQL = f"""
WITH z AS (SELECT unnest(scaled) AS value, unnest({[c for c in _FEATURES]}) AS feature FROM ({SCALED_FEATURES_SQL}) t),
q AS (SELECT feature, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM z GROUP BY feature)
SELECT feature, q1, median, q3, q3 - q1 AS iqr,
       min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1)) AS outliers_low,
       count(*) FILTER (WHERE value > q3 + 1.5 * (q3 - q1)) AS outliers_high
FROM z JOIN q USING (feature) GROUP BY feature, q1, median, q3
"""

FEATURE_STAGE_SQL = """
SELECT product_code, product_name, total_quantity_sold, total_revenue, transaction_count, average_price,
       average_quantity_per_transaction, revenue_per_transaction, active_days, monthly_cv, discount_frequency,
       average_discount, sales_frequency_per_day, recency_days, weekend_ratio, is_excise
FROM feature_exports ORDER BY total_revenue DESC, product_code
"""

LATE_DELIVERIES_SQL = r"""
WITH logs AS (
  SELECT path, regexp_extract(path, '[^/]*$') AS source_file, modification_time,
         row_number() OVER (PARTITION BY path ORDER BY modification_time DESC, octet_length(content) DESC, content DESC) AS rn
  FROM receipt_files WHERE regexp_extract(path, '[^/]*$') LIKE '%.TXT'),
dated AS (
  SELECT path, source_file, try_strptime(regexp_extract(source_file, '^[^-]*-([0-9]{8})', 1), '%Y%m%d')::DATE AS file_date,
         CAST(timezone('UTC', modification_time) AS DATE) AS delivered_date
  FROM logs WHERE rn = 1)
SELECT path, source_file, file_date, delivered_date, CAST(date_diff('day', file_date, delivered_date) AS INTEGER) AS days_late
FROM dated WHERE date_diff('day', file_date, delivered_date) >= 1
"""

_DESCRIBED_TEXT = ["source_file", "station", "transaction_id", "transaction_uid", "product_code", "product_name", "is_excise"]
_DESCRIBED_NUMBERS = ["transaction_datetime", "quantity", "unit_price", "line_total", "line_discount"]


def _described_value(c: str) -> str:
    if c == "transaction_datetime":
        return "epoch(transaction_datetime)"
    return f"CAST({c} AS DOUBLE)"


COLUMN_DESCRIPTION_SQL = f"""
WITH c AS ({CLEAN_LINES_SQL}),
t AS ({" UNION ALL ".join(f"SELECT '{x}' AS column_name, CAST({x} AS VARCHAR) AS value FROM c" for x in _DESCRIBED_TEXT)}),
tc AS (SELECT column_name, value, count(*) AS n FROM t WHERE value IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS rn FROM tc),
texts AS (
  SELECT column_name, sum(n) AS count, count(*) AS distinct_values,
         max(CASE WHEN rn = 1 THEN value END) AS top, max(CASE WHEN rn = 1 THEN n END) AS freq
  FROM ranked GROUP BY column_name),
v AS ({" UNION ALL ".join(f"SELECT '{x}' AS column_name, {_described_value(x)} AS value FROM c" for x in _DESCRIBED_NUMBERS)})
SELECT column_name, count, distinct_values, top, freq,
       NULL::DOUBLE AS mean, NULL::DOUBLE AS min, NULL::DOUBLE AS p25, NULL::DOUBLE AS p50, NULL::DOUBLE AS p75,
       NULL::DOUBLE AS max, NULL::DOUBLE AS std
FROM texts
UNION ALL
SELECT column_name, count(value), NULL, NULL, NULL, avg(value), min(value), quantile_cont(value, 0.25),
       quantile_cont(value, 0.5), quantile_cont(value, 0.75), max(value),
       CASE WHEN column_name = 'transaction_datetime' THEN NULL ELSE stddev_samp(value) END
FROM v GROUP BY column_name
"""

CURRENT_LOG_FILES_SQL = r"""
SELECT source_file, CASE WHEN position('-' IN stem) > 0 THEN substr(stem, 1, position('-' IN stem) - 1) ELSE stem END
         AS station, path, content
FROM (
  SELECT path, content, regexp_extract(path, '[^/]*$') AS source_file,
         regexp_replace(regexp_extract(path, '[^/]*$'), '(.)\.[^.]*$', '\1') AS stem,
         row_number() OVER (PARTITION BY path ORDER BY modification_time DESC, octet_length(content) DESC, content DESC) AS rn
  FROM receipt_files WHERE regexp_extract(path, '[^/]*$') LIKE '%.TXT') t
WHERE rn = 1
"""

PRODUCT_PAIRS_SQL = f"""
WITH clean AS ({CLEAN_LINES_SQL}),
     held AS (SELECT DISTINCT transaction_uid, product_code FROM clean),
     sold AS (SELECT product_code, count(*) AS n FROM held GROUP BY ALL),
     named AS (SELECT product_code, product_name, count(*) AS n FROM clean GROUP BY ALL),
     names AS (SELECT product_code, first(product_name ORDER BY n DESC, product_name) AS name FROM named GROUP BY ALL),
     pairs AS (SELECT a.product_code AS product_a, b.product_code AS product_b, count(*) AS n
               FROM held a JOIN held b ON a.transaction_uid = b.transaction_uid AND a.product_code < b.product_code GROUP BY ALL)
SELECT product_a, product_b, na.name AS name_a, nb.name AS name_b, p.n AS receipts_together,
       p.n / sa.n AS share_of_a, p.n / sb.n AS share_of_b,
       p.n * (SELECT count(DISTINCT transaction_uid) FROM clean)::DOUBLE / (sa.n::DOUBLE * sb.n) AS lift
FROM pairs p JOIN sold sa ON sa.product_code = product_a JOIN sold sb ON sb.product_code = product_b
JOIN names na ON na.product_code = product_a JOIN names nb ON nb.product_code = product_b
"""

PROMOTION_EFFECT_SQL = f"""
WITH clean AS ({CLEAN_LINES_SQL}),
     held AS (SELECT transaction_uid, product_code, sum(quantity) AS q, sum(line_total) AS t, sum(coalesce(line_discount, 0)) AS d,
                     bool_or(coalesce(line_discount, 0) > 0) AS promoted FROM clean GROUP BY ALL),
     receipts AS (SELECT transaction_uid, sum(line_total) AS whole FROM clean GROUP BY ALL),
     named AS (SELECT product_code, product_name, count(*) AS n FROM clean GROUP BY ALL),
     names AS (SELECT product_code, first(product_name ORDER BY n DESC, product_name) AS product_name FROM named GROUP BY ALL)
SELECT product_code, any_value(product_name) AS product_name,
       count(*) FILTER (promoted) AS promoted_receipts, count(*) FILTER (NOT promoted) AS plain_receipts,
       avg(q) FILTER (promoted) AS promoted_units, avg(q) FILTER (NOT promoted) AS plain_units,
       (sum(t) FILTER (promoted))::DOUBLE / nullif(sum(q) FILTER (promoted), 0) AS promoted_price,
       (sum(t) FILTER (NOT promoted))::DOUBLE / nullif(sum(q) FILTER (NOT promoted), 0) AS plain_price,
       avg(whole - t) FILTER (promoted) AS promoted_rest, avg(whole - t) FILTER (NOT promoted) AS plain_rest,
       sum(d)::DOUBLE AS total_discount
FROM held JOIN receipts USING (transaction_uid) JOIN names USING (product_code) GROUP BY product_code
"""
