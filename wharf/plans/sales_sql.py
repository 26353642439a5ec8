"""Expected-result SQL (DuckDB dialect) for the sales jobs, over the raw ``salesdata`` table.

Each constant states in plain SQL what one job in ``sales_jobs`` returns; the
tests run both and compare.  The typed-sales subquery is built from the same
rules as ``wharf.operators.conform``: trim, blank to null, one pair of single
quotes off ids, strict integers, three date formats.
"""

from __future__ import annotations

SALES_COLUMNS = [
    "category", "subcategory", "product_family", "key_product", "sku",
    "description", "grade", "country_id", "cost_currency", "cost_per_device",
    "sales_date", "sold_currency", "price_sold_per_device", "status",
    "customer_id", "quantity", "sales_order_id", "serial", "bin_id",
]
BIGINTS = {"country_id", "cost_per_device", "price_sold_per_device", "customer_id", "quantity", "sales_order_id", "serial"}


def _cell(c: str) -> str:
    return f"nullif(trim({c}), '')"


def _typed(c: str) -> str:
    t = _cell(c)
    if c in BIGINTS:
        u = f"regexp_replace({t}, '^''(.*)''$', '\\1', 's')"
        return f"CASE WHEN regexp_matches({u}, '^-?[0-9]+$') THEN TRY_CAST({u} AS BIGINT) END"
    if c == "sales_date":
        return (
            f"CASE WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) "
            f"WHEN regexp_matches({t}, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$') THEN CAST(try_strptime({t}, '%d/%m/%Y') AS DATE) "
            f"WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$') "
            f"THEN CAST(try_strptime({t}, '%Y-%m-%d %H:%M:%S') AS DATE) END"
        )
    if c in ("cost_currency", "sold_currency"):
        return f"upper({t})"
    if c == "status":
        return f"lower({t})"
    return t


CONFORMED_SALES = (
    "SELECT source_file, line_no, file_time, "
    + ", ".join(f"{_typed(c)} AS {c}" for c in SALES_COLUMNS)
    + " FROM salesdata"
)

CURRENT_DEVICE_LINES = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY sales_order_id, serial
                               ORDER BY file_time DESC, source_file DESC, line_no DESC) AS rn
  FROM ({CONFORMED_SALES}) c
  WHERE sales_order_id IS NOT NULL AND serial IS NOT NULL) x
WHERE rn = 1
"""

UPSERTED_SALES = f"""
SELECT sales_order_id, serial, status, sku, customer_id, quantity, price_sold_per_device,
       sold_currency, sales_date, source_file, file_time
FROM ({CURRENT_DEVICE_LINES}) cur
"""

PENDING_BIN_STOCK = f"""
SELECT bin_id, count(*) AS lines, sum(quantity) AS devices
FROM ({CURRENT_DEVICE_LINES}) cur WHERE status = 'pending' AND bin_id IS NOT NULL GROUP BY bin_id
"""

ORDER_TOTALS = f"""
SELECT sales_order_id, count(*) AS lines, sum(quantity) AS devices,
       sum(quantity * price_sold_per_device) AS amount, count(DISTINCT sold_currency) AS currencies,
       array_to_string(list_sort(list_distinct(list(status))), ',') AS status_mix
FROM ({CURRENT_DEVICE_LINES}) cur GROUP BY sales_order_id
"""

RETURN_RATE_BY_SKU = f"""
SELECT sku, count(*) AS lines, count(*) FILTER (WHERE status = 'returned') AS returned,
       count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
       count(*) FILTER (WHERE status = 'returned') / count(*) AS return_rate
FROM ({CURRENT_DEVICE_LINES}) cur WHERE sku IS NOT NULL GROUP BY sku
"""

REVENUE_CUBE = f"""
SELECT lower(category) AS category, grade, sold_currency,
       CAST(grouping(lower(category)) + grouping(grade) + grouping(sold_currency) AS INTEGER) AS level,
       sum(quantity) AS devices, count(*) AS lines
FROM ({CURRENT_DEVICE_LINES}) cur WHERE status = 'sold'
GROUP BY CUBE (lower(category), grade, sold_currency)
"""

DEVICE_STATUS_HISTORY = f"""
WITH v AS (
  SELECT sales_order_id, serial, status, file_time, source_file, line_no,
         lag(status) OVER w AS prev_status, row_number() OVER w AS rn
  FROM ({CONFORMED_SALES}) c
  WHERE sales_order_id IS NOT NULL AND serial IS NOT NULL
  WINDOW w AS (PARTITION BY sales_order_id, serial ORDER BY file_time, source_file, line_no)
), p AS (
  SELECT * FROM v WHERE rn = 1 OR prev_status IS DISTINCT FROM status
)
SELECT sales_order_id, serial, file_time AS valid_from,
       lead(file_time) OVER w2 AS valid_to, status, lead(file_time) OVER w2 IS NULL AS is_current
FROM p WINDOW w2 AS (PARTITION BY sales_order_id, serial ORDER BY file_time, source_file, line_no)
"""

STATUS_TRANSITIONS = f"""
WITH v AS (
  SELECT sales_order_id, serial, status, file_time, source_file, line_no,
         lag(status) OVER w AS prev_status, row_number() OVER w AS rn
  FROM ({CONFORMED_SALES}) c
  WHERE sales_order_id IS NOT NULL AND serial IS NOT NULL
  WINDOW w AS (PARTITION BY sales_order_id, serial ORDER BY file_time, source_file, line_no)
), p AS (
  SELECT * FROM v WHERE rn = 1 OR prev_status IS DISTINCT FROM status
), t AS (
  SELECT sales_order_id, serial, lag(status) OVER w2 AS from_status, status AS to_status, row_number() OVER w2 AS prn
  FROM p WINDOW w2 AS (PARTITION BY sales_order_id, serial ORDER BY file_time, source_file, line_no)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT (sales_order_id, serial)) AS lines
FROM t WHERE prn > 1 GROUP BY 1, 2
"""

HOT_KEY_SHARE = f"""
SELECT customer_id, count(*) AS rows, count(*) / (SELECT count(*) FROM salesdata) AS share
FROM ({CONFORMED_SALES}) c GROUP BY customer_id
HAVING count(*) / (SELECT count(*) FROM salesdata) >= 0.01
"""

SKU_DIMENSION = f"""
WITH c AS (SELECT * FROM ({CONFORMED_SALES}) x WHERE sku IS NOT NULL),
l AS (
  SELECT sku, 'category' AS attr, category AS value FROM c UNION ALL
  SELECT sku, 'subcategory', subcategory FROM c UNION ALL
  SELECT sku, 'product_family', product_family FROM c UNION ALL
  SELECT sku, 'key_product', key_product FROM c
), n AS (SELECT sku, attr, value, count(*) AS n FROM l WHERE value IS NOT NULL GROUP BY ALL),
b AS (SELECT sku, attr, value FROM (
  SELECT *, row_number() OVER (PARTITION BY sku, attr ORDER BY n DESC, value) AS rn FROM n) WHERE rn = 1)
SELECT t.sku,
  (SELECT value FROM b WHERE b.sku = t.sku AND attr = 'category') AS category,
  (SELECT value FROM b WHERE b.sku = t.sku AND attr = 'subcategory') AS subcategory,
  (SELECT value FROM b WHERE b.sku = t.sku AND attr = 'product_family') AS product_family,
  (SELECT value FROM b WHERE b.sku = t.sku AND attr = 'key_product') AS key_product,
  t.rows, t.variants
FROM (SELECT sku, count(*) AS rows, count(DISTINCT category) AS variants FROM c GROUP BY sku) t
"""

LATE_ARRIVALS = f"""
SELECT date_trunc('month', sales_date)::DATE AS sale_month, count(*) AS rows,
       count(*) FILTER (WHERE date_diff('day', sales_date, CAST(file_time AS DATE)) > 45) AS late_rows,
       CAST(max(date_diff('day', sales_date, CAST(file_time AS DATE))) AS INTEGER) AS max_lag_days
FROM ({CONFORMED_SALES}) c WHERE sales_date IS NOT NULL GROUP BY 1
"""

SALES_PATH_PARTITIONS = """
SELECT nullif(regexp_extract(source_file, '^landing/salesdata/(.*)/[^/]*$', 1), '') AS partition_0,
       count(*) AS records, count(DISTINCT source_file) AS files
FROM salesdata GROUP BY 1
"""

NULL_PROFILE = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS raw_nulls, "
    f"count(*) FILTER (WHERE {_typed(c)} IS NULL) AS typed_nulls, "
    f"count(*) FILTER (WHERE {_typed(c)} IS NULL) - count(*) FILTER (WHERE {c} IS NULL) AS lost FROM salesdata"
    for c in SALES_COLUMNS
)

SALES_DATE_FORMATS = f"""
WITH f AS (
  SELECT CASE WHEN {_cell('sales_date')} IS NULL THEN 'null'
              WHEN regexp_matches(trim(sales_date), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') AND try_strptime(trim(sales_date), '%Y-%m-%d') IS NOT NULL THEN 'yyyy-MM-dd'
              WHEN regexp_matches(trim(sales_date), '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$') AND try_strptime(trim(sales_date), '%d/%m/%Y') IS NOT NULL THEN 'dd/MM/yyyy'
              WHEN regexp_matches(trim(sales_date), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$') AND try_strptime(trim(sales_date), '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN 'yyyy-MM-dd HH:mm:ss'
              ELSE 'invalid' END AS format,
         {_typed('sales_date')} AS d
  FROM salesdata)
SELECT format, count(*) AS rows, count(DISTINCT d) AS distinct_dates FROM f GROUP BY format
"""

_ALL = ", ".join(SALES_COLUMNS)

EXACT_DUPLICATE_RECORDS = f"""
SELECT sales_order_id, serial, count(*) AS copies, count(DISTINCT source_file) AS files
FROM salesdata GROUP BY {_ALL} HAVING count(*) > 1
"""

_EQ = " AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in SALES_COLUMNS)

DUPLICATE_FILES = f"""
WITH f AS (SELECT source_file, count(*) AS rows, min(file_time) AS file_time FROM salesdata GROUP BY 1),
pairs AS (
  SELECT fa.source_file AS copy_file, fb.source_file AS original_file, fa.rows
  FROM f fa JOIN f fb ON fa.rows = fb.rows AND fa.source_file <> fb.source_file
  WHERE (SELECT count(*) FROM salesdata a JOIN salesdata b ON a.line_no = b.line_no AND {_EQ}
         WHERE a.source_file = fa.source_file AND b.source_file = fb.source_file) = fa.rows
), ranked AS (
  SELECT p.*, row_number() OVER (PARTITION BY copy_file ORDER BY fo.file_time, fo.source_file) AS rn,
         (fo.file_time, fo.source_file) < (fc.file_time, fc.source_file) AS earlier
  FROM pairs p JOIN f fo ON fo.source_file = p.original_file JOIN f fc ON fc.source_file = p.copy_file
)
SELECT copy_file, original_file, rows FROM ranked WHERE rn = 1 AND earlier
"""

_TYPE_OF = (
    "CASE WHEN count({c}) = 0 THEN 'string' "
    "WHEN count(*) FILTER (WHERE {c} IS NOT NULL AND NOT (regexp_matches({c}, '^[+-]?[0-9]+$') AND TRY_CAST({c} AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint' "
    "WHEN count(*) FILTER (WHERE {c} IS NOT NULL AND NOT regexp_matches({c}, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$')) = 0 THEN 'double' "
    "ELSE 'string' END"
)

INFERRED_SALES_SCHEMA = " UNION ALL ".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS column_name, {_TYPE_OF.format(c=c)} AS data_type FROM salesdata"
    for i, c in enumerate(SALES_COLUMNS)
)

SALES_SCHEMA_FROM_DATA = " UNION ALL ".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS column_name, {_TYPE_OF.format(c=c)} AS data_type, "
    f"CAST(coalesce(max(length({c})), 0) AS INTEGER) AS max_chars, "
    f"CASE WHEN {_TYPE_OF.format(c=c)} = 'string' THEN CAST(256 * pow(2, greatest(0, ceil(log2(greatest(coalesce(max(length({c})), 0), 1) / 256)))) AS INTEGER) END AS width "
    f"FROM salesdata"
    for i, c in enumerate(SALES_COLUMNS)
)

SALES_WIDTH_VIOLATIONS = f"""
WITH c AS ({CONFORMED_SALES}),
d AS (SELECT column_name, max_chars FROM target_columns WHERE table_name = 'salesdata' AND declared_type = 'VARCHAR'),
v AS (""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, length(CAST({c} AS VARCHAR)) AS n FROM c" for c in SALES_COLUMNS if c not in BIGINTS
) + """)
SELECT v.column_name, count(*) FILTER (WHERE n > d.max_chars) AS too_long, CAST(max(n) AS INTEGER) AS longest
FROM v JOIN d ON v.column_name = d.column_name GROUP BY v.column_name HAVING count(*) FILTER (WHERE n > d.max_chars) > 0
"""


# Every failing check of a raw row, then the first by declared position (a date
# check comes before the width check of the same column).
_FAILED_CHECKS = " UNION ALL ".join(
    [f"SELECT source_file, line_no, '{c}' AS column_name, 'not_integer' AS reason, 0 AS k FROM salesdata "
     f"WHERE {c} IS NOT NULL AND ({_typed(c)}) IS NULL" for c in SALES_COLUMNS if c in BIGINTS]
    + [f"SELECT source_file, line_no, 'sales_date', 'bad_date', 0 FROM salesdata "
       f"WHERE sales_date IS NOT NULL AND ({_typed('sales_date')}) IS NULL"]
    + [f"SELECT source_file, line_no, '{c}', 'too_long', 1 FROM salesdata, "
       f"(SELECT max_chars FROM target_columns WHERE table_name = 'salesdata' AND column_name = '{c}' "
       f"AND declared_type = 'VARCHAR') w WHERE length(trim({c})) > w.max_chars" for c in SALES_COLUMNS if c not in BIGINTS]
)

QUARANTINED_SALES = f"""
WITH f AS ({_FAILED_CHECKS}),
p AS (SELECT DISTINCT column_name, position FROM target_columns WHERE table_name = 'salesdata'),
r AS (SELECT f.*, row_number() OVER (PARTITION BY source_file, line_no ORDER BY p.position, f.k) AS rn
      FROM f JOIN p USING (column_name))
SELECT source_file, line_no, column_name, reason FROM r WHERE rn = 1
"""

CUSTOMER_RETENTION = f"""
WITH l AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', sales_date) AS DATE) AS month FROM ({CURRENT_DEVICE_LINES})
           WHERE status = 'sold' AND customer_id IS NOT NULL AND sales_date IS NOT NULL),
c AS (SELECT customer_id, min(month) AS cohort FROM l GROUP BY customer_id),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort),
g AS (SELECT cohort, cohort_size, CAST(unnest(generate_series(cohort, (SELECT max(month) FROM l), INTERVAL 1 MONTH)) AS DATE) AS month FROM s),
b AS (SELECT cohort, month, count(*) AS customers FROM l JOIN c USING (customer_id) GROUP BY cohort, month)
SELECT g.cohort, g.month, cohort_size, coalesce(customers, 0) AS customers, coalesce(customers, 0) / cohort_size AS retention
FROM g LEFT JOIN b ON b.cohort = g.cohort AND b.month = g.month
"""

ORACLES: dict[str, str] = {
    "conform_salesdata": CONFORMED_SALES,
    "sales_upsert": UPSERTED_SALES,
    "bin_stock": PENDING_BIN_STOCK,
    "order_totals": ORDER_TOTALS,
    "return_rate_by_sku": RETURN_RATE_BY_SKU,
    "revenue_cube": REVENUE_CUBE,
    "device_status_history": DEVICE_STATUS_HISTORY,
    "status_transitions": STATUS_TRANSITIONS,
    "hot_key_share": HOT_KEY_SHARE,
    "sku_dimension": SKU_DIMENSION,
    "late_arrivals": LATE_ARRIVALS,
    "path_partitions": SALES_PATH_PARTITIONS,
    "null_profile": NULL_PROFILE,
    "sales_date_formats": SALES_DATE_FORMATS,
    "exact_duplicate_records": EXACT_DUPLICATE_RECORDS,
    "duplicate_files": DUPLICATE_FILES,
    "infer_schema": INFERRED_SALES_SCHEMA,
    "schema_from_catalog": SALES_SCHEMA_FROM_DATA,
    "width_violations": SALES_WIDTH_VIOLATIONS,
    "quarantine_rejects": QUARANTINED_SALES,
    "customer_retention": CUSTOMER_RETENTION,
}
