"""The rules of each job restated as DuckDB SQL over the input tables.

These statements are an independent second implementation, used by the test
suite to check the Spark jobs: each constant is one SELECT over views named
after the input tables (``txn_feed``, ``txn_landed``, ``column_rules``,
``load_runs``, ...). They are written for clarity, not speed, and hard-code
the transaction spec (the reshaped spec for the reshaped batch).

DuckDB differs from Spark in ways the statements work around: regex
replacement needs the 'g' flag, casts of '1.5' to integers round, decimal
division yields a double (the mean is computed in integer micro-units), and
integer sums are HUGEINT (cast back to BIGINT).
"""

from __future__ import annotations

NA_TOKENS_SQL = (
    "'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', "
    "'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'"
)
COLS = ["transaction_id", "customer_id", "transaction_date", "product_id", "product_name", "quantity", "price", "tax"]
SPEC = [
    ("transaction_id", "integer"),
    ("customer_id", "integer"),
    ("transaction_date", "date"),
    ("product_id", "integer"),
    ("product_name", "string"),
    ("quantity", "integer"),
    ("price", "decimal"),
    ("tax", "decimal"),
]
RESHAPED_SPEC = [
    ("transaction_id", "integer"),
    ("customer_id", "integer"),
    ("transaction_date", "date"),
    ("product_id", "integer"),
    ("product_name", "string"),
    ("quantity", "integer"),
    ("price", "decimal"),
    ("currency", "text"),
]
FACT_COLS = ["transaction_id", "customer_id", "product_id", "transaction_date", "quantity", "price", "tax"]


def _norm(c: str) -> str:
    return f"CASE WHEN {c} IN ({NA_TOKENS_SQL}) THEN NULL ELSE {c} END AS {c}"


def _normalized(table: str, cols: list[str], extra: list[str] = ()) -> str:
    return f"SELECT {', '.join([_norm(c) for c in cols] + list(extra))} FROM {table}"


def _clean_int(t: str) -> str:
    u = f"regexp_replace({t}, '\\.0$', '')"
    return (
        f"(CASE WHEN regexp_full_match({u}, '-?[0-9]+') AND TRY_CAST({u} AS HUGEINT) BETWEEN -2147483648 AND 2147483647 "
        f"THEN CAST({u} AS HUGEINT)::INTEGER END)"
    )


def _clean_dec(t: str) -> str:
    r = f"ROUND(TRY_CAST({t} AS DECIMAL(38,10)), 6)"
    return (
        f"(CASE WHEN regexp_full_match({t}, '-?([0-9]+\\.?[0-9]*|\\.[0-9]+)') AND abs({r}) < 1000000000000 "
        f"THEN {r}::DECIMAL(18,6) END)"
    )


def _clean_date(t: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({t}, '%Y-%m-%d')::DATE "
        f"WHEN regexp_full_match({t}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') THEN try_strptime({t}, '%d-%m-%Y')::DATE "
        f"WHEN regexp_full_match({t}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN try_strptime({t}, '%d/%m/%Y')::DATE END)"
    )


def _present(c: str) -> str:
    return f"coalesce(trim({c}, ' ') <> '', false)"


def _strip(c: str, tag: str) -> str:
    chars = "[^0-9/: \\-]" if tag == "date" else "[^0-9.\\-]"
    return f"regexp_replace({c}, '{chars}', '', 'g')"


DATE_SHAPES_SQL = ("[0-9]{4}-[0-9]{2}-[0-9]{2}", "[0-9]{4}/[0-9]{2}/[0-9]{2}", "[0-9]{2}-[0-9]{2}-[0-9]{4}", "[0-9]{2}/[0-9]{2}/[0-9]{4}")


def _date_shape(c: str, t: str) -> str:
    shapes = " OR ".join(f"regexp_full_match({t}, '{p}')" for p in DATE_SHAPES_SQL)
    return f"({_present(c)} AND coalesce({shapes}, false))"


def _ok(c: str, tag: str, raw: str | None = None) -> str:
    t, v = f"t_{c}", f"c_{c}"
    raw = raw or c
    if tag == "integer":
        return f"({_present(raw)} AND coalesce(regexp_full_match({t}, '-?[0-9]+(\\.0)?'), false) AND {v} IS NOT NULL)"
    if tag == "decimal":
        return f"({_present(raw)} AND coalesce(regexp_full_match({t}, '-?[0-9]+(\\.[0-9]+)?'), false) AND {v} IS NOT NULL)"
    slash = f"regexp_full_match({t}, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}')"
    return f"({_date_shape(raw, t)} AND ({v} IS NOT NULL OR coalesce({slash}, false)))"


def _flagged(src: str, spec=SPEC, text=None) -> str:
    """Rows of ``src`` with t_<c> (stripped), c_<c> (cleaned), ok_<c> and is_valid."""
    text = text or {}
    checked = [(c, t) for c, t in spec if t in ("integer", "decimal", "date")]
    strips = ", ".join(f"{_strip(text.get(c, c), t)} AS t_{c}" for c, t in checked)
    cleans = ", ".join(
        f"{ {'integer': _clean_int, 'decimal': _clean_dec, 'date': _clean_date}[t](f't_{c}')} AS c_{c}" for c, t in checked
    )
    oks = ", ".join(f"{_ok(c, t, text.get(c, c))} AS ok_{c}" for c, t in checked)
    valid = " AND ".join(f"ok_{c}" for c, _ in checked)
    return (
        f"SELECT *, ({valid}) AS is_valid FROM (SELECT *, {oks} FROM "
        f"(SELECT *, {cleans} FROM (SELECT *, {strips} FROM {src})))"
    )


def _cleaned_cols(spec=SPEC) -> str:
    return ", ".join(f"c_{c} AS {c}" if t in ("integer", "decimal", "date") else c for c, t in spec)


def _null_safe(a: str, b: str, cols: list[str]) -> str:
    return " AND ".join(f"{a}.{c} IS NOT DISTINCT FROM {b}.{c}" for c in cols)


_EIGHT = ", ".join(COLS)

# The shared chain: normalized tables, rows appended to bronze, silver and facts before/after.
STATE_CTES = f"""
landed_n AS ({_normalized('txn_landed', COLS)}),
feed_n AS ({_normalized('txn_feed', COLS, ['src_file'])}),
bronze_added AS (
  SELECT {_EIGHT} FROM feed_n f
  WHERE f.transaction_id IS NOT NULL
    AND f.transaction_id NOT IN (SELECT transaction_id FROM landed_n WHERE transaction_id IS NOT NULL)
  UNION ALL
  SELECT {_EIGHT} FROM feed_n f
  WHERE f.transaction_id IS NULL
    AND NOT EXISTS (SELECT 1 FROM landed_n l WHERE l.transaction_id IS NULL AND {_null_safe('l', 'f', COLS[1:])})
),
bronze_after AS (SELECT * FROM landed_n UNION ALL SELECT * FROM bronze_added),
landed_f AS ({_flagged('landed_n')}),
added_f AS ({_flagged('bronze_added')}),
silver_before AS (SELECT {_cleaned_cols()} FROM landed_f WHERE is_valid),
silver_added AS (
  SELECT {_cleaned_cols()} FROM added_f
  WHERE is_valid AND c_transaction_id NOT IN (SELECT transaction_id FROM silver_before)
),
silver_after AS (SELECT * FROM silver_before UNION ALL SELECT * FROM silver_added),
facts_before AS (SELECT {', '.join(FACT_COLS)} FROM silver_before),
facts_added AS (SELECT {', '.join(FACT_COLS)} FROM silver_added),
facts_after AS (SELECT * FROM facts_before UNION ALL SELECT * FROM facts_added)
"""


def _with(body: str) -> str:
    return f"WITH {STATE_CTES}\n{body}"


def _insights(facts: str) -> str:
    return f"""
SELECT t.customer_id, t.total_spent, t.total_items, t.total_transactions,
       f.product_id AS favorite_product_id, f.qty AS favorite_product_quantity
FROM (SELECT customer_id, CAST(SUM(price) AS DECIMAL(28,6)) AS total_spent, CAST(SUM(quantity) AS BIGINT) AS total_items,
             COUNT(DISTINCT transaction_id) AS total_transactions
      FROM {facts} GROUP BY customer_id) t
LEFT JOIN (SELECT customer_id, product_id, qty FROM (
             SELECT customer_id, product_id, qty,
                    ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY qty DESC, product_id ASC) AS rn
             FROM (SELECT customer_id, product_id, CAST(SUM(quantity) AS BIGINT) AS qty FROM {facts} GROUP BY 1, 2))
           WHERE rn = 1) f
ON t.customer_id = f.customer_id"""


def _mean_2dp(col: str) -> str:
    micros = f"CAST(SUM({col}) * 1000000 AS HUGEINT)"
    n = f"COUNT({col})"
    cents = f"((2 * abs({micros}) + {n} * 10000) // (2 * {n} * 10000))"
    return f"CAST(CAST(sign({micros}) * {cents} AS DECIMAL(19,0)) * 0.01 AS DECIMAL(19,2))"


def _monthly(facts: str) -> str:
    return f"""
SELECT customer_id, CAST(year(transaction_date) AS INTEGER) AS transaction_year,
       CAST(month(transaction_date) AS INTEGER) AS transaction_month,
       CAST(SUM(price) AS DECIMAL(28,6)) AS total_spent, CAST(SUM(quantity) AS BIGINT) AS total_items,
       {_mean_2dp('price')} AS avg_spent_per_transaction,
       COUNT(DISTINCT transaction_id) AS total_transactions
FROM {facts} GROUP BY 1, 2, 3"""


NULL_TOKEN_NORMALIZE_SQL = _normalized("txn_feed", COLS, ["src_file"])

ROUTE_ROWS_SQL = f"""
WITH feed_n AS ({_normalized('txn_feed', COLS, ['src_file'])})
SELECT {_EIGHT}, src_file, is_valid FROM ({_flagged('feed_n')})"""

CLEAN_BY_SPEC_SQL = f"""
WITH feed_n AS ({_normalized('txn_feed', COLS, ['src_file'])})
SELECT {_cleaned_cols()}, src_file FROM ({_flagged('feed_n')})"""

REJECTION_REASONS_SQL = f"""
WITH feed_n AS ({_normalized('txn_feed', COLS, ['src_file'])})
SELECT transaction_id, src_file,
       list_filter([{', '.join(f"CASE WHEN NOT ok_{c} THEN '{c}' END" for c, t in SPEC if t != 'string')}], lambda x: x IS NOT NULL)
         AS failed_columns
FROM ({_flagged('feed_n')}) WHERE NOT is_valid"""

VALIDATION_SUMMARY_BY_FILE_SQL = f"""
WITH feed_n AS ({_normalized('txn_feed', COLS, ['src_file'])})
SELECT src_file, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE is_valid) AS valid_rows,
       COUNT(*) FILTER (WHERE NOT is_valid) AS invalid_rows,
       {', '.join(f'COUNT(*) FILTER (WHERE NOT ok_{c}) AS {c}_failures' for c, t in SPEC if t != 'string')}
FROM ({_flagged('feed_n')}) GROUP BY src_file"""

STRIP_NON_NUMERIC_SQL = f"""
SELECT transaction_id, regexp_replace(transaction_id, '[^0-9]', '', 'g') AS digits_only
FROM ({_normalized('txn_feed', ['transaction_id'])})"""

SILVER_VALIDATED_SQL = _with("SELECT * FROM silver_before")

SILVER_QUARANTINE_SQL = _with(
    f"SELECT {_EIGHT}, false AS is_valid, TIMESTAMP '2025-01-01 00:00:00' AS error_timestamp FROM landed_f WHERE NOT is_valid"
)

BRONZE_INGEST_SQL = _with("SELECT * FROM bronze_added")

INGEST_AUDIT_SQL = _with(
    """SELECT (SELECT COUNT(*) FROM txn_feed) AS incoming_rows, (SELECT COUNT(*) FROM txn_landed) AS stored_rows,
       (SELECT COUNT(*) FROM bronze_added) AS new_rows, (SELECT COUNT(*) FROM bronze_added) = 0 AS skipped"""
)

SILVER_VALIDATED_INCREMENTAL_SQL = _with("SELECT * FROM silver_added")

FACTS_TRANSACTIONS_SQL = _with("SELECT * FROM facts_before")

FACTS_TRANSACTIONS_INCREMENTAL_SQL = _with("SELECT * FROM facts_added")

DIM_PRODUCT_SQL = _with("SELECT DISTINCT product_id, product_name FROM silver_before")

DIM_PRODUCT_INCREMENTAL_SQL = _with(
    """SELECT DISTINCT product_id, product_name FROM silver_after
WHERE product_id NOT IN (SELECT product_id FROM silver_before)"""
)

CUSTOMER_INSIGHTS_SQL = _with(_insights("facts_after"))

CUSTOMER_MONTHLY_TOTALS_SQL = _with(_monthly("facts_after"))

CUSTOMER_PRODUCT_QUANTITIES_SQL = _with(
    """SELECT customer_id, product_id, CAST(SUM(quantity) AS BIGINT) AS total_quantity, COUNT(*) AS fact_rows
FROM facts_after GROUP BY 1, 2"""
)

FAVOURITE_PRODUCT_TIES_SQL = _with(
    """SELECT customer_id, top_quantity, list_sort(list(product_id)) AS tied_products, MIN(product_id) AS chosen_product_id
FROM (SELECT customer_id, product_id, q, MAX(q) OVER (PARTITION BY customer_id) AS top_quantity
      FROM (SELECT customer_id, product_id, CAST(SUM(quantity) AS BIGINT) AS q FROM facts_after GROUP BY 1, 2))
WHERE q = top_quantity GROUP BY customer_id, top_quantity HAVING COUNT(*) >= 2"""
)

PRODUCT_MONTHLY_TOTALS_SQL = _with(
    """SELECT product_id, CAST(year(transaction_date) AS INTEGER) AS transaction_year,
       CAST(month(transaction_date) AS INTEGER) AS transaction_month,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity, CAST(SUM(price) AS DECIMAL(28,6)) AS total_spent,
       COUNT(DISTINCT customer_id) AS distinct_customers, COUNT(DISTINCT transaction_id) AS total_transactions
FROM facts_after GROUP BY 1, 2, 3"""
)

MONTHLY_TOTALS_ALL_CUSTOMERS_SQL = _with(
    """SELECT CAST(year(transaction_date) AS INTEGER) AS transaction_year,
       CAST(month(transaction_date) AS INTEGER) AS transaction_month,
       CAST(SUM(price) AS DECIMAL(28,6)) AS total_spent, CAST(SUM(tax) AS DECIMAL(28,6)) AS total_tax,
       CAST(SUM(quantity) AS BIGINT) AS total_items, COUNT(DISTINCT transaction_id) AS total_transactions,
       COUNT(DISTINCT customer_id) AS active_customers
FROM facts_after GROUP BY 1, 2"""
)

CUSTOMER_COHORT_RETENTION_SQL = _with(
    """SELECT CAST(year(c.cohort) AS INTEGER) AS cohort_year, CAST(month(c.cohort) AS INTEGER) AS cohort_month,
       CAST(date_diff('month', c.cohort, date_trunc('month', f.transaction_date)) AS INTEGER) AS months_since,
       ANY_VALUE(c.cohort_customers) AS cohort_customers, COUNT(DISTINCT f.customer_id) AS active_customers,
       CAST(SUM(f.price) AS DECIMAL(28,6)) AS total_spent
FROM facts_after f JOIN (
  SELECT customer_id, cohort, COUNT(*) OVER (PARTITION BY cohort) AS cohort_customers FROM (
    SELECT customer_id, date_trunc('month', MIN(transaction_date)) AS cohort
    FROM facts_after WHERE transaction_date IS NOT NULL GROUP BY customer_id)
) c USING (customer_id)
WHERE f.transaction_date IS NOT NULL GROUP BY 1, 2, 3"""
)

TOP_CUSTOMERS_BY_SPEND_SQL = _with(
    f"""SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_spent DESC, customer_id ASC) AS INTEGER) AS spend_rank,
       customer_id, total_spent
FROM ({_insights('facts_after')}) ORDER BY spend_rank LIMIT 100"""
)

TOP_PRODUCTS_PER_MONTH_SQL = _with(
    """SELECT * FROM (
  SELECT transaction_year, transaction_month,
         CAST(ROW_NUMBER() OVER (PARTITION BY transaction_year, transaction_month
                                 ORDER BY total_quantity DESC, product_id ASC) AS INTEGER) AS product_rank,
         product_id, total_quantity
  FROM (SELECT CAST(year(transaction_date) AS INTEGER) AS transaction_year,
               CAST(month(transaction_date) AS INTEGER) AS transaction_month,
               product_id, CAST(SUM(quantity) AS BIGINT) AS total_quantity
        FROM facts_after WHERE transaction_date IS NOT NULL GROUP BY 1, 2, 3))
WHERE product_rank <= 3"""
)

MONTHLY_LIFETIME_RECONCILIATION_SQL = _with(
    f"""SELECT i.customer_id, i.total_spent AS lifetime_spent, m.s AS monthly_spent_sum,
       i.total_items AS lifetime_items, m.n AS monthly_items_sum,
       coalesce(i.total_spent = m.s AND i.total_items = m.n, false) AS matches
FROM ({_insights('facts_after')}) i
LEFT JOIN (SELECT customer_id, CAST(SUM(total_spent) AS DECIMAL(38,6)) AS s, CAST(SUM(total_items) AS BIGINT) AS n
           FROM ({_monthly('facts_after')}) GROUP BY 1) m ON i.customer_id = m.customer_id"""
)

INSIGHTS_DELTA_SQL = _with(
    f"""SELECT a.customer_id, CASE WHEN b.customer_id IS NULL THEN 'new' ELSE 'changed' END AS status,
       b.total_spent AS total_spent_before, a.total_spent AS total_spent_after,
       b.favorite_product_id AS favorite_before, a.favorite_product_id AS favorite_after
FROM ({_insights('facts_after')}) a LEFT JOIN ({_insights('facts_before')}) b ON a.customer_id = b.customer_id
WHERE b.customer_id IS NULL OR a.total_spent IS DISTINCT FROM b.total_spent OR a.total_items IS DISTINCT FROM b.total_items
   OR a.total_transactions IS DISTINCT FROM b.total_transactions
   OR a.favorite_product_id IS DISTINCT FROM b.favorite_product_id
   OR a.favorite_product_quantity IS DISTINCT FROM b.favorite_product_quantity"""
)

LATE_ROW_MONTH_IMPACT_SQL = _with(
    f"""SELECT a.customer_id, a.transaction_year, a.transaction_month, b.total_spent AS spent_before,
       a.total_spent AS spent_after, b.total_transactions AS transactions_before, a.total_transactions AS transactions_after
FROM ({_monthly('facts_after')}) a LEFT JOIN ({_monthly('facts_before')}) b
  ON a.customer_id = b.customer_id AND a.transaction_year IS NOT DISTINCT FROM b.transaction_year
 AND a.transaction_month IS NOT DISTINCT FROM b.transaction_month
WHERE b.customer_id IS NULL OR a.total_spent <> b.total_spent OR a.total_transactions <> b.total_transactions"""
)

PRODUCT_NAME_VARIANTS_SQL = _with(
    """SELECT product_id, list_sort(list(product_name) FILTER (WHERE product_name IS NOT NULL)) AS names,
       bool_or(product_name IS NULL) AS has_null_name, CAST(SUM(n) AS BIGINT) AS rows
FROM (SELECT product_id, product_name, COUNT(*) AS n FROM silver_after GROUP BY 1, 2)
GROUP BY product_id HAVING COUNT(*) >= 2"""
)

_ERROR_ADDED = f"""SELECT a.* FROM added_f a WHERE NOT is_valid AND (
  (a.transaction_id IS NOT NULL AND a.transaction_id NOT IN
     (SELECT transaction_id FROM landed_f WHERE NOT is_valid AND transaction_id IS NOT NULL))
  OR (a.transaction_id IS NULL AND NOT EXISTS
     (SELECT 1 FROM landed_f l WHERE NOT l.is_valid AND l.transaction_id IS NULL AND {_null_safe('l', 'a', COLS[1:])})))"""

SILVER_QUARANTINE_INCREMENTAL_SQL = _with(
    f"SELECT {_EIGHT}, false AS is_valid, TIMESTAMP '2025-01-02 00:00:00' AS error_timestamp FROM ({_ERROR_ADDED})"
)

VALIDATION_PARTITION_COUNTS_SQL = _with(
    f"""SELECT (SELECT COUNT(*) FROM bronze_after) AS bronze_rows,
       (SELECT COUNT(*) FROM ({_flagged('bronze_after')}) WHERE is_valid) AS valid_rows,
       (SELECT COUNT(*) FROM ({_flagged('bronze_after')}) WHERE NOT is_valid) AS invalid_rows,
       (SELECT COUNT(*) FROM silver_after) AS silver_rows,
       (SELECT COUNT(*) FROM landed_f WHERE NOT is_valid) + (SELECT COUNT(*) FROM ({_ERROR_ADDED})) AS error_rows"""
)

FULL_REBUILD_FROM_BRONZE_SQL = _with(
    f"SELECT {_cleaned_cols()} FROM ({_flagged('bronze_after')}) WHERE is_valid"
)

def _long_values(cols: list[str]) -> str:
    """(column_name, raw_value) rows of both tables, normalized, one per value."""
    parts = []
    for table in ("txn_feed", "txn_landed"):
        for c in cols:
            parts.append(f"SELECT '{c}' AS column_name, {c} AS raw_value FROM ({_normalized(table, [c])})")
    return " UNION ALL ".join(parts)


INTEGER_VALUE_CHECKS_SQL = f"""
WITH v AS (SELECT column_name, raw_value, COUNT(*) AS occurrences
           FROM ({_long_values(['transaction_id', 'customer_id', 'product_id', 'quantity'])}) GROUP BY 1, 2),
s AS (SELECT *, {_strip('raw_value', 'integer')} AS t_raw_value FROM v),
c AS (SELECT *, {_clean_int('t_raw_value')} AS c_raw_value FROM s)
SELECT column_name, raw_value,
       {_present('raw_value')} AND coalesce(regexp_full_match(t_raw_value, '-?[0-9]+(\\.0)?'), false) AS shape_ok,
       c_raw_value AS cleaned, {_ok('raw_value', 'integer')} AS passes, occurrences
FROM c"""

DECIMAL_VALUE_CHECKS_SQL = f"""
WITH v AS (SELECT column_name, raw_value, COUNT(*) AS occurrences
           FROM ({_long_values(['price', 'tax'])}) GROUP BY 1, 2),
s AS (SELECT *, {_strip('raw_value', 'decimal')} AS t_raw_value FROM v),
c AS (SELECT *, {_clean_dec('t_raw_value')} AS c_raw_value FROM s)
SELECT column_name, raw_value,
       {_present('raw_value')} AND coalesce(regexp_full_match(t_raw_value, '-?[0-9]+(\\.[0-9]+)?'), false) AS shape_ok,
       c_raw_value AS cleaned, {_ok('raw_value', 'decimal')} AS passes, occurrences
FROM c"""

DATE_VALUE_CHECKS_SQL = f"""
WITH v AS (
  SELECT transaction_date AS raw_value, COUNT(*) AS occurrences FROM (
    SELECT transaction_date FROM ({_normalized('txn_feed', ['transaction_date'])})
    UNION ALL SELECT transaction_date FROM ({_normalized('txn_landed', ['transaction_date'])}))
  GROUP BY 1),
s AS (SELECT *, {_strip('raw_value', 'date')} AS t_raw_value FROM v),
c AS (SELECT *, {_clean_date('t_raw_value')} AS c_raw_value FROM s)
SELECT raw_value, {_date_shape('raw_value', 't_raw_value')} AS shape_ok, c_raw_value AS cleaned,
       {_ok('raw_value', 'date')} AS passes, occurrences
FROM c"""

DUPLICATE_FEED_ROWS_SQL = f"""
SELECT {_EIGHT}, src_file, COUNT(*) AS copies FROM txn_feed
GROUP BY ALL HAVING COUNT(*) >= 2"""

KEYLESS_ROWS_SQL = f"""
SELECT {', '.join(COLS[1:])},
       COUNT(*) FILTER (WHERE landed) AS in_landed, COUNT(*) FILTER (WHERE NOT landed) AS in_feed,
       COUNT(*) FILTER (WHERE landed) = 0 AS appended
FROM (SELECT *, false AS landed FROM ({_normalized('txn_feed', COLS)}) WHERE transaction_id IS NULL
      UNION ALL SELECT *, true AS landed FROM ({_normalized('txn_landed', COLS)}) WHERE transaction_id IS NULL)
GROUP BY {', '.join(COLS[1:])}"""

LATE_ARRIVALS_SQL = f"""
WITH feed_n AS ({_normalized('txn_feed', COLS, ['src_file'])}),
v AS (SELECT c_transaction_id AS transaction_id, src_file, c_transaction_date AS transaction_date,
             CAST(regexp_extract(src_file, '(^|/)([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/', 2) AS DATE) AS file_day
      FROM ({_flagged('feed_n')}) WHERE is_valid AND c_transaction_date IS NOT NULL)
SELECT transaction_id, src_file, transaction_date, file_day, CAST(file_day - transaction_date AS INTEGER) AS days_late
FROM v WHERE date_trunc('month', transaction_date) < date_trunc('month', file_day)"""

FILE_FRESHNESS_SQL = f"""
WITH feed_n AS ({_normalized('txn_feed', COLS, ['src_file'])}),
f AS (SELECT src_file, COUNT(*) AS rows, COUNT(*) FILTER (WHERE is_valid) AS valid_rows,
             MIN(c_transaction_date) FILTER (WHERE is_valid) AS min_date, MAX(c_transaction_date) FILTER (WHERE is_valid) AS max_date
      FROM ({_flagged('feed_n')}) GROUP BY 1),
r AS (SELECT src_file, MIN(started_at) AS first_run_at, COUNT(*) AS runs, bool_or(stage_reached = 'reports') AS complete
      FROM load_runs GROUP BY 1)
SELECT f.src_file, CAST(regexp_extract(f.src_file, '(^|/)([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/', 2) AS DATE) AS file_day,
       rows, valid_rows, min_date, max_date, first_run_at, coalesce(runs, 0) AS runs, coalesce(complete, false) AS complete
FROM f LEFT JOIN r ON f.src_file = r.src_file"""

CLEANED_ID_COLLISIONS_SQL = f"""
WITH both_n AS ({_normalized('txn_feed', COLS)} UNION ALL {_normalized('txn_landed', COLS)}),
v AS (SELECT c_transaction_id AS id, transaction_id AS raw FROM ({_flagged('both_n')}) WHERE is_valid)
SELECT id AS transaction_id, list_sort(list(raw)) AS raw_forms, CAST(SUM(n) AS BIGINT) AS rows
FROM (SELECT id, raw, COUNT(*) AS n FROM v GROUP BY 1, 2) GROUP BY id HAVING COUNT(*) >= 2"""

IGNORED_CORRECTIONS_SQL = f"""
WITH landed_n AS ({_normalized('txn_landed', COLS)}),
feed_n AS ({_normalized('txn_feed', COLS, ['src_file'])}),
l AS (SELECT {_cleaned_cols()} FROM ({_flagged('landed_n')}) WHERE is_valid),
f AS (SELECT {_cleaned_cols()}, src_file FROM ({_flagged('feed_n')}) WHERE is_valid)
SELECT transaction_id, customer_id, transaction_date, product_id, quantity, price, tax, src_file FROM f
WHERE transaction_id IN (SELECT transaction_id FROM l)
  AND NOT EXISTS (SELECT 1 FROM l WHERE {_null_safe('l', 'f', FACT_COLS)})"""

SPEC_DRIVEN_VALIDATION_SQL = f"""
WITH r AS ({_normalized('feed_reshaped', ['transaction_id', 'customer_id', 'transaction_date', 'product_id', 'product_name', 'price', 'currency'], ['quantity', 'CAST(quantity AS VARCHAR) AS quantity_text', 'src_file'])})
SELECT {_cleaned_cols(RESHAPED_SPEC)} FROM ({_flagged('r', RESHAPED_SPEC, {'quantity': 'quantity_text'})}) WHERE is_valid"""

RESHAPED_QUARANTINE_SQL = f"""
WITH r AS ({_normalized('feed_reshaped', ['transaction_id', 'customer_id', 'transaction_date', 'product_id', 'product_name', 'price', 'currency'], ['quantity', 'CAST(quantity AS VARCHAR) AS quantity_text', 'src_file'])})
SELECT transaction_id, customer_id, transaction_date, product_id, product_name, quantity, price, currency, src_file,
       false AS is_valid, TIMESTAMP '2025-01-03 00:00:00' AS error_timestamp
FROM ({_flagged('r', RESHAPED_SPEC, {'quantity': 'quantity_text'})}) WHERE NOT is_valid"""

END_TO_END_REFRESH_SQL = _with(
    f"""SELECT table_name, rows_before, rows_after, rows_after - rows_before AS rows_added FROM (VALUES
  ('bronze', (SELECT COUNT(*) FROM landed_n), (SELECT COUNT(*) FROM bronze_after)),
  ('silver', (SELECT COUNT(*) FROM silver_before), (SELECT COUNT(*) FROM silver_after)),
  ('error', (SELECT COUNT(*) FROM landed_f WHERE NOT is_valid),
            (SELECT COUNT(*) FROM landed_f WHERE NOT is_valid) + (SELECT COUNT(*) FROM ({_ERROR_ADDED}))),
  ('dim_product', (SELECT COUNT(*) FROM (SELECT DISTINCT product_id, product_name FROM silver_before)),
                  (SELECT COUNT(*) FROM (SELECT DISTINCT product_id, product_name FROM silver_before))
                  + (SELECT COUNT(*) FROM (SELECT DISTINCT product_id, product_name FROM silver_after
                                           WHERE product_id NOT IN (SELECT product_id FROM silver_before)))),
  ('facts', (SELECT COUNT(*) FROM facts_before), (SELECT COUNT(*) FROM facts_after)),
  ('customer_insights', (SELECT COUNT(DISTINCT customer_id) FROM facts_before), (SELECT COUNT(DISTINCT customer_id) FROM facts_after)),
  ('customer_monthly_totals',
     (SELECT COUNT(*) FROM (SELECT DISTINCT customer_id, year(transaction_date), month(transaction_date) FROM facts_before)),
     (SELECT COUNT(*) FROM (SELECT DISTINCT customer_id, year(transaction_date), month(transaction_date) FROM facts_after)))
) AS t(table_name, rows_before, rows_after)"""
)

# Loading the feed one file per run, in arrival order: a raw id (or keyless row)
# first stored from an earlier file blocks later copies, and a cleaned id first
# stored in silver from an earlier file blocks later rows with that id.
SEQUENCE_CTES = (
    STATE_CTES
    + f""",
ranked_files AS (
  SELECT src_file, ROW_NUMBER() OVER (ORDER BY first_run ASC NULLS LAST, src_file) AS file_rank
  FROM (SELECT f.src_file, MIN(r.started_at) AS first_run
        FROM (SELECT DISTINCT src_file FROM txn_feed) f LEFT JOIN load_runs r ON f.src_file = r.src_file
        GROUP BY f.src_file)),
feed_r AS (SELECT feed_n.*, file_rank FROM feed_n JOIN ranked_files ON feed_n.src_file = ranked_files.src_file),
seq_added AS (
  SELECT * FROM feed_r f WHERE f.transaction_id IS NOT NULL
    AND f.transaction_id NOT IN (SELECT transaction_id FROM landed_n WHERE transaction_id IS NOT NULL)
    AND NOT EXISTS (SELECT 1 FROM feed_r e WHERE e.transaction_id = f.transaction_id AND e.file_rank < f.file_rank)
  UNION ALL
  SELECT * FROM feed_r f WHERE f.transaction_id IS NULL
    AND NOT EXISTS (SELECT 1 FROM landed_n l WHERE l.transaction_id IS NULL AND {_null_safe('l', 'f', COLS[1:])})
    AND NOT EXISTS (SELECT 1 FROM feed_r e WHERE e.transaction_id IS NULL AND e.file_rank < f.file_rank
                    AND {_null_safe('e', 'f', COLS[1:])})),
seq_added_f AS ({_flagged('seq_added')}),
seq_silver_added AS (
  SELECT {_cleaned_cols()}, src_file, file_rank FROM seq_added_f s
  WHERE is_valid AND c_transaction_id NOT IN (SELECT transaction_id FROM silver_before)
    AND NOT EXISTS (SELECT 1 FROM seq_added_f e WHERE e.is_valid AND e.c_transaction_id = s.c_transaction_id
                    AND e.file_rank < s.file_rank)),
seq_facts AS (SELECT {', '.join(FACT_COLS)} FROM silver_before
              UNION ALL SELECT {', '.join(FACT_COLS)} FROM seq_silver_added)
"""
)


def _with_sequence(body: str) -> str:
    return f"WITH {SEQUENCE_CTES}\n{body}"


DAILY_FILE_SEQUENCE_SQL = _with_sequence(_insights("seq_facts"))

# Equal to the facts of the file sequence when each stopped run is rerun before any other file runs.
RESTART_AFTER_STOP_SQL = _with_sequence("SELECT * FROM seq_facts")

BACKLOG_LOAD_SQL = _with_sequence(
    f"""SELECT {', '.join(FACT_COLS)}, NULL AS src_file FROM silver_before
UNION ALL SELECT {', '.join(FACT_COLS)}, src_file FROM seq_silver_added"""
)

FACTS_WITH_CORRECTIONS_SQL = _with_sequence(
    f"""SELECT {', '.join(FACT_COLS)} FROM (
  SELECT *, MAX(source) OVER (PARTITION BY transaction_id) AS newest FROM (
    SELECT {_cleaned_cols()}, 0 AS source FROM landed_f WHERE is_valid
    UNION ALL SELECT {_cleaned_cols()}, file_rank FROM ({_flagged('feed_r')}) WHERE is_valid))
WHERE source = newest"""
)

INCOMING_ROW_OUTCOMES_SQL = _with(
    f"""SELECT {_EIGHT}, src_file,
  CASE WHEN transaction_id IN (SELECT transaction_id FROM landed_n WHERE transaction_id IS NOT NULL)
         OR (transaction_id IS NULL AND EXISTS (SELECT 1 FROM landed_n l WHERE l.transaction_id IS NULL AND {_null_safe('l', 'f', COLS[1:])}))
       THEN 'already_stored' WHEN NOT is_valid THEN 'rejected'
       WHEN c_transaction_id IN (SELECT transaction_id FROM silver_before) THEN 'id_known' ELSE 'loaded' END AS outcome
FROM ({_flagged('feed_n')}) f"""
)

MONTHLY_REPORT_WITH_TAX_SQL = _with(
    _monthly("facts_after").replace("AS total_transactions", "AS total_transactions, CAST(SUM(tax) AS DECIMAL(28,6)) AS total_tax")
)

# The runs of the log in order, and for each file the runs that load it into bronze, into silver and error,
# and into the star, if each stopped run is rerun before any other file runs.
RUN_CTES = (
    SEQUENCE_CTES
    + """,
replayed AS (SELECT r.*, ROW_NUMBER() OVER (ORDER BY started_at, run_id) AS place FROM load_runs r
             WHERE src_file IN (SELECT src_file FROM txn_feed)),
file_runs AS (SELECT src_file, MIN(place) AS bronze_run, MIN(place) FILTER (WHERE stage_reached <> 'bronze') AS silver_run,
                     MIN(place) FILTER (WHERE stage_reached IN ('star', 'reports')) AS star_run FROM replayed GROUP BY 1)"""
)

QUARANTINE_AGING_SQL = f"""WITH {RUN_CTES},
errors AS (SELECT transaction_id, 0 AS place FROM landed_f WHERE NOT is_valid
           UNION ALL SELECT transaction_id, silver_run FROM seq_added_f JOIN file_runs USING (src_file) WHERE NOT is_valid)
SELECT transaction_id, error_rows, run_id AS first_run_id, (SELECT COUNT(*) FROM replayed) + 1 - greatest(e.place, 1) AS runs_rejected
FROM (SELECT transaction_id, COUNT(*) AS error_rows, MIN(place) AS place FROM errors GROUP BY 1) e LEFT JOIN replayed ON e.place = replayed.place"""

CUSTOMER_FIRST_SEEN_SQL = f"""WITH {RUN_CTES},
seen AS (SELECT customer_id, transaction_date, 0 AS place FROM silver_before
         UNION ALL SELECT customer_id, transaction_date, star_run FROM seq_silver_added JOIN file_runs USING (src_file))
SELECT customer_id, first_transaction_date, run_id AS first_run_id
FROM (SELECT customer_id, MIN(transaction_date) AS first_transaction_date, MIN(place) AS place FROM seen GROUP BY 1) s
LEFT JOIN replayed ON s.place = replayed.place"""

BRONZE_GROWTH_BY_RUN_SQL = f"""WITH {RUN_CTES},
new_products AS (SELECT DISTINCT s.product_id, product_name, src_file FROM seq_silver_added s
                 WHERE product_id NOT IN (SELECT product_id FROM silver_before)
                   AND NOT EXISTS (SELECT 1 FROM seq_silver_added e WHERE e.product_id = s.product_id AND e.file_rank < s.file_rank)),
gained AS (SELECT r.*, (SELECT COUNT(*) FROM txn_feed f WHERE f.src_file = r.src_file) AS incoming_rows,
  (SELECT COUNT(*) FROM seq_added a WHERE a.src_file = r.src_file AND r.place = bronze_run) AS new_rows,
  (SELECT COUNT(*) FROM seq_silver_added a WHERE a.src_file = r.src_file AND r.place = silver_run) AS silver_added,
  (SELECT COUNT(*) FROM seq_added_f a WHERE NOT is_valid AND a.src_file = r.src_file AND r.place = silver_run) AS error_added,
  (SELECT COUNT(*) FROM new_products a WHERE a.src_file = r.src_file AND r.place = star_run) AS dim_product_added,
  (SELECT COUNT(*) FROM seq_silver_added a WHERE a.src_file = r.src_file AND r.place = star_run) AS facts_added
  FROM replayed r JOIN file_runs USING (src_file))
SELECT run_id, src_file, started_at, stage_reached, incoming_rows,
       (SELECT COUNT(*) FROM landed_n) + CAST(coalesce(SUM(new_rows) OVER (ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS stored_rows,
       new_rows, silver_added, error_added, dim_product_added, facts_added FROM gained"""

_RESHAPED_TEXT = _normalized(
    "(SELECT * REPLACE (CAST(quantity AS VARCHAR) AS quantity) FROM feed_reshaped)", [c for c, _ in RESHAPED_SPEC], ["src_file"]
)
_RESHAPED_COLS = [c for c, _ in RESHAPED_SPEC]

# Doubles of this feed print without an exponent.
RESHAPED_FEED_REFRESH_SQL = f"""
WITH r AS ({_RESHAPED_TEXT}),
bronze AS (SELECT * FROM r f WHERE NOT EXISTS (
  SELECT 1 FROM r e WHERE e.src_file < f.src_file AND e.transaction_id IS NOT DISTINCT FROM f.transaction_id
    AND (f.transaction_id IS NOT NULL OR ({_null_safe('e', 'f', _RESHAPED_COLS)})))),
flagged AS ({_flagged('bronze', RESHAPED_SPEC)})
SELECT {', '.join(_RESHAPED_COLS)}, src_file,
       CASE WHEN NOT is_valid THEN 'error' WHEN NOT EXISTS (SELECT 1 FROM flagged e WHERE e.is_valid AND e.c_transaction_id = f.c_transaction_id
            AND e.src_file < f.src_file) THEN 'silver' END AS routed_to
FROM flagged f"""

TOUCHED_CUSTOMER_REPORTS_SQL = _with_sequence(
    f"""SELECT m.*, customer_id IN (SELECT customer_id FROM seq_silver_added WHERE file_rank = (SELECT MAX(file_rank) FROM ranked_files)) AS refreshed
FROM ({_monthly('seq_facts')}) m"""
)

STORED_KEY_INDEX_SQL = _with_sequence(
    """SELECT transaction_id, src_file, COUNT(*) AS bronze_rows
FROM (SELECT transaction_id, NULL AS src_file FROM landed_n UNION ALL SELECT transaction_id, src_file FROM seq_added)
WHERE transaction_id IS NOT NULL GROUP BY 1, 2"""
)

DIM_PRODUCT_HISTORY_SQL = _with(
    """SELECT product_id, product_name, day AS valid_from,
       CAST(LEAD(day) OVER (PARTITION BY product_id ORDER BY day) - 1 AS DATE) AS valid_to
FROM (SELECT *, LAG(product_name) OVER (PARTITION BY product_id ORDER BY day) AS before FROM (
  SELECT product_id, transaction_date AS day, product_name,
         ROW_NUMBER() OVER (PARTITION BY product_id, transaction_date ORDER BY COUNT(*) DESC, product_name) AS place
  FROM silver_after WHERE transaction_date IS NOT NULL AND product_name IS NOT NULL GROUP BY 1, 2, 3)
  WHERE place = 1)
WHERE before IS DISTINCT FROM product_name"""
)

PRODUCTS_BOUGHT_TOGETHER_SQL = _with(
    """, bought AS (SELECT DISTINCT customer_id, product_id FROM facts_after),
everyone AS (SELECT COUNT(DISTINCT customer_id) AS n FROM bought),
buyers AS (SELECT product_id, COUNT(*) AS n FROM bought GROUP BY 1)
SELECT p.*, a.n AS customers_a, b.n AS customers_b, CAST(customers_both * everyone.n AS DOUBLE) / (a.n * b.n) AS lift
FROM (SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS customers_both
      FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id < b.product_id GROUP BY 1, 2) p
JOIN buyers a ON a.product_id = product_a JOIN buyers b ON b.product_id = product_b, everyone
WHERE customers_both * 100 >= everyone.n"""
)

# The difference between the facts of the whole backlog and of the backlog without its first file.
_WITHOUT_FIRST_FILE = BACKLOG_LOAD_SQL.replace("txn_feed", "other_files")
ROLL_BACK_FILE_SQL = f"""
WITH other_files AS (SELECT * FROM txn_feed WHERE src_file <> (
  SELECT f.src_file FROM txn_feed f LEFT JOIN load_runs r ON f.src_file = r.src_file
  GROUP BY 1 ORDER BY MIN(started_at) ASC NULLS LAST, 1 LIMIT 1)),
before AS ({BACKLOG_LOAD_SQL}),
after AS ({_WITHOUT_FIRST_FILE})
SELECT *, 'removed' AS change FROM (SELECT * FROM before EXCEPT ALL SELECT * FROM after)
UNION ALL SELECT *, 'added' FROM (SELECT * FROM after EXCEPT ALL SELECT * FROM before)"""

_ERROR_AFTER = f"SELECT {_EIGHT} FROM landed_f WHERE NOT is_valid UNION ALL SELECT {_EIGHT} FROM ({_ERROR_ADDED})"
_OTHERS_OK = " AND ".join(f"ok_{c}" for c, t in SPEC if t not in ("string", "date"))

QUARANTINE_REPROCESS_SQL = _with(
    f"""SELECT {_EIGHT},
  CASE WHEN NOT ({_OTHERS_OK} AND coalesce(regexp_full_match(t_transaction_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                 AND try_strptime(t_transaction_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)) THEN 'rejected'
       WHEN c_transaction_id IN (SELECT transaction_id FROM silver_after) THEN 'id_known' ELSE 'loaded' END AS outcome
FROM ({_flagged(f'({_ERROR_AFTER})')})"""
)

INACTIVE_CUSTOMER_ERASURE_SQL = _with(
    f""", gone AS (SELECT customer_id, COUNT(*) AS fact_rows FROM facts_after GROUP BY 1
         HAVING bool_and(coalesce(transaction_date < DATE '2023-01-01', false))),
bronze_rows AS (SELECT c_customer_id AS customer_id, COUNT(*) AS n FROM ({_flagged('bronze_after')}) GROUP BY 1),
error_rows AS (SELECT c_customer_id AS customer_id, COUNT(*) AS n FROM ({_flagged(f'({_ERROR_AFTER})')}) GROUP BY 1)
SELECT customer_id, b.n AS bronze_rows, (SELECT COUNT(*) FROM silver_after s WHERE s.customer_id = gone.customer_id) AS silver_rows,
       coalesce(e.n, 0) AS error_rows, fact_rows
FROM gone LEFT JOIN bronze_rows b USING (customer_id) LEFT JOIN error_rows e USING (customer_id)"""
)

_REPAIRED_DATE = """CASE WHEN regexp_full_match(t_transaction_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}')
  THEN try_strptime(t_transaction_date, '%Y/%m/%d')::DATE ELSE c_transaction_date END AS transaction_date"""
_REPAIRED_FACTS = ", ".join(_REPAIRED_DATE if c == "transaction_date" else f"c_{c} AS {c}" for c in FACT_COLS)

UNDATED_SALES_REPAIR_SQL = _with(
    f"""SELECT {_REPAIRED_FACTS} FROM landed_f WHERE is_valid
UNION ALL SELECT {_REPAIRED_FACTS} FROM added_f WHERE is_valid AND c_transaction_id NOT IN (SELECT transaction_id FROM silver_before)"""
)
