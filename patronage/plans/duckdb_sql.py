"""Shared SQL text for the DuckDB statements that the tests compare the Spark jobs with.

Each job module keeps its own statement as a top-level constant beside the
code; the fragments here are the common first steps (typing and filtering lines)
written once. The SQL runs over views named after the landed tables.
"""

# Invoice time from text: 'M/d/yyyy H:mm' (leading zeros optional) or 'yyyy-MM-dd HH:mm:ss'.
INVOICE_TS_SQL = """CASE
      WHEN regexp_full_match(invoice_date, '\\d{1,2}/\\d{1,2}/\\d{4} \\d{1,2}:\\d{2}')
        THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M')
      WHEN regexp_full_match(invoice_date, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
        THEN try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S')
    END"""

# Lines with a customer and a parseable time, with line revenue.
KEPT_LINES_CTE = f"""kept AS (
  SELECT * FROM (
    SELECT invoice_no, stock_code, description, quantity, unit_price, customer_id, country, ingest_ts,
           {INVOICE_TS_SQL} AS invoice_ts,
           CAST(quantity AS DOUBLE) * unit_price AS revenue
    FROM invoice_lines
    WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL
  ) WHERE invoice_ts IS NOT NULL
)"""
