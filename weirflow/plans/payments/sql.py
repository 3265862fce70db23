"""DuckDB SQL reference implementations of the payment queries."""

from weirflow.functions import sql as read

_DECIMAL_AMOUNT = read.number("amount", "DECIMAL(18,2)")
_IS_LATEST = "row_number() OVER (PARTITION BY payment_id ORDER BY received_at DESC, record_id DESC) = 1"

STAGED_PAYMENTS = f"""
SELECT payment_id, {_DECIMAL_AMOUNT} AS amount, currency, status, {read.parse_timestamp("created_at")} AS created_at,
    coalesce(status = 'succeeded', false) AS is_successful
FROM raw_payments QUALIFY {_IS_LATEST}
"""

CURRENCY_TOTALS = f"""
SELECT currency, sum(amount)::DECIMAL(28,2) AS total_amount, count(payment_id) AS transaction_count
FROM ({STAGED_PAYMENTS}) WHERE is_successful GROUP BY currency
"""

STATUS_TOTALS = f"""
SELECT currency, status, count(*) AS payment_count, sum(amount)::DECIMAL(28,2) AS total_amount
FROM ({STAGED_PAYMENTS}) WHERE payment_id IS NOT NULL GROUP BY currency, status
"""

DUPLICATE_CONFLICTS = f"""
SELECT payment_id, count(*) AS record_count,
    count(DISTINCT [{_DECIMAL_AMOUNT}]) AS amount_variants,
    count(DISTINCT [currency]) AS currency_variants,
    count(DISTINCT [status]) AS status_variants,
    count(*) FILTER (status = 'succeeded') BETWEEN 1 AND count(*) - 1 AS success_disputed
FROM raw_payments WHERE payment_id IS NOT NULL
GROUP BY payment_id HAVING amount_variants * currency_variants * status_variants > 1
"""

MERGED_PAYMENTS = f"""
SELECT payment_id, record_id, amount, currency, status, created_at,
    CASE WHEN received_at < '2024-01-22' THEN 'kept'
         WHEN min(received_at) OVER (PARTITION BY payment_id) < '2024-01-22' THEN 'updated'
         ELSE 'inserted' END AS merge_action
FROM raw_payments WHERE payment_id IS NOT NULL QUALIFY {_IS_LATEST}
"""
