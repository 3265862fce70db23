"""DuckDB SQL reference implementations of the ledger queries."""

from weirflow.functions import sql as read


def _parse_identifier(path: str) -> str:
    return f"coalesce({read.extract_json_string('doc', path)}, {read.extract_json_integer('doc', path)}::VARCHAR)"


LAYERS_CTE = f"""
WITH lines AS (SELECT *, {read.parse_json_object("body")} AS doc FROM erp_landing),
parsed AS (
    SELECT *, landed_at::DATE AS landed_date,
        {_parse_identifier("transaction_id")} AS transaction_id,
        {_parse_identifier("customer_id")} AS customer_id,
        {_parse_identifier("currency")} AS currency,
        {read.number(read.extract_json_field("doc", "amount"))} AS amount,
        {read.parse_timestamp(read.extract_json_field("doc", "event_time"))} AS own_time,
        TIMESTAMPTZ '2024-02-01 00:00:00+00' AS ingested_at,
        coalesce(own_time, ingested_at) AS event_time
    FROM lines
),
base AS (SELECT * FROM parsed WHERE transaction_id IS NOT NULL),
staging AS (
    SELECT *, event_time::DATE AS event_date, amount >= 1000 AS is_high_value FROM base WHERE customer_id IS NOT NULL
)"""

_SUMMARY_AGGREGATES = """count(*) AS transaction_count, sum(amount) AS total_amount,
    max(event_time) AS last_transaction_at, bool_or(is_high_value) AS has_high_value_txn"""

_JSON_FIELDS_CTE = f"""{LAYERS_CTE},
members AS (
    SELECT line_id, landed_at, landed_date, m.key AS field_name,
        CASE WHEN m.type != 'UBIGINT' THEN m.type
             WHEN TRY_CAST(m.value::VARCHAR AS BIGINT) IS NULL THEN 'DOUBLE' ELSE 'BIGINT' END AS kind
    FROM parsed, json_each(doc) AS m
)"""

_INFERRED_TYPE = """CASE string_agg(DISTINCT kind, ',' ORDER BY kind) FILTER (kind != 'NULL')
    WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' WHEN 'BIGINT,DOUBLE' THEN 'double'
    WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'struct' WHEN 'ARRAY' THEN 'array' ELSE 'string' END"""

BASE_TRANSACTIONS = f"""{LAYERS_CTE}
SELECT line_id, transaction_id, customer_id, amount, event_time, currency, ingested_at FROM base
"""

STAGING_FEATURES = f"""{LAYERS_CTE}
SELECT line_id, transaction_id, customer_id, amount, event_time, event_date, is_high_value FROM staging
"""

CUSTOMER_DAY_SUMMARY = f"""{LAYERS_CTE}
SELECT customer_id, event_date, {_SUMMARY_AGGREGATES} FROM staging GROUP BY customer_id, event_date
"""

SUMMARY_RESTATEMENT = f"""{LAYERS_CTE}
SELECT customer_id, event_date, {_SUMMARY_AGGREGATES},
    CASE WHEN bool_or(was_stored) THEN 'updated' ELSE 'inserted' END AS merge_action,
    nullif(count(*) FILTER (was_stored), 0) AS previous_count,
    sum(amount) FILTER (was_stored) AS previous_amount
FROM (SELECT *, landed_at < '2024-01-22' AS was_stored FROM staging)
GROUP BY customer_id, event_date HAVING NOT bool_and(was_stored)
"""

LATEST_TRANSACTIONS = f"""{LAYERS_CTE}
SELECT transaction_id, line_id, customer_id, amount, event_time,
    count(*) OVER (PARTITION BY transaction_id) AS version_count
FROM base
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC, line_id DESC) = 1
"""

DISTINCT_TRANSACTIONS = f"""{LAYERS_CTE}
SELECT DISTINCT transaction_id, customer_id, amount, event_time FROM base
"""

INFERRED_SCHEMA = f"""{_JSON_FIELDS_CTE}
SELECT field_name, {_INFERRED_TYPE} AS inferred_type,
    count(*) AS present_count, count(*) FILTER (kind = 'NULL') AS null_count
FROM members GROUP BY field_name
"""

SCHEMA_DRIFT = f"""{_JSON_FIELDS_CTE},
early AS (
    SELECT field_name, {_INFERRED_TYPE} AS stored_type FROM members WHERE landed_at < '2024-01-08' GROUP BY field_name
)
SELECT landed_date, field_name, CASE WHEN stored_type IS NULL THEN 'new_field' ELSE 'type_mismatch' END AS drift,
    count(*) AS line_count, min(line_id) AS first_line_id
FROM members LEFT JOIN early USING (field_name)
WHERE landed_at >= '2024-01-08' AND kind != 'NULL' AND NOT CASE stored_type
    WHEN 'string' THEN true WHEN 'bigint' THEN kind = 'BIGINT' WHEN 'double' THEN kind IN ('BIGINT', 'DOUBLE')
    WHEN 'boolean' THEN kind = 'BOOLEAN' WHEN 'struct' THEN kind = 'OBJECT' WHEN 'array' THEN kind = 'ARRAY'
    ELSE false END
GROUP BY ALL
"""

EXPECTATION_REPORT = f"""{LAYERS_CTE},
rules(rule_name, layer, action) AS (VALUES
    ('non_null_transaction_id', 'base', 'drop'), ('non_negative_amount', 'base', 'warn'),
    ('non_null_customer_id', 'staging', 'drop'), ('event_date_present', 'final', 'warn')
),
checks(landed_date, rule_name, failed) AS (
    SELECT landed_date, 'non_null_transaction_id', transaction_id IS NULL FROM parsed WHERE doc IS NOT NULL
    UNION ALL SELECT landed_date, 'non_negative_amount', (amount >= 0) IS NOT TRUE FROM parsed WHERE doc IS NOT NULL
    UNION ALL SELECT landed_date, 'non_null_customer_id', customer_id IS NULL FROM base
    UNION ALL SELECT landed_date, 'event_date_present', event_date IS NULL
    FROM (SELECT DISTINCT landed_date, customer_id, event_date FROM staging)
    UNION ALL SELECT DISTINCT landed_date, unnest((SELECT list(rule_name) FROM rules)), NULL FROM parsed
)
SELECT landed_date, rule_name, layer, action, count(failed) AS checked_count, count(*) FILTER (failed) AS failed_count
FROM checks JOIN rules USING (rule_name) GROUP BY ALL
"""

REJECTED_LINES = f"""{LAYERS_CTE}
SELECT line_id, file_name,
    CASE WHEN regexp_full_match(body, ' *') THEN 'blank' WHEN doc IS NULL THEN 'not_object'
         WHEN transaction_id IS NULL THEN 'null_transaction_id' ELSE 'null_customer_id' END AS reason,
    body
FROM parsed WHERE transaction_id IS NULL OR customer_id IS NULL
"""

CAST_FAILURES = f"""{LAYERS_CTE},
failures AS (
    SELECT line_id, file_name, 'amount' AS field_name, doc -> '$.amount' AS value FROM parsed WHERE amount IS NULL
    UNION ALL SELECT line_id, file_name, 'event_time', doc -> '$.event_time' FROM parsed WHERE own_time IS NULL
)
SELECT line_id, file_name, field_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
         ELSE lower(kind) END AS json_type,
    CASE WHEN kind = 'VARCHAR' THEN value ->> '$' END AS raw_value
FROM (SELECT *, json_type(value) AS kind FROM failures) WHERE kind != 'NULL'
"""

FILE_RECONCILIATION = f"""{LAYERS_CTE}
SELECT file_name, count(*) AS line_count, count(doc) AS raw_count, count(transaction_id) AS base_count,
    count(*) FILTER (is_staged) AS staging_count,
    coalesce(sum(amount) FILTER (is_staged), 0) AS staged_amount,
    coalesce(sum(amount) FILTER (NOT is_staged), 0) AS dropped_amount
FROM (SELECT *, transaction_id IS NOT NULL AND customer_id IS NOT NULL AS is_staged FROM parsed)
GROUP BY file_name
"""
