"""DuckDB reference SQL for the stream health queries."""

from weirflow.functions import sql as read


def _parse_count(document: str, path: str) -> str:
    return f"coalesce(TRY_CAST(trunc({read.number(read.extract_json_field(document, path), 'DECIMAL(38,18)')}) AS BIGINT), 0)"


def _parse_rate(document: str, path: str) -> str:
    text = read.extract_json_field(document, path)
    return f"(CASE WHEN {text} = 'NaN' THEN 'NaN'::DOUBLE ELSE coalesce({read.number(text)}, 0) END)"


REPORTS_CTE = f"""
WITH parsed AS (
    SELECT log_id, logged_at, event_kind, {read.extract_json_field("doc", "exception")} AS exception,
        {read.extract_json_string("doc", "id")} AS query_id,
        {read.extract_json_string("doc", "runId")} AS run_id,
        {read.extract_json_string("doc", "name")} AS query_name,
        {_parse_count("doc", "batchId")} AS batch_id,
        {_parse_count("doc", "numInputRows")} AS input_rows,
        {_parse_count("doc", "durationMs.triggerExecution")} AS trigger_execution_ms,
        coalesce(list_sum([{_parse_count("x", "numRowsTotal")} FOR x IN json_extract(doc, '$.stateOperators[*]')]), 0)::BIGINT
            AS state_rows_total,
        nullif(coalesce(list_sum([{_parse_rate("x", "inputRowsPerSecond")} FOR x IN json_extract(doc, '$.sources[*]')]), 0),
            'NaN'::DOUBLE) AS input_rate,
        nullif({_parse_rate("doc", "processedRowsPerSecond")}, 'NaN'::DOUBLE) AS processed_rate
    FROM (SELECT *, {read.parse_json_object("payload")} AS doc FROM listener_events)
    WHERE run_id IS NOT NULL
),
numbered AS (
    SELECT *, coalesce(input_rate > processed_rate, false) AS is_behind,
        round(input_rate::VARCHAR::DECIMAL(38,18), 3)::DOUBLE AS input_rows_per_second,
        round(processed_rate::VARCHAR::DECIMAL(38,18), 3)::DOUBLE AS processed_rows_per_second,
        row_number() OVER run - 1 AS report_no,
        count(*) FILTER (NOT is_behind) OVER run AS stretch,
        lead(log_id) OVER run IS NOT NULL AS has_successor
    FROM parsed WHERE event_kind = 'progress'
    WINDOW run AS (PARTITION BY run_id ORDER BY log_id)
),
reports AS (
    SELECT *, trigger_execution_ms > 45000 AS latency_breach, backlog_streak >= 6 AS backlog_breach
    FROM (
        SELECT *, count(*) FILTER (is_behind) OVER (PARTITION BY run_id, stretch ORDER BY log_id) AS backlog_streak
        FROM numbered
    )
)"""

_METRIC_COLUMNS = """log_id, run_id, query_name, batch_id, input_rows_per_second, processed_rows_per_second,
    trigger_execution_ms, state_rows_total"""

REPORT_METRICS = f"{REPORTS_CTE} SELECT {_METRIC_COLUMNS} FROM reports"

REPORT_HEALTH = f"{REPORTS_CTE} SELECT {_METRIC_COLUMNS}, backlog_streak, latency_breach, backlog_breach FROM reports"

ALERTS = f"{REPORT_HEALTH} WHERE latency_breach OR backlog_breach"

BACKLOG_INCIDENTS = f"""{REPORTS_CTE}
SELECT run_id, min(log_id) AS first_log_id, max(log_id) AS last_log_id,
    first(query_name ORDER BY log_id) AS query_name,
    first(logged_at ORDER BY log_id) AS started_at, last(logged_at ORDER BY log_id) AS ended_at,
    count(*) AS report_count, max(trigger_execution_ms) AS peak_trigger_ms, bool_and(has_successor) AS recovered
FROM reports WHERE is_behind GROUP BY run_id, stretch HAVING count(*) >= 6
"""

RUNS = f"""{REPORTS_CTE}
SELECT run_id, first(query_name ORDER BY log_id) FILTER (query_name IS NOT NULL) AS query_name,
    min(logged_at) FILTER (event_kind = 'started') AS started_at,
    max(logged_at) FILTER (event_kind = 'terminated') AS ended_at,
    CASE WHEN count(exception) FILTER (event_kind = 'terminated') > 0 THEN 'failed'
         WHEN ended_at IS NOT NULL THEN 'stopped' ELSE 'open' END AS run_status,
    count(*) FILTER (event_kind = 'progress') AS report_count,
    coalesce(sum(input_rows) FILTER (event_kind = 'progress'), 0)::BIGINT AS input_rows
FROM parsed GROUP BY run_id
"""

RESTARTS = f"""{REPORTS_CTE},
runs AS (
    SELECT query_id, run_id, min(log_id) AS began,
        first(batch_id ORDER BY log_id) AS first_batch_id, last(batch_id ORDER BY log_id) AS last_batch_id
    FROM reports WHERE query_id IS NOT NULL GROUP BY ALL
),
restarts AS (
    SELECT query_id, run_id, lag(run_id) OVER by_start AS previous_run_id,
        lag(last_batch_id) OVER by_start AS previous_batch_id, first_batch_id
    FROM runs WINDOW by_start AS (PARTITION BY query_id ORDER BY began)
)
SELECT *, CASE WHEN first_batch_id = previous_batch_id + 1 THEN 'resumed'
               WHEN first_batch_id > previous_batch_id + 1 THEN 'skipped'
               WHEN first_batch_id = 0 THEN 'reset' ELSE 'repeated' END AS verdict
FROM restarts WHERE previous_run_id IS NOT NULL
"""

STATE_TRENDS = f"""{REPORTS_CTE}
SELECT run_id, count(*) AS report_count, regr_slope(state_rows_total, report_no) AS rows_per_report,
    regr_intercept(state_rows_total, report_no) + rows_per_report * max(report_no) AS fitted_last_rows,
    fitted_last_rows + rows_per_report * 720 AS projected_rows
FROM reports GROUP BY run_id HAVING count(*) >= 10
"""

TRIGGER_COSTS = f"""{REPORTS_CTE}
SELECT query_id, count(*) AS report_count, regr_intercept(trigger_execution_ms, input_rows) AS overhead_ms,
    regr_slope(trigger_execution_ms, input_rows) AS ms_per_row,
    CASE WHEN ms_per_row > 0 THEN (45000 - overhead_ms) / ms_per_row END AS rows_at_alert
FROM reports WHERE query_id IS NOT NULL AND trigger_execution_ms > 0 AND input_rows > 0
GROUP BY query_id HAVING count(*) >= 10 AND count(DISTINCT input_rows) >= 2
"""
