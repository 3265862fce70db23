"""The results of the enrichment queries, stated in DuckDB SQL. Unlike the queries, it forms all pairs."""

SESSION_MATCH = """s.user_id = f.user_id
    AND s.session_ts BETWEEN f.event_ts - INTERVAL 30 SECOND AND f.event_ts + INTERVAL 30 SECOND"""
ATTRIBUTION_MATCH = """a.event_id = f.event_id
    AND a.attribution_ts BETWEEN f.event_ts AND f.event_ts + INTERVAL 45 SECOND"""

_DIMENSIONS = """LEFT JOIN dim_customer c ON c.customer_id = f.customer_id
LEFT JOIN dim_product p ON p.product_id = f.product_id"""
_FACT = "f.event_id, f.event_ts, f.user_id, f.customer_id, f.product_id, f.metric_value"
_ATTRIBUTES = "customer_segment, customer_status, product_category, product_family"

_MATCH_COUNTS = f"""(
    SELECT f.*,
        (SELECT count(*) FROM session_events s WHERE {SESSION_MATCH}) AS sessions,
        (SELECT count(*) FROM attribution_events a WHERE {ATTRIBUTION_MATCH}) AS attributions
    FROM fact_events f
)"""

ARRIVALS = """
WITH arrivals AS (
    SELECT * FROM (
        SELECT 'fact' AS stream_name, event_id AS row_id, event_ts AS event_time, arrived_at, 30 AS delay
        FROM fact_events
        UNION ALL SELECT 'session', session_id, session_ts, arrived_at, 30 FROM session_events
        UNION ALL SELECT 'attribution', event_id, attribution_ts, arrived_at, 45 FROM attribution_events
    ) WHERE event_time IS NOT NULL
)"""

UNCHANGED_FACTS = f"SELECT {_FACT}, arrived_at FROM fact_events f"

SESSION_MATCHES = f"""
SELECT f.event_id, f.event_ts, f.user_id, session_id, session_ts, session_channel
FROM fact_events f LEFT JOIN session_events s ON {SESSION_MATCH}
"""

ATTRIBUTION_MATCHES = f"""
SELECT f.event_id, f.event_ts, f.metric_value, campaign_id, attribution_ts
FROM fact_events f LEFT JOIN attribution_events a ON {ATTRIBUTION_MATCH}
"""

FACTS_WITH_DIMENSIONS = (
    f"SELECT {_FACT}, {_ATTRIBUTES} FROM fact_events f {_DIMENSIONS}"
)

_MATCHES = f"""
SELECT {_FACT}, session_id, session_ts, session_channel, campaign_id, attribution_ts, {_ATTRIBUTES},
    TIMESTAMPTZ '2024-02-01 00:00:00+00' AS processed_at, f.arrived_at
FROM fact_events f
LEFT JOIN session_events s ON {SESSION_MATCH}
LEFT JOIN attribution_events a ON {ATTRIBUTION_MATCH}
{_DIMENSIONS}
"""

_PREFERRED_MATCHES = f"""{_MATCHES}
WHERE f.event_id IS NOT NULL AND f.event_ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY f.event_id
    ORDER BY f.arrived_at DESC, session_ts DESC, attribution_ts DESC, f.event_ts DESC, f.metric_value DESC,
        f.user_id DESC, f.customer_id DESC, f.product_id DESC, session_id DESC, session_channel DESC, campaign_id DESC
) = 1
"""

ENRICHED_MATCHES = f"SELECT * EXCLUDE (arrived_at) FROM ({_MATCHES})"

ENRICHED_EVENTS = f"SELECT * EXCLUDE (arrived_at) FROM ({_PREFERRED_MATCHES})"

CAMPAIGN_DAYS = f"""
SELECT event_ts::DATE AS event_date, campaign_id, customer_segment, product_category, count(*) AS event_count,
    count(DISTINCT user_id) AS user_count, count(DISTINCT session_id) AS session_count,
    sum(metric_value) AS metric_total
FROM ({ENRICHED_EVENTS}) GROUP BY ALL
"""

STALE_FACTS = f"""
SELECT event_id, f.customer_id, f.product_id,
    coalesce(c.updated_at > arrived_at, false) AS customer_stale,
    coalesce(p.updated_at > arrived_at, false) AS product_stale, {_ATTRIBUTES}
FROM (
    SELECT * FROM fact_events WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrived_at DESC, customer_id DESC, product_id DESC) = 1
) f {_DIMENSIONS}
WHERE customer_stale OR product_stale
"""

FANOUT = f"""
SELECT event_id, count(*) AS fact_rows, sum(sessions)::BIGINT AS session_matches,
    sum(attributions)::BIGINT AS attribution_matches,
    sum(greatest(sessions, 1) * greatest(attributions, 1))::BIGINT AS joined_rows
FROM {_MATCH_COUNTS} WHERE event_id IS NOT NULL GROUP BY event_id HAVING joined_rows > 1
"""

MATCH_RATES = f"""
SELECT event_ts::DATE AS event_date, count(*) AS fact_count,
    count(*) FILTER (sessions > 0) AS with_session, count(*) FILTER (attributions > 0) AS with_attribution,
    count(c.customer_id) AS with_customer, count(p.product_id) AS with_product,
    count(c.customer_id) FILTER (sessions > 0 AND attributions > 0 AND p.product_id IS NOT NULL) AS with_all
FROM {_MATCH_COUNTS} f {_DIMENSIONS} GROUP BY ALL
"""

MATCHES_BY_BOUND = """
WITH f AS (
    SELECT *, unnest([5, 15, 30, 45, 60, 120]) AS bound_seconds
    FROM (SELECT *, row_number() OVER () AS fact_no FROM fact_events)
),
counts(side, bound_seconds, matches) AS (
    SELECT 'session', bound_seconds, count(*) FROM f JOIN session_events USING (user_id)
    WHERE abs(epoch_us(session_ts) - epoch_us(event_ts)) <= bound_seconds * 1000000 GROUP BY fact_no, bound_seconds
    UNION ALL
    SELECT 'attribution', bound_seconds, count(*) FROM f JOIN attribution_events USING (event_id)
    WHERE epoch_us(attribution_ts) - epoch_us(event_ts) BETWEEN 0 AND bound_seconds * 1000000
    GROUP BY fact_no, bound_seconds
    UNION ALL
    SELECT side, unnest([5, 15, 30, 45, 60, 120]), 0 FROM (VALUES ('session'), ('attribution')) sides(side)
)
SELECT side, bound_seconds, count(*) FILTER (matches > 0) AS matched_facts,
    sum(matches)::BIGINT AS matched_pairs, max(matches) AS max_matches
FROM counts GROUP BY ALL
"""

ORPHAN_KEYS = """
SELECT dimension, missing_id, count(*) AS fact_count, min(event_ts) AS first_seen, max(event_ts) AS last_seen
FROM (
    SELECT 'customer' AS dimension, customer_id AS missing_id, event_ts
    FROM fact_events ANTI JOIN dim_customer USING (customer_id)
    UNION ALL SELECT 'product', product_id, event_ts FROM fact_events ANTI JOIN dim_product USING (product_id)
) WHERE missing_id IS NOT NULL GROUP BY ALL
"""

LATE_ROWS = f"""{ARRIVALS},
triggered AS (SELECT *, time_bucket(INTERVAL 5 SECOND, arrived_at) AS trigger_start FROM arrivals),
offers AS (
    SELECT *, [
        max(event_time - to_seconds(delay)) FILTER (stream_name = 'fact') OVER earlier,
        max(event_time - to_seconds(delay)) FILTER (stream_name = 'session') OVER earlier,
        max(event_time - to_seconds(delay)) FILTER (stream_name = 'attribution') OVER earlier
    ] AS offered
    FROM triggered
    WINDOW earlier AS (ORDER BY epoch_us(trigger_start) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT stream_name, row_id, event_time, arrived_at, trigger_start, list_min(offered) AS watermark_ts
FROM offers WHERE list_count(offered) = 3 AND event_time < watermark_ts
"""

REPAIRED_EVENTS = f"""
WITH late AS ({LATE_ROWS})
SELECT * FROM ({_PREFERRED_MATCHES})
WHERE event_id IN (SELECT row_id FROM late WHERE stream_name != 'session') OR event_id IN (
    SELECT event_id FROM fact_events f JOIN session_events s ON {SESSION_MATCH}
    JOIN late ON stream_name = 'session' AND event_time = session_ts AND late.arrived_at = s.arrived_at
)
"""

DATED_FACTS = "SELECT *, event_ts::DATE AS event_date FROM fact_events"
