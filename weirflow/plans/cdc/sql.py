"""DuckDB SQL that computes the expected results of the CDC queries."""

from weirflow.functions import sql as read


def _int64(position: int) -> str:
    return f"frame[{position}:{position + 7}]::BIT::BIGINT"


def _hash_if_too_long(key: str) -> str:
    return f"(CASE WHEN length({key}) > 256 THEN sha256({key}) ELSE {key} END)"


def _array_length(field: str) -> str:
    return f"(CASE WHEN json_type(doc, '$.{field}') = 'ARRAY' THEN json_array_length(doc, '$.{field}')::INT END)"


def _replica(condition: str = "true") -> str:
    return f"""(
        SELECT * FROM (
            SELECT * FROM effects WHERE {condition}
            QUALIFY row_number() OVER (PARTITION BY slot, table_name, row_key ORDER BY lsn DESC, seq DESC) = 1
        ) WHERE action IN ('I', 'U')
    )"""


_EVENTS = f"""
WITH RECURSIVE log AS (
    SELECT slot, seq, arrival_ts, {_int64(10)} AS lsn, frame[26:] AS payload
    FROM replication_frames WHERE frame[1:1] = 'w'::BLOB AND octet_length(frame) >= 25
),
envelopes AS (
    SELECT *, {read.extract_json_string("doc", "action")} AS action,
        coalesce({read.extract_json_string("doc", "schema")}, 'unknown') || '.' || coalesce({read.extract_json_string("doc", "table")}, 'unknown')
            AS table_name
    FROM (SELECT *, {read.parse_json_object("text")} AS doc FROM (SELECT *, TRY(decode(payload)) AS text FROM log))
)"""

_CONFIRMED = f"""
confirmed AS (
    SELECT log.*, coalesce({read.parse_lsn("confirmed_flush_lsn")}, 0) AS resume_lsn
    FROM log LEFT JOIN replication_slots USING (slot)
)"""

_ROW_IMAGES = rf"""{_EVENTS},
lists AS (
    SELECT slot, seq, list_name, json_extract(doc -> list_name, '$[*]') AS elements
    FROM (SELECT *, unnest(['pk', 'identity', 'columns']) AS list_name FROM envelopes)
),
entries AS (
    SELECT slot, seq, list_name, place, element, {read.extract_json_string("element", "name")} AS name,
        json_type(element, '$.value') AS value_type,
        CASE value_type
            WHEN 'BOOLEAN' THEN if((element ->> '$.value') = 'true', 'True', 'False')
            WHEN 'DOUBLE' THEN regexp_replace(TRY_CAST(element ->> '$.value' AS DECIMAL(38,15))::VARCHAR, '\.?0*$', '')
            ELSE element ->> '$.value' END AS text
    FROM (SELECT *, unnest(elements) AS element, generate_subscripts(elements, 1) AS place FROM lists)
    WHERE name IS NOT NULL
),
images AS (
    SELECT * FROM entries WHERE list_name != 'pk' AND value_type IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY slot, seq, name ORDER BY list_name = 'columns' DESC, place DESC) = 1
),
former AS (
    SELECT * FROM entries WHERE list_name = 'identity' AND value_type IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY slot, seq, name ORDER BY place DESC) = 1
),
event_keys AS (
    SELECT slot, seq,
        string_agg(name || '=' || coalesce(pk.text, images.text), '|' ORDER BY pk.place) AS routed_parts,
        if(count(*) = count(images.text), string_agg(name || '=' || images.text, '|' ORDER BY pk.place), NULL)
            AS row_key,
        if(count(*) = count(former.text), string_agg(name || '=' || former.text, '|' ORDER BY pk.place), NULL)
            AS old_key
    FROM entries pk LEFT JOIN images USING (slot, seq, name) LEFT JOIN former USING (slot, seq, name)
    WHERE pk.list_name = 'pk' GROUP BY slot, seq
)"""

RECORDS = f"""{_ROW_IMAGES},
records AS (
    SELECT slot, seq, lsn, arrival_ts, payload,
        if(routed_parts IS NULL OR table_name = 'unknown.unknown', 'lsn', 'primary_key') AS key_source,
        if(key_source = 'lsn', {read.format_lsn("lsn")}, table_name || ':' || routed_parts) AS full_key,
        {_hash_if_too_long("full_key")} AS partition_key, length(full_key) > 256 AS is_hashed,
        octet_length(payload) + strlen(partition_key) AS record_size
    FROM envelopes LEFT JOIN event_keys USING (slot, seq)
)"""

_MUTATIONS = f"""{_ROW_IMAGES},
changes AS (
    SELECT slot, seq, lsn, table_name, action, row_key, old_key, row_text,
        coalesce(action = 'U' AND old_key != row_key, false) AS is_move,
        row_number() OVER (PARTITION BY slot, lsn, payload ORDER BY seq) > 1 AS is_replay
    FROM envelopes JOIN event_keys USING (slot, seq)
    JOIN (
        SELECT slot, seq, string_agg(concat_ws('=', name, text), '|' ORDER BY name) AS row_text FROM images GROUP BY ALL
    ) USING (slot, seq)
    WHERE action IN ('I', 'U', 'D') AND row_key IS NOT NULL
),
effects AS (
    SELECT * FROM changes
    UNION ALL SELECT * REPLACE ('moved' AS action, old_key AS row_key) FROM changes WHERE is_move
)"""

ATTEMPTS = r"""
tries AS (
    SELECT DISTINCT *, call_failed OR coalesce(error_code, '') != '' AS failed,
        NOT regexp_matches(
            coalesce(error_code, ''),
            '^\s*(AccessDenied|ResourceNotFound|ValidationException\s*$|InvalidArgumentException\s*$)'
        ) AND NOT regexp_matches(
            lower(coalesce(error_message, '')),
            'validation|access denied|resource not found|too large|exceeds the maximum|must be less than|1 mb|1mib'
        ) AS retriable,
        CASE WHEN failed THEN
            if(retriable, 'retry_exhausted', 'non_retriable') || if(call_failed, '_exception', '_record_error')
        END AS drop_reason
    FROM publish_attempts
)"""

OUTCOMES = f"""{RECORDS}, {ATTEMPTS},
outcomes AS (
    SELECT slot, seq, lsn,
        CASE failed WHEN true THEN 'dropped' WHEN false THEN 'delivered' ELSE 'pending' END AS outcome,
        drop_reason, attempt AS final_attempt, attempted_at AS settled_at, error_code, error_message
    FROM log LEFT JOIN (
        SELECT * FROM tries WHERE NOT failed OR NOT retriable OR attempt >= 3
        QUALIFY row_number() OVER (PARTITION BY slot, seq ORDER BY attempt) = 1
    ) USING (slot, seq)
)"""

_FIRST_ACKS = """
first_acks AS (
    SELECT slot, seq, min(ack_seq) AS first_ack_seq, min(acked_at) AS first_acked_at
    FROM publish_acks WHERE seq IS NOT NULL GROUP BY ALL
)"""

_BY_SOURCE_ROW = "PARTITION BY slot, table_name, row_key ORDER BY lsn, seq"
_KIND = "CASE action WHEN 'I' THEN 'insert' WHEN 'U' THEN 'update' WHEN 'D' THEN 'delete' END"

DECODED_FRAMES = f"""
WITH tagged AS (
    SELECT *, frame[1:1] AS tag,
        CASE WHEN tag = 'w'::BLOB AND octet_length(frame) >= 25 THEN 'data'
             WHEN tag = 'k'::BLOB AND octet_length(frame) = 18 THEN 'keepalive' ELSE 'error' END AS frame_kind,
        946684800000000::HUGEINT + CASE frame_kind WHEN 'data' THEN {_int64(18)} WHEN 'keepalive' THEN {_int64(10)} END
            AS unix_us
    FROM replication_frames WHERE octet_length(frame) > 0
)
SELECT slot, seq, frame_kind,
    CASE WHEN frame_kind != 'error' THEN NULL WHEN tag = 'w'::BLOB THEN 'too_short'
         WHEN tag = 'k'::BLOB THEN 'bad_size' ELSE 'unknown_tag' END AS error_reason,
    CASE frame_kind WHEN 'data' THEN {_int64(2)} END AS wal_start,
    CASE frame_kind WHEN 'data' THEN {_int64(10)} WHEN 'keepalive' THEN {_int64(2)} END AS wal_end,
    CASE WHEN unix_us BETWEEN epoch_us(TIMESTAMP '0001-01-01') AND epoch_us(TIMESTAMP '9999-12-31 23:59:59.999999')
         THEN make_timestamptz(unix_us::BIGINT) END AS server_time,
    CASE frame_kind WHEN 'keepalive' THEN hex(frame[18:18]) != '00' END AS reply_requested,
    CASE frame_kind WHEN 'data' THEN frame[26:] END AS payload
FROM tagged
"""

RESUMED_EVENTS = f"""{_EVENTS}, {_CONFIRMED}
SELECT slot, seq, lsn, resume_lsn, octet_length(payload) AS payload_bytes FROM confirmed WHERE lsn >= resume_lsn
"""

SLOT_LAG = f"""
SELECT slot, is_active, head_lsn, head_lsn - {read.parse_lsn("restart_lsn")} AS retained_bytes,
    head_lsn - {read.parse_lsn("confirmed_flush_lsn")} AS unflushed_bytes
FROM replication_slots
LEFT JOIN (SELECT slot, max(wal_end) AS head_lsn FROM ({DECODED_FRAMES}) GROUP BY slot) USING (slot)
"""

DISTINCT_RECORDS = f"""{_EVENTS}
SELECT slot, min(seq) AS seq, lsn, arg_min(arrival_ts, seq) AS arrival_ts, sha256(payload) AS payload_sha256,
    count(*) AS copy_count
FROM log GROUP BY slot, lsn, payload
"""

LOG_POSITIONS = f"""{_EVENTS}
SELECT slot, seq, lsn, {read.format_lsn("lsn")} AS lsn_text, {read.parse_lsn(read.extract_json_string("doc", "lsn"))} AS envelope_lsn,
    {read.format_lsn("envelope_lsn")} AS envelope_lsn_text
FROM envelopes
"""

ENVELOPE_COLUMNS = f"""{_EVENTS}
SELECT slot, seq, doc IS NOT NULL AS is_envelope, action, {read.extract_json_string("doc", "schema")} AS source_schema,
    {read.extract_json_string("doc", "table")} AS source_table, {read.extract_json_string("doc", "lsn")} AS envelope_lsn,
    {read.parse_timestamp(read.extract_json_string("doc", "timestamp"))} AS committed_at, {_array_length("columns")} AS column_count,
    {_array_length("identity")} AS identity_count, {_array_length("pk")} AS pk_count
FROM envelopes
"""

ENVELOPE_VIOLATIONS = f"""{_EVENTS}
SELECT * FROM (
    SELECT slot, seq, unnest(CASE WHEN doc IS NULL THEN ['not_object'] ELSE [
        if(action IN ('I', 'U', 'D'), NULL, 'action'),
        if({read.extract_json_string("doc", "lsn")} IS NULL, 'lsn', NULL),
        if({read.extract_json_string("doc", "timestamp")} IS NULL, 'timestamp', NULL),
        if({read.extract_json_string("doc", "schema")} IS NULL, 'schema', NULL),
        if({read.extract_json_string("doc", "table")} IS NULL, 'table', NULL),
        if({_array_length("pk")} > 0, NULL, 'pk'),
        if(action IN ('I', 'U') AND coalesce({_array_length("columns")}, 0) = 0, 'columns', NULL),
        if(action IN ('U', 'D') AND coalesce({_array_length("identity")}, 0) = 0, 'identity', NULL)
    ] END) AS rule_name
    FROM envelopes
) WHERE rule_name IS NOT NULL
"""

TABLE_CHANGES = f"""{_EVENTS}
SELECT slot, seq, lsn, table_name, {_KIND} AS change_kind
FROM envelopes WHERE action IN ('I', 'U', 'D') AND table_name IN ('public.orders', 'billing.accounts')
"""

CHANGE_VOLUME = f"""{_EVENTS}
SELECT slot, table_name, arrival_ts::DATE AS arrival_date, count(*) FILTER (action = 'I') AS insert_count,
    count(*) FILTER (action = 'U') AS update_count, count(*) FILTER (action = 'D') AS delete_count,
    sum(octet_length(payload))::BIGINT AS payload_bytes
FROM envelopes WHERE action IN ('I', 'U', 'D') GROUP BY ALL
"""

ROW_IMAGE_VALUES = f"""{_ROW_IMAGES}
SELECT slot, seq, table_name, name AS column_name, images.text AS column_value, list_name AS taken_from
FROM images JOIN envelopes USING (slot, seq)
"""

SOURCE_COLUMNS = f"""{_ROW_IMAGES}
SELECT table_name, name AS column_name, {read.extract_json_field("element", "type")} AS declared_type, count(*) AS value_count,
    count(*) FILTER (value_type = 'NULL') AS null_count,
    max(strlen(images.text)) FILTER (value_type = 'VARCHAR') AS longest_string_bytes,
    min(arrival_ts) AS first_seen, max(arrival_ts) AS last_seen
FROM images JOIN envelopes USING (slot, seq) WHERE action IN ('I', 'U', 'D') GROUP BY ALL
"""

PARTITION_KEYS = f"{RECORDS} SELECT slot, seq, partition_key, key_source, is_hashed, record_size FROM records"

FALLBACK_KEYS = f"""{_EVENTS}
SELECT slot, seq, {read.format_lsn("lsn")} AS lsn_key,
    if(table_name = 'unknown.unknown', lsn_key, {_hash_if_too_long("table_name")}) AS table_key, 'all-changes' AS static_key
FROM envelopes
"""

SIZE_ROUTES = f"""{RECORDS}
SELECT slot, seq, lsn, record_size,
    CASE WHEN record_size > 134217728 THEN 'rejected' WHEN record_size > 900000 THEN 'oversize' ELSE 'regular' END
        AS route
FROM records
"""

HOT_KEYS = f"""{RECORDS}
SELECT partition_key, count(*) AS estimated_events, (SELECT count(*) FROM log) AS total_events
FROM records GROUP BY partition_key HAVING count(*) * 1000 >= (SELECT count(*) FROM log)
"""

PACKED_BATCHES = f"""{RECORDS},
queue AS MATERIALIZED (
    SELECT slot, seq, arrival_ts, record_size, row_number() OVER (PARTITION BY slot ORDER BY seq) AS place FROM records
),
walk AS (
    SELECT slot, seq, place, 1::BIGINT AS batch_no, 1::BIGINT AS held, record_size AS bytes, arrival_ts AS opened_at
    FROM queue WHERE place = 1
    UNION ALL
    SELECT slot, seq, place, batch_no + opens::INT, if(opens, 0, held) + 1, if(opens, 0, bytes) + record_size,
        if(opens, arrival_ts, opened_at)
    FROM (
        SELECT q.*, batch_no, held, bytes, opened_at,
            held = 200 OR bytes + record_size > 900000 OR arrival_ts >= opened_at + INTERVAL 10 MILLISECOND AS opens
        FROM walk w JOIN queue q ON q.slot = w.slot AND q.place = w.place + 1
    )
)
SELECT slot, batch_no, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS record_count, max(bytes) AS batch_bytes
FROM walk GROUP BY slot, batch_no
"""

ACK_IDS = f"{_EVENTS} SELECT slot, seq, lsn, row_number() OVER (PARTITION BY slot ORDER BY seq) AS ack_id FROM log"

LSN_REGRESSIONS = f"""{_EVENTS}
SELECT slot, seq, lsn, greatest(0, max(lsn) OVER (PARTITION BY slot ORDER BY seq)) AS highest_lsn
FROM log QUALIFY lsn < highest_lsn
"""

FRONTIERS = f"""{_EVENTS}, {_FIRST_ACKS}
SELECT slot, count(*) AS event_count, greatest(0, max(lsn) FILTER (is_released)) AS frontier_lsn,
    count(*) FILTER (NOT is_released) AS pending_count, min(seq) FILTER (NOT is_released) AS first_unacked_seq
FROM (
    SELECT *, bool_and(first_ack_seq IS NOT NULL) OVER (PARTITION BY slot ORDER BY seq) AS is_released
    FROM log LEFT JOIN first_acks USING (slot, seq)
) GROUP BY slot
"""

FRONTIER_ADVANCES = f"""{_EVENTS}, {_FIRST_ACKS},
prefixes AS (
    SELECT slot, max(first_ack_seq) OVER so_far AS ack_seq, greatest(0, max(lsn) OVER so_far) AS reached
    FROM log LEFT JOIN first_acks USING (slot, seq)
    WINDOW so_far AS (PARTITION BY slot ORDER BY seq) QUALIFY bool_and(first_ack_seq IS NOT NULL) OVER so_far
)
SELECT slot, ack_seq, acked_at, lag(frontier_lsn, 1, 0) OVER (PARTITION BY slot ORDER BY ack_seq) AS previous_lsn,
    frontier_lsn
FROM (SELECT slot, ack_seq, max(reached) AS frontier_lsn FROM prefixes GROUP BY ALL)
JOIN publish_acks USING (slot, ack_seq)
QUALIFY frontier_lsn > previous_lsn
"""

KEEPALIVE_FEEDBACK = f"""{_EVENTS}, {_FIRST_ACKS},
requests AS (
    SELECT slot, seq, arrival_ts, wal_end AS head_lsn
    FROM ({DECODED_FRAMES}) JOIN replication_frames USING (slot, seq) WHERE reply_requested
),
gaps AS (
    SELECT *, (
        SELECT min(seq) FROM log LEFT JOIN first_acks USING (slot, seq)
        WHERE log.slot = r.slot AND (first_acked_at <= r.arrival_ts AND log.arrival_ts <= r.arrival_ts) IS NOT TRUE
    ) AS gap
    FROM requests r
)
SELECT g.slot, g.seq, g.arrival_ts, head_lsn, greatest(0, max(lsn)) AS flushed_lsn,
    head_lsn - greatest(0, max(lsn)) AS unflushed_bytes
FROM gaps g LEFT JOIN log ON log.slot = g.slot AND (log.seq < gap) IS NOT FALSE
GROUP BY g.slot, g.seq, g.arrival_ts, head_lsn
"""

ID_ACK_STATUSES = f"""{_EVENTS}
SELECT ack_seq, slot, seq,
    CASE WHEN log.lsn IS NULL THEN 'unknown'
         WHEN row_number() OVER (PARTITION BY slot, seq ORDER BY ack_seq) = 1 THEN 'applied'
         ELSE 'duplicate' END AS ack_status,
    log.lsn AS event_lsn
FROM publish_acks LEFT JOIN log USING (slot, seq) WHERE seq IS NOT NULL
"""

LSN_ACK_STATUSES = f"""{_EVENTS},
turns AS (
    SELECT ack_seq, slot, lsn, row_number() OVER (PARTITION BY slot, lsn ORDER BY ack_seq) AS turn
    FROM publish_acks WHERE seq IS NULL AND lsn IS NOT NULL
)
SELECT ack_seq, slot, lsn,
    CASE WHEN waiting IS NULL THEN 'unknown' WHEN turn > len(waiting) THEN 'duplicate' ELSE 'applied' END AS ack_status,
    waiting[turn] AS event_seq
FROM turns LEFT JOIN (SELECT slot, lsn, list(seq ORDER BY seq) AS waiting FROM log GROUP BY ALL) USING (slot, lsn)
"""

INFLIGHT_PEAKS = f"""{RECORDS}, {_FIRST_ACKS},
tracked AS (SELECT * FROM records LEFT JOIN first_acks USING (slot, seq)),
movements AS (
    SELECT slot, arrival_ts AS moment, 1 AS direction, record_size FROM tracked
    UNION ALL
    SELECT slot, greatest(first_acked_at, arrival_ts), -1, record_size FROM tracked WHERE first_acked_at IS NOT NULL
),
levels AS (
    SELECT *, sum(direction) OVER so_far AS messages, sum(direction * record_size) OVER so_far AS bytes
    FROM movements WINDOW so_far AS (PARTITION BY slot ORDER BY moment)
)
SELECT slot, moment::DATE AS arrival_date, max(messages)::BIGINT AS peak_messages, max(bytes)::BIGINT AS peak_bytes,
    peak_messages > 10000 OR peak_bytes > 134217728 AS over_limit
FROM levels WHERE direction = 1 GROUP BY slot, arrival_date
"""

CLASSIFIED_ERRORS = f"""
WITH {ATTEMPTS} SELECT slot, seq, attempt, call_failed, error_code, retriable FROM tries WHERE failed
"""

RETRY_WAITS = f"""
WITH {ATTEMPTS}
SELECT t.slot, t.seq, t.attempt, 80000::BIGINT * t.attempt AS min_delay_us, 120000::BIGINT * t.attempt AS max_delay_us,
    epoch_us(again.attempted_at) - epoch_us(t.attempted_at) AS waited_us,
    CASE WHEN waited_us IS NULL THEN 'missing' WHEN waited_us < min_delay_us THEN 'early'
         WHEN waited_us > max_delay_us THEN 'slow' ELSE 'on_time' END AS timing
FROM tries t LEFT JOIN tries again ON again.slot = t.slot AND again.seq = t.seq AND again.attempt = t.attempt + 1
WHERE t.failed AND t.retriable AND t.attempt IN (1, 2)
"""

DELIVERY_OUTCOMES = f"{OUTCOMES} SELECT slot, seq, outcome, drop_reason, final_attempt, settled_at FROM outcomes"

DEAD_LETTERS = f"""{OUTCOMES}
SELECT slot, seq, lsn, partition_key, payload, drop_reason, final_attempt, error_code, error_message
FROM outcomes JOIN records USING (slot, seq, lsn) WHERE outcome = 'dropped'
"""

REDRIVE_QUEUE = f"""{OUTCOMES},
lost AS (
    SELECT slot, min(seq) FILTER (drop_reason LIKE 'retry_exhausted%') AS seq, lsn, partition_key,
        sha256(payload) AS payload_sha256
    FROM outcomes JOIN records USING (slot, seq, lsn)
    GROUP BY slot, lsn, payload, partition_key HAVING NOT bool_or(outcome = 'delivered')
)
SELECT *, row_number() OVER (PARTITION BY slot ORDER BY lsn, seq) AS resend_no FROM lost WHERE seq IS NOT NULL
"""

ACK_VIOLATIONS = f"""{OUTCOMES}, {_FIRST_ACKS}
SELECT slot, seq, lsn, outcome, if(first_acked_at IS NULL, 'unacked_settled', 'acked_' || outcome) AS finding,
    first_acked_at
FROM outcomes LEFT JOIN first_acks USING (slot, seq)
WHERE outcome != if(first_acked_at IS NULL, 'pending', 'delivered')
"""

ORDER_INVERSIONS = f"""{OUTCOMES},
delivered AS (
    SELECT slot, seq, partition_key, settled_at FROM outcomes JOIN records USING (slot, seq) WHERE outcome = 'delivered'
)
SELECT d.*, min(later.settled_at) AS overtaken_at
FROM delivered d JOIN delivered later ON later.slot = d.slot AND later.partition_key = d.partition_key
    AND later.seq > d.seq AND later.settled_at < d.settled_at
GROUP BY ALL
"""

REPLICA_ROWS = (
    f"{_MUTATIONS} SELECT slot, table_name, row_key, lsn, row_text FROM {_replica()}"
)

NET_CHANGES = f"""{_MUTATIONS}, {_CONFIRMED}
SELECT slot, table_name, row_key,
    CASE WHEN stopped.seq IS NULL THEN 'inserted' WHEN caught_up.seq IS NULL THEN 'deleted' ELSE 'updated' END
        AS merge_action,
    stopped.row_text AS old_row_text, caught_up.row_text AS new_row_text
FROM {_replica("seq IN (SELECT seq FROM confirmed WHERE lsn <= resume_lsn)")} stopped
FULL JOIN {_replica()} caught_up USING (slot, table_name, row_key)
WHERE stopped.row_text IS DISTINCT FROM caught_up.row_text
"""

REPLICA_DRIFT = f"""{_MUTATIONS}
SELECT slot, table_name, row_key,
    CASE WHEN actual.seq IS NULL THEN 'missing' WHEN expected.seq IS NULL THEN 'ghost' ELSE 'stale' END AS damage,
    expected.row_text AS expected_row_text, actual.row_text AS actual_row_text
FROM {_replica()} expected
FULL JOIN {_replica(f"seq IN (SELECT seq FROM ({DELIVERY_OUTCOMES}) WHERE outcome = 'delivered')")} actual
    USING (slot, table_name, row_key)
WHERE expected.row_text IS DISTINCT FROM actual.row_text
"""

CONSOLIDATED_ORDERS = f"""{_MUTATIONS}
SELECT slot, row_key,
    max({read.extract_json_integer("element", "value")}) FILTER (name = 'id') AS id,
    max({read.extract_json_integer("element", "value")}) FILTER (name = 'customer_id') AS customer_id,
    max(text) FILTER (name = 'status' AND value_type = 'VARCHAR') AS status,
    max(TRY_CAST(text AS DECIMAL(18,2))) FILTER (name = 'total' AND value_type IN ('BIGINT', 'UBIGINT', 'DOUBLE'))
        AS total,
    max(text = 'True') FILTER (name = 'paid' AND value_type = 'BOOLEAN') AS paid,
    max(text) FILTER (name = 'note' AND value_type = 'VARCHAR') AS note, lsn
FROM {_replica("table_name = 'public.orders'")} JOIN images USING (slot, seq) GROUP BY slot, row_key, lsn
"""

PATCHED_COLUMNS = f"""{_MUTATIONS},
lives AS (
    SELECT *, count(*) FILTER (action != 'U' OR is_move) OVER ({_BY_SOURCE_ROW}) AS life
    FROM effects WHERE NOT is_replay
),
last_life AS (SELECT * FROM lives QUALIFY life = max(life) OVER (PARTITION BY slot, table_name, row_key))
SELECT slot, table_name, row_key, name AS column_name, text AS column_value, lsn AS set_lsn
FROM last_life JOIN images USING (slot, seq) WHERE action IN ('I', 'U')
QUALIFY row_number() OVER (PARTITION BY slot, table_name, row_key, name ORDER BY lsn DESC, seq DESC) = 1
"""

ROW_VERSIONS = f"""{_MUTATIONS}
SELECT slot, seq, table_name, row_key, row_number() OVER ({_BY_SOURCE_ROW}) AS version_no, lsn AS valid_from_lsn,
    valid_to_lsn, CASE WHEN ending IN ('I', 'U') THEN 'replaced' WHEN ending = 'D' THEN 'deleted' ELSE ending END
        AS ended_by,
    row_text
FROM (
    SELECT *, lead(lsn) OVER ({_BY_SOURCE_ROW}) AS valid_to_lsn, lead(action) OVER ({_BY_SOURCE_ROW}) AS ending
    FROM effects WHERE NOT is_replay
) WHERE action IN ('I', 'U')
"""

CHANGE_SEQUENCES = f"""{_MUTATIONS}
SELECT slot, table_name, row_key, count(*) AS change_count, first({_KIND} ORDER BY lsn, seq) AS first_kind,
    last({_KIND} ORDER BY lsn, seq) AS last_kind, string_agg(action ORDER BY lsn, seq) LIKE '%I%U%D%' AS has_sequence
FROM changes WHERE NOT is_replay GROUP BY slot, table_name, row_key
"""

KEY_LINEAGE = f"""{_MUTATIONS},
moves AS MATERIALIZED (
    SELECT slot, seq, old_key, lag(CASE WHEN action = 'U' THEN seq END) OVER ({_BY_SOURCE_ROW}) AS parent
    FROM effects WHERE NOT is_replay AND (action != 'U' OR is_move) QUALIFY action = 'moved'
),
chains AS (
    SELECT slot, seq, old_key AS origin_key, 1::BIGINT AS hop_count FROM moves WHERE parent IS NULL
    UNION ALL
    SELECT m.slot, m.seq, origin_key, hop_count + 1 FROM chains c JOIN moves m ON m.slot = c.slot AND m.parent = c.seq
)
SELECT slot, seq, table_name, old_key, row_key, origin_key, hop_count FROM chains JOIN changes USING (slot, seq)
"""
