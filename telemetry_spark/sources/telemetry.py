"""Decoding raw JSONL log batches into typed events, in one narrow Spark stage.

Each raw line is parsed once with ``from_json`` (strict JSON: no single
quotes, no ``NaN``) into the batch fields and the log events. Each event's
message is parsed once more into ``body``, ``attributes``, ``scope`` and
``resource``; numbers arrive as text and are validated with patterns before
casting, and a ``reason`` names the first failed check, so a bad event drops
alone and its siblings survive. All of this happens inside the array of a
line's events. One ``posexplode`` then emits, per line, either a single *line
reject* row or a *batch* marker row followed by one row per log event, whose
fields are plain columns: later filters see no trace of how they were parsed.

The resulting *decoded frame* carries all row kinds; accepted events, the
reject quarantine, the five fact tables and the load counts are projections
of it, so a load never parses a line twice.

Notes on the JSON reader: it ignores what follows a complete value, so lines
and messages are parsed as the only element of an array, where a second object
or a stray brace is an error. Log events are read as variants: one that is not
an object, or whose message is not text, is rejected and its siblings stay. A
``logEvents`` value that is not an array makes the whole line a reject.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemetry_spark.schemas import COMMON_FIELDS, OWN_FIELDS, TABLE_EVENT_TYPE
from telemetry_spark.session import use_utc

# Event bodies are this prefix followed by one of the event types.
BODY_PREFIX = "codeagent."
EVENT_TYPES = ("api_request", "tool_decision", "tool_result", "user_prompt", "api_error")

# Attribute keys required on every event, with the column each one feeds.
COMMON_ATTRIBUTES = {
    "event.timestamp": "timestamp",
    "session.id": "session_id",
    "user.email": "user_email",
    "user.id": "user_id",
    "user.account_uuid": "account_uuid",
    "organization.id": "org_id",
    "terminal.type": "terminal_type",
}
# A plain ``session_id`` key is accepted in place of ``session.id``.
SESSION_ID_FALLBACK = "session_id"
SCOPE_KEYS = ("name", "version")
RESOURCE_KEYS = (
    "host.arch",
    "host.name",
    "os.type",
    "os.version",
    "service.name",
    "service.version",
    "user.practice",
    "user.profile",
    "user.serial",
)

# Attributes of each event type: text fields, integer fields, the money field
# and the optional integer field.
TYPE_FIELDS = {
    "api_request": {
        "text": ["model"],
        "int": ["duration_ms", "input_tokens", "output_tokens", "cache_read_tokens", "cache_creation_tokens"],
        "money": ["cost_usd"],
        "optional_int": [],
    },
    "tool_decision": {"text": ["tool_name", "decision", "source"], "int": [], "money": [], "optional_int": []},
    "tool_result": {
        "text": ["tool_name", "success", "decision_source", "decision_type"],
        "int": ["duration_ms"],
        "money": [],
        "optional_int": ["tool_result_size_bytes"],
    },
    "user_prompt": {"text": [], "int": ["prompt_length"], "money": [], "optional_int": []},
    "api_error": {
        "text": ["model", "error", "status_code"],
        "int": ["attempt", "duration_ms"],
        "money": [],
        "optional_int": [],
    },
}

TYPE_ATTRIBUTES = sorted({f for spec in TYPE_FIELDS.values() for kind in spec.values() for f in kind})

INT_PATTERN = r"^\s*([+-]?[0-9]+)(\.0*)?\s*$"
MONEY_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# An ISO-8601 time in UTC; seconds can be left out.
TIMESTAMP_PATTERN = r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)(Z|\+00(:?00)?)$"

JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}


def _struct(names, extra=()) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names] + list(extra))


BATCH_SCHEMA = T.StructType(
    [
        T.StructField("year", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("day", T.StringType()),
        T.StructField("logEvents", T.VariantType()),
    ]
)
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("body", T.StringType()),
        T.StructField(
            "attributes", _struct(list(COMMON_ATTRIBUTES) + [SESSION_ID_FALLBACK] + TYPE_ATTRIBUTES)
        ),
        T.StructField("scope", _struct(SCOPE_KEYS)),
        T.StructField("resource", _struct(RESOURCE_KEYS)),
    ]
)

# Row kinds of the decoded frame.
BATCH, LINE_REJECT, EVENT = "batch", "line_reject", "event"

TYPE_COLUMNS = [
    ("model", T.StringType()),
    ("cost_usd", T.DoubleType()),
    ("duration_ms", T.LongType()),
    ("input_tokens", T.LongType()),
    ("output_tokens", T.LongType()),
    ("cache_read_tokens", T.LongType()),
    ("cache_creation_tokens", T.LongType()),
    ("tool_name", T.StringType()),
    ("decision", T.StringType()),
    ("source", T.StringType()),
    ("success", T.StringType()),
    ("decision_source", T.StringType()),
    ("decision_type", T.StringType()),
    ("tool_result_size_bytes", T.LongType()),
    ("prompt_length", T.LongType()),
    ("error", T.StringType()),
    ("status_code", T.StringType()),
    ("attempt", T.LongType()),
]
COMMON_COLUMNS = [n for n, _ in COMMON_FIELDS]
DECODED_COLUMNS = (
    ["line_no", "file_name", "batch_date", "kind", "event_index", "reason", "raw", "event_type"]
    + COMMON_COLUMNS
    + [n for n, _ in TYPE_COLUMNS]
)


def _parse_int(text: str) -> str:
    """Integer text: optional sign, digits, an optional all-zero fraction, spaces around."""
    return f"try_cast(regexp_extract({text}, r'{INT_PATTERN}', 1) as bigint)"


def _parse_money(text: str) -> str:
    """A finite, non-negative decimal number in plain or exponent notation."""
    value = f"try_cast({text} as double)"
    return f"if({text} rlike r'{MONEY_PATTERN}' and {value} between 0 and 1.7976931348623157E308D, {value}, null)"


def _parse_timestamp(text: str) -> str:
    time = f"regexp_extract({text}, r'{TIMESTAMP_PATTERN}', 1)"
    return f"try_to_timestamp(concat({time}, if(length({time}) = 16, ':00', ''), 'Z'))"


def _only_object(text: Column, schema: T.StructType) -> Column:
    """The objects that a text holds; only a text of one JSON object gives exactly one."""
    return F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(schema), JSON_OPTIONS)


def _attribute(key: str) -> str:
    own = f"e.attributes.`{key}`"
    return f"coalesce({own}, e.attributes.{SESSION_ID_FALLBACK})" if key == "session.id" else own


def _typed_fields(body_prefix: str) -> dict[str, str]:
    """SQL of each column of an event ``e`` that has an ``id``, its message as ``raw`` and the message's own fields."""
    types = " ".join(f"when '{body_prefix}{event_type}' then '{event_type}'" for event_type in EVENT_TYPES)
    fields = {column: _attribute(key) for key, column in COMMON_ATTRIBUTES.items() if column in COMMON_COLUMNS}
    fields |= {
        "event_id": "coalesce(e.id, sha2(e.raw, 256))",
        "event_type": f"case e.body {types} end",
        "timestamp": _parse_timestamp(_attribute("event.timestamp")),
        "scope_version": "e.scope.version",
    }
    for name, dtype in TYPE_COLUMNS:
        parse = {T.DoubleType(): _parse_money, T.LongType(): _parse_int}.get(dtype, str)
        fields[name] = parse(_attribute(name))
    return fields


def _reason() -> str:
    """SQL of the first check that an event ``e`` with its typed fields fails, else null."""
    checks = [("e.raw is null", "message missing"), ("not e.is_object", "message is not a JSON object"), ("e.event_type is null", "unknown body")]
    checks += [(f"{_attribute(key)} is null", f"missing attribute {key}") for key in COMMON_ATTRIBUTES]
    checks += [(f"e.scope.`{key}` is null", f"missing scope {key}") for key in SCOPE_KEYS]
    checks += [(f"e.resource.`{key}` is null", f"missing resource {key}") for key in RESOURCE_KEYS]
    missing, bad = [], []
    for event_type, spec in TYPE_FIELDS.items():
        absent = [(f"{_attribute(name)} is null", f"missing field {name}") for name in spec["text"] + spec["int"] + spec["money"]]
        broken = [(f"e.{name} is null", f"bad integer {name}") for name in spec["int"]]
        broken += [(f"e.{name} is null", f"bad amount {name}") for name in spec["money"]]
        broken += [(f"e.{name} is null and {_attribute(name)} is not null", f"bad integer {name}") for name in spec["optional_int"]]
        missing.append(f"when '{event_type}' then {_first_failure(absent)}")
        bad.append(f"when '{event_type}' then {_first_failure(broken)}")
    values = f"if(e.timestamp is null, 'bad timestamp', case e.event_type {' '.join(bad)} end)"
    return _first_failure(checks, f"coalesce(case e.event_type {' '.join(missing)} end, {values})")


def _first_failure(checks: list[tuple[str, str]], otherwise: str = "null") -> str:
    return f"case {' '.join(f"when {failed} then '{reason}'" for failed, reason in checks)} else {otherwise} end" if checks else otherwise


def _struct_of(fields: dict[str, str]) -> str:
    return "named_struct(" + ", ".join(f"'{name}', {value}" for name, value in fields.items()) + ")"


def decode(lines: DataFrame, body_prefix: str = BODY_PREFIX) -> DataFrame:
    """The decoded frame: batch markers, line rejects and one row per log event.

    ``lines`` has ``line_no``, ``file_name`` and ``line``. Accepted events are
    the rows with ``kind = 'event'`` and a null ``reason``. An event without an
    id gets the SHA-256 of its message as ``event_id``.
    """
    use_utc(lines.sparkSession)
    parsed = lines.select("line_no", "file_name", "line", _only_object(F.col("line"), BATCH_SCHEMA).alias("found"))
    parsed = parsed.selectExpr("line_no", "file_name", "line", "if(size(found) = 1, get(found, 0), null) as b")
    log_events = F.try_variant_get("b.logEvents", "$", "array<variant>")
    no_events = F.col("b.logEvents").isNull() | F.is_variant_null("b.logEvents")

    def read_event(event: Column) -> Column:
        is_text = F.schema_of_variant(F.try_variant_get(event, "$.message", "variant")) == "STRING"
        message = F.when(is_text, F.try_variant_get(event, "$.message", "string"))
        return F.struct(
            F.try_variant_get(event, "$.id", "string").alias("id"),
            message.alias("raw"),
            _only_object(message, MESSAGE_SCHEMA).alias("found"),
        )

    rows = parsed.select(
        "line_no", "file_name", "line",
        (F.col("b").isNotNull() & (no_events | log_events.isNotNull())).alias("is_object"),
        F.try_to_date(
            F.format_string("%04d-%02d-%02d", *[F.col(f"b.{k}").try_cast("int") for k in ("year", "month", "day")]), "yyyy-MM-dd"
        ).alias("batch_date"),
        F.transform(F.coalesce(log_events, F.array().cast("array<variant>")), read_event).alias("events"),
    )
    # each step binds what the one before it made to ``e``, so nothing is parsed twice
    fields = _typed_fields(body_prefix)
    steps = [
        {"id": "e.id", "raw": "e.raw", "m": "if(size(e.found) = 1, get(e.found, 0), null)"},
        {"id": "e.id", "raw": "e.raw", "is_object": "e.m is not null", **{name: f"e.m.{name}" for name in MESSAGE_SCHEMA.names}},
        {**{name: f"e.{name}" for name in ("raw", "is_object", "attributes", "scope", "resource")}, **fields},
        {"reason": _reason(), "raw": "e.raw", **{name: f"e.{name}" for name in fields}},
    ]
    events = "events"
    for step in steps:
        events = f"transform({events}, e -> {_struct_of(step)})"
    rows = rows.selectExpr("line_no", "file_name", "line", "batch_date", "is_object", f"posexplode(if(is_object, concat(array(null), {events}), array(null))) as (place, e)")
    made = {
        "kind": f"case when not is_object then '{LINE_REJECT}' when place = 0 then '{BATCH}' else '{EVENT}' end",
        "event_index": "if(place > 0, place - 1, null)",
        "reason": "if(is_object, e.reason, 'line is not a JSON object')",
        "raw": "case when not is_object then line when e.reason is not null then e.raw end",
        "event_date": "to_date(e.timestamp)",
    }
    return rows.selectExpr(*[f"{made[name]} as {name}" if name in made else f"e.{name}" if name in fields else name for name in DECODED_COLUMNS])


def accepted(decoded: DataFrame) -> DataFrame:
    """Accepted log events of a decoded frame."""
    return decoded.filter((F.col("kind") == F.lit(EVENT)) & F.col("reason").isNull())


DECODED_EVENT_COLUMNS = ["event_id", "event_type"] + COMMON_COLUMNS[1:]


def decoded_events(decoded: DataFrame) -> DataFrame:
    """One typed row per accepted event: ids, type and the common columns."""
    return accepted(decoded).select(*DECODED_EVENT_COLUMNS)


def ingest_rejects(decoded: DataFrame) -> DataFrame:
    """The quarantine: one row per rejected line or log event, with the reason and raw text."""
    return decoded.filter(F.col("reason").isNotNull()).select("line_no", "event_index", "reason", "raw")


def reject_summary(decoded: DataFrame) -> DataFrame:
    """Rejected lines and events per file and kind of fault, with the first and last line of each.

    Lines are ``blank``, ``not_json`` or ``not_object`` (a ``logEvents`` that is no
    list included). Events have a ``bad_message``, an ``unknown_body``, a
    ``missing_key`` or a ``bad_value``, the first that applies.
    """
    json_value = F.size(F.from_json(F.concat(F.lit("["), F.col("raw"), F.lit("]")), "array<variant>", JSON_OPTIONS)) == 1
    fault = (
        F.when(F.col("kind") == LINE_REJECT, F.when(F.col("raw").rlike(r"^\s*$"), "blank").when(json_value, "not_object").otherwise("not_json"))
        .when(F.col("reason").startswith("message"), "bad_message")
        .when(F.col("reason") == "unknown body", "unknown_body")
        .when(F.col("reason").startswith("missing"), "missing_key")
        .otherwise("bad_value")
    )
    return (
        decoded.where("reason is not null")
        .groupBy("file_name", fault.alias("reason"))
        .agg(F.count("*").alias("reject_count"), F.min("line_no").alias("first_line_no"), F.max("line_no").alias("last_line_no"))
        .orderBy(F.desc("reject_count"), "file_name", "reason")
    )


def fact_rows(decoded: DataFrame, table: str) -> DataFrame:
    """The rows of one fact table, in its stored column order and types."""
    event_type = TABLE_EVENT_TYPE[table]
    columns = COMMON_COLUMNS + [n for n, _ in OWN_FIELDS[table]]
    return accepted(decoded).filter(F.col("event_type") == F.lit(event_type)).select(*columns)


def ingest_counts(decoded: DataFrame) -> DataFrame:
    """Parsed batches, accepted events per type (0 when none) and rejected items."""
    g = decoded.agg(
        F.count_if(F.col("kind") == F.lit(BATCH)).alias("batches"),
        *[
            F.count_if((F.col("kind") == F.lit(EVENT)) & F.col("reason").isNull() & (F.col("event_type") == F.lit(et))).alias(et)
            for et in EVENT_TYPES
        ],
        F.count_if(F.col("reason").isNotNull()).alias("errors"),
    )
    items = ["batches", *EVENT_TYPES, "errors"]
    entries = ", ".join(f"{i}, '{n}', `{n}`" for i, n in enumerate(items))
    return g.selectExpr(f"stack({len(items)}, {entries}) AS (_pos, item, count)").orderBy("_pos").select(
        "item", F.col("count").cast("long")
    )


def drop_partition_impact(decoded: DataFrame) -> DataFrame:
    """Accepted events per (event date, batch date), with how many days late they arrived."""
    return (
        accepted(decoded)
        .groupBy("event_date", "batch_date")
        .agg(F.count(F.lit(1)).alias("event_count"))
        .select(
            "event_date",
            "batch_date",
            F.datediff("batch_date", "event_date").cast("int").alias("days_late"),
            "event_count",
        )
        .orderBy("event_date", "batch_date")
    )


def _timestamp_sql(text: str) -> str:
    """DuckDB SQL for an ISO-8601 time in UTC."""
    time = f"regexp_extract({text}, '{TIMESTAMP_PATTERN}', 1)"
    return f"TRY_CAST({time} || CASE WHEN length({time}) = 16 THEN ':00Z' ELSE 'Z' END AS TIMESTAMPTZ)"


def _decode_sql() -> str:
    """DuckDB SQL for the decoded events: the same rules, stated with DuckDB's JSON functions."""

    def attr(block: str, key: str) -> str:
        return f"json_extract_string(msg, '$.{block}.\"{key}\"')"

    def as_int(v: str) -> str:
        return (
            f"CASE WHEN regexp_full_match({v}, '\\s*([+-]?[0-9]+)(\\.0*)?\\s*') "
            f"THEN TRY_CAST(regexp_extract({v}, '([+-]?[0-9]+)', 1) AS BIGINT) END"
        )

    money = attr("attributes", "cost_usd")
    cost = (
        f"CASE WHEN regexp_full_match({money}, '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*') "
        f"AND isfinite(TRY_CAST(trim({money}) AS DOUBLE)) AND TRY_CAST(trim({money}) AS DOUBLE) >= 0 "
        f"THEN TRY_CAST(trim({money}) AS DOUBLE) END"
    )
    ts = _timestamp_sql(attr("attributes", "event.timestamp"))
    body_cases = " ".join(f"WHEN '{BODY_PREFIX}{et}' THEN '{et}'" for et in EVENT_TYPES)
    session = f"COALESCE({attr('attributes', 'session.id')}, {attr('attributes', SESSION_ID_FALLBACK)})"
    required = [session] + [attr("attributes", k) for k in COMMON_ATTRIBUTES if k != "session.id"]
    required += [attr("scope", k) for k in SCOPE_KEYS] + [attr("resource", k) for k in RESOURCE_KEYS]
    typed, checks = [], []
    for name, dtype in TYPE_COLUMNS:
        raw = attr("attributes", name)
        if name == "cost_usd":
            typed.append((name, cost))
        elif dtype == T.LongType():
            typed.append((name, as_int(raw)))
        else:
            typed.append((name, raw))
    for et, spec in TYPE_FIELDS.items():
        conds = [f"{attr('attributes', n)} IS NOT NULL" for n in spec["text"]]
        conds += [f"{as_int(attr('attributes', n))} IS NOT NULL" for n in spec["int"]]
        conds += [f"{cost} IS NOT NULL" for _ in spec["money"]]
        conds += [
            f"({attr('attributes', n)} IS NULL OR {as_int(attr('attributes', n))} IS NOT NULL)" for n in spec["optional_int"]
        ]
        checks.append(f"WHEN '{et}' THEN {' AND '.join(conds) if conds else 'TRUE'}")
    return f"""
WITH l AS (
  SELECT line_no, file_name, line, CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE FALSE END AS is_obj
  FROM telemetry_lines
), b AS (
  SELECT *, CASE WHEN is_obj THEN json_extract(line, '$.logEvents') END AS le FROM l
), lines AS (
  SELECT *, is_obj AND (le IS NULL OR json_type(le) IN ('NULL', 'ARRAY')) AS ok,
         TRY_CAST(json_extract_string(line, '$.year') AS INTEGER) AS y,
         TRY_CAST(json_extract_string(line, '$.month') AS INTEGER) AS mo,
         TRY_CAST(json_extract_string(line, '$.day') AS INTEGER) AS d
  FROM b
), events AS (
  SELECT line_no, file_name, TRY(make_date(y, mo, d)) AS batch_date, i AS event_index,
         json_extract(le, '$[' || i || ']') AS e
  FROM (SELECT *, unnest(generate_series(0, CAST(json_array_length(le) AS BIGINT) - 1)) AS i FROM lines
        WHERE ok AND json_type(le) = 'ARRAY')
), msgs AS (
  SELECT *, CASE WHEN json_type(e, '$.message') = 'VARCHAR' THEN json_extract_string(e, '$.message') END AS msg
  FROM events
), parsed AS (
  SELECT *, CASE WHEN msg IS NOT NULL AND json_valid(msg) THEN json_type(msg) = 'OBJECT' ELSE FALSE END AS msg_ok
  FROM msgs
), typed AS (
  SELECT line_no, file_name, batch_date, event_index,
         CASE WHEN msg_ok THEN CASE json_extract_string(msg, '$.body') {body_cases} END END AS event_type,
         COALESCE(json_extract_string(e, '$.id'), sha256(msg)) AS event_id,
         CASE WHEN msg_ok THEN {session} END AS session_id,
         CASE WHEN msg_ok THEN {attr('attributes', 'user.email')} END AS user_email,
         CASE WHEN msg_ok THEN {ts} END AS timestamp,
         CASE WHEN msg_ok THEN {attr('attributes', 'terminal.type')} END AS terminal_type,
         CASE WHEN msg_ok THEN {attr('attributes', 'organization.id')} END AS org_id,
         CASE WHEN msg_ok THEN {attr('scope', 'version')} END AS scope_version,
         msg_ok AND {' AND '.join(f'{r} IS NOT NULL' for r in required)} AS common_ok,
         {', '.join(f'CASE WHEN msg_ok THEN {expr} END AS {name}' for name, expr in typed)},
         msg
  FROM parsed
), decoded AS (
  SELECT *, CAST(timezone('UTC', timestamp) AS DATE) AS event_date FROM typed
  WHERE event_type IS NOT NULL AND common_ok AND timestamp IS NOT NULL
    AND CASE event_type {' '.join(checks)} END
)
"""


DECODE_SQL = _decode_sql()

DECODED_EVENTS_SQL = DECODE_SQL + f"SELECT {', '.join(DECODED_EVENT_COLUMNS)} FROM decoded"

INGEST_COUNTS_SQL = DECODE_SQL + """,
counts AS (
  SELECT 0 AS k, 'batches' AS item, (SELECT COUNT(*) FROM lines WHERE ok) AS count
  UNION ALL SELECT 1, 'api_request', (SELECT COUNT(*) FROM decoded WHERE event_type = 'api_request')
  UNION ALL SELECT 2, 'tool_decision', (SELECT COUNT(*) FROM decoded WHERE event_type = 'tool_decision')
  UNION ALL SELECT 3, 'tool_result', (SELECT COUNT(*) FROM decoded WHERE event_type = 'tool_result')
  UNION ALL SELECT 4, 'user_prompt', (SELECT COUNT(*) FROM decoded WHERE event_type = 'user_prompt')
  UNION ALL SELECT 5, 'api_error', (SELECT COUNT(*) FROM decoded WHERE event_type = 'api_error')
  UNION ALL SELECT 6, 'errors', (SELECT COUNT(*) FROM lines WHERE NOT ok) + (SELECT COUNT(*) FROM events)
                                - (SELECT COUNT(*) FROM decoded)
)
SELECT item, count FROM counts ORDER BY k
"""

DROP_PARTITION_IMPACT_SQL = DECODE_SQL + """
SELECT event_date, batch_date, CAST(batch_date - event_date AS INTEGER) AS days_late, COUNT(*) AS event_count
FROM decoded GROUP BY event_date, batch_date ORDER BY event_date, batch_date
"""


def _load_sql(table: str) -> str:
    cols = COMMON_COLUMNS + [n for n, _ in OWN_FIELDS[table]]
    return DECODE_SQL + f"SELECT {', '.join(cols)} FROM decoded WHERE event_type = '{TABLE_EVENT_TYPE[table]}'"


API_REQUESTS_LOAD_SQL = _load_sql("api_requests")
TOOL_DECISIONS_LOAD_SQL = _load_sql("tool_decisions")
TOOL_RESULTS_LOAD_SQL = _load_sql("tool_results")
USER_PROMPTS_LOAD_SQL = _load_sql("user_prompts")
API_ERRORS_LOAD_SQL = _load_sql("api_errors")


def _rejects_sql() -> str:
    """DuckDB SQL for the reject quarantine, with the decoder's first-failure reasons."""

    def attr(block: str, key: str) -> str:
        return f"json_extract_string(jmsg, '$.{block}.\"{key}\"')"

    def bad_int(v: str) -> str:
        return (
            f"NOT COALESCE(regexp_full_match({v}, '\\s*([+-]?[0-9]+)(\\.0*)?\\s*') "
            f"AND TRY_CAST(regexp_extract({v}, '([+-]?[0-9]+)', 1) AS BIGINT) IS NOT NULL, FALSE)"
        )

    def bad_money(v: str) -> str:
        return (
            f"NOT COALESCE(regexp_full_match({v}, '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*') "
            f"AND isfinite(TRY_CAST(trim({v}) AS DOUBLE)) AND TRY_CAST(trim({v}) AS DOUBLE) >= 0, FALSE)"
        )

    bad_ts = f"{_timestamp_sql(attr('attributes', 'event.timestamp'))} IS NULL"
    body_cases = " ".join(f"WHEN '{BODY_PREFIX}{et}' THEN '{et}'" for et in EVENT_TYPES)
    steps = ["WHEN msg IS NULL THEN 'message missing'", "WHEN NOT msg_ok THEN 'message is not a JSON object'"]
    steps.append(f"WHEN (CASE json_extract_string(jmsg, '$.body') {body_cases} END) IS NULL THEN 'unknown body'")
    for key in COMMON_ATTRIBUTES:
        value = (
            f"COALESCE({attr('attributes', key)}, {attr('attributes', SESSION_ID_FALLBACK)})"
            if key == "session.id"
            else attr("attributes", key)
        )
        steps.append(f"WHEN {value} IS NULL THEN 'missing attribute {key}'")
    steps += [f"WHEN {attr('scope', k)} IS NULL THEN 'missing scope {k}'" for k in SCOPE_KEYS]
    steps += [f"WHEN {attr('resource', k)} IS NULL THEN 'missing resource {k}'" for k in RESOURCE_KEYS]
    missing, bad = [], []
    for et, spec in TYPE_FIELDS.items():
        absent = [f"WHEN {attr('attributes', n)} IS NULL THEN 'missing field {n}'" for n in spec["text"] + spec["int"] + spec["money"]]
        broken = [f"WHEN {bad_int(attr('attributes', n))} THEN 'bad integer {n}'" for n in spec["int"]]
        broken += [f"WHEN {bad_money(attr('attributes', n))} THEN 'bad amount {n}'" for n in spec["money"]]
        broken += [
            f"WHEN {attr('attributes', n)} IS NOT NULL AND {bad_int(attr('attributes', n))} THEN 'bad integer {n}'"
            for n in spec["optional_int"]
        ]
        missing.append(f"WHEN '{et}' THEN CASE {' '.join(absent)} END")
        bad.append(f"WHEN '{et}' THEN CASE {' '.join(broken or ['WHEN FALSE THEN NULL'])} END")
    body = f"(CASE json_extract_string(jmsg, '$.body') {body_cases} END)"
    type_reason = (
        f"COALESCE(CASE {body} {' '.join(missing)} END, "
        f"CASE WHEN {bad_ts} THEN 'bad timestamp' ELSE CASE {body} {' '.join(bad)} END END)"
    )
    return DECODE_SQL + f""",
guarded AS (
  -- only messages that parsed as objects are handed to the JSON extractors
  SELECT *, CASE WHEN msg_ok THEN msg END AS jmsg FROM parsed
),
event_rejects AS (
  SELECT line_no, CAST(event_index AS INTEGER) AS event_index,
         CASE {' '.join(steps)} ELSE {type_reason} END AS reason, msg AS raw
  FROM guarded
)
SELECT line_no, CAST(NULL AS INTEGER) AS event_index, 'line is not a JSON object' AS reason, line AS raw
FROM lines WHERE NOT ok
UNION ALL
SELECT * FROM event_rejects WHERE reason IS NOT NULL
"""


INGEST_REJECTS_SQL = _rejects_sql()

REJECT_SUMMARY_SQL = f"""
WITH rejects AS ({INGEST_REJECTS_SQL}), faults AS (
  SELECT line_no, CASE
    WHEN event_index IS NULL THEN
      CASE WHEN regexp_full_match(raw, '\\s*') THEN 'blank' WHEN json_valid(raw) THEN 'not_object' ELSE 'not_json' END
    WHEN reason LIKE 'message%' THEN 'bad_message'
    WHEN reason = 'unknown body' THEN 'unknown_body'
    WHEN reason LIKE 'missing%' THEN 'missing_key'
    ELSE 'bad_value' END AS reason
  FROM rejects
)
SELECT file_name, reason, COUNT(*) AS reject_count, MIN(line_no) AS first_line_no, MAX(line_no) AS last_line_no
FROM faults JOIN telemetry_lines USING (line_no)
GROUP BY file_name, reason ORDER BY reject_count DESC, file_name, reason
"""
