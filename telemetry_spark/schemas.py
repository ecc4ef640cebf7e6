"""Declared schemas of the raw inputs and the stored tables.

Nothing is inferred: every table is read with its schema, so a bad file fails
loudly instead of silently changing a type.
"""

from pyspark.sql import types as T

S, L, D, TS, DT = T.StringType(), T.LongType(), T.DoubleType(), T.TimestampType(), T.DateType()

COMMON_FIELDS = [
    ("event_id", S),
    ("session_id", S),
    ("user_email", S),
    ("timestamp", TS),
    ("event_date", DT),
    ("terminal_type", S),
    ("org_id", S),
    ("scope_version", S),
]

OWN_FIELDS = {
    "api_requests": [
        ("model", S),
        ("cost_usd", D),
        ("duration_ms", L),
        ("input_tokens", L),
        ("output_tokens", L),
        ("cache_read_tokens", L),
        ("cache_creation_tokens", L),
    ],
    "tool_decisions": [("tool_name", S), ("decision", S), ("source", S)],
    "tool_results": [
        ("tool_name", S),
        ("success", S),
        ("duration_ms", L),
        ("decision_source", S),
        ("decision_type", S),
        ("tool_result_size_bytes", L),
    ],
    "user_prompts": [("prompt_length", L)],
    "api_errors": [
        ("model", S),
        ("error", S),
        ("status_code", S),
        ("attempt", L),
        ("duration_ms", L),
    ],
}

# Event type carried by each fact table.
TABLE_EVENT_TYPE = {
    "api_requests": "api_request",
    "tool_decisions": "tool_decision",
    "tool_results": "tool_result",
    "user_prompts": "user_prompt",
    "api_errors": "api_error",
}


def _struct(fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FACT_SCHEMAS = {name: _struct(COMMON_FIELDS + own) for name, own in OWN_FIELDS.items()}

STAFF_FIELDS = ["email", "full_name", "practice", "level", "location"]
STAFF_DIRECTORY = _struct([(f, S) for f in STAFF_FIELDS])
EMPLOYEES = STAFF_DIRECTORY

TELEMETRY_LINES = _struct([("line_no", L), ("file_name", S), ("line", S)])

DECODED_EVENTS = _struct([("event_id", S), ("event_type", S)] + COMMON_FIELDS[1:])

INGEST_REJECTS = T.StructType(
    [
        T.StructField("line_no", L),
        T.StructField("event_index", T.IntegerType()),
        T.StructField("reason", S),
        T.StructField("raw", S),
    ]
)

TABLE_SCHEMAS = {
    **FACT_SCHEMAS,
    "staff_directory": STAFF_DIRECTORY,
    "employees": EMPLOYEES,
    "telemetry_lines": TELEMETRY_LINES,
    "ingest_rejects": INGEST_REJECTS,
}
