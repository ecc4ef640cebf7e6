"""A slow, obviously-correct decoder of raw log lines, written with ``json``.

It implements the same validation rules as the Spark decoder, one line at a
time, and serves as the oracle for it in the tests.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import math
import re

PREFIX = "codeagent."
TYPES = ("api_request", "tool_decision", "tool_result", "user_prompt", "api_error")
COMMON = ("event.timestamp", "session.id", "user.email", "user.id", "user.account_uuid", "organization.id", "terminal.type")
SCOPE = ("name", "version")
RESOURCE = (
    "host.arch", "host.name", "os.type", "os.version", "service.name",
    "service.version", "user.practice", "user.profile", "user.serial",
)
TEXT = {
    "api_request": ["model"],
    "tool_decision": ["tool_name", "decision", "source"],
    "tool_result": ["tool_name", "success", "decision_source", "decision_type"],
    "user_prompt": [],
    "api_error": ["model", "error", "status_code"],
}
INTS = {
    "api_request": ["duration_ms", "input_tokens", "output_tokens", "cache_read_tokens", "cache_creation_tokens"],
    "tool_decision": [],
    "tool_result": ["duration_ms"],
    "user_prompt": ["prompt_length"],
    "api_error": ["attempt", "duration_ms"],
}
INT_RE = re.compile(r"^[ \t\n\r\f\v]*([+-]?[0-9]+)(\.0*)?[ \t\n\r\f\v]*$")
MONEY_RE = re.compile(r"^[ \t\n\r\f\v]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\f\v]*$")
TS_RE = re.compile(r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(?:Z|\+00(?::?00)?)$")


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"))


def _int(s):
    m = INT_RE.match(s) if s is not None else None
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**63) <= v < 2**63 else None


def _money(s):
    if s is None or not MONEY_RE.match(s):
        return None
    v = float(s)
    return v if math.isfinite(v) and v >= 0 else None


def _ts(s):
    m = TS_RE.match(s) if s is not None else None
    if not m:
        return None
    day, hh, mm, ss, frac = m.groups()
    try:
        base = dt.datetime.fromisoformat(f"{day}T{hh}:{mm}:{ss or '00'}")
    except ValueError:
        return None
    return base.replace(microsecond=int((frac or "0").ljust(6, "0")[:6]))


def _refuse(constant):
    raise ValueError(f"{constant} is not JSON")


def _object(text):
    try:
        o = json.loads(text, parse_constant=_refuse)
    except (ValueError, TypeError):
        return None
    return o if isinstance(o, dict) else None


def decode_line(line_no: int, line: str):
    """Returns (is_batch, accepted events, rejects) for one raw line."""
    o = _object(line)
    if o is None:
        return False, [], [(line_no, None)]
    events = o.get("logEvents")
    if events is None:
        return True, [], []
    if not isinstance(events, list):
        return False, [], [(line_no, None)]
    ok, bad = [], []
    for i, ev in enumerate(events):
        row = _event(ev) if isinstance(ev, dict) else None
        if row is None:
            bad.append((line_no, i))
        else:
            ok.append(row)
    return True, ok, bad


def _event(ev):
    msg = ev.get("message")
    if not isinstance(msg, str):
        return None
    m = _object(msg)
    if m is None:
        return None
    body = m.get("body")
    et = next((t for t in TYPES if body == PREFIX + t), None)
    if et is None:
        return None
    a = m.get("attributes") if isinstance(m.get("attributes"), dict) else {}
    scope = m.get("scope") if isinstance(m.get("scope"), dict) else {}
    res = m.get("resource") if isinstance(m.get("resource"), dict) else {}
    a = {k: _text(v) for k, v in a.items()}
    if a.get("session.id") is None and a.get("session_id") is not None:
        a["session.id"] = a["session_id"]
    if any(a.get(k) is None for k in COMMON):
        return None
    if any(scope.get(k) is None for k in SCOPE) or any(res.get(k) is None for k in RESOURCE):
        return None
    ts = _ts(a["event.timestamp"])
    if ts is None:
        return None
    row = {
        "event_id": hashlib.sha256(msg.encode()).hexdigest() if ev.get("id") is None else _text(ev["id"]),
        "event_type": et,
        "session_id": a["session.id"],
        "user_email": a["user.email"],
        "timestamp": ts,
        "event_date": ts.date(),
        "terminal_type": a["terminal.type"],
        "org_id": a["organization.id"],
        "scope_version": _text(scope.get("version")),
    }
    for k in TEXT[et]:
        if a.get(k) is None:
            return None
        row[k] = a[k]
    for k in INTS[et]:
        v = _int(a.get(k))
        if v is None:
            return None
        row[k] = v
    if et == "api_request":
        v = _money(a.get("cost_usd"))
        if v is None:
            return None
        row["cost_usd"] = v
    if et == "tool_result":
        raw = a.get("tool_result_size_bytes")
        v = _int(raw)
        if raw is not None and v is None:
            return None
        row["tool_result_size_bytes"] = v
    return row
