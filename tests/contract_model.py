"""A plain-Python statement of the version-1 event contract, used to test the
Spark implementation row by row. Python's json module, like the producers'
parsers, keeps the last of repeated keys."""

import json
from decimal import Decimal

MIN_MS, MAX_MS = -62_135_596_800_000, 253_402_300_799_999
_MISSING = object()


def _reject_constant(name):
    raise ValueError(name)


def parse(value):
    """The parsed payload, _MISSING for blank text, or raises for non-JSON."""
    if value is None:
        raise ValueError("null")
    if value.strip(" \t\r\n") == "":
        return _MISSING
    return json.loads(value, parse_float=Decimal, parse_constant=_reject_constant)


def _field(obj, name):
    if not isinstance(obj, dict):
        return None
    return obj.get(name)


def _is_int32(x):
    return isinstance(x, int) and not isinstance(x, bool) and -2**31 <= x < 2**31


def _is_number(x):
    return isinstance(x, (int, Decimal)) and not isinstance(x, bool)


def _truncated(x):
    v = int(x)  # int() truncates Decimal toward zero
    return v if -2**63 <= v < 2**63 else None


def reason(value):
    try:
        obj = parse(value)
    except ValueError:
        return "malformed json"
    ver = _field(obj, "schemaVersion")
    if not _is_int32(ver):
        return "missing/invalid schemaVersion"
    if ver != 1:
        return f"unknown schemaVersion {ver} (this job speaks v1)"
    if not isinstance(_field(obj, "entityId"), str):
        return "missing/non-string entityId"
    if not _is_number(_field(obj, "amount")):
        return "missing/non-numeric amount"
    if not _is_int32(_field(obj, "eventType")):
        return "missing/non-int eventType"
    ts = _field(obj, "timestamp")
    if not _is_number(ts):
        return "missing/non-numeric timestamp"
    t = _truncated(ts)
    if t is None or t < MIN_MS or t > MAX_MS:
        return "timestamp out of range"
    return None


def decode(value):
    """(schema_version, entity_id, amount, event_type, timestamp)."""
    try:
        obj = parse(value)
    except ValueError:
        return (None,) * 5
    f = {k: _field(obj, k) for k in ["schemaVersion", "entityId", "amount", "eventType", "timestamp"]}
    return (f["schemaVersion"] if _is_int32(f["schemaVersion"]) else None,
            f["entityId"] if isinstance(f["entityId"], str) else None,
            float(f["amount"]) if _is_number(f["amount"]) else None,
            f["eventType"] if _is_int32(f["eventType"]) else None,
            _truncated(f["timestamp"]) if _is_number(f["timestamp"]) else None)
