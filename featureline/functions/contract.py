"""The version-1 event contract as column expressions.

A payload is parsed once into a ``VARIANT`` (``try_parse_json``). Each contract
field is then extracted once as a VARIANT and its JSON literal type read once
with ``schema_of_variant``, which keeps the literal's own type: integers written
without fraction or exponent are ``BIGINT``, other numbers are ``DECIMAL`` or
``DOUBLE``, text is ``STRING`` and a JSON null is ``VOID``. Typed extraction
alone would coerce ``"1"``, ``true`` and ``1.5`` to 1, so every typed value is
gated on its literal type.

Use :func:`with_fields` to add the extracted columns, then :func:`reason`,
:func:`gate_reason` and :func:`decoded_fields`, which read those columns so
that the parse and the per-field work happen once per record.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureline.schemas import CONTRACT_VERSION, MAX_EVENT_MS, MIN_EVENT_MS

# Payload field names of contract version 1, in the order they are checked.
FIELD_VERSION = "schemaVersion"
FIELD_ENTITY = "entityId"
FIELD_AMOUNT = "amount"
FIELD_EVENT_TYPE = "eventType"
FIELD_TIMESTAMP = "timestamp"
FIELDS = [FIELD_VERSION, FIELD_ENTITY, FIELD_AMOUNT, FIELD_EVENT_TYPE, FIELD_TIMESTAMP]

# Rejection reasons, as the quarantine and the reject reports show them.
REASON_MALFORMED = "malformed json"
REASON_VERSION = "missing/invalid schemaVersion"
REASON_ENTITY = "missing/non-string entityId"
REASON_AMOUNT = "missing/non-numeric amount"
REASON_EVENT_TYPE = "missing/non-int eventType"
REASON_TIMESTAMP = "missing/non-numeric timestamp"
REASON_TIMESTAMP_RANGE = "timestamp out of range"

PARSED = "_v"


def _x(field: str) -> Column:
    return F.col("_x_" + field)


def _k(field: str) -> Column:
    return F.col("_k_" + field)


def parse(value: Column) -> Column:
    """The payload as a VARIANT, or null when it is null or not JSON.

    The parser stops after the first value, whatever follows. Text that is one
    value and nothing else also parses as the only item of an array, from which it
    is taken, and of an object."""
    item = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), value, F.lit("]"))), "$[0]", "variant")
    return F.when(F.try_parse_json(F.concat(F.lit('{"w":'), value, F.lit("}"))).isNotNull(), item)


def is_numeric_kind(kind: Column) -> Column:
    """True for the type names of JSON numbers."""
    return (kind == "BIGINT") | (kind == "DOUBLE") | (kind == "FLOAT") | kind.startswith("DECIMAL")


def _field(name: str) -> Column:
    return F.try_variant_get(F.col(PARSED), "$." + name, "variant")


def amount_missing() -> Column:
    """True when the payload has no amount, or a null one."""
    return _field(FIELD_AMOUNT).isNull() | F.is_variant_null(_field(FIELD_AMOUNT))


def with_fields(records: DataFrame, value_col: str = "value", renamed_amount: str | None = None) -> DataFrame:
    """Adds the parsed payload, each contract field as a VARIANT (``_x_<f>``,
    null when absent or when the payload is not an object) and its literal type
    (``_k_<f>``), plus the typed values the rules need (``_t_<f>``). The field
    ``renamed_amount`` stands in for a missing amount."""
    p = records.withColumn(PARSED, parse(F.col(value_col)))
    fields = {f: _field(f) for f in FIELDS}
    if renamed_amount:
        fields[FIELD_AMOUNT] = F.when(amount_missing(), _field(renamed_amount)).otherwise(fields[FIELD_AMOUNT])
    p = p.select("*", *[x.alias("_x_" + f) for f, x in fields.items()])
    p = p.select("*", *[F.schema_of_variant(_x(f)).alias("_k_" + f) for f in FIELDS])
    int_t = {f: F.when(_k(f) == "BIGINT", F.try_variant_get(_x(f), "$", "int")) for f in (FIELD_VERSION, FIELD_EVENT_TYPE)}
    return p.select(
        "*",
        int_t[FIELD_VERSION].alias("_t_" + FIELD_VERSION),
        F.when(_k(FIELD_ENTITY) == "STRING", F.try_variant_get(_x(FIELD_ENTITY), "$", "string")).alias("_t_" + FIELD_ENTITY),
        F.when(is_numeric_kind(_k(FIELD_AMOUNT)), F.try_variant_get(_x(FIELD_AMOUNT), "$", "double")).alias("_t_" + FIELD_AMOUNT),
        int_t[FIELD_EVENT_TYPE].alias("_t_" + FIELD_EVENT_TYPE),
        F.when(is_numeric_kind(_k(FIELD_TIMESTAMP)), F.try_variant_get(_x(FIELD_TIMESTAMP), "$", "bigint")).alias("_t_" + FIELD_TIMESTAMP),
    )


def drop_fields(df: DataFrame) -> DataFrame:
    """Removes the columns added by with_fields."""
    return df.drop(PARSED, *["_x_" + f for f in FIELDS], *["_k_" + f for f in FIELDS], *["_t_" + f for f in FIELDS])


def _t(field: str) -> Column:
    return F.col("_t_" + field)


def unknown_version_reason(version: Column) -> Column:
    """Reason text for a version other than the one this library speaks."""
    return F.concat(
        F.lit("unknown schemaVersion "), version.cast("string"),
        F.lit(f" (this job speaks v{CONTRACT_VERSION})"),
    )


def is_blank(value: Column) -> Column:
    """Empty or JSON-whitespace-only text."""
    return value.rlike(r"^[ \t\r\n]*$")


def is_malformed(value: Column) -> Column:
    """Null payloads and non-blank text that does not parse as JSON. Blank text
    is not malformed: it simply carries no fields."""
    return value.isNull() | (F.col(PARSED).isNull() & ~is_blank(value))


def gate_reason(value: Column) -> Column:
    """The version gate: the first two contract rules, before any field check."""
    ver = _t(FIELD_VERSION)
    return (
        F.when(is_malformed(value), F.lit(REASON_MALFORMED))
        .when(ver.isNull(), F.lit(REASON_VERSION))
        .when(ver != CONTRACT_VERSION, unknown_version_reason(ver))
    )


def reason(value: Column) -> Column:
    """First failing contract rule, or null for a valid payload."""
    ts = _t(FIELD_TIMESTAMP)
    return (
        F.when(is_malformed(value), F.lit(REASON_MALFORMED))
        .when(_t(FIELD_VERSION).isNull(), F.lit(REASON_VERSION))
        .when(_t(FIELD_VERSION) != CONTRACT_VERSION, unknown_version_reason(_t(FIELD_VERSION)))
        .when(_t(FIELD_ENTITY).isNull(), F.lit(REASON_ENTITY))
        .when(~F.coalesce(is_numeric_kind(_k(FIELD_AMOUNT)), F.lit(False)), F.lit(REASON_AMOUNT))
        .when(_t(FIELD_EVENT_TYPE).isNull(), F.lit(REASON_EVENT_TYPE))
        .when(~F.coalesce(is_numeric_kind(_k(FIELD_TIMESTAMP)), F.lit(False)), F.lit(REASON_TIMESTAMP))
        .when(ts.isNull() | (ts < MIN_EVENT_MS) | (ts > MAX_EVENT_MS), F.lit(REASON_TIMESTAMP_RANGE))
    )


def decoded_fields() -> list[Column]:
    """Typed event fields; each is null when absent or of the wrong JSON type."""
    return [
        _t(FIELD_VERSION).alias("schema_version"),
        _t(FIELD_ENTITY).alias("entity_id"),
        _t(FIELD_AMOUNT).alias("amount"),
        _t(FIELD_EVENT_TYPE).alias("event_type"),
        _t(FIELD_TIMESTAMP).alias("timestamp"),
    ]


def outcome(records: DataFrame, columns: list[Column], keep: list[str], renamed_amount: str | None = None) -> DataFrame:
    """``keep`` columns of ``records`` plus ``columns`` computed from the
    extracted contract fields.

    The computed columns are produced by a generator over a one-element array.
    Without it, a later filter on them (such as ``reason IS NULL``) would be
    pushed down to the scan with every rule rewritten in terms of the raw
    text, parsing each payload once per rule; filters are not pushed below a
    generator's output, so the parse and field extraction run once per record.
    """
    p = with_fields(records, renamed_amount=renamed_amount)
    return p.select(*keep, F.inline(F.array(F.struct(*columns))))
