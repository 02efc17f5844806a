"""Device identity: MAC normalisation, certificates and software fingerprints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHA256_BLOCK = 64


def normalise_mac(mac: Column) -> Column:
    """Upper case with ``-`` replaced by ``:``; nothing else is cleaned."""
    return F.translate(F.upper(mac), "-", ":")


def hmac_sha256_hex(key: str, message: Column) -> Column:
    """Lower-case hex HMAC-SHA256 of ``message`` (UTF-8) under ``key``.

    Built from ``sha2`` as ``H((K ^ opad) || H((K ^ ipad) || m))`` so it runs
    inside generated code.  The key appears as a literal in query plans; pass
    it in from a secret store, never hard-code a real one.
    """
    k = key.encode("utf-8")
    if len(k) > SHA256_BLOCK:
        import hashlib
        k = hashlib.sha256(k).digest()
    k = k.ljust(SHA256_BLOCK, b"\0")
    ipad = bytes(b ^ 0x36 for b in k).hex()
    opad = bytes(b ^ 0x5C for b in k).hex()
    inner = F.unhex(F.sha2(F.concat(F.unhex(F.lit(ipad)), F.encode(message, "UTF-8")), 256))
    return F.sha2(F.concat(F.unhex(F.lit(opad)), inner), 256)


# Characters that Python's default JSON writer leaves as they are: printable
# ASCII except the double quote and the backslash.
_PLAIN_JSON = r"^[\x20\x21\x23-\x5B\x5D-\x7E]*\z"

_SHORT_ESCAPES = {'"': '\\"', "\\": "\\\\", "\n": "\\n", "\r": "\\r", "\t": "\\t", "\b": "\\b", "\f": "\\f"}


def python_json_string(value: Column) -> Column:
    """A JSON string literal as Python's ``json.dumps`` writes it by default.

    Quotes and backslashes are escaped, control characters use the short or
    ``\\u00XX`` forms, and every non-ASCII character becomes ``\\uXXXX`` with
    lower-case hex (a surrogate pair beyond the basic plane).  Plain ASCII, by
    far the common case, skips the per-character path.
    """
    chars = F.regexp_extract_all(value, F.lit("(?s)."), 0)

    def escape(ch: Column) -> Column:
        utf16 = F.lower(F.hex(F.encode(ch, "UTF-16BE")))
        expr = None
        for raw, esc in _SHORT_ESCAPES.items():
            cond = ch == F.lit(raw)
            expr = F.when(cond, F.lit(esc)) if expr is None else expr.when(cond, F.lit(esc))
        return (expr
                .when(ch.rlike(_PLAIN_JSON), ch)
                .when(F.length(utf16) == 8,
                      F.concat(F.lit("\\u"), F.substring(utf16, 1, 4), F.lit("\\u"), F.substring(utf16, 5, 4)))
                .otherwise(F.concat(F.lit("\\u"), utf16)))

    slow = F.array_join(F.transform(chars, escape), "")
    body = F.when(value.rlike(_PLAIN_JSON), value).otherwise(slow)
    return F.concat(F.lit('"'), body, F.lit('"'))


def fingerprint(agent_version: Column, gpu_model: Column, os_type: Column, os_version: Column) -> Column:
    """First 16 hex digits of SHA-256 over the JSON text of the software identity.

    The object has keys ``agent_version, gpu_model, os_type, os_version`` in
    that order, written as Python's JSON writer does (``", "`` and ``": "``);
    a null value is replaced by ``unknown``.
    """
    parts = []
    for i, (name, col) in enumerate((("agent_version", agent_version), ("gpu_model", gpu_model),
                                     ("os_type", os_type), ("os_version", os_version))):
        prefix = ("{" if i == 0 else ", ") + f'"{name}": '
        parts += [F.lit(prefix), python_json_string(F.coalesce(col, F.lit("unknown")))]
    text = F.concat(*parts, F.lit("}"))
    return F.substring(F.sha2(F.encode(text, "UTF-8"), 256), 1, 16)


def row_identity(rows: DataFrame) -> Column:
    """SHA-256 over all columns of ``rows``, the same for rows that are equal in each of them.

    Text counts exactly as it is.  Null equals null, NaN equals NaN, and -0.0 equals 0.0.
    """
    parts = []
    for field in rows.schema.fields:
        value = F.col(field.name)
        if field.dataType.typeName() in ("double", "float"):
            value = value + F.lit(0.0)  # turns -0.0 into 0.0
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts).cast("binary"), 256)
