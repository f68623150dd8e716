"""HTML character reference decoding as a JVM-side column expression.

Spark has no built-in HTML unescape. Named references come from the HTML5 table that
ships with Python's standard library (``html.entities.html5``), turned into one
literal map at plan time; numeric references are decoded through UTF-32. Strings
without ``&`` skip the work entirely.
"""

from __future__ import annotations

import html.entities
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names that HTML5 also accepts without a semicolon, longer ones first.
_BARE = "|".join(sorted((n for n in html.entities.html5 if not n.endswith(";")), key=lambda n: (-len(n), n)))
# A reference: numeric (decimal or hex) or named; the semicolon may be missing after numbers and old names.
ENTITY_PATTERN = rf"&(?:#[0-9]+;?|#[xX][0-9A-Fa-f]+;?|[A-Za-z][A-Za-z0-9]*;|{_BARE})"
# References to these code points mean the characters of Windows-1252.
_WINDOWS = "".join(bytes([b]).decode("cp1252", errors="ignore") or chr(b) for b in range(0x80, 0xA0))


_SEP = "\u0000"


@lru_cache(maxsize=1)
def _named_table() -> tuple[str, str]:
    names, values = [], []
    for name, value in sorted(html.entities.html5.items()):
        if _SEP not in value:
            names.append("&" + name)
            values.append(value)
    return _SEP.join(names), _SEP.join(values)


def _named_references() -> Column:
    """Reference → text map, built from two literal strings so the plan holds a handful of
    nodes; the optimizer folds it into one map literal."""
    names, values = _named_table()
    return F.map_from_arrays(F.split(F.lit(names), _SEP, -1), F.split(F.lit(values), _SEP, -1))


def _code_point_to_string(cp: Column) -> Column:
    """The character of a Unicode code point; U+FFFD for invalid or surrogate values."""
    valid = (cp > 0) & (cp <= 0x10FFFF) & ~((cp >= 0xD800) & (cp <= 0xDFFF))
    hex8 = F.lpad(F.hex(F.when(valid, cp).otherwise(F.lit(0xFFFD))), 8, "0")
    windows = F.substring(F.lit(_WINDOWS), (cp - 0x7F).cast("int"), F.lit(1))
    return F.when((cp >= 0x80) & (cp < 0xA0), windows).otherwise(F.decode(F.unhex(hex8), "UTF-32"))


def _decode_reference(ref: Column) -> Column:
    is_hex = ref.startswith("&#x") | ref.startswith("&#X")
    is_dec = ref.startswith("&#") & ~is_hex
    digits = F.regexp_replace(ref, r"^&#[xX]?0*|;$", "")
    # More digits than any code point has; such a number is invalid, as is zero.
    few = F.when(F.length(digits).between(1, 7), digits).otherwise("0")
    hex_cp = F.conv(few, 16, 10).cast("long")
    dec_cp = F.when(is_dec, few).otherwise("0").cast("long")
    # An unknown name can begin with one that needs no semicolon.
    bare = F.regexp_extract(ref, rf"^&(?:{_BARE})", 0)
    begun = F.concat(F.element_at(_named_references(), bare), F.substring(ref, F.length(bare) + 1, F.length(ref)))
    return (
        F.when(is_hex, _code_point_to_string(hex_cp))
        .when(is_dec, _code_point_to_string(dec_cp))
        .otherwise(F.coalesce(F.element_at(_named_references(), ref), begun, ref))
    )


def html_unescape(s: Column) -> Column:
    """Replace every HTML character reference in ``s`` with the text it stands for.

    References are decoded once, left to right; unknown names stay as written.
    """
    parts = F.split(s, ENTITY_PATTERN, -1)
    refs = F.regexp_extract_all(s, F.lit(ENTITY_PATTERN), 0)
    decoded = F.transform(refs, _decode_reference)
    # parts has one more element than refs: interleave them.
    joined = F.aggregate(
        F.arrays_zip(decoded.alias("d"), F.slice(parts, 2, F.size(parts)).alias("p")),
        F.element_at(parts, 1),
        lambda acc, x: F.concat(acc, x["d"], x["p"]),
    )
    return F.when(s.contains("&"), joined).otherwise(s)
