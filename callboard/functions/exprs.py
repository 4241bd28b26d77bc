"""Scalar column expressions.

Rounding follows one rule everywhere: ``rnd(x, n)`` multiplies by ``10**n``,
rounds half away from zero and divides back, all in doubles. Spark's
``round(x, n)`` on a double rounds the decimal text of ``x`` and so gives
1.01 for ``201 * 100 / 20000``; the board wants 1.0, which is what rounding
``x * 100`` (= 100.49999999999999) gives.

JSON payloads are parsed into ``VARIANT`` values. ``try_variant_get`` without
a target type returns SQL NULL only for an absent key and a variant null for
a key holding JSON ``null``; that difference carries the "first key present"
rule of the loader.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def rnd(x: Column, n: int) -> Column:
    """``x`` rounded to ``n`` places, half away from zero, in doubles."""
    scale = float(10**n)
    return F.round(x.cast("double") * F.lit(scale), 0) / F.lit(scale)


def pct(num: Column, den: Column, n: int = 2) -> Column:
    """``rnd(num * 100 / den, n)``; a zero or NULL divisor gives NULL."""
    return rnd(F.try_divide(num.cast("double") * F.lit(100.0), den.cast("double")), n)


def day_of_week(d: Column) -> Column:
    """Weekday number, Sunday 0 to Saturday 6."""
    return (F.dayofweek(d) - 1).cast("int")


def day_name(d: Column) -> Column:
    """English full weekday name, e.g. ``Sunday``."""
    return F.date_format(d, "EEEE")


def is_2xx(status: Column) -> Column:
    return (status >= 200) & (status <= 299)


def json_kind(body: Column) -> Column:
    """'object', 'array' or 'scalar' for JSON text, from its first
    non-blank character. Only meaningful for text that parses; it avoids
    walking large parsed bodies just to learn their shape."""
    first = F.regexp_extract(body, r"^[ \t\r\n]*(\S)", 1)
    return (
        F.when(first == "{", F.lit("object"))
        .when(first == "[", F.lit("array"))
        .when(first != "", F.lit("scalar"))
    )


def first_present(v: Column, keys: Sequence[str]) -> Column:
    """Variant value of the first key of ``keys`` present in object ``v``.

    A key holding JSON null counts as present and yields a variant null;
    SQL NULL means none of the keys is present (or ``v`` is not an object)."""
    return F.coalesce(*[F.try_variant_get(v, f"$.{k}", "variant") for k in keys])


def variant_is_array(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>").isNotNull()


def variant_is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def variant_text(v: Column) -> Column:
    """Text of a scalar JSON value: a string as is, a number or boolean in its
    JSON spelling, NULL for JSON null or a missing value."""
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("string"))
        .when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))
        .otherwise(F.to_json(v))
    )


def as_int_half_even(v: Column) -> Column:
    """JSON number to INT, rounding halves to even; JSON null stays NULL."""
    return F.bround(F.try_variant_get(v, "$", "double"), 0).cast("int")


# Wall-clock time text: date, 'T' or a space, time, optional fraction, optional
# zone offset or 'Z'. The offset is ignored.
_TIME_TEXT = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d{1,9})?)(Z|[+-]\d{2}(:?\d{2})?)?$"


def parse_wallclock(text: Column, what: str) -> Column:
    """Parse time text as local wall-clock ``TIMESTAMP_NTZ``.

    NULL stays NULL. Text of any other form stops the job with an error
    naming ``what``, rather than storing a silent NULL."""
    local = F.concat_ws(
        " ", F.regexp_extract(text, _TIME_TEXT, 1), F.regexp_extract(text, _TIME_TEXT, 2)
    )
    return (
        F.when(text.isNull(), F.lit(None).cast("timestamp_ntz"))
        .when(text.rlike(_TIME_TEXT), local.cast("timestamp_ntz"))
        .otherwise(
            F.raise_error(F.concat(F.lit(f"invalid {what} time text: "), text)).cast(
                "timestamp_ntz"
            )
        )
    )
