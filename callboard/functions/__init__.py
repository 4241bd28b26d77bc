"""Column expressions shared by the operators. All of them are built-in Spark
functions, so plans stay inside the JVM and whole-stage code generation."""

from callboard.functions.exprs import (
    as_int_half_even,
    day_name,
    day_of_week,
    first_present,
    is_2xx,
    json_kind,
    parse_wallclock,
    pct,
    rnd,
    variant_is_array,
    variant_is_object,
    variant_text,
)

__all__ = [
    "as_int_half_even",
    "day_name",
    "day_of_week",
    "first_present",
    "is_2xx",
    "json_kind",
    "parse_wallclock",
    "pct",
    "rnd",
    "variant_is_array",
    "variant_is_object",
    "variant_text",
]
