"""Column expressions shared by the models and reports.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the row path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flotilla.schemas import UNKNOWN_INSPECTION_TYPE


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing spaces only; tabs and no-break spaces stay."""
    return F.trim(col_(c))


def normalize_code(c: str | Column) -> Column:
    """Centre code as the master keys it: spaces trimmed, then upper-cased."""
    return F.upper(F.trim(col_(c)))


def month_start(c: str | Column) -> Column:
    """First day of the month of a date or timestamp, as a date (NULL stays NULL)."""
    return F.trunc(col_(c).cast("date"), "month")


def minute_index(c: str | Column) -> Column:
    """Minutes since 1970-01-01 00:00 of a wall-clock timestamp, seconds dropped.

    Read from the calendar fields, so no time zone is applied.
    """
    c = col_(c)
    return (F.datediff(c.cast("date"), F.lit("1970-01-01").cast("date")).cast("long") * 1440
            + F.hour(c) * 60 + F.minute(c))


def minutes_crossed(start: str | Column, end: str | Column) -> Column:
    """Minute boundaries crossed from ``start`` to ``end``: 10:00:59 to 10:01:01 is 1."""
    return minute_index(end) - minute_index(start)


def is_json_object(doc: str | Column) -> Column:
    """Whether a text is one valid JSON object and nothing else; never NULL.

    Spark's parsers read the first value of a text and ignore what follows, and take
    single quotes unless told not to. So the text is read once as the only element of a
    list and once as the only entry of an object: whatever could follow the object and
    end one of them breaks the other. Repeated keys are valid.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    elements = F.from_json(F.concat(F.lit("["), doc, F.lit("]")), "array<struct<a string>>", strict)
    entries = F.from_json(F.concat(F.lit('{"a":'), doc, F.lit("}")), "map<string, struct<a string>>", strict)
    return F.coalesce((F.size(elements) == 1) & elements[0].isNotNull() & (F.size(entries) == 1), F.lit(False))


def json_text_field(doc: str | Column, field: str) -> Column:
    """A top-level field of a JSON text as a string.

    The key must match exactly. A missing key, a JSON null, an invalid
    document or a NULL document give NULL. Strings come back untrimmed;
    numbers and booleans as their JSON text. Of repeated keys the first counts.
    """
    doc = col_(doc)
    return F.when(is_json_object(doc), F.get_json_object(doc, f"$.{field}"))


def inspection_type(metadata: str | Column) -> Column:
    """The inspection type recorded in the metadata, or ``unknown``."""
    return F.coalesce(json_text_field(metadata, "inspection_type"),
                      F.lit(UNKNOWN_INSPECTION_TYPE))


def exact_pct(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator * 100 / denominator`` in exact decimal, rounded once to 2 places.

    Halves round away from zero. A zero or NULL denominator gives NULL. Both
    are counted in hundredths, up to 10^27 of them; the remainder of the whole
    division decides the rounding, so no digit is lost on the way.
    """
    def hundredths(c: str | Column) -> Column:
        return (col_(c).cast("decimal(29,2)") * F.lit(100)).cast("decimal(31,0)")

    num, den = hundredths(numerator), F.nullif(hundredths(denominator), F.lit(0).cast("decimal(31,0)"))
    scaled, size = F.abs(num) * F.lit(10_000).cast("decimal(5,0)"), F.abs(den)
    rest = scaled % size
    whole = ((scaled - rest) / size).cast("decimal(36,0)")
    rounded = whole + F.when(rest * 2 >= size, F.lit(1)).otherwise(F.lit(0))
    signed = F.when((num < 0) != (den < 0), -rounded).otherwise(rounded)
    return (signed.cast("decimal(36,0)") * F.lit("0.01").cast("decimal(2,2)")).cast("decimal(38,2)")


def count_where(cond: Column) -> Column:
    """Rows where ``cond`` is true; 0 when none match."""
    return F.coalesce(F.count_if(cond), F.lit(0)).cast("long")
