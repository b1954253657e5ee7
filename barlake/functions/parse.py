"""Column expressions that parse one landed CSV line into a typed bar.

A data line is good when it splits on commas into exactly the provider's
number of fields, the first is a real calendar date written YYYY-MM-DD, and
every other field is empty (null) or a decimal number with optional sign and
exponent. Anything else is kept whole as ``corrupt_line`` so that no line is
silently dropped. All of it is built-in expressions, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barlake.functions.layout import Layout

# Patterns are anchored with \z (end of input): Java's $ would also accept a
# trailing line terminator.
DATE_TEXT = r"^\d{4}-\d{2}-\d{2}\z"
DATE_FORMAT = "yyyy-MM-dd"


def is_real_date(text: Column) -> Column:
    """True when ``text`` is YYYY-MM-DD and names a day that exists."""
    return text.rlike(DATE_TEXT) & F.try_to_date(text, DATE_FORMAT).isNotNull()


def fields_of(line: Column) -> Column:
    """The comma-separated fields of a line, trailing empty fields kept."""
    return F.split(line, ",", -1)


def field(fields: Column, position: int) -> Column:
    """1-based field, null when the line is shorter."""
    return F.try_element_at(fields, F.lit(position))


def line_pattern(layout: Layout) -> str:
    """One regular expression for a whole good data line of ``layout``: a
    YYYY-MM-DD date, then exactly the layout's number of comma-separated
    fields, each empty or a decimal number. What follows a number never begins like
    its next part, so the pattern need not step back (``++``), nor keep groups."""
    number = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
    return rf"^\d{{4}}-\d{{2}}-\d{{2}}" + rf"(?:,(?:{number})?+)" * (layout.n_fields - 1) + r"\z"


def good_line(line: Column, layout: Layout) -> Column:
    """True when ``line`` is a good data line: the layout's pattern matches
    and its date names a day that exists (the pattern fixes the YYYY-MM-DD
    shape, and a strict cast rejects days such as 2021-02-30). Two compact
    tests keep the whole parse small enough for generated code to stay fast."""
    date_ok = F.substring(line, 1, 10).try_cast("date").isNotNull()
    return F.coalesce(line.rlike(line_pattern(layout)) & date_ok, F.lit(False))


def _number(fields: Column, position: int) -> Column:
    text = F.get(fields, F.lit(position - 1))
    return F.when(text != F.lit(""), text.try_cast("double"))


def parsed_columns(line: Column, layout: Layout) -> list[Column]:
    """``date``, the layout's value columns and ``corrupt_line`` for one line.

    A bad line gives nulls in every parsed column and its own text as
    ``corrupt_line``; a good one gives null ``corrupt_line``.
    """
    fields = fields_of(line)
    good = good_line(line, layout)
    out = [F.when(good, F.substring(line, 1, 10).try_cast("date")).alias("date")]
    for i, name in enumerate(layout.value_columns):
        out.append(F.when(good, _number(fields, i + 2)).alias(name))
    out.append(F.when(~good, line).alias("corrupt_line"))
    return out


def good_line_by_provider(provider: Column, line: Column, layouts: dict) -> Column:
    """``good_line`` under the layout of each line's own provider."""
    good = F.lit(False)
    for key, layout in layouts.items():
        good = F.when(provider == F.lit(key), good_line(line, layout)).otherwise(good)
    return good


def parsed_columns_by_provider(provider: Column, line: Column, fields: Column, good: Column, layouts: dict) -> list[Column]:
    """``parsed_columns`` for lines of several providers in one projection, from
    each line's fields and whether it is good. Output columns are the union of
    the layouts' value columns (absent ones are null)."""
    names = []
    for layout in layouts.values():
        names += [c for c in layout.value_columns if c not in names]
    positions = {name: F.lit(None).cast("int") for name in names}
    for key, layout in layouts.items():
        mine = provider == F.lit(key)
        for i, name in enumerate(layout.value_columns):
            positions[name] = F.when(mine, F.lit(i + 1)).otherwise(positions[name])
    out = [F.when(good, F.substring(line, 1, 10).try_cast("date")).alias("date")]
    for name in names:
        text = F.get(fields, positions[name])
        out.append(F.when(good & (text != F.lit("")), text.try_cast("double")).alias(name))
    out.append(F.when(~good, line).alias("corrupt_line"))
    return out


def header_for(provider: Column, layouts: dict) -> Column:
    """The expected header line of each provider."""
    header = F.lit(None).cast("string")
    for key, layout in layouts.items():
        header = F.when(provider == F.lit(key), F.lit(layout.header)).otherwise(header)
    return header


def symbol_of(file_name: Column) -> Column:
    """Provider symbol of a landed file: its name without the final '.csv'."""
    return F.regexp_replace(file_name, r"\.csv$", "")


def error_kind(line: Column, layout: Layout) -> Column:
    """Kind of a bad line, first match wins: html, header, message,
    field_count, date, number."""
    fields = fields_of(line)
    return (
        F.when(line.startswith("<"), "html")
        .when(line.startswith("Date"), "header")
        .when(~line.contains(","), "message")
        .when(F.size(fields) != F.lit(layout.n_fields), "field_count")
        .when(~F.coalesce(is_real_date(field(fields, 1)), F.lit(False)), "date")
        .otherwise("number")
    )
