"""Strict reading of JSON messages with Spark's Variant type.

A message is usable only if its text is exactly one JSON object, with nothing
but JSON white space around it.  Spark's parsers stop after the first value,
so ``{"a": 1} junk`` would pass them; wrapping the text in ``[`` and ``]``
makes any trailing text a syntax error, and a one-element array check rejects
a second value.  The single remaining gap, text that continues with ``]``
right after the object, is closed by a second wrap in an object, evaluated
only for the rare texts where that pattern occurs.

Bare ``NaN`` is not JSON, but producers that print doubles write it.  Texts
that fail to parse and contain it are parsed again with each bare ``NaN``
token replaced by a marker string, which :func:`json_number` reads back as
NaN.

Field values keep their JSON kind (string, number, boolean, object, array,
null), so readers can tell ``12.5`` from ``"12.5"``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Marker that stands for a bare NaN token once the text has been rewritten.
NAN_MARKER = "\u0000NaN"
_NAN_TOKEN = r"([:\[,][ \t\r\n]*)NaN(?=[ \t\r\n]*[,\]}])"
_NAN_REPLACEMENT = r'$1"\\u0000NaN"'
_CLOSE_THEN_BRACKET = r"\}[ \t\r\n]*\]"
# JSON number grammar, for numbers sent as text.
_NUMBER_TEXT = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
_NUMERIC_KINDS = ["BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _wrapped(text: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))


def _retry_needed(text: Column, first_try: Column) -> Column:
    return first_try.isNull() & text.contains("NaN")


def _rewritten(text: Column) -> Column:
    return F.regexp_replace(text, _NAN_TOKEN, _NAN_REPLACEMENT)


def _accepted(text: Column, retried: Column, parsed: Column) -> Column:
    """Keep ``parsed`` only for exactly one object with nothing after it."""
    source = F.when(retried, _rewritten(text)).otherwise(text)
    single = F.try_variant_get(parsed, "$[1]", "variant").isNull()
    # One element, and the text opens with a brace: the element is an object.
    is_object = source.rlike(r"^[ \t\r\n]*\{")
    nothing_after = F.when(
        source.rlike(_CLOSE_THEN_BRACKET),
        F.try_parse_json(F.concat(F.lit('{"k":'), source, F.lit("}"))).isNotNull(),
    ).otherwise(F.lit(True))
    return F.when(single & is_object & nothing_after, parsed)


def json_object(text: Column | str) -> Column:
    """The parsed message: a one-element variant array holding the top-level
    JSON object of ``text``, or null if ``text`` is null, not valid JSON, or
    anything other than exactly one object.  Read fields with
    :func:`json_field`; keeping the wrapper avoids copying the object out.

    As one expression this may evaluate the parse more than once; use
    :func:`with_json_fields` on large inputs, which stages it."""
    text = _col(text)
    first_try = _wrapped(text)
    retried = _retry_needed(text, first_try)
    parsed = F.when(retried, _wrapped(_rewritten(text))).otherwise(first_try)
    return _accepted(text, retried, parsed)


def json_field(obj: Column, name: str) -> Column:
    """Field ``name`` (exact, case-sensitive) of a message parsed by
    :func:`json_object`, as a variant.  Null when absent; a JSON null stays a
    variant null."""
    return F.try_variant_get(obj, f"$[0]['{name}']", "variant")


def json_kind(value: Column) -> Column:
    """JSON kind of a variant value: ``STRING``, ``BIGINT``, ``DECIMAL(p,s)``,
    ``DOUBLE``, ``BOOLEAN``, ``VOID`` (JSON null), ``OBJECT<..>`` or ``ARRAY<..>``."""
    return F.schema_of_variant(value)


def with_json_fields(df: DataFrame, text_col: str, names: list[str], barrier: bool = False) -> DataFrame:
    """Parse ``text_col`` once and add, per field name, its value
    (``_v_<name>``) and JSON kind (``_k_<name>``), plus ``_obj``.

    With ``barrier``, the parse runs inside a one-row generator.  The
    optimizer does not move filters below a generator or merge projections
    across it, so a filter that follows (a stream's validity check, say)
    cannot pull a copy of the parse into itself: every text is parsed once
    and later expressions stay small enough for whole-stage code generation.
    Plans that filter only after an aggregate do not need it.
    """
    text = F.col(text_col)
    # Each projection computes one value that the next reads several times.
    staged = df.withColumn("_try", _wrapped(text))
    staged = staged.withColumn("_retried", _retry_needed(text, F.col("_try")))
    staged = staged.withColumn("_parsed", F.when(F.col("_retried"), _wrapped(_rewritten(text)))
                               .otherwise(F.col("_try")))
    parsed = _accepted(text, F.col("_retried"), F.col("_parsed"))
    keep = [F.col(c) for c in df.columns]
    if barrier:
        out = staged.select(*keep, F.inline(F.array(F.struct(parsed.alias("_obj")))))
    else:
        out = staged.select(*keep, parsed.alias("_obj"))
    out = out.select("*", *[json_field(F.col("_obj"), n).alias(f"_v_{n}") for n in names])
    out = out.select("*", *[json_kind(F.col(f"_v_{n}")).alias(f"_k_{n}") for n in names])
    # Per field, its text if it is a JSON string and its value if a number.
    texts = [F.when(F.col(f"_k_{n}") == "STRING", F.variant_get(F.col(f"_v_{n}"), "$", "string"))
             .alias(f"_t_{n}") for n in names]
    numbers = [F.when(_is_number(F.col(f"_k_{n}")), F.try_variant_get(F.col(f"_v_{n}"), "$", "double"))
               .alias(f"_d_{n}") for n in names]
    return out.select("*", *texts, *numbers)


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` behind a one-row generator, for filters that read costly columns.

    The optimizer moves a filter below the projections it reads, and copies
    their expressions into it: each is then computed once for the filter, often
    several times, and again for the row.  It does not move one below a generator.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def drop_json_fields(df: DataFrame, names: list[str]) -> DataFrame:
    return df.drop("_obj", *[f"_{p}_{n}" for n in names for p in "vktd"])


def _value_kind(value, kind):
    if isinstance(value, str):
        return F.col(f"_v_{value}"), F.col(f"_k_{value}")
    return value, (kind if kind is not None else json_kind(value))


def _is_number(kind: Column) -> Column:
    return kind.isin(_NUMERIC_KINDS) | F.startswith(kind, F.lit("DECIMAL"))


def _is_nan_marker(value: Column, kind: Column) -> Column:
    return (kind == "STRING") & (F.variant_get(value, "$", "string") == NAN_MARKER)


def json_string(value, kind: Column | None = None) -> Column:
    """Text of a JSON string; null for any other kind.  ``value`` is a
    variant column, or a field name prepared by :func:`with_json_fields`."""
    if isinstance(value, str):
        text = F.col(f"_t_{value}")
        return F.when(text != NAN_MARKER, text)
    value, kind = _value_kind(value, kind)
    return F.when((kind == "STRING") & ~_is_nan_marker(value, kind),
                  F.variant_get(value, "$", "string"))


def json_number(value, kind: Column | None = None, allow_nan: bool = True) -> Column:
    """A JSON number as a double (bare NaN too, unless ``allow_nan`` is false);
    null for any other kind."""
    if isinstance(value, str):
        number = F.col(f"_d_{value}")
        if allow_nan:
            number = F.coalesce(number, F.when(F.col(f"_t_{value}") == NAN_MARKER, F.lit(float("nan"))))
        return number
    value, kind = _value_kind(value, kind)
    number = F.when(_is_number(kind), F.try_variant_get(value, "$", "double"))
    if allow_nan:
        number = number.when(_is_nan_marker(value, kind), F.lit(float("nan")))
    return number


def quoted_number(value, kind: Column | None = None) -> Column:
    """A JSON string holding a JSON number, white space around it ignored,
    as a double; null otherwise."""
    if isinstance(value, str):
        raw = F.col(f"_t_{value}")
    else:
        value, kind = _value_kind(value, kind)
        raw = F.when(kind == "STRING", F.variant_get(value, "$", "string"))
    text = F.regexp_replace(raw, r"^\s+|\s+$", "")
    return F.when(text.rlike(_NUMBER_TEXT), text.try_cast("double"))


def json_integer(value, kind: Column | None = None) -> Column:
    """A JSON integer that fits a bigint; null for any other kind."""
    value, kind = _value_kind(value, kind)
    return F.when(kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT"),
                  F.try_variant_get(value, "$", "bigint"))
