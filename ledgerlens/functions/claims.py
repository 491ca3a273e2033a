"""Parsing of the JSON claim history held in one text cell per application.

A cell holds a JSON array of claim objects, or one bare object. It is parsed exactly once per
row, with ``from_json`` into ``array<map<string,string>>``: every key is kept (the validity
rule looks at all of them), a JSON string yields its unescaped text, a number its literal
text, a nested value its compact JSON text, and a JSON null or a missing key yields null.

Strictness beyond Spark's defaults:

* single quotes and NaN/Infinity are refused (parser options);
* text after the value is refused: the cell is parsed inside a wrapper array followed by an
  empty sentinel element (``[cell,[]]``, a lone object first put in brackets). Trailing text
  either breaks the document or closes the wrapper early, and then the wrapper no longer holds
  exactly the cell and the empty sentinel;
* every element must be an object, so ``[null]`` or ``[1, 2]`` make the cell invalid.

``normalize`` then types each claim; a cell holding any date-shaped text that names no real
date is voided as a whole.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.functions.common import bind
from ledgerlens.functions.dates import is_impossible_dmy, parse_dmy_date
from ledgerlens.functions.text import blank_to_null, is_blank

JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
                "allowNumericLeadingZeros": "false", "allowUnquotedControlChars": "false"}

_STARTS_OBJECT = r"^[ \t\r\n]*\{"
_STARTS_ARRAY = r"^[ \t\r\n]*\["

# A decimal number as text: what a JSON number prints as, or a numeric string.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _as_list(text: Column) -> Column:
    """The cell as a JSON array: a lone object is put in brackets."""
    return F.when(text.rlike(_STARTS_OBJECT), F.concat(F.lit("["), text, F.lit("]"))) \
        .when(text.rlike(_STARTS_ARRAY), text)


def claim_maps(text: Column, value_type: str = "string") -> Column:
    """Cell text to ``array<map<string,value_type>>``; null when the cell is not one strict
    JSON object or array. Elements that are not objects come back as nulls: stage this column
    in its own projection and pass it to :func:`raw_claims` or :func:`normalize`, which reject
    such lists, so that the text is parsed once. ``value_type='variant'`` keeps each value's
    JSON type, for the type census.

    A lone object is first wrapped in brackets; the text is then parsed once as
    ``[cell,[]]``. The parse result is bound once (a one-element ``transform``) so that the
    checks below read it without parsing again: the wrapper must hold exactly the cell and the
    empty sentinel, and a wrapped lone object exactly one element.
    """
    is_object = text.rlike(_STARTS_OBJECT)
    parsed = F.from_json(F.concat(F.lit("["), _as_list(text), F.lit(",[]]")),
                         f"array<array<map<string,{value_type}>>>", JSON_OPTIONS)

    def checked(wrapper: Column) -> Column:
        cell = F.element_at(wrapper, 1)
        whole = (F.size(wrapper) == 2) & (F.size(F.element_at(wrapper, 2)) == 0)
        return F.when(whole & (~is_object | (F.size(cell) == 1)), cell)

    return bind(parsed, checked)


def all_objects(maps: Column) -> Column:
    """True when the parsed list exists and each element is an object."""
    return ~F.exists(maps, lambda m: m.isNull())


def raw_claims(maps: Column) -> Column:
    """The six claim fields of each object as text (null for a missing key or JSON null);
    null when the cell did not hold a list of objects."""
    return F.when(all_objects(maps),
                  F.transform(maps, lambda m: F.struct(*[m[name].alias(name)
                                                         for name in schemas.CLAIM_FIELDS])))


def has_impossible_date(maps: Column) -> Column:
    """True when any value of any key of any claim is date-shaped but not a real date."""
    return F.exists(maps, lambda m: F.exists(F.map_values(m), is_impossible_dmy))


def _amount(text: Column) -> Column:
    """The number; null for other text and for numbers beyond the range of a double."""
    value = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def typed_claim(m: Column) -> Column:
    return F.struct(
        blank_to_null(m["claim_id"]).alias("claim_id"),
        parse_dmy_date(m["claim_date"]).alias("claim_date"),
        parse_dmy_date(m["contract_date"]).alias("contract_date"),
        blank_to_null(m["bank"]).alias("bank"),
        _amount(m["summa"]).alias("summa"),
        _amount(m["loan_summa"]).alias("loan_summa"),
    )


def normalize(maps: Column) -> Column:
    """Typed claim list (``schemas.TYPED_CLAIMS``) from :func:`claim_maps` output.

    Blank strings become null, ``dd.MM.yyyy`` text becomes a date (other shapes null), amounts
    become doubles when they are numbers or numeric text, ids and banks stay untrimmed text.
    The list is null when the parse failed, an element is not an object, or any value is an
    impossible date.
    """
    return F.when(all_objects(maps) & ~has_impossible_date(maps),
                  F.transform(maps, typed_claim))


#: How a further field of a simple type is read from its text.
_FROM_TEXT = {"string": blank_to_null, "double": _amount, "date": parse_dmy_date}


def further_fields(text: Column, fields: Mapping[str, str]) -> Column:
    """For each claim of a cell a struct of the declared ``fields`` (JSON key to SQL type).

    Text, numbers and dates are typed as the six standard fields are. Any other type takes only
    JSON of its own kind: a boolean, an array, an object. A missing key or a value that does not
    fit is null by itself, and of a repeated key the last value holds.
    """
    declared = ", ".join(f"`{name}` {'string' if kind in _FROM_TEXT else kind}" for name, kind in fields.items())
    parsed = F.from_json(_as_list(text), f"array<struct<{declared}>>", JSON_OPTIONS)
    return F.transform(parsed, lambda claim: F.struct(*(
        _FROM_TEXT.get(kind, lambda value: value)(claim[name]).alias(name) for name, kind in fields.items())))


def contracts_status(text: Column, typed: Column) -> Column:
    """'blank' for null/empty/whitespace text, 'invalid' when it does not parse, else 'ok'."""
    return F.when(is_blank(text), F.lit("blank")).when(typed.isNull(), F.lit("invalid")) \
        .otherwise(F.lit("ok"))
