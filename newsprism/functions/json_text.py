"""Strict reading of JSON text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_strict(text: Column) -> Column:
    """The text as a variant; null unless it is exactly one JSON value.

    Spark's parser stops after the first value and ignores what follows. Read as the
    first element of an array with a known second one, text with anything behind its
    value no longer fits.
    """
    framed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"#end#"]')))
    whole = (F.try_variant_get(framed, "$[1]", "string") == "#end#") & F.try_variant_get(framed, "$[2]", "variant").isNull()
    return F.when(whole, F.try_variant_get(framed, "$[0]", "variant"))


#: Marks a number that was put in quotes; JSON text never holds it unescaped.
_NUMBER = "number#"
_NUMBER_TEXT = r"-?[0-9][0-9.eE+-]*+"
# Everything up to the next number outside a string, then that number.
_TO_NUMBER = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(' + _NUMBER_TEXT + ")"


#: Objects whose values are all strings, true, false or null, as their schema reads.
_PLAIN = r"^OBJECT<(?:(?:`[^`]*`|\w+): (?:STRING|BOOLEAN|VOID)(?:, )?)*>$"


def object_fields(text: Column, value: Column, names: Sequence[str]) -> Column:
    """The named fields of a JSON object as a struct of texts.

    ``value`` is the text as a variant. Strings come decoded, other values as their JSON
    text, absent fields and JSON nulls as null. The variant gives them directly unless a
    value is a number, an array or an object: it would write 12.50 as 12.5, 1e3 as 1000.0
    and keys in another order, so such texts are read again.
    """
    direct = F.struct(*[F.try_variant_get(value, f"$.{name}", "string").alias(name) for name in names])
    return F.when(F.schema_of_variant(value).rlike(_PLAIN), direct).otherwise(_exact_fields(text, names))


def _exact_fields(text: Column, names: Sequence[str]) -> Column:
    """Fields with the very text of their values, by reading numbers as strings."""
    quoted = F.when(text.rlike(r"[:,\[]\s*-?[0-9]"), F.regexp_replace(text, _TO_NUMBER, f'$1"\\\\u0001{_NUMBER}$2"'))
    parsed = F.from_json(F.coalesce(quoted, text), ", ".join(f"`{name}` string" for name in names))
    inner = rf'"\\u0001{_NUMBER}({_NUMBER_TEXT})"'

    def restored(fields: Column) -> Column:
        return F.struct(*[F.regexp_replace(F.regexp_replace(fields[name], f"^\\x01{_NUMBER}", ""), inner, "$1").alias(name)
                          for name in names])

    # Bound as the only element of an array, the text is parsed once for all fields.
    return F.get(F.transform(F.array(parsed), restored), 0)
