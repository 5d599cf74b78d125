"""JSON decoding and encoding of record values, as native column expressions."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType, VariantType

from tributary.functions.text import decode_text, encode_text

# Timestamps inside encoded JSON: ISO-8601 with milliseconds and a numeric offset.
ISO_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSxxx"


def value_text(value: Column | str, charset: str = "UTF-8") -> Column:
    """The text of a record value (bytes); invalid sequences become U+FFFD."""
    return decode_text(value, charset)


#: The parser's own leniencies, turned off: text in single quotes and NaN or Infinity aren't JSON.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(text: Column | str) -> Column:
    """True when the text is one well-formed JSON object and nothing else."""
    text = F.col(text) if isinstance(text, str) else text
    kind = F.schema_of_variant(F.try_parse_json(text))
    return kind.startswith("OBJECT") & (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1)


_NUMBER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _text_as_variant(dtype: DataType) -> DataType:
    if isinstance(dtype, StructType):
        return StructType([StructField(f.name, _text_as_variant(f.dataType), True) for f in dtype.fields])
    return VariantType() if isinstance(dtype, StringType) else dtype


def _text_member(v: Column, numbers_as_text: bool) -> Column:
    kind = F.schema_of_variant(v)
    allowed = kind == F.lit("STRING")
    if numbers_as_text:
        allowed = allowed | kind.isin(*_NUMBER_KINDS) | kind.startswith("DECIMAL")
    return F.when(allowed, F.variant_get(v, "$", "string"))


def _restore(c: Column, dtype: DataType, numbers_as_text: bool) -> Column:
    if isinstance(dtype, StructType):
        inner = F.struct(*[_restore(c[f.name], f.dataType, numbers_as_text).alias(f.name) for f in dtype.fields])
        return F.when(c.isNotNull(), inner)
    return _text_member(c, numbers_as_text) if isinstance(dtype, StringType) else c


def _text_members(c: Column, dtype: StructType) -> list[tuple[str, Column]]:
    """Names and values of all text members, those of inner objects included."""
    found = []
    for f in dtype.fields:
        if isinstance(f.dataType, StructType):
            found += _text_members(c[f.name], f.dataType)
        elif isinstance(f.dataType, StringType):
            found.append((f.name, c[f.name]))
    return found


def _may_be_other_type(text: Column, name: str, value: Column, numbers_as_text: bool) -> Column:
    """Whether a text member's value may have stood in the JSON without quotes."""
    other = value.isin("true", "false") | F.substring(value, 1, 1).isin("{", "[")
    if not numbers_as_text:
        quoted = text.rlike(f'"{re.escape(name)}"\\s*:\\s*"')
        other = other | (value.rlike(r"\A-?[0-9][0-9.eE+-]*\z") & ~quoted)
    return F.coalesce(other, F.lit(False))


def read_members(text: Column | str, schema: StructType) -> Column:
    """The plain parse that ``decode_json_object`` starts from, for callers that keep it in a column of its own."""
    options = {**STRICT, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}
    return F.from_json(text, StructType(list(schema.fields)).add("_corrupt_record", "string"), options)


def decode_json_object(text: Column | str, schema: StructType, numbers_as_text: bool = False,
                       members: Column | None = None) -> tuple[Column, Column]:
    """Typed struct from JSON text, and a flag that the text is one JSON object and nothing else.

    A member that is missing, null or of another JSON type than declared is
    null; with ``numbers_as_text`` a number keeps its digits in a text member.

    The plain parse reads a flag, a number or an object into a text member as
    well. Only rows with a text member that looks like one of these are parsed
    again as variants, which know the type. The plain parse also stops at the
    end of the object; that nothing follows is told by reading the text as the
    only element of a list, and texts that the parse flags get a second look.
    ``members`` is the plain parse where the caller has it already.
    """
    text = F.col(text) if isinstance(text, str) else text
    raw = read_members(text, schema) if members is None else members
    alone = text.rlike(r"\A\s*\{") & (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1)
    is_object = raw.isNotNull() & F.when(raw["_corrupt_record"].isNull(), alone).otherwise(is_json_object(text))

    doubtful = reduce(Column.__or__, [_may_be_other_type(text, name, value, numbers_as_text)
                                      for name, value in _text_members(raw, schema)], F.lit(False))
    typed = F.from_json(text, StructType([*_text_as_variant(schema).fields]), {**STRICT, "mode": "PERMISSIVE"})
    plain = F.struct(*[raw[f.name].alias(f.name) for f in schema.fields])
    exact = F.struct(*[_restore(typed[f.name], f.dataType, numbers_as_text).alias(f.name) for f in schema.fields])
    return F.when(raw.isNull(), F.lit(None)).when(doubtful, exact).otherwise(plain), F.coalesce(is_object, F.lit(False))


def decode_json(text: Column | str, schema: StructType | DataType | str) -> Column:
    """Typed struct from JSON text.

    A member that is missing, null or of another JSON type than declared comes
    out null while the other members are kept; text members keep a number's
    digits as text.
    """
    return F.from_json(text, schema, {"mode": "PERMISSIVE"})


def encode_json(*cols: Column | str, timestamp_format: str = ISO_TIMESTAMP_FORMAT) -> Column:
    """A JSON object of the given columns under their names; null members are left out."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "true", "timestampFormat": timestamp_format})


def encode_json_text(text: Column | str, charset: str = "UTF-8") -> Column:
    """JSON text as bytes in a character set; characters that the set lacks are written as JSON escapes.

    Of sets other than Unicode and ISO-8859-1 only the ASCII characters are used.
    """
    text = F.col(text) if isinstance(text, str) else text
    if charset.upper().startswith("UTF"):
        return encode_text(text, charset)
    lacking = r"[^\x00-\xFF]" if charset.upper() == "ISO-8859-1" else r"[^\x00-\x7F]"

    def escaped(c: Column) -> Column:
        return F.regexp_replace(F.hex(F.encode(c, "UTF-16BE")), "(.{4})", r"\\u$1")

    written = F.array_join(F.transform(F.split(text, ""), lambda c: F.when(c.rlike(lacking), escaped(c)).otherwise(c)), "")
    return encode_text(F.when(text.rlike(lacking), written).otherwise(text), charset)
