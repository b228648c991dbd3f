"""Strict parsing of JSON documents against a schema.

By default, ``from_json`` ignores trailing content after the first value and coerces any value in a
string field to a string. Fail-closed validation cannot allow either, so this module rejects both
using only JVM-native expressions.
"""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from changewarden.functions.arrays import let
from changewarden.functions.text import concat_text

# By default, the parser rejects strings longer than 20 million characters.
UNLIMITED_STRING_OPTIONS = {"maxStringLen": str(2**31 - 1)}

_OPTIONS = UNLIMITED_STRING_OPTIONS | {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def _replace_strings_with_variants(data_type: DataType) -> DataType:
    """Recursively replace string types with variants, which preserve the original JSON type."""
    if isinstance(data_type, StringType):
        return VariantType()
    if isinstance(data_type, ArrayType):
        return ArrayType(_replace_strings_with_variants(data_type.elementType))
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(f.name, _replace_strings_with_variants(f.dataType))
                for f in data_type
            ]
        )
    return data_type


def _has_valid_string_types(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return value.isNull() | F.schema_of_variant(value).isin("STRING", "VOID")
    if isinstance(data_type, ArrayType):
        return value.isNull() | F.forall(
            value, lambda x: _has_valid_string_types(x, data_type.elementType)
        )
    fields_with_strings = [
        f for f in data_type if _replace_strings_with_variants(f.dataType) != f.dataType
    ]
    checks = (
        _has_valid_string_types(value[f.name], f.dataType) for f in fields_with_strings
    )
    return reduce(operator.and_, checks, F.lit(True))


def parse_document(body: Column, schema: StructType) -> Column:
    """Parse a JSON body into a struct, or return null if it is invalid.

    A body is valid if it is exactly one JSON object in which every schema field is missing, null
    or of the declared type. Fields that are not in the schema are ignored.
    """
    # Wrap the body in a two-element array, followed by a sentinel. The sentinel only parses as the
    # second element if nothing but whitespace follows the body's object. It contains the body's
    # hash, so a body cannot spoof it by injecting a second element.
    body_hash = F.xxhash64(body)
    element_schema = _replace_strings_with_variants(schema).add("_seal", VariantType())
    envelope_schema = (
        StructType()
        .add("_elements", ArrayType(element_schema))
        .add("_corrupt", "string")
    )
    wrapped_json = concat_text('{"_elements":[', body, ',{"_seal":', body_hash, "}]}")

    def validate_and_unwrap(parsed: Column) -> Column:
        document = F.get(parsed["_elements"], 0)
        is_valid = (
            parsed["_corrupt"].isNull()
            & (F.get(parsed["_elements"], 1)["_seal"].try_cast("long") == body_hash)
            & document.isNotNull()
            & _has_valid_string_types(document, schema)
        )
        return F.when(is_valid, document.dropFields("_seal").cast(schema))

    return let(
        F.from_json(wrapped_json, envelope_schema, _OPTIONS), validate_and_unwrap
    )
