"""Strict, case-sensitive JSON parsing using Spark's variant type. Arguments and results are SQL expressions.

Variants preserve JSON types but decode strings with the JVM's default charset. Values that may contain
non-ASCII characters are therefore extracted from the raw JSON string.
"""

_OBJECT_MAP_TYPE = "map<string,variant>"


def parse_with_sentinel(json_str: str) -> str:
    """Parse a JSON string wrapped in an array with its hash appended as a sentinel; null if the result is invalid.

    Spark's parser stops after the first value and ignores trailing content. It only reaches the sentinel
    if there is no trailing content.
    """
    return f"try_parse_json(concat('[', {json_str}, ',', string(xxhash64({json_str})), ']'))"


def extract_strict_object(parsed: str, json_str: str) -> str:
    """Return the field map from a ``parse_with_sentinel`` result; null unless the input is exactly one JSON object."""
    sentinel_matches = (
        f"try_variant_get({parsed}, '$[1]', 'bigint') = xxhash64({json_str})"
    )
    return f"if({sentinel_matches}, try_variant_get({parsed}, '$[0]', '{_OBJECT_MAP_TYPE}'), NULL)"


def object_fields(variant: str) -> str:
    """Return the fields of a JSON object as a map of variants; null for any other JSON value."""
    return f"try_cast({variant} AS {_OBJECT_MAP_TYPE})"


def extract_typed_scalar(variant: str, spark_type: str) -> str:
    """Return an ASCII scalar as a string if it has the given type, else null, so ``"1"`` is never accepted as ``1``."""
    return f"if(schema_of_variant({variant}) = '{spark_type}', try_cast({variant} AS string), NULL)"


def extract_string(variant: str, json_str: str, path: str) -> str:
    """Extract the string at ``path`` from raw JSON, given the variant at that path; null for any other JSON type."""
    return f"if(schema_of_variant({variant}) = 'STRING', get_json_object({json_str}, '{path}'), NULL)"


def json_type(variant: str) -> str:
    """Return the JSON type of a value: string, number, boolean, object, array or null."""
    type_names = "map('STRING', 'string', 'BOOLEAN', 'boolean', 'OBJECT', 'object', 'ARRAY', 'array', 'VOID', 'null')"
    return f"coalesce({type_names}[substring_index(coalesce(schema_of_variant({variant}), 'VOID'), '<', 1)], 'number')"
