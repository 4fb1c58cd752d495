"""Strict parsing of text that must be exactly one JSON object."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    size,
    transform,
    when,
    xxhash64,
)

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_object(text: Column, object_type: str, sentinel_key: str) -> Column:
    """Parse ``text`` as ``object_type`` (a struct or map), returning null unless it is exactly one JSON object.

    ``from_json`` stops reading after the first value. To detect trailing content, the text is
    wrapped in an array and followed by a sentinel object that stores the text's hash under
    ``sentinel_key``, which must be a valid key for ``object_type``. The sentinel is parsed as the
    second element only if the text is a single complete object.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(
        lit("["), text, lit(f',{{"{sentinel_key}":"'), sentinel, lit('"}]')
    )
    parsed = from_json(wrapped, f"array<{object_type}>", _STANDARD_JSON)

    def extract_if_valid(values: Column) -> Column:
        ends_with_sentinel = get(values, 1)[sentinel_key].try_cast("string") == sentinel
        return when((size(values) == 2) & ends_with_sentinel, get(values, 0))

    # Bind the result to a lambda variable so the text is parsed once rather than once per reference.
    return transform(array(parsed), extract_if_valid)[0]
