"""Helpers for unpivoting a wide row into multiple rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, struct


def to_struct_array(records: Sequence[Mapping[str, Column]]) -> Column:
    """Build an array with one struct per record, to be exploded with ``F.inline``."""
    return array(
        *[
            struct(*[value.alias(name) for name, value in record.items()])
            for record in records
        ]
    )
