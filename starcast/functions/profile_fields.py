"""Feature extraction from the text fields of user and business profiles."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    lit,
    map_keys,
    size,
    split,
    when,
)

from starcast.functions.json_text import parse_json_object

# How the profile files encode lists, missing values and booleans.
LIST_SEPARATOR = ", "
NO_FRIENDS = ("", "None")
NO_CATEGORY = "noCategory"
CARD_ATTRIBUTE = "BusinessAcceptsCreditCards"
TRUE_TEXT = "True"
FALSE_TEXT = "False"


def split_categories(categories: Column) -> Column:
    """Split a categories string into names without trimming or deduplicating. Null input returns null."""
    return split(categories, LIST_SEPARATOR)


def keep_top_categories(categories: Column, vocabulary: Sequence[str]) -> Column:
    """Return the categories found in ``vocabulary``, comma-separated in input order, or ``NO_CATEGORY`` for null."""
    top_categories = F.filter(
        split_categories(categories), lambda token: token.isin(list(vocabulary))
    )
    return coalesce(array_join(top_categories, ","), lit(NO_CATEGORY))


def multi_hot_categories(
    categories: Column, vocabulary: Sequence[str], n_columns: int
) -> list[Column]:
    """Return 0/1 columns ``cat_0, cat_1, ...``, one per vocabulary entry, zero-padded to ``n_columns``."""
    tokens = split_categories(categories)
    flags = [_flag(array_contains(tokens, name)) for name in vocabulary]
    flags += [lit(0)] * (n_columns - len(flags))
    return [flag.alias(f"cat_{index}") for index, flag in enumerate(flags)]


def parse_attributes(attributes: Column) -> Column:
    """Parse the top-level attributes into a map of strings, or null if the input is not a JSON object."""
    return parse_json_object(attributes, "map<string, string>", "end")


def attribute_count(attributes: Column) -> Column:
    """Count the distinct keys in a map from ``parse_attributes``. A null map returns 0."""
    return coalesce(array_size(array_distinct(map_keys(attributes))), lit(0))


def get_attribute(attributes: Column, key: str = CARD_ATTRIBUTE) -> Column:
    """Look up ``key`` in a map from ``parse_attributes``: null for a missing key, but 'False' for a null map."""
    return when(attributes.isNull(), FALSE_TEXT).otherwise(attributes[key])


def credit_card_flag(attributes: Column) -> Column:
    """Return 1 only if the parsed credit card attribute is 'True'. A JSON boolean parses as 'true' and returns 0."""
    return _flag(attributes[CARD_ATTRIBUTE] == TRUE_TEXT)


def elite_flag(elite: Column) -> Column:
    """Return 1 for any non-null value, including an empty string or 'None'."""
    return _flag(elite.isNotNull())


def friends_count(friends: Column) -> Column:
    """Count the entries in a friends list."""
    n_friends = when(~friends.isin(*NO_FRIENDS), size(split(friends, LIST_SEPARATOR)))
    return coalesce(n_friends, lit(0))


def _flag(condition: Column) -> Column:
    return when(condition, 1).otherwise(0)
