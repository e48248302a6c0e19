"""Data Vault hash keys and hash diffs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_LENGTH = 32


def hash_key(business_key: Column) -> Column:
    """Return the lowercase hex MD5 of the unnormalized key, so `7` and `007` hash differently. Null stays null."""
    return F.md5(business_key)


def hash_diff(*attributes: Column, separator: str = "", null_text: str = "") -> Column:
    """Compute the hash diff of a satellite's attributes.

    The defaults are compatible with existing vaults, where ('ab', 'c') and ('a', 'bc') collide. New models
    can avoid such collisions by setting `separator` and `null_text`.
    """
    string_columns = [
        F.coalesce(attribute.cast("string"), F.lit(null_text))
        for attribute in attributes
    ]
    return F.md5(F.concat_ws(separator, *string_columns))
