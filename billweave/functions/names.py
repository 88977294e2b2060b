"""Column expressions for exact and normalized name matching."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    collate,
    concat,
    isnotnull,
    java_method,
    lit,
    lower,
    octet_length,
    regexp_replace,
    sha2,
    substring,
    translate,
    trim,
    unhex,
    when,
)

# Spark has no built-in Unicode normalization function, so use its bundled ICU library.
_NORMALIZER = "com.ibm.icu.text.Normalizer"


def name_key(name: Column | str) -> Column:
    """Normalize a name to lowercase Unicode NFKC, with whitespace collapsed and trimmed.

    Preserves accents and punctuation and is locale-independent. Normalization does not use
    codegen, so apply this to distinct names rather than to a whole feed.
    """
    normalized = java_method(lit(_NORMALIZER), lit("compose"), name, lit(True))
    lowercased = lower(collate(when(isnotnull(name), normalized), "UNICODE"))
    return trim(regexp_replace(collate(lowercased, "UTF8_BINARY"), r"[ \t\r\n]+", " "))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def names_digest(*columns: str) -> Column:
    """Hash the exact values of string columns with SHA-256 truncated to 128 bits; empty bytes if any is null."""
    # Length prefixes keep the boundaries between values unambiguous, whatever they contain.
    encoded = concat(
        *[concat(octet_length(name).cast("string"), lit(":"), name) for name in columns]
    )
    # With a nullable join key, Spark would compute the digest twice: once just for the null filter.
    return coalesce(unhex(substring(sha2(encoded, 256), 1, 32)), lit(b""))
