"""Base64 and percent encodings of message bodies. Invalid input decodes to null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    base64,
    coalesce,
    lit,
    regexp_replace,
    replace,
    rtrim,
    try_to_binary,
    try_url_decode,
    try_validate_utf8,
)


def _replace(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


def decode_base64_text(data: Column) -> Column:
    """Decode standard or URL-safe base64 to UTF-8 text. Padding and whitespace are optional."""
    standard_b64 = _replace(data, {"-": "+", "_": "/"})
    # Spark skips whitespace only before the padding; the slower regex fallback handles the rest.
    candidates = (standard_b64, regexp_replace(standard_b64, r"\s", ""))
    decoded_bytes = coalesce(
        *[try_to_binary(text, lit("base64")) for text in candidates]
    )
    return try_validate_utf8(decoded_bytes.cast("string"))


def encode_base64_text(text: Column) -> Column:
    """Encode text as padded, URL-safe base64 on one line."""
    return _replace(base64(text.cast("binary")), {"\r\n": "", "+": "-", "/": "_"})


def decode_form_body(body: Column) -> Column:
    """Percent-decode a push request body and strip the `=` that a form POST appends.

    `+` is preserved because the body contains base64. A `%` outside a valid escape is also kept.
    """
    escaped = regexp_replace(body, "%(?![0-9A-Fa-f]{2})", "%25")
    return rtrim(try_url_decode(_replace(escaped, {"+": "%2B"})), lit("="))
