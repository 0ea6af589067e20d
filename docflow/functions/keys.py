"""Column expressions for file names and object keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_replace,
    replace,
    substring_index,
    translate,
    url_decode,
    when,
)

from docflow.functions.text import render_template
from docflow.functions.times import utc_date


def base_name(path: Column) -> Column:
    """Return the path component after the last slash."""
    return substring_index(path, "/", -1)


def extension(file_name: Column, default: Column | str = "") -> Column:
    """Return the file extension after the last dot, or ``default`` if the name has no dot."""
    return when(file_name.contains("."), substring_index(file_name, ".", -1)).otherwise(
        default
    )


def build_upload_key(
    user_id: Column, file_id: Column, file_name: Column, uploaded_at: Column
) -> Column:
    """Build the object key for a new upload, prefixed by user and UTC date."""
    return render_template(
        "uploads/{user}/{day}/{file}.{extension}",
        user=user_id,
        day=translate(utc_date(uploaded_at).cast("string"), "-", "/"),
        file=file_id,
        extension=extension(file_name, "bin"),
    )


def decode_key(raw_key: Column) -> Column:
    """URL-decode an event notification's object key. Malformed escapes are kept; each invalid byte becomes U+FFFD."""
    escaped = regexp_replace(raw_key, "%(?![0-9A-Fa-f]{2})", "%25")
    # The JVM would replace the three bytes of an encoded surrogate with a single U+FFFD.
    decoded = url_decode(regexp_replace(escaped, "(?i)%ED(?=%[AB][0-9A-F])", "%FF"))
    return when(raw_key.contains("%"), decoded).otherwise(
        replace(raw_key, lit("+"), lit(" "))
    )
