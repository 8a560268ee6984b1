"""Column expressions for arrays of half-open text spans, with 0-based word and UTF-8 byte offsets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    lit,
    octet_length,
    size,
    substr,
    transform,
    when,
    zip_with,
)

SPAN_FIELDS = ("start_word", "end_word", "start_byte", "end_byte")
SPANS_TYPE = f"array<struct<{', '.join(f'{name} bigint' for name in SPAN_FIELDS)}>>"


def count_span_words(spans: Column | str) -> Column:
    """Return the total number of words in ``spans``, which must not overlap."""
    return aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda total, span: total + span.end_word - span.start_word,
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove already merged ``spans`` from ``text``. Return null if the text is null."""
    starts = array_prepend(spans["end_byte"], lit(0).cast("bigint"))
    ends = array_append(spans["start_byte"], octet_length(text).cast("bigint"))

    def concat_remaining(text_bytes: Column) -> Column:
        parts = zip_with(
            starts,
            ends,
            lambda start, end: substr(text_bytes, start + 1, end - start).cast(
                "string"
            ),
        )
        return array_join(parts, "")

    # Bind the bytes to a lambda argument so the text is cast once rather than once per span.
    return when(
        size(spans) > 0, transform(array(text.cast("binary")), concat_remaining)[0]
    ).otherwise(text)
