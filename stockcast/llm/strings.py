"""Column expressions for text processing."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockcast.functions.series import let

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_PAGE_CHARS = 256


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z and leave all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def substrings(text: Column, spans: Column) -> Column:
    """Extract a substring for each span, a struct of ``start`` and ``end`` code point offsets.

    Locating a code point requires scanning from the start of the string, so the text is first split
    into fixed-size chunks. Many spans in a long text then take linear rather than quadratic time.
    """

    def extract_span(chunks: Column, span: Column) -> Column:
        first_chunk = F.floor(span["start"] / _PAGE_CHARS).cast("int")
        last_chunk = F.floor(span["end"] / _PAGE_CHARS).cast("int")
        enclosing_text = F.array_join(
            F.slice(chunks, first_chunk + 1, last_chunk - first_chunk + 1), ""
        )
        return F.substring(
            enclosing_text, span["start"] % _PAGE_CHARS + 1, span["end"] - span["start"]
        )

    chunked_text = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE_CHARS}}}"), 0)
    return let(
        chunked_text,
        lambda chunks: F.transform(spans, lambda span: extract_span(chunks, span)),
    )
