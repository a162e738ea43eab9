"""Format and parse listing lines: ``"job_title","company","job_location","url","fingerprint"``.

This is not CSV. Fields are never escaped, so embedded quotes are preserved and an embedded ``","``
shifts the subsequent fields. Text surrounding the line is ignored.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobloom.schemas import LISTING_COLUMNS

# Defines a listing line. The capture groups of the first match are the five fields.
LINE_PATTERN = r'"(.+?)","(.+?)","(.+?)","(.+?)","(.+?)"'
LINE_END = r"\r\n|\n|\r"

# The characters that a dot in LINE_PATTERN does not match.
_LINE_BREAKS = "\n\r\x85\u2028\u2029"
# Fast path for the common case: five fields with no embedded quotes or surrounding text.
_SIMPLE_LINE_PATTERN = (
    r'\A(?=.*+\R?\z)"[^"]++","[^"]++","[^"]++","[^"]++","[^"]++"\R?\z'
)
# Linear-time equivalent of LINE_PATTERN. A line that fails to match from its first quote and
# earliest separators cannot match at all, so atomic groups can safely prevent backtracking.
_GENERAL_LINE_PATTERN = (
    r'(?m)^(?>.*?")(?>(.+?)",")(?>(.+?)",")(?>(.+?)",")(?>(.+?)",")(.+?)"'
)


def format_line(*fields: Column | str) -> Column:
    """Format five fields (default: the listing columns) as a line with no trailing newline."""
    quote = F.lit('"')
    return F.concat(quote, F.concat_ws('","', *(fields or LISTING_COLUMNS)), quote)


def is_listing_line(text: Column | str) -> Column:
    """Check whether the text contains a listing line. Null input returns false."""
    has_match = F.rlike(text, F.lit(_SIMPLE_LINE_PATTERN)) | F.rlike(
        text, F.lit(_GENERAL_LINE_PATTERN)
    )
    return F.coalesce(has_match, F.lit(False))


def parse_line(text: Column | str) -> Column:
    """Parse the first listing line into an array of five fields, or null if there is none.

    Lines without embedded quotes use a single split, several times faster than a regex per field.
    """
    parts = F.split(text, '"', 11)
    fields = [F.get(parts, index) for index in (1, 3, 5, 7, 9)]
    delimiter_checks = [F.get(parts, index) == "," for index in (2, 4, 6, 8)]
    content = F.concat(*fields)
    single_line_checks = [~content.contains(line_break) for line_break in _LINE_BREAKS]
    all_non_empty = ~F.array_contains(F.array(*fields), "")
    is_simple = reduce(
        and_,
        [
            F.array_size(parts) == 11,
            *delimiter_checks,
            all_non_empty,
            *single_line_checks,
        ],
    )
    groups = [
        F.regexp_extract(text, _GENERAL_LINE_PATTERN, group) for group in range(1, 6)
    ]
    has_match = F.rlike(text, F.lit(_GENERAL_LINE_PATTERN))
    return F.when(is_simple, F.array(*fields)).when(has_match, F.array(*groups))


def split_lines(text: Column | str) -> Column:
    """Split text into lines on LF, CRLF or CR. A trailing line ending adds no empty element."""
    return F.regexp_extract_all(text, F.lit(rf"(?!\z)([^\r\n]*+)(?:{LINE_END}|\z)"))
