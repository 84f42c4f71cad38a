"""Expressions for SubRip (``.srt``) subtitle lines.

A cue is a number line, a timing line ``HH:MM:SS,mmm --> HH:MM:SS,mmm`` and text lines up
to a blank line. Lines are compared after trimming Unicode white space; a byte-order mark
that opens a file is removed from its first line before anything else.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "﻿"

# A cue number line (after trimming): decimal digits.
CUE_NUMBER_PATTERN = r"^[0-9]+\z"

# A timing line (after trimming): start and end as HH:MM:SS,mmm joined by ' --> '.
TIMING_PATTERN = (r"^([0-9]{2}):([0-9]{2}):([0-9]{2}),([0-9]{3}) --> "
                  r"([0-9]{2}):([0-9]{2}):([0-9]{2}),([0-9]{3})\z")


def without_bom(line: Column, line_no: Column) -> Column:
    """The line with a leading byte-order mark removed when it is line 1 of its file."""
    return F.when((line_no == 1) & line.startswith(BOM), F.substring(line, 2, 1 << 30)) \
        .otherwise(line)


def trimmed(line: Column) -> Column:
    """The line without leading and trailing Unicode white space."""
    return F.regexp_replace(line, r"(?U)^\s+|\s+\z", "")


def is_blank(line: Column) -> Column:
    return trimmed(line) == ""


def is_cue_number(line: Column) -> Column:
    return trimmed(line).rlike(CUE_NUMBER_PATTERN)


def is_timing(line: Column) -> Column:
    return F.coalesce(trimmed(line).rlike(TIMING_PATTERN), F.lit(False))


def _ms(line: Column, first_group: int) -> Column:
    t = trimmed(line)
    parts = [F.regexp_extract(t, TIMING_PATTERN, first_group + i).cast("bigint") for i in range(4)]
    return parts[0] * 3600000 + parts[1] * 60000 + parts[2] * 1000 + parts[3]


def timing_start_ms(line: Column) -> Column:
    """Start of a timing line in milliseconds."""
    return _ms(line, 1)


def timing_end_ms(line: Column) -> Column:
    """End of a timing line in milliseconds."""
    return _ms(line, 5)
