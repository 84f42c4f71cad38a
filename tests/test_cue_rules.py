"""Cue parsing on generated subtitle files against a brute-force Python parser, with small
line blocks so that block boundaries fall everywhere."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lectern.operators import subtitles as st_ops

TIMING = re.compile(r"(\d{2}):(\d{2}):(\d{2}),(\d{3}) --> (\d{2}):(\d{2}):(\d{2}),(\d{3})")


def brute_force(lines):
    """(start_line, cue_no, start_ms, end_ms, text) for every cue of one file."""
    text = list(lines)
    if text and text[0].startswith("﻿"):
        text[0] = text[0][1:]
    starts = [i for i in range(len(text) - 1)
              if re.fullmatch(r"[0-9]+", text[i].strip())
              and TIMING.fullmatch(text[i + 1].strip())]
    cues = []
    for i in starts:
        m = TIMING.fullmatch(text[i + 1].strip()).groups()
        ms = [int(m[0]) * 3600000 + int(m[1]) * 60000 + int(m[2]) * 1000 + int(m[3]),
              int(m[4]) * 3600000 + int(m[5]) * 60000 + int(m[6]) * 1000 + int(m[7])]
        body, j = [], i + 2
        while j < len(text) and text[j].strip() != "" and j not in starts:
            body.append(lines[j])
            j += 1
        cues.append((i + 1, int(text[i].strip()), ms[0], ms[1], "\n".join(body)))
    return cues


# Made-up subtitle lines: cue numbers, well-formed and broken timings, blanks and text.
line = st.sampled_from(["1", "2", " 3 ", "﻿4", "00:00:01,000 --> 00:00:02,500",
                        "00:01:00,000 --> 00:01:30,250", "00:00:05.000 -> 00:00:06,000",
                        "", "  ", "Hello there", "[music]", "12", "text 7"])


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(line, min_size=1, max_size=40), st.sampled_from([2, 3, 7]))
def test_cues_match_brute_force(spark, lines, block):
    rows = [("f.srt", 1, 9, i + 1, x) for i, x in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_name string, course_id bigint, chapter_id bigint, "
                                     "line_no int, line string")
    roles = st_ops.classify_lines(df, block_lines=block)
    cues, _ = st_ops.cues_and_strays(roles)
    got = sorted((r.start_line, r.cue_no, r.start_ms, r.end_ms, r.text) for r in cues.collect())
    assert got == sorted(brute_force(lines))
