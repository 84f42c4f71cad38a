"""Subtitle files: cue parsing, text lines, per-file health and speaking rates.

Input is one row per line: ``(file_name, course_id, chapter_id, line_no, line)``. Cue
structure is found with window functions in line order:

* line ``i`` starts a cue when it is a number and line ``i + 1`` is a timing line;
* each line belongs to the latest cue start at or before it (a running maximum);
* a line after the timing line is cue text while no blank line lies between it and the
  cue's timing line (a running maximum of blank line numbers).

The windows run over fixed-size blocks of each file's lines, with block-boundary values
carried in from per-block summaries, so no file -- however long -- lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.functions.subtitles import (BOM, is_blank, is_cue_number, is_timing,
                                         timing_end_ms, timing_start_ms, trimmed, without_bom)
from lectern.functions.words import words
from lectern.operators.common import course_pairs, stored


def classify_lines(lines: DataFrame, block_lines: int = 4096) -> DataFrame:
    """Every line with its role: ``number``, ``timing``, ``text``, ``blank`` or ``stray``.

    Adds ``cue_line`` (line_no of the owning cue's number line, NULL outside cues) and, on
    number lines, ``cue_no``, ``start_ms`` and ``end_ms``.

    Each file is cut into blocks of ``block_lines`` lines. Window functions run per
    (file, block), so even one enormous file is spread over many tasks; what crosses a
    block boundary -- the first line of the next block, the latest cue start and blank line
    of the earlier blocks -- comes from one-row-per-block summaries.
    """
    files = Window.partitionBy("file_name").orderBy("_block")
    in_block = Window.partitionBy("file_name", "_block").orderBy("line_no")
    upto = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    clean = (lines.withColumn("_text", without_bom(F.col("line"), F.col("line_no")))
             .withColumn("_block", F.floor((F.col("line_no") - 1) / block_lines)))

    heads = (clean.groupBy("file_name", "_block")
             .agg(F.min_by("_text", F.col("line_no")).alias("_head"))
             .withColumn("_next_head", F.lead("_head").over(files))
             .select("file_name", "_block", "_next_head"))
    marked = (clean.join(heads, ["file_name", "_block"])
              .withColumn("_next", F.coalesce(F.lead("_text").over(in_block), F.col("_next_head")))
              .withColumn("_start", is_cue_number(F.col("_text")) & is_timing(F.col("_next")))
              .withColumn("_blank", is_blank(F.col("_text"))))
    marked = (marked
              .withColumn("_cue_here", F.max(F.when(F.col("_start"), F.col("line_no"))).over(upto))
              .withColumn("_blank_here",
                          F.max(F.when(F.col("_blank"), F.col("line_no"))).over(upto)))
    carried = (marked.groupBy("file_name", "_block")
               .agg(F.max(F.when(F.col("_start"), F.col("line_no"))).alias("_bs"),
                    F.max(F.when(F.col("_blank"), F.col("line_no"))).alias("_bb")))
    before = files.rowsBetween(Window.unboundedPreceding, -1)
    carried = carried.select("file_name", "_block",
                             F.max("_bs").over(before).alias("_cue_before"),
                             F.max("_bb").over(before).alias("_blank_before"))
    marked = (marked.join(carried, ["file_name", "_block"])
              .withColumn("_cue", F.coalesce("_cue_here", "_cue_before"))
              .withColumn("_last_blank", F.coalesce("_blank_here", "_blank_before")))
    cue, ln = F.col("_cue"), F.col("line_no")
    is_text = (cue.isNotNull() & (ln >= cue + 2)
               & (F.coalesce(F.col("_last_blank"), F.lit(-1)) < cue + 2))
    role = (F.when(F.col("_start"), "number")
            .when(cue.isNotNull() & (ln == cue + 1), "timing")
            .when(is_text, "text")
            .when(F.col("_blank"), "blank")
            .otherwise("stray"))
    owner = F.when(F.col("_start") | (cue.isNotNull() & (ln == cue + 1)) | is_text, cue)
    return marked.select(
        "file_name", "course_id", "chapter_id", "line_no", "line",
        role.alias("role"), owner.cast("int").alias("cue_line"),
        F.when(F.col("_start"), trimmed(F.col("_text")).try_cast("int")).alias("cue_no"),
        F.when(F.col("_start"), timing_start_ms(F.col("_next"))).alias("start_ms"),
        F.when(F.col("_start"), timing_end_ms(F.col("_next"))).alias("end_ms"))


def parse_cues(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cues and the quarantine of stray lines.

    Returns ``(cues, stray)``: cues as (file_name, chapter_id, start_line, cue_no, start_ms,
    end_ms, text) with text lines joined by a line feed, and non-blank lines outside any cue
    as (file_name, line_no, line).
    """
    return cues_and_strays(classify_lines(lines))


def cues_and_strays(roles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cues and stray lines from classified lines (see :func:`parse_cues`)."""
    return _cues(roles), roles.where(F.col("role") == "stray").select("file_name", "line_no", "line")


def _cues(roles: DataFrame) -> DataFrame:
    starts = roles.where(F.col("role") == "number").select(
        "file_name", "course_id", "chapter_id", F.col("line_no").alias("start_line"),
        "cue_no", "start_ms", "end_ms")
    texts = (roles.where(F.col("role") == "text")
             .groupBy("file_name", F.col("cue_line").alias("start_line"))
             .agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_parts")))
    return (starts.join(texts, ["file_name", "start_line"], "left")
            .select("file_name", "course_id", "chapter_id", "start_line", "cue_no", "start_ms",
                    "end_ms",
                    F.coalesce(F.array_join(F.transform("_parts", lambda p: p["line"]), "\n"),
                               F.lit("")).alias("text")))


def subtitle_cues(lines: DataFrame) -> DataFrame:
    """The cue table, without the course column."""
    return parse_cues(lines)[0].drop("course_id")


def subtitle_text_lines(lines: DataFrame) -> DataFrame:
    """Only the spoken-text lines of cues, exactly as written."""
    return (classify_lines(lines).where(F.col("role") == "text")
            .select("file_name", "course_id", "chapter_id", "line_no", "line"))


def subtitle_file_report(lines: DataFrame) -> DataFrame:
    """Per file: lines, cues, stray lines, a leading byte-order mark and repeated cues."""
    roles = stored(classify_lines(lines), "subtitle-roles")
    per_file = roles.groupBy("file_name").agg(
        F.min("chapter_id").alias("chapter_id"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("role") == "number").alias("cues"),
        F.count_if(F.col("role") == "stray").alias("stray_lines"),
        F.coalesce(F.max(F.when(F.col("line_no") == 1, F.col("line").startswith(BOM))),
                   F.lit(False)).alias("has_bom"))
    cues = _cues(roles)
    repeats = (cues.groupBy("file_name", "cue_no", "start_ms", "end_ms", "text")
               .agg(F.count(F.lit(1)).alias("_n"))
               .groupBy("file_name").agg(F.sum(F.col("_n") - 1).alias("repeated_cues")))
    return (per_file.join(repeats, "file_name", "left")
            .select("file_name", "chapter_id", "lines", "cues", "stray_lines", "has_bom",
                    F.coalesce("repeated_cues", F.lit(0)).cast("bigint").alias("repeated_cues")))


UNSPOKEN = r"<[^>]*>|\[[^\]]*\]|♪"  # markup, descriptions of sounds, and signs for music


def chapter_transcripts(lines: DataFrame) -> DataFrame:
    """(chapter_id, cues, transcript): what is said in each chapter with cues, as running text.

    Cues that a file repeats (number, times and text) count once, at the first place. Texts follow
    one another by start time, then file and line; markup and sound descriptions are left out, and
    blanks, tabs and line breaks become single blanks.
    """
    cues = subtitle_cues(lines).groupBy("file_name", "chapter_id", "cue_no", "start_ms", "end_ms", "text").agg(F.min("start_line").alias("start_line"))
    said = cues.select("chapter_id", F.struct("start_ms", "file_name", "start_line", F.regexp_replace("text", UNSPOKEN, "").alias("text")).alias("cue"))
    chapters = said.groupBy("chapter_id").agg(F.count(F.lit(1)).alias("cues"), F.array_sort(F.collect_list("cue")).alias("parts"))
    text = F.regexp_replace(F.array_join(F.col("parts.text"), " "), r"[ \t\r\n]+", " ")
    return chapters.select("chapter_id", "cues", F.trim(text).alias("transcript"))


def chapter_speaking_rate(lines: DataFrame) -> DataFrame:
    """Per chapter with cues: cues, words spoken, speech time and words per minute."""
    roles = stored(classify_lines(lines), "subtitle-roles")
    cues = roles.where(F.col("role") == "number").groupBy("chapter_id").agg(
        F.count(F.lit(1)).alias("cues"),
        F.sum(F.col("end_ms") - F.col("start_ms")).alias("speech_ms"))
    spoken = roles.where(F.col("role") == "text").groupBy("chapter_id").agg(
        F.sum(F.size(words("line"))).alias("words"))
    ms = F.col("speech_ms")
    return (cues.join(spoken, "chapter_id", "left")
            .select("chapter_id", "cues", F.coalesce("words", F.lit(0)).cast("bigint").alias("words"),
                    ms.cast("bigint").alias("speech_ms"),
                    F.when(ms != 0, F.coalesce("words", F.lit(0)) / (ms / 60000.0)).alias("wpm")))


def chapter_lengths(lines: DataFrame) -> DataFrame:
    """(chapter_id, length_ms): the latest cue end of each chapter with cues."""
    roles = classify_lines(lines)
    return roles.where(F.col("role") == "number").groupBy("chapter_id").agg(
        F.max("end_ms").alias("length_ms"))


def course_watch_time(views: DataFrame, chapters: DataFrame, lines: DataFrame) -> DataFrame:
    """Per course: distinct (user, chapter) views of chapters with subtitles and the summed
    subtitle length of those chapters."""
    lengths = chapter_lengths(lines)
    seen = views.where(F.col("chapter_id").isNotNull()).select("user_id", "chapter_id").distinct()
    timed = seen.join(lengths, "chapter_id").join(course_pairs(chapters), "chapter_id")
    return timed.groupBy("course_id").agg(F.count(F.lit(1)).alias("viewed"),
                                          F.sum("length_ms").cast("bigint").alias("watch_ms"))
