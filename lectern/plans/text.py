"""Subtitle-text jobs over a data folder: word statistics, boring words and cue parsing.

Words are maximal runs of Unicode letters in the lower-cased line; the reference SQL states
that rule as ``regexp_extract_all(lower(line), '\\p{L}+')``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.operators import subtitles as st
from lectern.operators import words as wd
from lectern.session import fresh_dir
from lectern.sources import tables as tb
from lectern.sources.text import text_scan, write_lines

# Word occurrences of every subtitle line, shared by the SQL below.
TOKENS_CTE = r"""tok AS (
  SELECT file_name, line_no, course_id, unnest(regexp_extract_all(lower(line), '\p{L}+')) AS word
  FROM subtitle_lines
)"""


def word_count(spark: SparkSession, root: str) -> DataFrame:
    return wd.word_count(tb.subtitle_lines(spark, root))


WORD_COUNT_SQL = f"WITH {TOKENS_CTE} SELECT word, count(*) AS n FROM tok GROUP BY word"


def course_word_counts(spark: SparkSession, root: str) -> DataFrame:
    return wd.course_word_counts(tb.subtitle_lines(spark, root))


COURSE_WORD_COUNTS_SQL = f"""WITH {TOKENS_CTE}
SELECT course_id, word, count(*) AS n FROM tok WHERE course_id IS NOT NULL GROUP BY 1, 2"""


def keep_stopwords(spark: SparkSession, root: str) -> DataFrame:
    occurrences = wd.word_occurrences(tb.subtitle_lines(spark, root))
    return wd.keep_stopwords(occurrences, tb.boring_words(spark, root)) \
        .select("file_name", "line_no", "word")


KEEP_STOPWORDS_SQL = f"""WITH {TOKENS_CTE}
SELECT file_name, line_no, word FROM tok
WHERE word IN (SELECT word FROM boring_words)"""


def drop_stopwords(spark: SparkSession, root: str) -> DataFrame:
    occurrences = wd.word_occurrences(tb.subtitle_lines(spark, root))
    return wd.drop_stopwords(occurrences, tb.boring_words(spark, root)) \
        .select("file_name", "line_no", "word")


DROP_STOPWORDS_SQL = f"""WITH {TOKENS_CTE}
SELECT file_name, line_no, word FROM tok
WHERE NOT EXISTS (SELECT 1 FROM boring_words b WHERE b.word = tok.word)"""


def derive_stopwords(spark: SparkSession, root: str) -> DataFrame:
    return wd.derive_stopwords(tb.subtitle_lines(spark, root))


DERIVE_STOPWORDS_SQL = f"""WITH {TOKENS_CTE}
SELECT word FROM tok WHERE course_id IS NOT NULL GROUP BY word
HAVING count(DISTINCT course_id) =
       (SELECT count(DISTINCT course_id) FROM subtitle_lines WHERE course_id IS NOT NULL)"""


def boring_words_build(spark: SparkSession, root: str) -> DataFrame:
    """Derive the boring-word list, write it as text with one word per line and return the
    words read back from that folder."""
    out = fresh_dir(spark, "boring-words")
    write_lines(wd.derive_stopwords(tb.subtitle_lines(spark, root)), out, "word")
    return text_scan(spark, out).select(F.col("line").alias("word"))


BORING_WORDS_BUILD_SQL = DERIVE_STOPWORDS_SQL


def boring_share_per_course(spark: SparkSession, root: str) -> DataFrame:
    return wd.boring_share_per_course(tb.subtitle_lines(spark, root), tb.boring_words(spark, root))


BORING_SHARE_PER_COURSE_SQL = f"""WITH {TOKENS_CTE},
b AS (SELECT DISTINCT word FROM boring_words),
f AS (SELECT tok.course_id, b.word IS NOT NULL AS boring FROM tok LEFT JOIN b USING (word)
      WHERE tok.course_id IS NOT NULL)
SELECT course_id, count(*) AS words, count(*) FILTER (WHERE boring) AS boring,
       count(*) FILTER (WHERE boring) / count(*) AS share
FROM f GROUP BY course_id"""


def course_keyword_ranking(spark: SparkSession, root: str) -> DataFrame:
    return wd.course_keyword_ranking(tb.subtitle_lines(spark, root), tb.boring_words(spark, root))


COURSE_KEYWORD_RANKING_SQL = f"""WITH {TOKENS_CTE},
c AS (SELECT course_id, word, count(*) AS n FROM tok
      WHERE course_id IS NOT NULL AND word NOT IN (SELECT word FROM boring_words)
      GROUP BY 1, 2),
r AS (SELECT course_id, CAST(row_number() OVER (PARTITION BY course_id ORDER BY n DESC, word)
             AS INTEGER) AS rank, word, n FROM c)
SELECT * FROM r WHERE rank <= 10"""


def keyword_tfidf(spark: SparkSession, root: str) -> DataFrame:
    return wd.keyword_tfidf(tb.subtitle_lines(spark, root))


KEYWORD_TFIDF_SQL = f"""WITH {TOKENS_CTE},
c AS (SELECT course_id, word, count(*) AS n FROM tok WHERE course_id IS NOT NULL GROUP BY 1, 2),
t AS (SELECT course_id, sum(n) AS total FROM c GROUP BY 1),
d AS (SELECT word, count(*) AS df FROM c GROUP BY 1),
s AS (SELECT c.course_id, c.word, (c.n / t.total) * ln((SELECT count(*) FROM t) / d.df) AS score
      FROM c JOIN t USING (course_id) JOIN d USING (word)),
r AS (SELECT course_id, CAST(row_number() OVER (PARTITION BY course_id ORDER BY score DESC, word)
             AS INTEGER) AS rank, word, score FROM s)
SELECT * FROM r WHERE rank <= 10"""


def course_bigram_counts(spark: SparkSession, root: str) -> DataFrame:
    return wd.course_bigram_counts(tb.subtitle_lines(spark, root))


COURSE_BIGRAM_COUNTS_SQL = r"""WITH w AS (
  SELECT course_id, regexp_extract_all(lower(line), '\p{L}+') AS ws FROM subtitle_lines
  WHERE course_id IS NOT NULL),
p AS (SELECT course_id, unnest(list_zip(ws[1:len(ws) - 1], ws[2:len(ws)])) AS pr FROM w
      WHERE len(ws) >= 2)
SELECT course_id, pr[1] AS first, pr[2] AS second, count(*) AS n FROM p GROUP BY 1, 2, 3"""


def course_keyword_index(spark: SparkSession, root: str) -> DataFrame:
    return wd.course_keyword_index(tb.subtitle_lines(spark, root), tb.boring_words(spark, root))


COURSE_KEYWORD_INDEX_SQL = f"""WITH {TOKENS_CTE}
SELECT word, list_sort(list(DISTINCT course_id)) AS courses, count(DISTINCT course_id) AS n_courses
FROM tok WHERE course_id IS NOT NULL AND word NOT IN (SELECT word FROM boring_words)
GROUP BY word"""


def word_course_frequency(spark: SparkSession, root: str) -> DataFrame:
    return wd.word_course_frequency(tb.subtitle_lines(spark, root))


WORD_COURSE_FREQUENCY_SQL = f"""WITH {TOKENS_CTE}
SELECT word, count(DISTINCT course_id) AS courses,
       count(DISTINCT course_id) /
         (SELECT count(DISTINCT course_id) FROM subtitle_lines WHERE course_id IS NOT NULL) AS share
FROM tok WHERE course_id IS NOT NULL GROUP BY word"""


# ---- subtitle cues ---------------------------------------------------------------------

# Trimming Unicode white space in SQL.
def _trim_sql(col: str) -> str:
    return f"regexp_replace({col}, '^[\\s\\x0b\\x85\\p{{Z}}]+|[\\s\\x0b\\x85\\p{{Z}}]+$', '', 'g')"


# Cue structure in SQL: number line followed by a timing line; text up to a blank line.
CUES_CTE = f"""l AS (
  SELECT file_name, course_id, chapter_id, line_no, line,
         CASE WHEN line_no = 1 AND starts_with(line, chr(65279)) THEN line[2:] ELSE line END AS t
  FROM subtitle_lines),
m AS (
  SELECT *, lead(t) OVER (PARTITION BY file_name ORDER BY line_no) AS nx,
         regexp_matches({_trim_sql('t')}, '^[0-9]+$') AS isnum,
         {_trim_sql('t')} = '' AS blank
  FROM l),
s AS (
  SELECT *, isnum AND coalesce(regexp_matches({_trim_sql('nx')}, '^[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}},[0-9]{{3}} --> [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}},[0-9]{{3}}$'), false) AS st
  FROM m),
r AS (
  SELECT *,
    max(CASE WHEN st THEN line_no END) OVER (PARTITION BY file_name ORDER BY line_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cue,
    max(CASE WHEN blank THEN line_no END) OVER (PARTITION BY file_name ORDER BY line_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS lastblank
  FROM s),
roles AS (
  SELECT *, CASE WHEN st THEN 'number'
                 WHEN cue IS NOT NULL AND line_no = cue + 1 THEN 'timing'
                 WHEN cue IS NOT NULL AND line_no >= cue + 2 AND coalesce(lastblank, -1) < cue + 2
                   THEN 'text'
                 WHEN blank THEN 'blank' ELSE 'stray' END AS role
  FROM r)"""


def subtitle_text_lines(spark: SparkSession, root: str) -> DataFrame:
    return st.subtitle_text_lines(tb.subtitle_lines(spark, root))


SUBTITLE_TEXT_LINES_SQL = f"""WITH {CUES_CTE}
SELECT file_name, course_id, chapter_id, line_no, line FROM roles WHERE role = 'text'"""


def subtitle_cue_parse(spark: SparkSession, root: str) -> DataFrame:
    """Parse cues; the stray lines are written to a quarantine folder beside the cues."""
    from lectern.operators.common import kept

    roles = st.classify_lines(tb.subtitle_lines(spark, root))
    out = fresh_dir(spark, "subtitle-cues")
    with kept(roles):
        cues, stray = st.cues_and_strays(roles)
        cues.drop("course_id").write.parquet(f"{out}/cues")
        stray.write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/cues")


def _ms_sql(col: str, base: int) -> str:
    parts = [f"CAST(regexp_extract({_trim_sql(col)}, '^([0-9]{{2}}):([0-9]{{2}}):([0-9]{{2}}),([0-9]{{3}}) --> ([0-9]{{2}}):([0-9]{{2}}):([0-9]{{2}}),([0-9]{{3}})$', {base + i}) AS BIGINT)"
             for i in range(4)]
    return f"({parts[0]} * 3600000 + {parts[1]} * 60000 + {parts[2]} * 1000 + {parts[3]})"


SUBTITLE_CUE_PARSE_SQL = f"""WITH {CUES_CTE},
txt AS (SELECT file_name, cue, string_agg(line, chr(10) ORDER BY line_no) AS text
        FROM roles WHERE role = 'text' GROUP BY 1, 2)
SELECT n.file_name, n.chapter_id, CAST(n.line_no AS INTEGER) AS start_line,
       CAST({_trim_sql('n.t')} AS INTEGER) AS cue_no, {_ms_sql('n.nx', 1)} AS start_ms,
       {_ms_sql('n.nx', 5)} AS end_ms, coalesce(txt.text, '') AS text
FROM roles n LEFT JOIN txt ON txt.file_name = n.file_name AND txt.cue = n.line_no
WHERE n.role = 'number'"""


def subtitle_file_report(spark: SparkSession, root: str) -> DataFrame:
    return st.subtitle_file_report(tb.subtitle_lines(spark, root))


def chapter_speaking_rate(spark: SparkSession, root: str) -> DataFrame:
    return st.chapter_speaking_rate(tb.subtitle_lines(spark, root))


CHAPTER_SPEAKING_RATE_SQL = rf"""WITH {CUES_CTE},
c AS (SELECT chapter_id, count(*) AS cues,
             sum({_ms_sql('nx', 5)} - {_ms_sql('nx', 1)}) AS speech_ms
      FROM roles WHERE role = 'number' GROUP BY 1),
w AS (SELECT chapter_id, sum(len(regexp_extract_all(lower(line), '\p{{L}}+'))) AS words
      FROM roles WHERE role = 'text' GROUP BY 1)
SELECT c.chapter_id, c.cues, CAST(coalesce(w.words, 0) AS BIGINT) AS words,
       CAST(c.speech_ms AS BIGINT) AS speech_ms,
       CASE WHEN c.speech_ms <> 0 THEN coalesce(w.words, 0) / (c.speech_ms / 60000.0) END AS wpm
FROM c LEFT JOIN w USING (chapter_id)"""


def chapter_transcripts(spark: SparkSession, root: str) -> DataFrame:
    """One readable transcript per chapter, for learners who read rather than listen."""
    return st.chapter_transcripts(tb.subtitle_lines(spark, root))


CHAPTER_TRANSCRIPTS_SQL = rf"""WITH {CUES_CTE},
txt AS (SELECT file_name, cue, string_agg(line, chr(10) ORDER BY line_no) AS text FROM roles WHERE role = 'text' GROUP BY 1, 2),
c AS (SELECT n.chapter_id, n.file_name, min(n.line_no) AS line_no, {_ms_sql('n.nx', 1)} AS start_ms, coalesce(txt.text, '') AS text
      FROM roles n LEFT JOIN txt ON txt.file_name = n.file_name AND txt.cue = n.line_no WHERE n.role = 'number'
      GROUP BY n.chapter_id, n.file_name, CAST({_trim_sql('n.t')} AS INTEGER), {_trim_sql('n.nx')}, {_ms_sql('n.nx', 1)}, coalesce(txt.text, ''))
SELECT chapter_id, count(*) AS cues,
       trim(regexp_replace(string_agg(regexp_replace(text, '<[^>]*>|\[[^\]]*\]|♪', '', 'g'), ' ' ORDER BY start_ms, file_name, line_no),
                           '[ \t\r\n]+', ' ', 'g')) AS transcript
FROM c GROUP BY chapter_id"""


def course_watch_time(spark: SparkSession, root: str) -> DataFrame:
    return st.course_watch_time(tb.views(spark, root), tb.chapters(spark, root),
                                tb.subtitle_lines(spark, root))


COURSE_WATCH_TIME_SQL = f"""WITH {CUES_CTE},
len AS (SELECT chapter_id, max({_ms_sql('nx', 5)}) AS length_ms FROM roles
        WHERE role = 'number' GROUP BY 1),
pairs AS (SELECT DISTINCT chapter_id, course_id FROM chapters
          WHERE chapter_id IS NOT NULL AND course_id IS NOT NULL),
seen AS (SELECT DISTINCT user_id, chapter_id FROM chapter_views WHERE chapter_id IS NOT NULL)
SELECT p.course_id, count(*) AS viewed, CAST(sum(len.length_ms) AS BIGINT) AS watch_ms
FROM seen JOIN len USING (chapter_id) JOIN pairs p USING (chapter_id)
GROUP BY p.course_id"""


SUBTITLE_FILE_REPORT_SQL = f"""WITH {CUES_CTE},
txt AS (SELECT file_name, cue, string_agg(line, chr(10) ORDER BY line_no) AS text
        FROM roles WHERE role = 'text' GROUP BY 1, 2),
cues AS (SELECT n.file_name, CAST({_trim_sql('n.t')} AS INTEGER) AS cue_no, n.nx,
                coalesce(txt.text, '') AS text
         FROM roles n LEFT JOIN txt ON txt.file_name = n.file_name AND txt.cue = n.line_no
         WHERE n.role = 'number'),
rep AS (SELECT file_name, sum(c - 1) AS repeated FROM (
          SELECT file_name, count(*) AS c FROM cues GROUP BY file_name, cue_no, nx, text)
        GROUP BY file_name),
f AS (SELECT file_name, min(chapter_id) AS chapter_id, count(*) AS lines,
             count(*) FILTER (WHERE role = 'number') AS cues,
             count(*) FILTER (WHERE role = 'stray') AS stray_lines,
             coalesce(bool_or(line_no = 1 AND starts_with(line, chr(65279))), false) AS has_bom
      FROM roles GROUP BY file_name)
SELECT f.file_name, f.chapter_id, f.lines, f.cues, f.stray_lines, f.has_bom,
       CAST(coalesce(rep.repeated, 0) AS BIGINT) AS repeated_cues
FROM f LEFT JOIN rep USING (file_name)"""
