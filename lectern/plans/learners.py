"""Jobs about learners and their accounts over a data folder: subtitle search, risk of leaving,
payments to authors, erased accounts, simultaneous viewers and learning paths."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lectern.operators import accounts as ac
from lectern.operators import churn as ch
from lectern.operators import sittings as si
from lectern.operators.search import search_subtitles
from lectern.session import fresh_dir
from lectern.sources import tables as tb


def subtitle_search(spark: SparkSession, root: str, phrase: str = "how to make") -> DataFrame:
    """Chapters that best answer ``phrase`` by what is said in them, with the line to jump to."""
    return search_subtitles(tb.subtitle_lines(spark, root), phrase)


SUBTITLE_SEARCH_SQL = r"""
WITH l AS (SELECT chapter_id, file_name, line_no, regexp_extract_all(lower(line), '\p{L}+') AS w FROM subtitle_lines),
q AS (SELECT unnest(['how', 'to', 'make']) AS term),
c AS (SELECT chapter_id, sum(len(w)) AS size FROM l GROUP BY 1 HAVING sum(len(w)) > 0),
t AS (SELECT chapter_id, file_name, line_no, term, len(list_filter(w, lambda x: x = term)) AS f FROM l, q),
ct AS (SELECT chapter_id, term, sum(f) AS f FROM t GROUP BY 1, 2 HAVING sum(f) > 0),
df AS (SELECT term, count(*) AS n FROM ct GROUP BY 1),
best AS (SELECT DISTINCT ON (chapter_id) chapter_id, file_name, line_no
         FROM (SELECT chapter_id, file_name, line_no, count(*) AS held FROM t WHERE f > 0 GROUP BY 1, 2, 3)
         ORDER BY chapter_id, held DESC, file_name, line_no)
SELECT chapter_id, sum(ln(1 + ((SELECT count(*) FROM c) - n + 0.5) / (n + 0.5)) * 2.2 * f
                       / (f + 1.2 * (0.25 + 0.75 * size / (SELECT avg(size) FROM c)))) AS score,
       CAST(count(*) AS INTEGER) AS matched, any_value(file_name) AS file_name, any_value(line_no) AS line_no
FROM ct JOIN df USING (term) JOIN c USING (chapter_id) JOIN best USING (chapter_id) GROUP BY 1
"""


def churn_risk(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """How likely each active learner is to stay away for the next thirty days."""
    return ch.churn_risk(tb.sittings(spark, root), as_of)


def course_royalties(spark: SparkSession, root: str) -> DataFrame:
    """Each month's subscription fees, split over the courses that the subscribers watched."""
    return ac.course_royalties(tb.sittings(spark, root), tb.users(spark, root))


COURSE_ROYALTIES_SQL = """
WITH p AS (SELECT user_id, CASE plan WHEN 'monthly' THEN 20 WHEN 'yearly' THEN 15 END AS fee FROM users
           WHERE plan IN ('monthly', 'yearly')),
m AS (SELECT user_id, CAST(date_trunc('month', timezone('UTC', started_at)) AS DATE) AS month, course_id, sum(minutes) AS minutes
      FROM (SELECT DISTINCT * FROM course_sittings)
      WHERE course_id IS NOT NULL AND minutes > 0 AND isfinite(minutes) GROUP BY 1, 2, 3),
s AS (SELECT *, fee * minutes / sum(minutes) OVER (PARTITION BY user_id, month) AS part FROM m JOIN p USING (user_id))
SELECT month, course_id, sum(part) AS payout, count(*) AS payers, sum(minutes) AS minutes FROM s GROUP BY 1, 2
"""


def erase_closed_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Write copies of all tables without the rows of closed accounts; returns the counts."""
    tables = {"users": tb.users, "chapter_views": tb.views, "course_sittings": tb.sittings, "view_lines": tb.view_lines}
    return ac.erase_accounts({name: read(spark, root) for name, read in tables.items()}, fresh_dir(spark, "without-closed-accounts"))


ERASE_CLOSED_ACCOUNTS_SQL = """
WITH closed AS (SELECT CAST(user_id AS VARCHAR) AS account FROM users WHERE closed_at IS NOT NULL),
r AS (SELECT 'users' AS table_name, CAST(user_id AS VARCHAR) AS account FROM users
      UNION ALL SELECT 'chapter_views', CAST(user_id AS VARCHAR) FROM chapter_views
      UNION ALL SELECT 'course_sittings', CAST(user_id AS VARCHAR) FROM course_sittings
      UNION ALL SELECT 'view_lines', regexp_extract(line, '[0-9]+') FROM view_lines)
SELECT table_name, count(*) FILTER (account IN (SELECT account FROM closed)) AS erased,
       count(*) FILTER (account NOT IN (SELECT account FROM closed)) AS kept FROM r GROUP BY 1
"""


def peak_concurrent_viewers(spark: SparkSession, root: str) -> DataFrame:
    """The greatest number of people watching at the same moment, per day."""
    return si.peak_viewers(tb.sittings(spark, root))


PEAK_CONCURRENT_VIEWERS_SQL = """
WITH s AS (SELECT DISTINCT user_id, epoch_us(started_at) AS a, epoch_us(started_at) + CAST(round(minutes * 60000000) AS BIGINT) AS b
           FROM (SELECT DISTINCT * FROM course_sittings) WHERE minutes > 0 AND isfinite(minutes)),
d AS (SELECT unnest(range(min(a) // 86400000000, max(b) // 86400000000 + 1)) * 86400000000 AS t FROM s),
m AS (SELECT DISTINCT a AS t FROM s UNION SELECT t FROM d),
n AS (SELECT t, count(DISTINCT user_id) AS viewers FROM m JOIN s ON a <= t AND t < b GROUP BY t)
SELECT CAST(make_timestamp(t) AS DATE) AS day, viewers AS peak, make_timestamp(t) AS peak_from
FROM n QUALIFY row_number() OVER (PARTITION BY t // 86400000000 ORDER BY viewers DESC, t) = 1
"""


def frequent_course_paths(spark: SparkSession, root: str) -> DataFrame:
    """The orders in which many learners take courses."""
    return si.frequent_paths(tb.sittings(spark, root))
