"""Credentials in texts, told apart from examples by who owns the copies.

Candidates are cut out of every text with three patterns, and with a fourth for long opaque
strings. Their values are then counted over the whole corpus: a value that many owners share
is an example that people copy around, one that few owners have looks live. Opaque strings
are only reported when they look live. All of it runs as Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.llm.documents import row_key
from lectern.operators.common import stored

# Kinds in the order in which spans at the same place are listed: pattern, least length of
# the value. An assignment's value is what stands after the sign.
VALUE = r"[A-Za-z0-9+/_.=-]+"
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
KINDS = {
    "assign": (f"{ASSIGN}{VALUE}", 6),
    "access": (r"AKIA[A-Z0-9]+", 20),
    "hex": (r"[0-9a-f]+", 24),
    "opaque": (r"\b(?=[A-Za-z_-]*[0-9])(?=[a-z0-9_-]*[A-Z])(?=[A-Z0-9_-]*[a-z])[A-Za-z0-9_-]{20,}", 20),
}
BASE_KINDS = ("assign", "access", "hex")
# Patterns that find a text with any hit worth cutting out sooner than the full ones.
QUICK = {"hex": r"[0-9a-f]{24}", "access": r"AKIA[A-Z0-9]{16}"}
# One long run is enough to hold all shorter ones back.
CUT = {"hex": r"[0-9a-f]{24,}", "access": r"AKIA[A-Z0-9]{16,}"}


def _pieces(text: Column, kind: str) -> Column:
    """The hits of one kind in order, each with the length of the text since the last one."""
    pattern = F.lit(CUT.get(kind, KINDS[kind][0]))
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit"))
    hits = F.transform(F.filter(pairs, lambda p: p["hit"].isNotNull()),
                       lambda p, i: F.struct(F.lit(kind).alias("kind"), i.alias("i"),
                                             F.length(p["gap"]).alias("gap"), p["hit"].alias("hit")))
    return F.when(text.rlike(QUICK.get(kind, KINDS[kind][0])), hits)


def find_secrets(docs: DataFrame, owner: str = "source", widespread: int = 10) -> DataFrame:
    """One row per distinct (doc_id, text) with a find: doc_id, row_key and ``spans``.

    ``row_key`` is a hash of doc_id and text. ``spans`` is an array of (start, kind_no, kind,
    end, value, owners, documents, live) in code points, end exclusive, ordered by start and
    kind. ``owners`` and ``documents`` count those that hold the value anywhere in the
    corpus; it looks ``live`` with fewer than ``widespread`` owners. Null and empty texts have no finds; a null owner
    counts as one owner. Repeated rows count once.
    """
    text = F.coalesce("text", F.lit(""))
    columns = docs.select("doc_id", F.col(owner).alias("owner"), row_key(),
                          *[_pieces(text, kind).alias(kind) for kind in KINDS])
    any_hit = F.coalesce(*KINDS).isNotNull()
    found = columns.where(any_hit).select("doc_id", "owner", "row_key", F.flatten(F.array_compact(F.array(*KINDS))).alias("hits"))
    found = stored(found, "secret-hits")
    order = Window.partitionBy("row_key", "kind").orderBy("i")
    places = (found.select("row_key", "doc_id", F.explode("hits").alias("h")).select("row_key", "doc_id", "h.*").distinct()
              .withColumn("end", F.sum(F.col("gap") + F.length("hit")).over(order))
              .withColumn("value", F.when(F.col("kind") == "assign", F.regexp_extract("hit", f"^{ASSIGN}({VALUE})", 1))
                          .otherwise(F.col("hit"))))
    least = F.create_map(*[F.lit(x) for kind, (_, n) in KINDS.items() for x in (kind, n)])
    places = stored(places.where(F.length("value") >= least[F.col("kind")])
                    .select("row_key", "doc_id", "kind", (F.col("end") - F.length("hit")).alias("start"), "end", "value",
                            F.sha2("value", 256).alias("value_hash")), "secret-places")
    held = (found.select("row_key", F.coalesce("owner", F.lit("")).alias("owner")).distinct()
            .join(places.select("row_key", "value_hash").distinct(), "row_key"))
    spread = (held.groupBy("value_hash", "owner").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("value_hash").agg(F.count(F.lit(1)).alias("owners"), F.sum("n").alias("documents"))
              .withColumn("live", F.col("owners") < widespread))
    number = F.create_map(*[F.lit(x) for i, kind in enumerate(KINDS) for x in (kind, i)])
    span = F.struct("start", number[F.col("kind")].alias("kind_no"), "kind", "end", "value", "owners", "documents", "live")
    return (places.join(spread, "value_hash").where("live OR kind != 'opaque'")
            .groupBy("row_key", "doc_id").agg(F.sort_array(F.collect_list(span)).alias("spans")))


def redact_secrets(docs: DataFrame, mark: str = "[REDACTED]", owner: str = "source", widespread: int = 10) -> DataFrame:
    """``docs`` with every value that looks live replaced by ``mark`` in the text.

    Examples that many owners share stay, and so do null and empty texts and all other columns,
    whatever their names. ``n_chars``, if present, is counted again for changed texts.
    """
    finds = (find_secrets(docs, owner, widespread)
             .select("row_key", F.filter("spans", lambda s: s["live"]).alias("spans")).where("size(spans) > 0"))
    keyed = docs.select(F.struct("*").alias("doc"), row_key())  # keeps the caller's columns apart
    text = F.col("doc.text")
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))

    def cut(done: Column, s: Column) -> Column:
        new = F.concat(done["out"], F.substring(text, done["at"].cast("int") + 1, (s["start"] - done["at"]).cast("int")), F.lit(mark))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(s["start"] >= done["at"], new).otherwise(done["out"]).alias("out"))

    clean = F.aggregate("spans", start, cut, lambda done: F.concat(done["out"], F.substring(text, done["at"].cast("int") + 1, F.length(text))))
    out = keyed.join(finds, "row_key", "left").select(F.col("spans").isNotNull().alias("changed"), "doc", F.when(F.col("spans").isNull(), text).otherwise(clean).alias("clean"))
    columns = {name: F.col("doc")[name].alias(name) for name in docs.columns} | {"text": F.col("clean").alias("text")}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.when(F.col("changed"), F.length("clean")).otherwise(F.col("doc.n_chars")).alias("n_chars")
    return out.select(*columns.values())
