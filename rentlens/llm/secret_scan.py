"""Find credentials in texts, in DataFrame expressions only.

Strong patterns report on their own.  Weak candidates (a bare random string, an
account identifier, an address) are common in harmless text, so they are
reported only where a part that complements them stands nearby.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.llm.common import whole_text
from rentlens.session import materialize

# kind: pattern, group whose length counts, least length.
STRONG = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
WEAK = {
    "account": (r"""(?i:(?:client|account|access_?key|tenant)_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{6,}""", 0, 0),
    "random": (r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[a-z0-9+/_=-]*[A-Z])(?=[A-Z0-9+/_=-]*[a-z])"
               r"[A-Za-z0-9+/_-]{20,}={0,2}(?![A-Za-z0-9+/_=-])", 0, 0),
    "endpoint": (r"""(?:https?|jdbc:[a-z]+|postgres|mysql|mongodb|redis|amqps?|s3)://[^\x20\x09-\x0D"'<>]+""", 0, 0),
}
KINDS = [*STRONG, *WEAK]
ROLE = {"assign": "secret", "hex": "secret", "random": "secret",
        "access": "identifier", "account": "identifier", "endpoint": "endpoint"}
# A weak part counts next to one of these.  A secret inside an address may be no more than the name of a page or
# a revision, so it says nothing about addresses, and addresses nothing about it.
COMPLEMENTS = {"random": ["identifier", "endpoint"], "account": ["secret", "inner secret"], "endpoint": ["secret"]}
SPAN = "array<struct<start:int,kind:int,end:int>>"


def _spans(text: Column, kind: str) -> Column:
    """Leftmost matches that do not overlap, in code points: gaps and matches alternate, so lengths add up."""
    pattern, group, least = (STRONG | WEAK)[kind]
    pieces = F.arrays_zip(F.split(text, pattern).alias("gap"),
                          F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("all"),
                          F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))

    def step(acc: Column, p: Column) -> Column:
        start = acc["at"] + F.length(p["gap"])
        end = start + F.coalesce(F.length(p["all"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end")))
        found = F.when(F.length(p["value"]) >= least, F.concat(acc["spans"], span)).otherwise(acc["spans"])
        return F.struct(end.alias("at"), found.alias("spans"))

    none = F.array().cast(SPAN)
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(pieces, start, step, lambda a: a["spans"])).otherwise(none)


def _linked(parts: DataFrame, scope: int) -> DataFrame:
    """Weak parts with a complement at most ``scope`` characters away.

    The texts are cut into bins of ``scope`` characters.  The scope around a
    part is wider than a bin, so of all parts of a role that touch a bin, the
    first start and last end tell exactly whether one lies within the scope;
    no pairs are formed.
    """
    bins = lambda low, high: F.explode(F.sequence(F.expr(f"({low}) div {scope}"), F.expr(f"({high}) div {scope}")))
    role = F.create_map(*[F.lit(x) for k in KINDS for x in (KINDS.index(k), ROLE[k])])[F.col("kind")]
    role = F.when(F.col("inner") & (role == "secret"), "inner secret").otherwise(role)
    near = (parts.select("doc", role.alias("role"), "start", "end", bins("start", "end").alias("bin"))
            .groupBy("doc", "role", "bin").agg(F.min("start").alias("first"), F.max("end").alias("last")))
    wanted = F.create_map(*[x for k, roles in COMPLEMENTS.items()
                            for x in (F.lit(KINDS.index(k)), F.array(*map(F.lit, roles)))])
    weak = (parts.filter(F.col("kind") >= len(STRONG))
            .withColumn("role", F.explode(wanted[F.col("kind")]))
            .filter(~(F.col("inner") & (F.col("role") == "endpoint")))
            .withColumn("bin", bins(f"greatest(start - {scope}, 0)", f"end + {scope}")))
    hit = (F.col("first") <= F.col("end") + scope) & (F.col("last") >= F.col("start") - scope)
    return weak.join(near, ["doc", "role", "bin"]).filter(hit).select("doc", "start", "kind", "end").distinct()


def find_secrets(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", scope: int = 200) -> DataFrame:
    """Spans of credentials in each document.

    Returns per input row the id, ``strong`` and ``spans`` (strong spans and
    linked weak ones), arrays of (start, kind, end) sorted by start, then kind;
    positions are code points, the end is exclusive and ``kind`` indexes
    ``KINDS``.  A null or empty text has no spans.  Rows that share an id also
    share the weak spans found in any of them.
    """
    text = F.col("__text")
    rows = docs.select(F.col(id_col), whole_text(text_col).alias("__text"))
    found = materialize(rows.select(
        id_col, F.sort_array(F.concat(*[_spans(text, k) for k in STRONG])).alias("strong"),
        F.concat(*[_spans(text, k) for k in WEAK]).alias("__weak")))
    endpoint = KINDS.index("endpoint")
    inner = lambda s: F.exists("__urls", lambda e: (s["kind"] != endpoint) & (s["start"] < e["end"]) & (s["end"] > e["start"]))
    parts = found.filter(F.size("__weak") > 0).withColumn(
        "__urls", F.filter("__weak", lambda s: s["kind"] == endpoint)).select(
        F.col(id_col).alias("doc"), F.explode(F.transform(F.concat("strong", "__weak"), lambda s: F.struct(
            s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"), inner(s).alias("inner"))))
        .alias("s")).select("doc", "s.*")
    linked = materialize(_linked(parts, scope).groupBy("doc").agg(
        F.collect_list(F.struct("start", "kind", "end")).cast(SPAN).alias("__linked")))
    joined = found.join(linked, F.col(id_col) == F.col("doc"), "left")
    spans = F.concat("strong", F.coalesce("__linked", F.array().cast(SPAN)))
    return joined.select(id_col, "strong", F.sort_array(spans).alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by ``[secret]``; overlapping spans give one mark."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(acc: Column, s: Column) -> Column:
        gap = F.substr(text, acc["at"] + 1, F.greatest(s["start"] - acc["at"], F.lit(0)))
        mark = F.when(s["start"] >= acc["at"], F.lit("[secret]")).otherwise("")
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), F.concat(acc["out"], gap, mark).alias("out"))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        spans, start, step, lambda a: F.concat(a["out"], F.substr(text, a["at"] + 1))))
