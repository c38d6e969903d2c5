"""The editable rule sheet and the long (kind, term) lexicon built from it."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.functions.text import is_blank

# Sheet column -> rule kind.  The sheet's columns are independent lists.
SHEET_KINDS = {
    "agent_name": "agent_name",
    "prefix_name": "name_fragment",
    "owner_pharses": "owner_phrase",
    "agent_pharses": "agent_phrase",
    "portal_profiles": "profile_phrase",
}

# Fixed phrases that mark a post written by an agent who welcomes co-agents.
WELCOME_PHRASES = ["welcome agent", "agent welcome", "welcome co agent", "welcome, agent"]
# The single welcome phrase the portal screening uses.
WELCOME_SHORT_PHRASES = ["co agent welcome"]

KINDS = ["agent_name", "name_fragment", "owner_phrase", "agent_phrase",
         "profile_phrase", "welcome", "welcome_short"]


def load_lexicon(sheet: DataFrame) -> DataFrame:
    """One (kind, term) row per non-blank sheet cell plus the fixed phrases.

    Terms are lowercased but not trimmed; repeated cells stay repeated.
    Blank cells (empty or white space only) are rejected, since an empty term
    would match every text.
    """
    spark = sheet.sparkSession
    cols = [c for c in SHEET_KINDS if c in sheet.columns]
    long = sheet.select(F.explode(F.array(*[
        F.struct(F.lit(SHEET_KINDS[c]).alias("kind"), F.col(c).cast("string").alias("term"))
        for c in cols])).alias("cell")).select("cell.kind", "cell.term")
    long = long.where(F.col("term").isNotNull() & ~is_blank(F.col("term")))
    long = long.select("kind", F.lower("term").alias("term"))
    fixed = spark.createDataFrame(
        [("welcome", t) for t in WELCOME_PHRASES] + [("welcome_short", t) for t in WELCOME_SHORT_PHRASES],
        "kind string, term string")
    return long.unionByName(fixed)


def read_lexicon(spark: SparkSession, base_dir: str) -> DataFrame:
    from rentlens.sources.tables import read_table
    return load_lexicon(read_table(spark, base_dir, "lexicon_sheet"))


@dataclass(frozen=True)
class LexiconRules:
    """The distinct terms of each kind of a rule sheet that people edit, ready for matching.

    The terms become constants inside Column expressions, in the same way
    whatever their number: matching needs no join, no shuffle and no Python.
    """

    terms: dict[str, tuple[str, ...]] = field(default_factory=dict)

    def of(self, kind: str) -> tuple[str, ...]:
        return self.terms.get(kind, ())

    @staticmethod
    def collect(lexicon: DataFrame) -> "LexiconRules":
        terms: dict[str, list[str]] = {}
        for kind, term in sorted(lexicon.select("kind", "term").distinct().toLocalIterator()):
            terms.setdefault(kind, []).append(term)
        return LexiconRules({kind: tuple(found) for kind, found in terms.items()})

    @staticmethod
    def of_lists(**kinds: list[str]) -> "LexiconRules":
        return LexiconRules({k: tuple(dict.fromkeys(v)) for k, v in kinds.items()})
