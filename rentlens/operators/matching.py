"""Agent-name and phrase rules as flag columns.

Names match exactly after lowercasing, or by fragment: a fragment occurs in
the name once both lose U+0020 spaces and case.  Phrases match as plain
substrings of the text with '-' turned into a space and lowercased, so a
hyphenated phrase never matches a text.  Null never matches.

``with_rule_flags`` adds one boolean column per rule test; label logic then
reads the flag columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.functions.text import contains_any, match_text, name_key
from rentlens.sources.lexicon import LexiconRules


@dataclass(frozen=True)
class RuleTest:
    """Flag ``column``: ``source`` equals (or contains) a term of ``kind``.

    With ``as_key`` the terms lose U+0020 spaces and case first, as name
    fragments do.
    """

    column: str
    kind: str
    source: Column
    contains: bool = True
    as_key: bool = False


def _flag(test: RuleTest, source: Column, rules: LexiconRules) -> Column:
    terms = rules.of(test.kind)
    if test.as_key:
        terms = [t.replace(" ", "").lower() for t in terms]
    terms = [t for t in dict.fromkeys(terms) if t]
    if test.contains:
        return contains_any(source, terms)
    return F.coalesce(source.isin(terms), F.lit(False))


def with_rule_flags(df: DataFrame, rules: LexiconRules, tests: list[RuleTest]) -> DataFrame:
    """Add one boolean column per rule test.

    Each distinct source (such as the lowercased text) is projected once as
    its own column and every test reads that column: the optimizer keeps an
    expensive expression that is read many times in its own projection, so
    a long text is normalised once per row even when the label logic that
    reads the flags sits inside a conditional branch.
    """
    sources: dict[str, tuple[str, Column]] = {}
    for t in tests:
        sources.setdefault(str(t.source), (f"_src_{len(sources)}", t.source))
    staged = df.withColumns({name: expr for name, expr in sources.values()})
    flags = {t.column: _flag(t, F.col(sources[str(t.source)][0]), rules) for t in tests}
    return staged.withColumns(flags).drop(*[name for name, _ in sources.values()])


def name_tests(prefix: str, name: Column) -> list[RuleTest]:
    return [RuleTest(f"{prefix}_exact", "agent_name", F.lower(name), contains=False),
            RuleTest(f"{prefix}_fragment", "name_fragment", name_key(name), as_key=True)]


def name_flag(prefix: str) -> Column:
    return F.col(f"{prefix}_exact") | F.col(f"{prefix}_fragment")


def with_agent_name_flag(df: DataFrame, rules: LexiconRules, column: str, names: list[str]) -> DataFrame:
    """Add ``column``: any of ``names`` is a listed agent name."""
    tests = [t for i, n in enumerate(names) for t in name_tests(f"_n{i}", F.col(n))]
    flagged = with_rule_flags(df, rules, tests)
    flag = name_flag("_n0")
    for i in range(1, len(names)):
        flag = flag | name_flag(f"_n{i}")
    return flagged.withColumn(column, flag).drop(*[t.column for t in tests])


def with_post_status(df: DataFrame, rules: LexiconRules, content: str = "content",
                     column: str = "_phrase_status") -> DataFrame:
    """Add the owner / agent / not sure label of a text; the first rule that fires wins."""
    t = match_text(F.col(content))
    tests = [RuleTest("_pw", "welcome", t), RuleTest("_po", "owner_phrase", t), RuleTest("_pa", "agent_phrase", t)]
    status = (F.when(F.col("_pw"), "agent").when(F.col("_po"), "owner").when(F.col("_pa"), "agent")
              .otherwise("not sure"))
    return with_rule_flags(df, rules, tests).withColumn(column, status).drop("_pw", "_po", "_pa")


def agent_flag_tests(prefix: str, text: Column, kind: str) -> list[RuleTest]:
    t = match_text(text)
    return [RuleTest(f"{prefix}_short", "welcome_short", t), RuleTest(f"{prefix}_owner", "owner_phrase", t),
            RuleTest(f"{prefix}_kind", kind, t)]


def agent_flag_of(prefix: str, text: Column) -> Column:
    """Portal form of the phrase rules: the short welcome phrase marks an agent,
    an owner phrase clears, then a phrase of the tested kind marks an agent.  Null is false."""
    return (F.when(text.isNull(), False)
            .when(F.col(f"{prefix}_short"), True)
            .when(F.col(f"{prefix}_owner"), False)
            .when(F.col(f"{prefix}_kind"), True)
            .otherwise(False))


def segment(content: Column, min_offer_length: int = 150) -> Column:
    """'seeker' for null or short posts, 'renter' (a room offer) above the limit."""
    return F.when(F.length(content) > min_offer_length, "renter").otherwise("seeker")
