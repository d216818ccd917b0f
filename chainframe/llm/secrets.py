"""Secret scans over a trigram inverted index, in DataFrame operations only."""

from __future__ import annotations

import re
from re import _constants as op, _parser as parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

from chainframe.llm.text import row_key


class Rule(NamedTuple):
    """A kind of secret: its pattern, and the least length of ``group`` for a match to count."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("forge_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
)
BASE_KINDS = ("assign", "access", "hex")


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """The trigrams any match must hold, as alternatives of sets; ``[frozenset()]`` where none is certain.

    Runs of literal characters give their trigrams, sequences combine them,
    and branches are alternatives.  All is lower-case, which only widens the
    candidates.
    """
    def walk(items) -> list[frozenset[str]]:
        clauses, run = [frozenset()], ""

        def both(more):
            return [a | b for a in clauses for b in more]

        def close():
            return both([frozenset(run[i:i + 3] for i in range(len(run) - 2))])

        for kind, value in items:
            if kind is op.LITERAL:
                run += chr(value).lower()
                continue
            clauses, run = close(), ""
            if kind is op.SUBPATTERN:
                clauses = both(walk(value[3]))
            elif kind is op.BRANCH:
                clauses = both([c for branch in value[1] for c in walk(branch)])
            elif kind is op.MAX_REPEAT and value[0] > 0:
                clauses = both(walk(value[2]))
        return close()

    found = set(walk(parser.parse(pattern)))
    return sorted((c for c in found if not any(o < c for o in found)), key=sorted)


def _no_spans() -> Column:
    return F.array().cast("array<struct<start:int,end:int>>")


def _named(spans: Column, order: int, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"), s["end"].alias("end")))


def _spans(text: Column, rule: Rule) -> Column:
    """Start and end, in code points, of every match that counts."""
    pattern = F.lit(rule.pattern)
    gaps = F.transform(F.split(text, rule.pattern, -1), F.length)
    whole = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length)
    judged = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length)
    start = F.struct(F.lit(0).alias("at"), _no_spans().alias("spans"))

    def step(acc: Column, m: Column) -> Column:
        begin = acc["at"] + m["gap"]
        span = F.struct(begin.alias("start"), (begin + m["size"]).alias("end"))
        return F.struct((begin + m["size"]).alias("at"),
                        F.when(m["judged"] >= rule.least, F.concat(acc["spans"], F.array(span)))
                        .otherwise(acc["spans"]).alias("spans"))

    matches = F.arrays_zip(F.slice(gaps, F.lit(1), F.size(whole)).alias("gap"), whole.alias("size"),
                           judged.alias("judged"))
    return F.when(text.rlike(rule.pattern), F.aggregate(matches, start, step, lambda acc: acc["spans"]))


def secret_candidates(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``row_key, rules``: which rules each text may match, from postings of the trigrams that the rules ask for."""
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    asked = sorted({g for clauses in queries.values() for c in clauses for g in c})
    lower = docs.select("row_key", F.lower("text").alias("low"))
    postings = lower.select("row_key", F.explode(F.array_compact(F.array(
        *[F.when(F.contains("low", F.lit(g)), F.lit(k)) for k, g in enumerate(asked)]))).alias("trigram"))
    has = lambda clause: F.forall(F.array(*[F.lit(asked.index(g)) for g in sorted(clause)]),
                                  lambda k: F.array_contains("trigrams", k))
    hits = [F.when(F.greatest(*[has(c) for c in clauses], F.lit(False)), F.lit(kind))
            for kind, clauses in queries.items() if all(clauses)]
    return (postings.groupBy("row_key").agg(F.collect_set("trigram").alias("trigrams"))
            .select("row_key", F.array_compact(F.array(*hits)).alias("rules")).where(F.size("rules") > 0))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, column: str = "secrets") -> DataFrame:
    """``docs`` with ``column``: ``array<struct<start, order, kind, end>>`` of all secrets, by start and rule order.

    Rules with mandatory trigrams are verified only on the texts that the
    index returns for them; the others scan every text.  Positions count code
    points and ends are exclusive.  Null texts have no secrets; repeated rows
    get the same spans.
    """
    keyed = docs.withColumn("row_key", row_key("doc_id", "text"))
    candidates = secret_candidates(keyed.select("row_key", "text"), rules)
    joined = keyed.join(candidates, "row_key", "left")
    found = []
    for order, rule in enumerate(rules):
        spans = _spans(F.col("text"), rule)
        if all(trigram_query(rule.pattern)):
            spans = F.when(F.array_contains("rules", rule.kind), spans)
        found.append(_named(F.coalesce(spans, _no_spans()), order, rule.kind))
    return joined.withColumn(column, F.array_sort(F.concat(*found))).select(*[docs[c] for c in docs.columns], column)


def mask_secrets(docs: DataFrame, mask: str = "[secret]", column: str = "secrets") -> DataFrame:
    """``docs`` with every span of ``column`` replaced by ``mask`` in the text; overlapping spans become one."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    text = F.col("text")

    def step(acc: Column, s: Column) -> Column:
        gap = F.substring(text, acc["at"] + 1, F.greatest(s["start"] - acc["at"], F.lit(0)))
        new = (s["start"] >= acc["at"]) | (acc["at"] == 0)
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"),
                        F.when(new, F.concat(acc["text"], gap, F.lit(mask))).otherwise(acc["text"]).alias("text"))

    clean = F.aggregate(column, start, step, lambda acc: F.concat(
        acc["text"], F.substring(text, acc["at"] + 1, F.length(text))))
    return docs.withColumn("text", F.when(F.size(column) > 0, clean).otherwise(text))
