"""Find credentials in documents with a trigram index over the rules' patterns."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillon.session import stage_table
from quillon.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a pattern with one group, and the least length of that group."""

    kind: str
    pattern: str
    min_length: int


RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    Rule("access", r"(AKIA[A-Z0-9]+)", 20),
    Rule("hex", r"([0-9a-f]{24,})", 24),
    Rule("github", r"(gh[opsu]_[A-Za-z0-9]+)", 40),
    Rule("slack", r"(xox[abprs]-[A-Za-z0-9-]+)", 20),
    Rule("google", r"(AIza[A-Za-z0-9_-]+)", 39),
    Rule("jwt", r"(eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+)", 40),
    Rule("private_key", r"(-----BEGIN [A-Z ]*PRIVATE KEY-----)", 1),
)

MAX_STRINGS = 64
# Candidates of about 100 bytes each that every task may hold at once.
BROADCAST_ROWS = 500_000


def trigram_query(pattern: str) -> list[list[set[str]]]:
    """What a text must hold for ``pattern`` to match: all clauses, each by one of its trigram sets.

    The pattern's syntax tree is read from left to right.  Literals, optional
    literals and alternatives give the strings that may stand at a place; anything
    else ends them.  Strings are in lower case, as the index is.  An empty list means
    that no trigram is mandatory.
    """
    clauses: list[list[set[str]]] = []

    def end(strings: set[str]) -> set[str]:
        if min(map(len, strings)) >= 3:
            clauses.append([{s[i : i + 3] for i in range(len(s) - 2)} for s in sorted(strings)])
        return {""}

    def read(tree, strings: set[str]) -> set[str]:
        for op, value in tree:
            options = exact(op, value)
            if options is not None and len(options) * len(strings) <= MAX_STRINGS:
                strings = {s + o for s in strings for o in options}
            elif str(op) == "SUBPATTERN":
                strings = read(value[3], strings)
            else:
                strings = end(strings)
        return strings

    def exact(op, value) -> set[str] | None:
        """All strings that a node matches, if they are few."""
        kind = str(op)
        if kind == "LITERAL":
            return {chr(value).lower()}
        if kind == "SUBPATTERN":
            return sequence(value[3])
        if kind == "BRANCH":
            parts = [sequence(p) for p in value[1]]
            return None if None in parts else set().union(*parts)
        if kind == "MAX_REPEAT" and value[:2] == (0, 1):
            inner = sequence(value[2])
            return None if inner is None else inner | {""}
        return None

    def sequence(tree) -> set[str] | None:
        strings = {""}
        for op, value in tree:
            options = exact(op, value)
            if options is None or len(options) * len(strings) > MAX_STRINGS:
                return None
            strings = {s + o for s in strings for o in options}
        return strings

    end(read(re._parser.parse(pattern), {""}))
    return clauses


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Inverted index ``(trigram, doc_id)`` of the given trigrams over whole texts in lower case.

    Other trigrams are left out, as no rule would ever look them up.
    """
    lower = docs.select("doc_id", F.lower("text").alias("lower"))
    held = F.array_compact(F.array(*[F.when(F.contains("lower", F.lit(t)), F.lit(t)) for t in trigrams]))
    return lower.select(F.explode(held).alias("trigram"), "doc_id")


def _holds(query: list[list[set[str]]]) -> Column:
    """The query as a condition on a document's ``trigrams``."""
    has_all = lambda grams: F.size(F.array_except(F.array(*map(F.lit, sorted(grams))), "trigrams")) == 0
    return reduce(Column.__and__, [reduce(Column.__or__, [has_all(g) for g in clause]) for clause in query])


def _spans(rule: Rule) -> Column:
    """Spans ``(start, rank, end)`` of a rule's matches in ``text``, in code points, leftmost first.

    The text between matches and the matches themselves alternate, so their lengths
    add up to the places.
    """
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.transform(F.split("text", rule.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all("text", pattern, F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all("text", pattern, F.lit(1)), F.length).alias("value"),
    )
    none = F.array().cast("array<struct<start:int,end:int,value:int>>")

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + F.coalesce(part["size"], F.lit(0))
        found = F.array(F.struct(start.alias("start"), end.alias("end"), F.coalesce(part["value"], F.lit(-1)).alias("value")))
        return F.struct(end.alias("at"), F.concat(state["spans"], found).alias("spans"))

    placed = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda s: s["spans"])
    return F.filter(placed, lambda s: s["value"] >= rule.min_length)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Rows ``(doc_id, spans)``: one for each row of ``docs``.

    ``spans`` is an array of ``(start, rank, end, kind)`` in order of place, then of
    the rules.  Matches of a rule are leftmost and don't overlap; those whose group is
    too short are dropped.  Null and empty texts have no spans.

    Each pattern gives a Boolean query over trigrams.  Postings are gathered by
    document, which intersects them, and a rule's pattern runs only on the documents
    its query leaves.  A rule without mandatory trigrams runs on every text.  Up to
    ``broadcast_rows`` such documents are made known to all tasks, so that texts stay
    where they are read; more of them are joined with the texts by a shuffle.
    """
    queries = {r: trigram_query(r.pattern) for r in rules}
    trigrams = sorted({t for q in queries.values() for clause in q for grams in clause for t in grams})
    indexed = [r for r in rules if queries[r]]
    texts = docs.select("doc_id", "text")
    if indexed:
        held = trigram_postings(texts, trigrams).groupBy("doc_id").agg(F.collect_set("trigram").alias("trigrams"))
        named = F.array_compact(F.array(*[F.when(_holds(queries[r]), F.lit(r.kind)) for r in indexed]))
        candidates = held.select("doc_id", named.alias("kinds")).filter(F.size("kinds") > 0)
        candidates = stage_table(candidates, "secret-candidates")
        if candidates.count() <= broadcast_rows:
            candidates = F.broadcast(candidates)
        texts = texts.alias("d").join(candidates.alias("c"), F.expr("d.doc_id <=> c.doc_id"), "left").select("d.*", "c.kinds")
    else:
        texts = texts.withColumn("kinds", F.array().cast("array<string>"))

    def found(rank: int, rule: Rule) -> Column:
        spans = F.transform(
            _spans(rule), lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(rule.kind).alias("kind"))
        )
        maybe = F.array_contains("kinds", rule.kind) if queries[rule] else F.lit(True)
        return F.when(maybe & F.col("text").rlike(rule.pattern), spans)

    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    every = F.concat(*[F.coalesce(found(k, r), none) for k, r in enumerate(rules)])
    return texts.select("doc_id", F.array_sort(every).alias("spans"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the credentials in every document."""
    base = ["assign", "access", "hex"]
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *map(of, base),
        F.sha2(joined(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )
