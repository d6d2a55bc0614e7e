"""Search for secrets through an inverted index of trigrams.

Every rule's pattern is turned into a Boolean query over trigrams that each match must
contain: all of several clauses, each met by one of several strings.  The index lists, for
the trigrams of these queries, the documents that hold them; intersecting the lists leaves
the few documents in which a rule can match, and only those are searched with its pattern.
Rules without such trigrams search every text.  Offsets count code points.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.staging import broadcast_ids, corpus_table, staged

_WIDEST = 32
_NEEDS = ("array<struct<kind: string, clauses: int, clause: int, option: int, trigram: string, "
          "grams: int>>")


@dataclass(frozen=True)
class Rule:
    """A kind of secret.  Matches whose ``group`` is shorter than ``least`` are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Well-known token formats beyond the base rules.
TOKEN_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}"),
)
RULES = BASE_RULES + TOKEN_RULES


def _exact(items: Iterable) -> set[str] | None:
    """The strings that a parsed pattern matches, None if they are many or unbounded."""
    found = {""}
    for kind, value in items:
        name = str(kind)
        if name == "LITERAL":
            own = {chr(value).lower()}
        elif name == "SUBPATTERN":
            own = _exact(value[-1])
        elif name == "BRANCH":
            parts = [_exact(branch) for branch in value[1]]
            own = None if None in parts else set().union(*parts)
        elif name == "IN" and all(str(k) == "LITERAL" for k, _ in value):
            own = {chr(v).lower() for _, v in value}
        elif name == "MAX_REPEAT" and value[:2] == (0, 1):
            own = _exact(value[2])
            own = None if own is None else own | {""}
        else:
            own = None
        if own is None or len(found) * len(own) > _WIDEST:
            return None
        found = {a + b for a in found for b in own}
    return found


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """Clauses that all hold for any text with a match; a clause holds if the (lower-cased)
    text has all trigrams of one of its sets.  Empty if the pattern has no mandatory trigram."""
    clauses, run = [], []
    for item in [*re._parser.parse(pattern), None]:
        longer = _exact([*run, item]) if item else None
        if longer is None:
            strings = _exact(run) if run else None
            if strings and min(map(len, strings)) >= 3:
                options = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings}
                clauses.append(sorted((o for o in options if not any(less < o for less in options)), key=sorted))
            run = [item] if item and _exact([item]) is not None else []
        else:
            run.append(item)
    return clauses


def trigram_index(docs: DataFrame, trigrams: Iterable[str]) -> DataFrame:
    """Inverted index (trigram, doc_id) of the given trigrams over the lower-cased texts."""
    low = docs.select("doc_id", F.lower("text").alias("low"))
    held = F.array_compact(F.array(*[F.when(F.col("low").contains(t), F.lit(t)) for t in sorted(trigrams)]))
    return low.select(F.explode(held).alias("trigram"), "doc_id").distinct()


def candidates(docs: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Documents (doc_id, kinds) in which rules with mandatory trigrams can match."""
    needs = [(rule.kind, len(query), clause, option, trigram, len(grams))
             for rule in rules if (query := trigram_query(rule.pattern))
             for clause, options in enumerate(query) for option, grams in enumerate(options)
             for trigram in sorted(grams)]
    names = ("kind", "clauses", "clause", "option", "trigram", "grams")
    rows = json.dumps([dict(zip(names, need, strict=True)) for need in needs])
    table = docs.sparkSession.range(1).select(F.inline(F.from_json(F.lit(rows), _NEEDS)))
    index = trigram_index(docs, {n[4] for n in needs})
    options = (index.join(F.broadcast(table), "trigram")
               .groupBy("doc_id", "kind", "clauses", "clause", "option", "grams").count()
               .where(F.col("count") == F.col("grams")))
    met = (options.groupBy("doc_id", "kind", "clauses").agg(F.count_distinct("clause").alias("met"))
           .where(F.col("met") == F.col("clauses")))
    return met.groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))


def _spans(rule: Rule, order: int) -> Column:
    """Leftmost non-overlapping matches as (start, order, kind, end): what lies between the
    matches gives their offsets."""
    pattern = F.lit(rule.pattern)
    steps = F.arrays_zip(F.split("text", rule.pattern, -1).alias("before"),
                         F.regexp_extract_all("text", pattern, F.lit(0)).alias("found"),
                         F.regexp_extract_all("text", pattern, F.lit(rule.group)).alias("value"))
    none = F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>")

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + F.length(step["before"])
        end = start + F.coalesce(F.length(step["found"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"),
                        end.alias("end"))
        kept = step["found"].isNotNull() & (F.length(step["value"]) >= rule.least)
        return F.struct(end.alias("at"), F.when(kept, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    spans = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda s: s["spans"])
    possible = F.array_contains("kinds", rule.kind) if trigram_query(rule.pattern) else F.lit(True)
    return F.when(possible & F.col("text").rlike(rule.pattern), spans).otherwise(none)


def find_secrets(docs: DataFrame, rules: Iterable[Rule] = RULES) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id and secrets, an array of (start, order, kind,
    end) by start, then in the order of ``rules``.  Null and empty texts have none; repeated
    rows are searched alike; other columns are ignored."""
    rules = tuple(rules)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = broadcast_ids(staged(candidates(docs, rules), "secret-candidates"))
    searched = (docs.join(found, "doc_id", "left")
                .withColumn("kinds", F.coalesce("kinds", F.array().cast("array<string>"))))
    return searched.select("doc_id", F.array_sort(F.concat(*[_spans(r, i) for i, r in enumerate(rules)]))
                           .alias("secrets"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_in_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document of the corpus: counts per base kind and all spans."""
    found = find_secrets(corpus_table(spark, folder))
    secrets = F.col("secrets")

    def count(kind: str) -> Column:
        return F.size(F.filter(secrets, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(r.kind) for r in BASE_RULES]
    base = F.filter(secrets, lambda s: s["order"] < len(BASE_RULES))
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(secrets).alias("spans"))
