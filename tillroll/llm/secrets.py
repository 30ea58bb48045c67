"""Finding credentials in documents through a trigram index.

From each rule's pattern follows a Boolean query over trigrams: any match
must contain all trigrams of at least one alternative. The index lists, for
every trigram that the queries use, the documents that hold it. Intersecting
these postings gives the documents in which a rule can match at all; only
those are searched with the pattern. Rules whose pattern has no mandatory
trigram are run on every document.
"""

from __future__ import annotations

import re._parser as regex_parser
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.membership import key_filter, probe
from tillroll.llm.store import read_table, stored

GAP = "\0"  # any text, in a pattern's alternatives
MOST_ALTERNATIVES = 64  # a pattern with more is treated as less specific from there on
MOST_TRIGRAMS = 60  # of one alternative; fewer only make the query less selective
PART = 300  # matches of a text that are placed at once


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


# A run of hex digits is matched as a whole, so asking for its least length in the
# pattern finds the same spans as checking it afterwards. Assignments can overlap
# a shorter one before them, which therefore has to be matched and dropped.
BASE_RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
RULES = (*BASE_RULES, Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"))


def _alternatives(parsed) -> list[str]:
    """Texts that a parsed pattern can match, in lower case, with GAP for what is not known."""
    found = [""]
    for op, arg in parsed:
        if op is regex_parser.LITERAL:
            part = [chr(arg).lower()]
        elif op is regex_parser.SUBPATTERN:
            part = _alternatives(arg[-1])
        elif op is regex_parser.BRANCH:
            part = [text for branch in arg[1] for text in _alternatives(branch)]
        elif op in (regex_parser.MAX_REPEAT, regex_parser.MIN_REPEAT) and arg[1] == 1:
            part = ["", *_alternatives(arg[2])]
        elif op in (regex_parser.MAX_REPEAT, regex_parser.MIN_REPEAT) and arg[0] > 0:
            part = [text + GAP for text in _alternatives(arg[2])]
        else:
            part = [GAP]
        longer = list(dict.fromkeys(a + b for a in found for b in part))
        found = longer if len(longer) <= MOST_ALTERNATIVES else [a + GAP for a in found]
    return found


def trigram_query(pattern: str) -> list[list[str]] | None:
    """Alternatives of trigrams that any match contains; None if there are no mandatory ones."""
    sets = {
        frozenset(text[i : i + 3] for i in range(len(text) - 2) if GAP not in text[i : i + 3])
        for text in _alternatives(regex_parser.parse(pattern))
    }
    if frozenset() in sets:
        return None
    return sorted(sorted(s)[:MOST_TRIGRAMS] for s in sets if not any(other < s for other in sets))


def trigram_postings(texts: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """Inverted index (trigram, key) of ``texts`` (key, text) for the given trigrams, case ignored."""
    lower = texts.select("key", F.lower("text").alias("lower"))
    held = F.array_compact(F.array(*[F.when(F.contains("lower", F.lit(t)), F.lit(t)) for t in trigrams]))
    return lower.select(F.explode(held).alias("trigram"), "key")


def candidates(texts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """(key, rules): the rules whose trigram query the text with this key satisfies."""
    queries = [
        (rule.kind, f"{rule.kind} {n}", trigram, 1 << i, (1 << len(clause)) - 1)
        for rule in rules
        for n, clause in enumerate(trigram_query(rule.pattern) or [])
        for i, trigram in enumerate(clause)
    ]
    terms = texts.sparkSession.createDataFrame(queries, "rule string, clause string, trigram string, bit long, all_bits long")
    postings = trigram_postings(texts, sorted({q[2] for q in queries}))
    return (
        postings.join(F.broadcast(terms), "trigram")  # one row per trigram of the rules
        .groupBy("key", "rule", "clause", "all_bits")
        .agg(F.bit_or("bit").alias("bits"))
        .filter("bits = all_bits")
        .groupBy("key")
        .agg(F.collect_set("rule").alias("rules"))
    )


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """(start, order, kind, end) of the rule's matches, in code points."""
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    between = F.split(text, rule.pattern, -1)
    value = F.regexp_extract_all(text, pattern, F.lit(rule.group))
    lengths = F.arrays_zip(
        F.transform(found, F.length).alias("match"),
        F.transform(F.slice(between, 1, F.size(found)), F.length).alias("before"),
        F.transform(value, F.length).alias("value"),
    )
    kind = "array<struct<start:long,order:int,kind:string,end:long>>"
    empty = F.array().cast(kind)

    def place(state, m):
        start = state["at"] + m["before"]
        end = start + m["match"]
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        return F.struct(
            end.alias("at"),
            F.when(m["value"] >= rule.least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"),
        )

    # An array that grows match by match is copied each time, so matches are placed in parts.
    def place_part(state, part):
        start = F.struct(state["at"].alias("at"), empty.alias("spans"))
        placed = F.array(F.aggregate(part, start, place))
        return F.transform(
            placed, lambda p: F.struct(p["at"].alias("at"), F.concat(state["parts"], F.array(p["spans"])).alias("parts"))
        )[0]

    def in_parts(matches: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(matches), F.lit(PART)), lambda i: F.slice(matches, i, PART))

    parts = F.transform(F.array(lengths), in_parts)[0]  # a lambda's argument is computed only once
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{kind}>").alias("parts"))
    spans = F.aggregate(parts, start, place_part, lambda s: F.flatten(s["parts"]))
    return F.when(F.regexp_like(text, pattern), spans).otherwise(empty)


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """One row per document: doc_id and ``spans``, an array of (start, order, kind, end).

    Spans count code points, end exclusive, sorted by start and then by the
    order of ``rules``. Matches of one rule do not overlap. A missing text is
    empty. Repeated rows and rows without doc_id are searched like any other.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "key", F.coalesce("doc_id", F.xxhash64("text"))
    )
    indexed = [rule for rule in rules if trigram_query(rule.pattern)]
    if indexed:
        found = stored(candidates(texts, indexed), "secret-candidates")
        # Only documents that may be candidates are shuffled to meet their rules.
        marked = probe(texts, "key", key_filter(found, "key"), "candidate")
        rest = marked.filter(~F.col("candidate")).withColumn("rules", F.array().cast("array<string>"))
        texts = marked.filter("candidate").join(found, "key", "left").unionByName(rest)
    else:
        texts = texts.withColumn("rules", F.array().cast("array<string>"))
    per_rule = [
        F.when(F.array_contains("rules", rule.kind), _spans(F.col("text"), rule, i)) if rule in indexed else _spans(F.col("text"), rule, i)
        for i, rule in enumerate(rules)
    ]
    return texts.select("doc_id", F.array_sort(F.flatten(F.array_compact(F.array(*per_rule)))).alias("spans"))


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in each document: how many of each kind, and where."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    base = F.filter("spans", lambda s: s["order"] < len(BASE_RULES))
    return found.select(
        "doc_id",
        *[_count(rule.kind) for rule in BASE_RULES],
        F.sha2(_joined(base), 256).alias("base_sha256"),
        _joined(F.col("spans")).alias("spans"),
    )
