"""Secret scans over a trigram inverted index.

Each rule is a regular expression. The trigrams that any of its matches must hold are derived from the expression as a
Boolean query. An index of (trigram, document) postings answers the queries, and only documents that qualify are matched
against the expression itself. A rule without mandatory trigrams scans every document.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _constants as ops  # the standard library's own reading of an expression
from re import _parser as parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomtext.llm.common import read


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``least`` characters.

    ``pattern`` must mean the same to Python and Java. ``base`` marks the kinds that the digest columns count.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    base: bool = False


RULES: tuple[Rule, ...] = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         2, 6, True),
    Rule("access", r"AKIA[A-Z0-9]{16,}", base=True),
    Rule("hex", r"[0-9a-f]{24,}", base=True),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(-----END [A-Z ]*PRIVATE KEY-----)?"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]*"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{30,}"),
    Rule("chat_hook", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)

Query = frozenset[frozenset[str]]  # alternatives, each a set of trigrams that must all occur
MOST_STRINGS = 64
#: Code points in each part of a text from which secrets are cut.
BLOCK = 1000


def _strings(node) -> set[str] | None:
    """All texts that a parsed piece can match, if they are few; None if they are not."""
    op, value = node
    if op is ops.LITERAL:
        return {chr(value)}
    if op is ops.IN and all(k is ops.LITERAL for k, _ in value):
        return {chr(v) for _, v in value}
    if op is ops.SUBPATTERN:
        return _joined(value[3])
    if op is ops.BRANCH:
        parts = [_joined(x) for x in value[1]]
        return None if None in parts else set().union(*parts)
    if op in (ops.MAX_REPEAT, ops.MIN_REPEAT) and value[1] is not ops.MAXREPEAT and value[1] <= 3:
        inner = _joined(value[2])
        return None if inner is None else {
            "".join(x) for n in range(value[0], value[1] + 1) for x in product(inner, repeat=n)}
    return None


def _joined(nodes) -> set[str] | None:
    found = {""}
    for node in nodes:
        more = _strings(node)
        if more is None or len(found) * len(more) > MOST_STRINGS:
            return None
        found = {a + b for a in found for b in more}
    return found


def trigram_queries(pattern: str) -> list[Query]:
    """Queries that every text with a match satisfies, all of them; trigrams are in lower case.

    An empty list means that the expression has no mandatory trigram.
    """
    queries, run = [], {""}

    def close() -> None:
        if all(len(text) >= 3 for text in run):
            options = {frozenset(t[i:i + 3] for i in range(len(t) - 2)) for t in map(str.lower, run)}
            queries.append(frozenset(x for x in options if not any(y < x for y in options)))

    for node in parser.parse(pattern):
        more = _strings(node)
        if more is None or len(run) * len(more) > MOST_STRINGS:
            close()
            run = {""} if more is None else more
        else:
            run = {a + b for a in run for b in more}
    close()
    return queries


def postings(docs: DataFrame, trigrams: list[str], key: str = "doc_id", text: str = "text") -> DataFrame:
    """The index rows (``trigram``, key) of the wanted trigrams, without regard to case."""
    lowered = docs.select(key, F.lower(F.col(text)).alias("lowered__secrets"))
    found = F.array_compact(F.array(*[
        F.when(F.contains(F.col("lowered__secrets"), F.lit(t)), F.lit(t)) for t in trigrams]))
    return lowered.select(F.explode(found).alias("trigram"), key)


def _qualifies(queries: list[Query], held: Column) -> Column:
    every = lambda xs: reduce(Column.__and__, xs)
    return every([reduce(Column.__or__, [every([F.array_contains(held, t) for t in sorted(option)])
                                         for option in sorted(q, key=sorted)]) for q in queries])


def candidates(index: DataFrame, rules: tuple[Rule, ...], key: str = "doc_id") -> DataFrame:
    """Per document with a qualifying rule: the kinds of rules to verify there."""
    wanted = [(r.kind, q) for r in rules if (q := trigram_queries(r.pattern))]
    met = index.groupBy(key).agg(F.collect_set("trigram").alias("held"))  # no more than the queries' own trigrams
    kinds = F.array_compact(F.array(*[F.when(_qualifies(q, F.col("held")), F.lit(kind)) for kind, q in wanted]))
    return met.select(key, kinds.alias("kinds")).where(F.size("kinds") > 0)


def _pieces(content: Column, rule: Rule) -> Column:
    """Per leftmost match: the lengths of the text before it, of the match and of the judged group."""
    whole = F.regexp_extract_all(content, F.lit(rule.pattern), F.lit(0))
    judged = F.regexp_extract_all(content, F.lit(rule.pattern), F.lit(rule.group))
    return F.zip_with(F.split(content, rule.pattern), F.arrays_zip(whole.alias("whole"), judged.alias("judged")),
                      lambda gap, m: F.struct(F.length(gap).alias("gap"), F.length(m["whole"]).alias("size"),
                                              F.length(m["judged"]).alias("judged")))


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The running total of ``values`` at each place.

    Each pass adds the total that ends 1, 2, 4, ... places before, so n values take log n passes.
    """
    passes = F.sequence(F.lit(0), F.ceil(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int"))
    return F.aggregate(F.transform(passes, lambda k: F.pow(F.lit(2), k).cast("int")), values, lambda done, back: F.transform(
        done, lambda x, i: F.when(i >= back, combine(x, F.get(done, i - back))).otherwise(x)))


def _spans(pieces: Column, rank: int, rule: Rule) -> Column:
    """Spans in code points of the matches that count: gaps and matches tile the text, so their lengths add up."""
    ends = _running(F.transform(pieces, lambda p: p["gap"] + p["size"]), lambda x, y: x + y)
    placed = F.zip_with(pieces, ends, lambda p, end: F.struct(
        (end - p["size"]).alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"),
        p["judged"].alias("judged")))
    return F.transform(F.filter(placed, lambda x: x["judged"] >= rule.least), lambda x: F.struct(
        x["start"].alias("start"), x["rank"].alias("rank"), x["end"].alias("end"), x["kind"].alias("kind")))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, key: str = "doc_id",
                 text: str = "text", name: str = "secrets") -> DataFrame:
    """``docs`` with ``secrets`` (or another ``name``): an array of (start, rank, end, kind) in order of start, then of the rules.

    Spans are in code points, the end exclusive. A null or empty text has none. Rows that repeat a key are scanned each
    for itself; a null key is a key like any other.
    """
    by_rule = {r.kind: trigram_queries(r.pattern) for r in rules}
    trigrams = sorted({t for qs in by_rule.values() for q in qs for option in q for t in option})
    found = candidates(postings(docs, trigrams, key, text), rules, key).select(
        F.col(key).alias("key__secrets"), F.col("kinds").alias("kinds__secrets"))
    joined = docs.join(found, F.col(key).eqNullSafe(F.col("key__secrets")), "left")
    content = F.coalesce(F.col(text), F.lit(""))
    pieces = {}
    for rule in rules:
        hit = content.rlike(rule.pattern)
        if by_rule[rule.kind]:
            hit = F.coalesce(F.array_contains("kinds__secrets", rule.kind), F.lit(False)) & hit
        pieces[f"{rule.kind}__secrets"] = F.when(hit, _pieces(content, rule))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    spans = [F.coalesce(_spans(F.col(piece), rank, rule), none) for rank, (piece, rule) in enumerate(zip(pieces, rules))]
    return joined.withColumns(pieces).withColumn(name, F.sort_array(F.concat(*spans))).drop(
        "key__secrets", "kinds__secrets", *pieces)


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is worked out once however often the body's own loops use it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _cut(blocks: Column, start: Column, end: Column) -> Column:
    """The code points from ``start`` to before ``end`` of a text given in blocks: only the blocks they lie in are read."""
    def part(block: Column) -> Column:
        skipped = F.greatest(start - block * BLOCK, F.lit(0))
        return F.substring(F.get(blocks, block), skipped + 1, F.least(end - block * BLOCK, F.lit(BLOCK)) - skipped)

    first, last = F.floor(start / BLOCK).cast("int"), F.floor((end - 1) / BLOCK).cast("int")
    return F.when(end > start, F.array_join(F.transform(F.sequence(first, last), part), "")).otherwise("")


def redact(docs: DataFrame, mark: str = "[removed]", text: str = "text", name: str = "secrets") -> DataFrame:
    """``docs`` from :func:`find_secrets` with each secret replaced by ``mark``; overlapping spans become one mark."""
    def clean(blocks: Column, reached: Column) -> Column:
        def kept(span: Column, i: Column) -> Column:
            before = F.coalesce(F.get(reached, i - 1), F.lit(0))
            return F.when(span["start"] >= before, F.concat(_cut(blocks, before, span["start"]), F.lit(mark))).otherwise("")

        rest = _cut(blocks, F.element_at(reached, -1), F.length(text))
        return F.concat(F.array_join(F.transform(name, kept), ""), rest)

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    reached = _running(F.transform(name, lambda s: s["end"]), F.greatest)
    cleaned = _with(blocks, lambda b: _with(reached, lambda r: clean(b, r)))
    return docs.withColumn(text, F.when(F.size(name) > 0, cleaned).otherwise(F.col(text)))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of secrets in all documents."""
    rows = find_secrets(read(spark, root, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    digest = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    base = F.filter("secrets", lambda s: s["kind"].isin([r.kind for r in RULES if r.base]))
    return rows.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(digest(base), 256).alias("base_sha256"), digest(F.col("secrets")).alias("spans"))
