"""Secret scans through a trigram index.

Every rule's pattern is turned into a Boolean query over the three-letter sequences that
a match must hold. The index lists, for each such trigram, the documents that hold it;
intersecting those lists leaves the documents where the pattern can match, and only these
are searched with it. A rule without a mandatory trigram is searched for everywhere.
All work on the rows is built-in column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _parser as patterns

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsprism.llm.common import join_summary, settled


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds a secret of this kind; ``group`` must hold ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: The rules in the order that breaks ties between spans with one start. The first three
#: are general; the others are token formats that their issuers publish.
RULES = (
    Rule("assign", r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    # The whole key; where its end is missing, all lines that can belong to it.
    Rule("key_block", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----(?:[A-Za-z0-9+/=:,.\s-]*?-----END (?:[A-Z]+ )*PRIVATE KEY-----"
                      r"|(?:\s*[A-Za-z0-9+/=]{16,}+|\s*(?:Proc-Type|DEK-Info): [^\n]*+)*+)"),
)
BASE_KINDS = ("assign", "access", "hex")

#: Postings in one block of the index.
BLOCK_POSTINGS = 50_000


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams of which a match must hold one set whole.

    An empty set among them means that a match need not hold any trigram.
    """
    def walk(items, states: list[tuple[frozenset[str], str]]) -> list[tuple[frozenset[str], str]]:
        for kind, value in items:
            if kind is patterns.LITERAL:
                runs = [(grams, run + chr(value).lower()) for grams, run in states]
                states = [(grams | {run[-3:]} if len(run) > 2 else grams, run) for grams, run in runs]
            elif kind is patterns.SUBPATTERN:
                states = walk(value[-1], states)
            elif kind is patterns.BRANCH:
                states = [state for option in value[1] for state in walk(option, states)]
            else:
                states = [(grams, "") for grams, _ in states]
        return list(dict.fromkeys(states))

    return list(dict.fromkeys(grams for grams, _ in walk(patterns.parse(pattern), [(frozenset(), "")])))


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """One row per trigram and document (``key``) that holds it in any case."""
    folded = docs.select("key", F.lower("text").alias("folded"))
    held = F.array_compact(F.array(*(F.when(F.contains("folded", F.lit(t)), F.lit(t)) for t in trigrams)))
    return folded.select("key", F.explode(held).alias("trigram")).distinct()


def posting_lists(postings: DataFrame) -> DataFrame:
    """The index: per block of documents, a map from each trigram to those that hold it.

    Blocks have about ``BLOCK_POSTINGS`` postings, however many documents there are.
    """
    blocks = postings.count() // BLOCK_POSTINGS + 1
    dealt = postings.withColumn("block", F.pmod("key", F.lit(blocks))).repartition("block")
    lists = dealt.groupBy("block", "trigram").agg(F.collect_list("key").alias("keys"))
    return lists.groupBy("block").agg(F.map_from_entries(F.collect_list(F.struct("trigram", "keys"))).alias("lists"))


def candidates(index: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """Documents that meet a rule's query, with the kinds of those rules."""
    def all_of(trigrams: frozenset[str]) -> Column:
        lists = F.array(*(F.coalesce(F.try_element_at("lists", F.lit(t)), F.array().cast("array<long>")) for t in sorted(trigrams)))
        # The rarest trigram first, so every later step looks at few documents.
        rarest = F.array_sort(lists, lambda a, b: F.size(a) - F.size(b))
        return F.aggregate(rarest, F.get(rarest, F.lit(0)), F.array_intersect)

    met = F.array(*(F.struct(F.lit(kind).alias("kind"), F.flatten(F.array(*map(all_of, query))).alias("keys"))
                    for kind, query in queries.items()))
    return (index.select(F.explode(met).alias("met")).select("met.kind", F.explode("met.keys").alias("found_key"))
            .groupBy("found_key").agg(F.collect_set("kind").alias("kinds")))


def running(values: Column, combine) -> Column:
    """Running combination of an array, in as many rounds as its length has binary digits:
    in each, an element takes in the one twice as far before it as in the last."""
    rounds = F.sequence(F.lit(0), F.ceil(F.log2(F.size(values) + F.lit(1))).cast("int"))

    def step(sums: Column, i: Column) -> Column:
        far = F.pow(F.lit(2), i).cast("int")
        return F.transform(sums, lambda v, at: F.when(at >= far, combine(v, F.get(sums, at - far))).otherwise(v))

    return F.aggregate(rounds, values, step)


def spans_of(text: Column, rule: Rule, order: int) -> Column:
    """All matches of a rule: array of (start, order, end, kind) in code points.

    The text between matches and the matches themselves alternate, so their running
    lengths give the positions.
    """
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))
    sizes = F.transform(parts, lambda p: F.struct(
        F.char_length(p["match"]).cast("long").alias("size"), (F.char_length(p["value"]) >= rule.least).alias("counts")))
    ends = running(F.transform(parts, lambda p: (F.char_length(p["gap"]) + F.coalesce(F.char_length(p["match"]), F.lit(0))).cast("long")),
                   lambda a, b: a + b)
    spans = F.transform(F.arrays_zip(ends.alias("end"), sizes.alias("of")), lambda s: F.when(s["of"]["counts"], F.struct(
        (s["end"] - s["of"]["size"]).alias("start"), F.lit(order).alias("order"), s["end"].alias("end"), F.lit(rule.kind).alias("kind"))))
    kind = "array<struct<start:long,order:int,end:long,kind:string>>"
    return F.when(text.rlike(rule.pattern), F.array_compact(spans).cast(kind)).otherwise(F.array().cast(kind))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """Every row of ``docs`` in column ``row``, with its secrets in column ``found``.

    ``found`` is an array of (start, order, end, kind), by start and then rule order,
    ends exclusive. Null and empty texts hold none. Repeated rows are all returned.
    """
    keyed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col(text).alias("text")).withColumn(
        # Equal texts are one document of the index. Texts that share a hash by chance are
        # searched for each other's rules too, which changes no result.
        "key", F.xxhash64("text"))
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    indexed = {kind: q for kind, q in queries.items() if all(q)}
    postings = settled(trigram_postings(keyed, sorted({t for q in indexed.values() for s in q for t in s})))
    found = settled(candidates(posting_lists(postings), indexed))
    joined = join_summary(keyed, found, F.col("key") == F.col("found_key"))
    spans = [F.when(F.array_contains("kinds", r.kind), spans_of(F.col("text"), r, i)) if r.kind in indexed
             else spans_of(F.col("text"), r, i) for i, r in enumerate(rules)]
    return joined.select("row", F.array_sort(F.flatten(F.array_compact(F.array(*spans)))).alias("found"))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts, digest and positions of the secrets in every document."""
    found = find_secrets(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")))
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [(F.size("found") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    return found.select("row.doc_id", *counts, F.sha2(span_text(base), 256).alias("base_sha256"), span_text(F.col("found")).alias("spans"))


def mask_secrets(docs: DataFrame, mask: str = "[secret]", text: str = "text") -> DataFrame:
    """``docs`` with every secret in the text replaced; rows and columns stay as they are.

    Spans that overlap are replaced once. Null and empty texts stay so.
    """
    found = find_secrets(docs, text=text)
    whole = F.col(f"row.`{text}`")
    # How far the spans before each one reach; only what lies behind that is kept.
    reached = running(F.transform("found", lambda s: s["end"]), F.greatest)
    pieces = F.transform(F.arrays_zip(F.col("found").alias("span"), reached.alias("until")), lambda s: F.struct(
        s["span"]["start"].alias("start"), s["until"].alias("until")))

    def step(state: Column, span: Column) -> Column:
        # The rest is cut from the front, so no span counts from the start of the text.
        kept = F.greatest(span["start"] - state["at"], F.lit(0)).cast("int")
        more = F.concat(state["text"], F.substr(state["rest"], F.lit(1), kept), F.when(span["start"] >= state["at"], F.lit(mask)).otherwise(""))
        rest = F.substr(state["rest"], (span["until"] - state["at"] + 1).cast("int"))
        return F.struct(span["until"].alias("at"), rest.alias("rest"), more.alias("text"))

    start = F.struct(F.lit(0).cast("long").alias("at"), whole.alias("rest"), F.lit("").alias("text"))
    masked = F.when(F.size("found") > 0, F.aggregate(pieces, start, step, lambda s: F.concat(s["text"], s["rest"]))).otherwise(whole)
    return found.select(*(masked.alias(c) if c == text else F.col(f"row.`{c}`").alias(c) for c in docs.columns))
