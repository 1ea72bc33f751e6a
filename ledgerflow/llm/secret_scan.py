"""Secret scans: find credentials in documents with a trigram inverted index.

Each rule's regular expression is reduced to a Boolean query over trigrams
that any match must contain. The index lists, per trigram, the texts that
hold it; intersecting the lists gives the few texts worth running the
expression on. Rules without mandatory trigrams scan every text.

Everything runs as built-in DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as syntax
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.matches import places
from ledgerflow.sources.saved import saved

SPAN = "struct<start:int,rule:int,end:int,kind:string>"
MAX_SPELLINGS = 256


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches whose ``group`` has fewer than ``min_length`` characters don't count."""

    kind: str
    pattern: str
    min_length: int = 0
    group: int = 0


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]{16,}", 16),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*"),
    Rule("code_host", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)
BASE_KINDS = ("assign", "access", "hex")


def _spellings(parsed, groups: list[set[str]]) -> set[str]:
    """Strings that may end the part read so far; finished parts go to ``groups``."""
    current = {""}

    def close() -> None:
        nonlocal current
        groups.append(current)
        current = {""}

    for operator, value in parsed:
        if operator is syntax.LITERAL:
            options = {chr(value).lower()}
        elif operator is syntax.IN and all(item[0] is syntax.LITERAL for item in value):
            options = {chr(item[1]).lower() for item in value}
        elif operator is syntax.SUBPATTERN:
            inner: list[set[str]] = []
            options = _spellings(value[3], inner)
            if inner:
                close()
                groups.extend(inner)
                continue
        elif operator is syntax.BRANCH:
            inner = []
            options = set().union(*(_spellings(branch, inner) for branch in value[1]))
            if inner:
                close()
                continue
        elif operator is syntax.MAX_REPEAT and value[:2] == (0, 1):
            inner = []
            options = {""} | _spellings(value[2], inner)
            if inner:
                close()
                continue
        else:
            close()
            continue
        if len(current) * len(options) > MAX_SPELLINGS:
            close()
        current = {start + end for start in current for end in options}
    return current


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """Trigrams that every match contains, ignoring case.

    All groups must hold; a group holds when one of its sets is present whole.
    An empty list means that nothing is mandatory.
    """
    groups: list[set[str]] = []
    groups.append(_spellings(_parser.parse(pattern), groups))
    query = []
    for spellings in groups:
        sets = {frozenset(word[i:i + 3] for i in range(len(word) - 2)) for word in spellings}
        if frozenset() not in sets:
            query.append([one for one in sets if not any(other < one for other in sets)])
    return query


def trigram_candidates(texts: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``text_key`` and ``rules``: which rules may match which texts.

    ``texts`` has text_key and text. Postings name a text by its hash, so
    copies are listed once; two texts with one hash only cost an extra check.
    """
    terms = [(number, group, option, gram, len(grams), len(query))
             for number, rule in enumerate(rules) for query in [trigram_query(rule.pattern)]
             for group, options in enumerate(query) for option, grams in enumerate(options) for gram in sorted(grams)]
    session = texts.sparkSession
    queries = session.createDataFrame(terms, "rule int, part int, option int, trigram string, grams int, parts int")
    lowered = texts.select("text_key", F.lower("text").alias("lowered"))
    held = F.array_compact(F.array(*[F.when(F.contains("lowered", F.lit(gram)), F.lit(gram))
                                     for gram in sorted({term[3] for term in terms})]))
    postings = lowered.select(F.explode(held).alias("trigram"), "text_key")
    # One posting per trigram and text, then the intersection per option and rule.
    return (postings.distinct().join(F.broadcast(queries), "trigram")
            .groupBy("text_key", "rule", "part", "option", "grams", "parts").agg(F.count("*").alias("found"))
            .filter("found = grams").groupBy("text_key", "rule", "parts")
            .agg(F.count_distinct("part").alias("met")).filter("met = parts")
            .groupBy("text_key").agg(F.collect_set("rule").alias("rules")))


def _spans(text: Column, number: int, rule: Rule) -> Column:
    kept = F.filter(places(text, rule.pattern, rule.group), lambda place: F.length(place["part"]) >= rule.min_length)
    return F.transform(kept, lambda place: F.struct(
        place["start"].alias("start"), F.lit(number).alias("rule"), place["end"].alias("end"),
        F.lit(rule.kind).alias("kind")))


def with_secret_spans(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc`` (each row of ``docs``, whole) and ``spans``, its secrets.

    Spans have start, rule (number), end and kind, ordered by start and rule;
    positions count characters, the end exclusive. Spans of different kinds
    may overlap. Null and empty texts have none; repeated rows are each
    reported.
    """
    keyed = docs.select(F.struct(*docs.columns).alias("doc"), F.xxhash64(docs["text"]).alias("text_key"))
    candidates = saved(trigram_candidates(keyed.select("text_key", "doc.text"), rules), "secret-candidates")
    text = F.col("doc.text")
    nothing = F.array().cast(f"array<{SPAN}>")
    found = [F.when(F.array_contains("rules", number), _spans(text, number, rule)).otherwise(nothing)
             if trigram_query(rule.pattern) else _spans(text, number, rule) for number, rule in enumerate(rules)]
    return keyed.join(candidates, "text_key", "left").select("doc", F.array_sort(F.concat(*found)).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-separated."""
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(
        ":", span["kind"], span["start"].cast("string"), span["end"].cast("string"))), ",")


def without_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``mask``; all rows and columns stay.

    Overlapping spans give one mask. A column ``n_chars`` is set to the new
    length where the text changed.
    """
    text = F.col("doc.text")

    def cut(done: Column, span: Column) -> Column:
        gap = F.concat(F.substring(text, done["end"] + 1, span["start"] - done["end"]), F.lit(mask))
        return F.struct(F.greatest(done["end"], span["end"]).alias("end"),
                        F.concat(done["text"], F.when(span["start"] >= done["end"], gap).otherwise("")).alias("text"))

    start = F.struct(F.lit(0).alias("end"), F.lit("").alias("text"))
    masked = F.aggregate("spans", start, cut, lambda done: F.concat(done["text"], F.substring(
        text, done["end"] + 1, F.length(text))))
    found = F.size("spans") > 0
    changed = with_secret_spans(docs, rules).withColumn("masked", F.when(found, masked).otherwise(text))
    new = {"text": F.col("masked"), "n_chars": F.when(found, F.length("masked").cast("long")).otherwise(
        F.col("doc.n_chars")) if "n_chars" in docs.columns else None}
    return changed.select(*[new[name].alias(name) if name in new else F.col("doc")[name].alias(name)
                            for name in docs.columns])
