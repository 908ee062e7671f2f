"""Secret scan over a trigram index.

Every rule's regular expression is turned into a condition on three-letter
strings that each of its matches must contain. An inverted index of those
trigrams names the few documents that can match; only they are searched with the
expression itself. Rules that force no trigram (a bare run of hex digits) search
every document.

Everything on the data path is built-in column expressions. A null text counts as
empty. The index is keyed by ``doc_id``; rows that share an id share its candidate
rules, and each row is then searched by itself, so repeated ids change nothing.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.llm.columns import bind, running
from arrears.session import read_table

#: Boolean condition in three levels: all clauses, any alternative, all trigrams.
Query = tuple[tuple[frozenset[str], ...], ...]


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: A private key from its first to its last line. Where the last line is missing, the key ends with its base64 lines,
#: before which an encrypted key has header lines. Line breaks may be escaped, and lines quoted or indented. All
#: repetitions are possessive, so a long key is matched without recursion.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    r"(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----"
    r"|(?:{gap}*+[A-Za-z]++(?:-[A-Za-z]++)*+:\x20[^\r\n\\]*+)*+"
    r"(?:{gap}*+[A-Za-z0-9+/=]{{16,}}+)*+(?:{gap}++[A-Za-z0-9+/]++={{0,2}}+(?![^\r\n\\\"']))?+)"
).format(gap=r"""(?:\\[nrt]|[\s"'>#|,\\])""")

RULES = (
    SecretRule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", least=16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
    SecretRule("private_key", PRIVATE_KEY),
    SecretRule("repo_token", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)
#: Kinds whose spans are counted and digested by themselves.
BASE_KINDS = ("assign", "access", "hex")
#: More spellings than this of one stretch of a pattern are treated as unknown text.
MOST_SPELLINGS = 64


def trigram_query(pattern: str) -> Query:
    """Trigrams that any match must contain, in lower case; an empty query forces none.

    The pattern's parsed form is read left to right. While the text matched so far
    has few possible spellings they are kept; anything open-ended ends the stretch,
    and a stretch adds a clause with one alternative for each spelling.
    """
    clauses: list[tuple[frozenset[str], ...]] = []

    def close(spellings: set[str]) -> None:
        grams = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in spellings}
        if spellings and frozenset() not in grams:
            clauses.append(tuple(sorted(grams, key=sorted)))

    def spell(items, before: set[str], top: bool) -> set[str] | None:
        now = before
        for op, arg in items:
            name, more = str(op), None
            if name == "LITERAL":
                more = {chr(arg).lower()}
            elif name == "IN" and all(str(o) == "LITERAL" for o, _ in arg):
                more = {chr(a).lower() for _, a in arg}
            elif name == "SUBPATTERN":
                more = spell(arg[-1], {""}, False)
            elif name == "BRANCH":
                branches = [spell(branch, {""}, False) for branch in arg[1]]
                more = None if None in branches else set().union(*branches)
            elif name == "MAX_REPEAT" and arg[1] == 1:
                once = spell(arg[2], {""}, False)
                more = once and once | ({""} if arg[0] == 0 else set())
            if more is not None and len(now) * len(more) <= MOST_SPELLINGS:
                now = {a + b for a, b in product(now, more)}
            elif top:
                close(now)
                now = {""}
            else:
                return None
        return now

    close(spell(re._parser.parse(pattern), {""}, True))
    return tuple(clauses)


def _satisfied(query: Query, present: Column) -> Column:
    """Whether the trigrams in ``present`` satisfy ``query``."""
    result = F.lit(True)
    for clause in query:
        choice = F.lit(False)
        for grams in clause:
            wanted = F.array(*[F.lit(g) for g in sorted(grams)])
            choice = choice | (F.size(F.array_except(wanted, present)) == 0)
        result = result & choice
    return result


def _key(docs: DataFrame) -> Column:
    """Index key; rows without an id are spread by their text."""
    return F.coalesce(docs["doc_id"], F.xxhash64(docs["text"]))


def candidate_rules(docs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """``(key, candidates)``: rules whose trigrams a document has, from intersected postings."""
    queries = {rule.kind: query for rule in rules if (query := trigram_query(rule.pattern))}
    grams = sorted({g for query in queries.values() for clause in query for alt in clause for g in alt})
    text = F.lower(docs["text"])
    postings = docs.select(_key(docs).alias("key"), text.alias("lowered")).select(
        "key",
        F.explode(
            F.array_compact(F.array(*[F.when(F.contains("lowered", F.lit(g)), F.lit(g)) for g in grams]))
        ).alias("gram"),
    )
    present = postings.groupBy("key").agg(F.collect_set("gram").alias("present"))
    kinds = F.array(*[F.when(_satisfied(q, F.col("present")), F.lit(kind)) for kind, q in queries.items()])
    return present.select("key", F.array_compact(kinds).alias("candidates")).where(F.size("candidates") > 0)


def rule_spans(text: Column, rule: SecretRule, rank: int) -> Column:
    """Spans of a rule's matches in code points: array of (start, rank, end, kind).

    Matches and the text between them alternate, so their running lengths give the
    positions.
    """

    def spans(hits: Column, gaps: Column, values: Column) -> Column:
        steps = F.transform(hits, lambda h, i: F.length(h) + F.length(F.get(gaps, i)))
        return bind(
            running(steps, lambda a, b: a + b),
            lambda ends: F.filter(
                F.transform(
                    hits,
                    lambda h, i: F.when(
                        F.length(F.get(values, i)) >= rule.least,
                        F.struct(
                            (F.get(ends, i) - F.length(h)).alias("start"),
                            F.lit(rank).alias("rank"),
                            F.get(ends, i).alias("end"),
                            F.lit(rule.kind).alias("kind"),
                        ),
                    ),
                ),
                lambda span: span.isNotNull(),
            ),
        )

    pattern = F.lit(rule.pattern)
    return bind(
        F.struct(
            F.regexp_extract_all(text, pattern, F.lit(0)).alias("hits"),
            F.split(text, rule.pattern, -1).alias("gaps"),
            F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("values"),
        ),
        lambda m: spans(m["hits"], m["gaps"], m["values"]),
    )


def with_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES, column: str = "secrets") -> DataFrame:
    """``docs`` with an array of secret spans, sorted by start and then by rule order."""
    indexed = {rule.kind for rule in rules if trigram_query(rule.pattern)}
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    own = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), _key(docs).alias("key"))
    joined = own.join(candidate_rules(docs, rules), "key", "left")
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    found = [
        F.when(
            F.array_contains("candidates", rule.kind) if rule.kind in indexed else text.rlike(rule.pattern),
            rule_spans(text, rule, rank),
        ).otherwise(none)
        for rank, rule in enumerate(rules)
    ]
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c != column]
    return joined.select(*kept, F.sort_array(F.concat(*found)).alias(column))


def redact(docs: DataFrame, rules: Sequence[SecretRule] = RULES, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; ``n_chars`` follows the new text."""

    def rebuilt(text: Column, spans: Column) -> Column:
        ends = running(F.transform(spans, lambda s: s["end"]), lambda a, b: F.greatest(a, b))

        def parts(until: Column) -> Column:
            def part(span: Column, i: Column) -> Column:
                done = F.when(i > 0, F.get(until, F.greatest(i - 1, F.lit(0)))).otherwise(0)
                return F.when(
                    span["start"] >= done,
                    F.concat(F.substring(text, done + 1, span["start"] - done), F.lit(mark)),
                ).otherwise("")

            tail = F.substring(text, F.element_at(until, -1) + 1, F.length(text))
            return F.concat(F.array_join(F.transform(spans, part), ""), tail)

        return bind(ends, parts)

    hidden = "secret spans"
    marked = with_secrets(docs, rules, hidden)
    clean = F.when(F.size(hidden) > 0, rebuilt(F.col("text"), F.col(hidden))).otherwise(F.col("text"))
    columns = [clean.alias(c) if c == "text" else F.col(c) for c in docs.columns]
    out = marked.select(*columns)
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the base kinds, and all spans."""
    marked = with_secrets(read_table(spark, base, "documents"))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    of_base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    return marked.select(
        "doc_id",
        *[of_kind(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(written(of_base), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"),
    )
