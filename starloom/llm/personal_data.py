"""Find personal data with DataFrame functions only.

E-mail addresses, IP addresses, card numbers and phone numbers have exact patterns.
Secrets, such as access tokens, have none: labelers that look at a string's form, at
a list of telling words and at its surroundings vote on each candidate.
Expectation-maximisation finds how reliable each labeler is, and a logistic
classifier learns from the resulting probabilities which candidates are secrets.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .staging import once, staged

# A match starts where a run of its characters starts or the last match ended, and
# never gives characters back, so long runs are read once.
_LOCAL, _HOST = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
_PART = r"\.[0-9]++"
EMAIL = rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@{_HOST}++(?:\.{_HOST}++)++"
IP = rf"(?:(?<![0-9])|\G)[0-9]++{_PART}{_PART}{_PART}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IP_VALUES = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"

SECRET_WORDS = "token|secret|password|passwd|pwd|key|apikey|auth|bearer|credentials?"

#: Candidates for secrets have a letter and a digit, and 16 characters or more; 6 are
#: enough where a telling word and a colon or equals sign stand before them.
_KEY = "[A-Za-z0-9_+/=-]"
LONG_SECRET = rf"(?:(?<!{_KEY})|\G)(?=[A-Za-z_+/=-]*+[0-9])(?=[0-9_+/=-]*+[A-Za-z]){_KEY}{{16,}}+"
_VALUE = r"[^\s\"',;]"
NAMED_SECRET = (rf"(?<=[:=\s\"'])(?={_VALUE}{{0,40}}[0-9])(?={_VALUE}{{0,40}}[A-Za-z])"
                rf"(?<=(?i:{SECRET_WORDS})[\"']?\s{{0,2}}[:=]\s{{0,2}}[\"']?){_VALUE}{{6,}}+")
SECRET = f"{LONG_SECRET}|{NAMED_SECRET}"
HARMLESS_WORDS = "version|commit|page|isbn|figure|table|build|revision"
CONTEXT_CHARS = 24

KINDS = ("email", "ip", "card", "phone", "secret")
SPANS = "array<struct<start:int,end:int,hit:string,before:string>>"
GROUP = 128  # matches placed together: adding to a list copies it, so lists stay short


def matches(text: Column, pattern: str) -> Column:
    """All matches, leftmost first and without overlaps, with their places in code
    points and the characters before them."""
    pieces, hits = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.zip_with(pieces, F.concat(hits, F.array(F.lit(""))), lambda p, h: F.struct(p.alias("p"), h.alias("h")))

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["p"])
        end = start + F.length(x["h"])
        span = F.struct(start.alias("start"), end.alias("end"), x["h"].alias("hit"),
                        F.right(x["p"], F.lit(CONTEXT_CHARS)).alias("before"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def add_group(state: Column, group: Column) -> Column:
        start = F.struct(state["at"].alias("at"), F.array().cast(SPANS).alias("spans"))
        return once(F.aggregate(group, start, add), lambda g: F.struct(
            g["at"].alias("at"), F.concat(state["groups"], F.array(g["spans"])).alias("groups")))

    groups = once(parts, lambda all_parts: F.transform(
        F.sequence(F.lit(1), F.size(all_parts), F.lit(GROUP)), lambda first: F.slice(all_parts, first, GROUP)))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("groups"))
    return F.filter(F.flatten(F.aggregate(groups, start, add_group, lambda s: s["groups"])), lambda s: s["hit"] != "")


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _checked(text: Column) -> dict[str, Column]:
    """Spans by kind; a quick look for a needed character spares most texts the search."""
    none = F.array().cast(SPANS)
    number = text.rlike("[0-9][ .-]?[0-9]")
    return {
        "email": F.when(F.contains(text, F.lit("@")), matches(text, EMAIL)).otherwise(none),
        "ip": F.when(number, F.filter(matches(text, IP), lambda s: s["hit"].rlike(IP_VALUES))).otherwise(none),
        "card": F.when(number, F.filter(matches(text, CARD), lambda s: F.length(_digits(s["hit"])).between(16, 19)
                                        & F.call_function("luhn_check", _digits(s["hit"])))).otherwise(none),
        "phone": F.when(F.contains(text, F.lit("+")), F.filter(
            matches(text, PHONE), lambda s: F.length(_digits(s["hit"])).between(8, 15))).otherwise(none),
        "secret": F.when(text.rlike("[0-9]"), matches(text, SECRET)).otherwise(none),
    }


def _votes(span: Column) -> list[Column]:
    """1 for a secret, 0 against, null for no opinion."""
    hit, before = span["hit"], F.lower(span["before"])
    form = F.when(hit.rlike("^(?:[0-9a-f]{32,}|[0-9A-F]{32,}|AKIA.*|gh[a-z]_.*|sk-.*|eyJ.*)$"), 1).when(hit.rlike("[-/].*[-/]"), 0)
    named = (F.when(before.rlike(rf"(?:{SECRET_WORDS})[^a-z0-9]{{0,6}}$"), 1)
             .when(before.rlike(rf"(?:{HARMLESS_WORDS})[^a-z0-9]{{0,6}}$"), 0))
    assigned = F.when(before.rlike("[=:]\\s*[\"']?$"), 1).otherwise(0)
    return [form, named, assigned]


def _features(span: Column) -> list[Column]:
    hit, digits = span["hit"], F.length(_digits(span["hit"])) / F.length(span["hit"])
    return [F.length(hit) >= 24, F.length(hit) >= 36, digits.between(0.2, 0.9), hit.rlike("[a-z]") & hit.rlike("[A-Z]"),
            hit.rlike("[-_+/=]"), span["before"].rlike("[\"'=:]\\s*$"), F.lower(span["before"]).rlike(SECRET_WORDS)]


def reliabilities(patterns: list[tuple[tuple, float]], rounds: int = 50) -> tuple[float, list[tuple[float, float]]]:
    """Expectation-maximisation over vote patterns and their counts: the share of
    secrets, and how often each labeler votes 1 on secrets and on others."""
    prior, rates = 0.5, [(0.8, 0.2)] * len(patterns[0][0])
    for _ in range(rounds):
        found = [(votes, count, probability(votes, prior, rates)) for votes, count in patterns]
        total = sum(count for _, count, _ in found)
        prior = (sum(count * p for _, count, p in found) + 1) / (total + 2)
        rates = []
        for k in range(len(patterns[0][0])):
            cast = [(votes[k], count, p) for votes, count, p in found if votes[k] is not None]
            rates.append(tuple((sum(n * q(p) for v, n, p in cast if v) + 4 * start) / (sum(n * q(p) for _, n, p in cast) + 4)
                               for q, start in ((lambda p: p, 0.8), (lambda p: 1 - p, 0.2))))
    return prior, rates


def probability(votes: tuple, prior: float, rates: list[tuple[float, float]]) -> float:
    """How likely votes mean a secret."""
    yes, no = math.log(prior), math.log(1 - prior)
    for vote, (on_secret, on_other) in zip(votes, rates):
        if vote is not None:
            yes += math.log(on_secret if vote else 1 - on_secret)
            no += math.log(on_other if vote else 1 - on_other)
    return 1 / (1 + math.exp(min(no - yes, 700)))


def span_weights(rows: list[tuple[tuple, float, float]], steps: int = 400) -> list[float]:
    """Logistic regression on features, counts and probabilities; the last weight is the bias."""
    weights, total = [0.0] * (len(rows[0][0]) + 1), sum(count for _, count, _ in rows)
    for _ in range(steps):
        slope = [0.001 * w for w in weights]
        for features, count, p in rows:
            x = (*features, 1)
            error = 1 / (1 + math.exp(-sum(w * f for w, f in zip(weights, x)))) - p
            for k, f in enumerate(x):
                slope[k] += error * f * count / total
        weights = [w - 2.0 * s for w, s in zip(weights, slope)]
    return weights


def _learn_secrets(candidates: DataFrame) -> list[float] | None:
    """Fit on the counts of all combinations of votes and features, a few thousand at most."""
    span = F.col("span")
    votes, features = _votes(span), [f.cast("int") for f in _features(span)]
    counts = candidates.select(F.explode("secret").alias("span")).select(
        F.array(*votes).alias("votes"), F.array(*features).alias("features")).groupBy("votes", "features").count().collect()
    if not counts:
        return None
    counts.sort(key=str)
    by_votes: dict[tuple, float] = {}
    for r in counts:
        by_votes[tuple(r["votes"])] = by_votes.get(tuple(r["votes"]), 0) + r["count"]
    prior, rates = reliabilities(list(by_votes.items()))
    return span_weights([(tuple(r["features"]), r["count"], probability(tuple(r["votes"]), prior, rates)) for r in counts])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return doc_id and, for each kind, an array of spans (start, end, hit, before)
    for every row. A null text counts as empty and has none; columns besides doc_id
    and text are ignored."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    spans = staged(docs.select("doc_id", *[s.alias(kind) for kind, s in _checked(text).items()]), "spans")
    weights = _learn_secrets(spans)
    if weights is None:
        return spans

    def likely(span: Column) -> Column:
        total = F.lit(weights[-1])
        for weight, feature in zip(weights, _features(span)):
            total = total + weight * feature.cast("double")
        return total >= 0

    return spans.withColumn("secret", F.filter("secret", likely))


def listed(kinds: tuple[str, ...]) -> Column:
    """Spans as kind:start:end, by kind and start, joined by commas."""
    def of(kind: str) -> Column:
        return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))

    return F.array_join(F.concat(*[of(kind) for kind in kinds]), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS],
                        F.sha2(listed(KINDS[:4]), 256).alias("base_sha256"), listed(KINDS).alias("spans"))
