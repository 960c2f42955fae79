"""Personal data in texts, from fixed forms and from labelers that vote on less certain numbers.

Addresses, card and phone numbers of fixed forms are always reported. Other numbers are
candidates. A form, a list of cue words, a gazetteer of given names and the place in the text
each vote on a candidate.
Expectation-maximisation over all candidates estimates how reliable each voter is, and from
the resulting probabilities a naive Bayes classifier of spans is trained. Texts are only
touched by Spark's own expressions; the estimates work on counts of a few vote patterns.
"""

from __future__ import annotations

from collections import defaultdict
from math import prod

from pyspark.sql import Column, DataFrame, Window, functions as F

from orderlens.llm.spans import span_report
from orderlens.session import materialize

# Possessive repeats and the tests of the character before keep the time linear in the text.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
NUMBER = r"(?<![0-9A-Za-z().+=-])[0-9(][0-9 ().-]{6,28}[0-9](?![0-9A-Za-z=])"

# Forms of national phone numbers and of personal numbers.
FORM = r"^(?:\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4}|0[0-9]{2,4}[ /-][0-9]{5,8})$"
# Words that announce a personal number shortly before it.
CUES = r"(?i)\b(?:phone|tel|telephone|telefon|mobile|mobil|cell|fax|call|contact|ssn|passport|account|konto|iban|card|tarjeta|carte)\b[^0-9]{0,20}$"
PLACE = r"(?:^|[\s:;,(])$"

# Given names: one shortly before a number makes it likelier to be that person's.
GIVEN_NAMES = (
    "Alice", "Ana", "Andrea", "Andrew", "Anna", "Anne", "Antonio", "Barbara", "Carlos", "Carmen", "Charles", "Christine", "Claire", "Daniel",
    "David", "Elena", "Elizabeth", "Emily", "Emma", "Eva", "Francisco", "Hans", "Isabel", "James", "Jane", "Jean", "Jennifer", "John", "Jorge",
    "Joseph", "Juan", "Julia", "Karen", "Klaus", "Laura", "Linda", "Lucas", "Luis", "Marie", "Maria", "Mark", "Martin", "Mary", "Michael",
    "Miguel", "Monika", "Nicolas", "Patricia", "Paul", "Pedro", "Peter", "Petra", "Philippe", "Pierre", "Richard", "Robert", "Sabine", "Sarah",
    "Sofia", "Sophie", "Stefan", "Susan", "Thomas", "Ursula", "William", "Wolfgang")

VOTERS = ("form", "cue", "name", "place")
# A candidate is reported from this probability on.
SURE = 0.9


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        # Without leading zeros, a part up to 255 has at most three digits.
        part = lambda p: F.regexp_replace(p, "^0+(?=[0-9])", "")
        return F.forall(F.split(match, r"\."), lambda p: F.when(F.length(part(p)) <= 3, part(p).cast("int") <= 255).otherwise(False))
    if kind == "card":
        double = lambda d: 2 * d - F.when(d > 4, 9).otherwise(0)
        figure = lambda i: F.substring(digits, -i, F.lit(1)).cast("int")
        total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0),
                            lambda sum_, i: sum_ + F.when(i % 2 == 0, double(figure(i))).otherwise(figure(i)))
        return F.when(F.length(digits).between(14, 19), total % 10 == 0).otherwise(False)
    return F.length(digits).between(10, 15) if kind == "phone" else F.lit(True)


def _estimate(counts: dict[tuple, float], rounds: int = 50) -> dict[tuple, float]:
    """Probability that a candidate with these votes is personal data, by expectation-maximisation.

    ``counts``: candidates per vote pattern. Voters are taken as independent given the truth, and
    at first as right in four of five cases.
    """
    share, right = 0.2, {(k, truth): 0.8 for k in range(len(VOTERS)) for truth in (True, False)}
    chance = {}
    for _ in range(rounds):
        for votes in counts:
            yes = share * prod(right[k, True] if v else 1 - right[k, True] for k, v in enumerate(votes))
            no = (1 - share) * prod(1 - right[k, False] if v else right[k, False] for k, v in enumerate(votes))
            chance[votes] = yes / (yes + no)
        true = sum(n * chance[v] for v, n in counts.items())
        false = sum(counts.values()) - true
        share = (true + 1) / (true + false + 5)
        for k in range(len(VOTERS)):
            # Eight imagined cases keep a voter from being turned round by a few odd texts.
            right[k, True] = (sum(n * chance[v] for v, n in counts.items() if v[k]) + 6.4) / (true + 8)
            right[k, False] = (sum(n * (1 - chance[v]) for v, n in counts.items() if not v[k]) + 6.4) / (false + 8)
    return chance


def _classifier(rows: list) -> dict[tuple, float]:
    """Probability per (votes, digits, separator), trained on the voters' estimate. ``rows``: the votes, digits, separator, n."""
    votes: dict[tuple, float] = defaultdict(float)
    for r in rows:
        votes[tuple(r[:len(VOTERS)])] += r.n
    chance = _estimate(votes)
    weight: dict[tuple, float] = defaultdict(lambda: 0.5)
    total = {True: 1.0, False: 1.0}
    for r in rows:
        for truth, p in ((True, chance[tuple(r[:len(VOTERS)])]), (False, 1 - chance[tuple(r[:len(VOTERS)])])):
            total[truth] += p * r.n
            for k, value in enumerate(r[:-1]):
                weight[k, value, truth] += p * r.n
    out = {}
    for r in rows:
        yes, no = (total[t] * prod(weight[k, v, t] / (total[t] + 1) for k, v in enumerate(r[:-1])) for t in (True, False))
        out[tuple(r[:-1])] = yes / (yes + no)
    return out


VOTES = "struct<form: boolean, cue: boolean, name: boolean, place: boolean, digits: int, separator: string>"


def _votes(match: Column, before: Column) -> Column:
    """What the voters and the classifier look at in a candidate and the 40 characters before it."""
    names = F.arrays_overlap(F.split(before, "[^A-Za-z]+"), F.array(*map(F.lit, GIVEN_NAMES)))
    return F.struct(match.rlike(FORM).alias("form"), before.rlike(CUES).alias("cue"), names.alias("name"), before.rlike(PLACE).alias("place"),
                    F.least(F.length(F.regexp_replace(match, "[^0-9]", "")), F.lit(17)).alias("digits"),
                    F.regexp_extract(match, "[ ().-]", 0).alias("separator")).cast(VOTES)


def _matches(kind: str, pattern: str) -> Column:
    """Matches of ``pattern`` in text order: kind, characters since the match before, length, whether it is valid, and votes on a number."""
    parts = F.arrays_zip(F.split("text", pattern, -1).alias("gap"), F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("match"))
    votes = lambda p: _votes(p["match"], F.right(p["gap"], F.lit(40))) if kind == "number" else F.lit(None).cast(VOTES)
    return F.transform(F.filter(parts, lambda p: p["match"].isNotNull()), lambda p: F.struct(
        F.lit(kind).alias("kind"), F.length(p["gap"]).alias("gap"), F.length(p["match"]).alias("length"), _valid(kind, p["match"]).alias("valid"),
        votes(p).alias("votes")))


def _located(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, base (spans of fixed forms) and numbers (candidates that overlap none of them).

    A match's place is the sum of all lengths before it. Matches are rows, so that these sums
    take time in proportion to the text; a text without a match keeps one row without a kind.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    none = F.array(F.lit(None).cast(f"struct<kind: string, gap: int, length: int, valid: boolean, votes: {VOTES}>"))
    found = (rows.select("row", "doc_id", F.posexplode(F.concat(none, *[_matches(k, p) for k, p in {**PATTERNS, "number": NUMBER}.items()])).alias("at", "m"))
             .select("row", "doc_id", "at", "m.*").repartition("row"))
    end = F.sum(F.col("gap").cast("long") + F.col("length")).over(Window.partitionBy("row", "kind").orderBy("at"))
    found = found.withColumn("end", end).withColumn("start", F.col("end") - F.col("length")).where("kind is null or valid")
    fixed = F.col("kind") != "number"
    along, back = Window.partitionBy("row").orderBy("start", "at"), Window.partitionBy("row").orderBy(F.desc("start"), F.desc("at"))
    found = (found.withColumn("ended", F.max(F.when(fixed, F.col("end"))).over(along.rowsBetween(Window.unboundedPreceding, -1)))
             .withColumn("next", F.min(F.when(fixed, F.col("start"))).over(back.rowsBetween(Window.unboundedPreceding, -1))))
    apart = (F.coalesce("ended", "start") <= F.col("start")) & (F.coalesce("next", "end") >= F.col("end"))
    return found.groupBy("row", "doc_id").agg(
        F.collect_list(F.when(fixed, F.struct("start", "end", "kind"))).alias("base"),
        F.collect_list(F.when(~fixed & apart, F.struct("start", "end", "votes.*"))).alias("numbers")).drop("row")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per document: doc_id and its spans, array of (start, end, kind), in code points with the end exclusive.

    Kinds email, ip, card and phone are fixed forms; number is a candidate that the classifier is sure of and
    that overlaps none of them. Null texts are empty. Every row gives one row; other columns are ignored.
    """
    found = materialize(_located(docs), "spans")
    columns = [*VOTERS, "digits", "separator"]
    rows = (found.select(F.explode("numbers").alias("s")).groupBy(*[F.col(f"s.{c}").alias(c) for c in columns])
            .agg(F.count(F.lit(1)).alias("n")).collect())
    sure = [F.struct(*map(F.lit, key)) for key, p in _classifier(rows).items() if p >= SURE]
    accepted = lambda n: F.struct(*[n[c] for c in columns]).isin(*sure) if sure else F.lit(False)
    more = F.transform(F.filter("numbers", accepted), lambda n: F.struct(n["start"], n["end"], F.lit("number").alias("kind")))
    return found.select("doc_id", F.concat("base", more).alias("spans"))


def personal_data_report(spark, folder: str) -> DataFrame:
    """Personal data of all documents: counts per fixed form, a digest of those spans, and all spans."""
    return span_report(find_personal_data(spark.read.parquet(f"{folder}/documents.parquet")), tuple(PATTERNS), ("number",))
