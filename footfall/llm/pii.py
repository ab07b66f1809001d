"""Find personal data by rules, and secrets by weak supervision.

Emails, IP addresses, payment card and phone numbers have exact patterns and checks.
Passwords, tokens and other identifiers have none, so three weak labelers vote on every
word-like string that holds a digit: its shape, a gazetteer of telling words before it,
and the punctuation that assigns it.  Expectation-maximisation over the counts of vote
patterns estimates how reliable each labeler is without any label.  The resulting
beliefs train the span classifier, a log-linear model over votes, length and digit
share, which decides which strings are added as ``secret`` spans.

Counts are summed over the whole corpus; what reaches the driver is a table of at most
72 cells.  Spans are in characters, end exclusive; those of one kind do not overlap, and
a secret never overlaps a span of another kind.  Null texts are empty.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.tables import documents

# Possessive quantifiers and the look-behind keep matching linear in the text's length;
# they find the same spans as the plain patterns.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){15,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
CANDIDATE = r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{8,}+"
TELLING_WORDS = r"(?i)(pass(word|wd|code|port)?|token|secret|key|pin|ssn|account|credential|login)\W*$"
BEFORE = 24
ROUNDS = 50


def _found(pattern: str) -> Column:
    """Every match in ``text``: ``start, end, match`` and up to 24 characters ``before`` it."""
    matches = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    pieces = F.arrays_zip(F.split("text", pattern, -1).alias("gap"), matches.alias("match"))
    none = F.array().cast("array<struct<start:int,end:int,match:string,before:string>>")

    def add(done: Column, piece: Column) -> Column:
        start = done["end"] + F.length(piece["gap"])
        end = start + F.length(piece["match"])
        before = F.right(piece["gap"], F.lit(BEFORE))
        span = F.struct(start.alias("start"), end.alias("end"), piece["match"].alias("match"), before.alias("before"))
        return F.struct(end.alias("end"), F.concat(done["spans"], F.array(span)).alias("spans"))

    # The text after the last match has a gap and no match.
    zipped = F.filter(pieces, lambda piece: piece["match"].isNotNull())
    spans = F.aggregate(zipped, F.struct(F.lit(0).alias("end"), none.alias("spans")), add, lambda done: done["spans"])
    return F.when(F.col("text").rlike(pattern), spans).otherwise(none)


def _luhn(digits: Column) -> Column:
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - place, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + F.when(place % 2 == 1, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        part = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return match.rlike(rf"^{part}(\.{part}){{3}}$")
    if kind == "card":
        return F.length(digits).between(16, 19) & _luhn(digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def _checked(kind: str, spans: Column) -> Column:
    return F.filter(spans, lambda span: _valid(kind, span["match"]))


def _cell(span: Column) -> Column:
    """Votes of the three labelers and the features of a candidate, as text."""
    match, digits = span["match"], F.length(F.regexp_replace(span["match"], "[^0-9]", ""))
    votes = [
        match.rlike("^([0-9a-fA-F]{12,}|(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9]).{12,})$"),
        span["before"].rlike(TELLING_WORDS),
        span["before"].rlike(r"""[=:]\s*["']?$"""),
    ]
    features = [
        F.when(F.length(match) < 12, 0).when(F.length(match) < 24, 1).otherwise(2),
        F.when(digits * 4 < F.length(match), 0).when(digits < F.length(match), 1).otherwise(2),
    ]
    return F.concat(*(x.cast("int").cast("string") for x in [*votes, *features]))


def with_spans(docs: DataFrame) -> DataFrame:
    """Add one span array per exact kind, and ``candidates`` that overlap none of them."""
    docs = docs.withColumn("text", F.coalesce("text", F.lit("")))
    for kind, pattern in PATTERNS.items():
        docs = docs.withColumn(kind, _checked(kind, _found(pattern)))
    docs = docs.withColumn("_exact", F.concat(*PATTERNS))
    free = F.filter(_found(CANDIDATE), lambda span: ~F.exists(
        "_exact", lambda other: (other["start"] < span["end"]) & (span["start"] < other["end"])
    ))
    return docs.withColumn("candidates", free).drop("_exact")


def reliabilities(votes: dict[str, int]) -> tuple[float, list[tuple[float, float]]]:
    """The share of true spans, and each labeler's chance to vote on true and on false ones.

    ``votes`` counts the spans of every vote pattern, such as ``101``.
    """
    labelers = len(next(iter(votes)))
    share, rates = 0.5, [(0.7, 0.2)] * labelers
    for _ in range(ROUNDS):
        belief = {v: _belief(v, share, rates) for v in votes}
        true = sum(n * belief[v] for v, n in votes.items())
        false = sum(votes.values()) - true
        share = (true + 1) / (true + false + 2)
        rates = [
            (
                (sum(n * belief[v] for v, n in votes.items() if v[i] == "1") + 0.7) / (true + 1),
                (sum(n * (1 - belief[v]) for v, n in votes.items() if v[i] == "1") + 0.2) / (false + 1),
            )
            for i in range(labelers)
        ]
    return share, rates


def _belief(votes: str, share: float, rates: list[tuple[float, float]]) -> float:
    true, false = share, 1 - share
    for vote, (hit, slip) in zip(votes, rates):
        true *= hit if vote == "1" else 1 - hit
        false *= slip if vote == "1" else 1 - slip
    return true / (true + false)


def secret_cells(cells: dict[str, int]) -> list[str]:
    """Train the span classifier on counted cells, and list the cells that it accepts."""
    if not cells:
        return []
    votes: dict[str, int] = defaultdict(int)
    for cell, n in cells.items():
        votes[cell[:3]] += n
    share, rates = reliabilities(votes)
    weights: dict[tuple[int, str], list[float]] = defaultdict(lambda: [0.5, 0.5])
    totals = [1.0, 1.0]
    for cell, n in cells.items():
        belief = _belief(cell[:3], share, rates)
        for label, part in enumerate((1 - belief, belief)):
            totals[label] += n * part
            for place in (3, 4):
                weights[place, cell[place]][label] += n * part
    odds = lambda pair: math.log(pair[1] / totals[1]) - math.log(pair[0] / totals[0])

    def score(cell: str) -> float:
        belief = min(max(_belief(cell[:3], share, rates), 1e-9), 1 - 1e-9)
        return math.log(belief / (1 - belief)) + sum(odds(weights[place, cell[place]]) for place in (3, 4))

    # A string that no labeler votes for is never personal, whatever its features.
    return sorted(cell for cell in cells if "1" in cell[:3] and score(cell) > 0)


def personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with a span array for each of email, ip, card, phone and secret."""
    docs = with_spans(docs)
    counted = docs.select(F.explode("candidates").alias("span")).groupBy(_cell(F.col("span")).alias("cell")).count()
    accepted = secret_cells({row["cell"]: row["count"] for row in counted.collect()})
    secret = F.filter("candidates", lambda span: _cell(span).isin(accepted))
    return docs.withColumn("secret", secret).drop("candidates")


def _named(kind: str) -> Column:
    return F.transform(kind, lambda span: F.concat_ws(":", F.lit(kind), span["start"], span["end"]))


def document_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = personal_data(documents(spark, folder).select("doc_id", "text"))
    exact = F.concat(*map(_named, PATTERNS))
    return docs.select(
        "doc_id",
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(F.array_join(exact, ","), 256).alias("base_sha256"),
        F.array_join(F.concat(exact, _named("secret")), ",").alias("spans"),
    )
