"""Personal data in texts, by weak supervision.

Spans are found by pattern. Those that pass their kind's checks are certain.
On the rest (numbers and keys that only might be personal) three labelers
vote: a strict pattern, a list of known beginnings and endings, and the words
before the span. Nobody has labelled spans by hand, so expectation-maximisation
estimates from their agreement how reliable each labeler is. Its estimates
train a final classifier of spans, which decides on the uncertain ones.

Texts are searched by DataFrame expressions only. The driver sees no span,
just how often each combination of votes occurs.
"""

from __future__ import annotations

from math import exp, log, prod

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumtone.llm.arrays import running
from forumtone.llm.common import stage

KINDS = ["email", "ip", "card", "phone", "secret"]

#: A match starts where the text or the last match ends, or where no character
#: of its first part stands before; so a long run is searched only once.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@"
         r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
DIGITS = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
KEY = r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])(?=[0-9]*+[A-Za-z])[A-Za-z0-9]{16,}+"

BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

#: What the labelers know of each kind: a strict form (none for cards, which
#: would have passed their checksum), known beginnings, and words that announce it.
STRICT = {"card": r"^$", "phone": r"^[0-9]{3}[ -][0-9]{3}[ -][0-9]{4}$",
          "secret": r"^(?:[A-Z0-9]{20}|[0-9a-f]{18,})$"}
KNOWN = {"card": r"^(?:4|5[1-5]|3[47]|6011|65)", "phone": r"^(?:0|1|[2-9][0-9]{2}[ -])",
         "secret": r"^(?:AKIA|ASIA|ghp|xoxb|AIza)"}
CUES = {"card": r"(?i)\b(?:card|visa|mastercard|credit|karte|carte|tarjeta)\b",
        "phone": r"(?i)\b(?:phone|tel|call|mobile|fax|telefon|téléphone|teléfono)\b",
        "secret": r"(?i)(?:token|password|passwd|secret|api.?key|key)\W{1,6}$"}
VOTES = ["strict", "known", "cue"]
#: Characters before a span that the labeler of words reads.
CONTEXT = 40

SPAN = "start int, kind int, end int, certain boolean, strict int, known int, cue int"


def _matches(text: Column, pattern: str, marker: str | None = None) -> Column:
    """All matches with their places, leftmost and non-overlapping: structs of
    start, end, hit, and the text before and after. Texts without ``marker``
    are not searched."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    count = F.size(hits)
    joined = F.zip_with(
        F.zip_with(hits, F.slice(gaps, F.lit(1), count), lambda h, g: F.struct(h.alias("hit"), g.alias("gap"))),
        F.slice(gaps, F.lit(2), count),
        lambda x, after: F.struct(x["hit"].alias("hit"), F.length(x["gap"]).alias("skip"),
                                  F.right(x["gap"], F.lit(CONTEXT)).alias("before"),
                                  F.left(after, F.lit(1)).alias("after")))
    placed = running(
        joined, F.lit(0), lambda at, x: at + x["skip"] + F.length(x["hit"]),
        lambda at, x: F.struct(
            (at + x["skip"]).alias("start"), (at + x["skip"] + F.length(x["hit"])).alias("end"),
            x["hit"].alias("hit"), x["before"].alias("before"), x["after"].alias("after")),
        "struct<start:int,end:int,hit:string,before:string,after:string>")
    return F.when(text.contains(marker), placed) if marker else F.when(text.rlike(pattern), placed)


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    worth = lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: worth(d.cast("int"), i))
    return F.aggregate(F.filter(each, lambda d: d.isNotNull()), F.lit(0), lambda a, d: a + d) % 10 == 0


def _spans(found: Column, kind: str, certain) -> Column:
    """Spans of one kind with the labelers' votes; ``certain(match)`` tells
    those that pass the kind's checks."""
    def span(x: Column) -> Column:
        votes = {"strict": x["hit"].rlike(STRICT.get(kind, "^")), "known": x["hit"].rlike(KNOWN.get(kind, "^")),
                 "cue": x["before"].rlike(CUES.get(kind, "^"))}
        return F.struct(x["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), x["end"].alias("end"),
                        certain(x).alias("certain"), *(v.cast("int").alias(n) for n, v in votes.items()))
    return F.coalesce(F.transform(found, span), F.array().cast(f"array<struct<{_colons(SPAN)}>>"))


def _colons(fields: str) -> str:
    return ",".join(f.strip().replace(" ", ":") for f in fields.split(","))


def find_spans(docs: DataFrame) -> DataFrame:
    """Adds ``spans``: an array of all possible spans by start and kind."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = docs.withColumns({
        "_email": _matches(text, EMAIL, "@"), "_ip": _matches(text, IP),
        "_number": _matches(text, DIGITS), "_phone": _matches(text, PHONE, "+"),
        "_key": _matches(text, KEY)})
    digits = lambda x: F.regexp_replace(x["hit"], "[^0-9]", "")
    count = lambda x: F.length(digits(x))
    free = lambda x: ~x["before"].rlike(r"[+@.\w(-]$") & ~x["after"].rlike(r"[@.\w-]") | (
        (x["before"] == "") & ~x["after"].rlike(r"[@\w-]"))
    card = lambda x: F.when(count(x).between(14, 19), _luhn(digits(x))).otherwise(False)
    yes = lambda x: F.lit(True)
    all_spans = F.concat(
        _spans(F.col("_email"), "email", yes),
        _spans(F.filter("_ip", lambda x: x["hit"].rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")), "ip", yes),
        _spans(F.filter("_number", lambda x: card(x) | (count(x).between(14, 19) & free(x))), "card", card),
        _spans(F.filter("_phone", lambda x: count(x).between(10, 15)), "phone", yes),
        _spans(F.filter("_number", lambda x: count(x).between(10, 13) & free(x)), "phone",
               lambda x: F.lit(False)),
        _spans(F.col("_key"), "secret", lambda x: F.lit(False)),
    )
    return found.withColumn("spans", F.array_sort(all_spans)).drop(
        "_email", "_ip", "_number", "_phone", "_key")


def estimate_reliability(votes: dict[tuple[int, ...], int], rounds: int = 50):
    """Expectation-maximisation over how often each combination of 0/1 votes
    occurs. Returns the share of true spans and, for each labeler, how often
    it votes for a true and for a false span."""
    n_votes = len(next(iter(votes)))
    share, hit, slip = 0.5, [0.8] * n_votes, [0.2] * n_votes
    for _ in range(rounds):
        belief = {v: true_share(v, share, hit, slip) for v in votes}
        true = sum(n * belief[v] for v, n in votes.items())
        false = sum(votes.values()) - true
        # One vote each way is added, so that no labeler is ever beyond doubt.
        share = (true + 1) / (true + false + 2)
        for i in range(n_votes):
            hit[i] = (sum(n * belief[v] for v, n in votes.items() if v[i]) + 1) / (true + 2)
            slip[i] = (sum(n * (1 - belief[v]) for v, n in votes.items() if v[i]) + 1) / (false + 2)
    return share, hit, slip


def true_share(votes: tuple[int, ...], share: float, hit: list[float], slip: list[float]) -> float:
    """Probability that a span with these votes is true."""
    chance = lambda rates: prod(r if v else 1 - r for v, r in zip(votes, rates))
    true, false = share * chance(hit), (1 - share) * chance(slip)
    return true / (true + false)


def train_classifier(spans: DataFrame) -> tuple[float, dict[str, float]]:
    """Constant and weights of the final span classifier, from all spans.

    Certain spans count as true; uncertain ones count as true and as false by
    the estimated share. No uncertain spans: everything else is rejected."""
    each = spans.select(F.inline("spans")).groupBy("certain", "kind", *VOTES).count()
    counts = [r.asDict() for r in each.where("not certain").collect()]  # at most 5 x 8 rows
    if not counts:
        return -1.0, {}
    votes: dict[tuple[int, ...], int] = {}
    for row in counts:
        key = tuple(row[v] for v in VOTES)
        votes[key] = votes.get(key, 0) + row["count"]
    share, hit, slip = estimate_reliability(votes)
    odds = log(share / (1 - share)) + sum(log((1 - h) / (1 - s)) for h, s in zip(hit, slip))
    for name, h, s in zip(VOTES, hit, slip):
        odds = odds + F.col(name) * log(h * (1 - s) / (s * (1 - h)))
    belief = 1 / (1 + F.exp(-odds))
    kinds = {f"is_{k}": (F.col("kind") == i).cast("double") for i, k in enumerate(KINDS[2:], 2)}
    rows = each.where("not certain").withColumns(kinds).withColumn("belief", belief)
    rows = rows.select("*", F.explode(F.array(F.lit(1.0), F.lit(0.0))).alias("label")).withColumn(
        "weight", F.col("count") * F.when(F.col("label") == 1, F.col("belief")).otherwise(1 - F.col("belief")))
    names = [*VOTES, *kinds]
    model = LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=25).fit(
        VectorAssembler(inputCols=names, outputCol="features").transform(rows).coalesce(1))
    return float(model.intercept), dict(zip(names, map(float, model.coefficients)))


def decide(spans: Column, constant: float, weights: dict[str, float]) -> Column:
    """The certain spans, and the uncertain ones that the classifier accepts
    and that begin in no certain one. Adds ``after``: where the spans before
    it have ended."""
    def accepted(s: Column) -> Column:
        odds = F.lit(constant)
        for name, w in weights.items():
            value = (s["kind"] == KINDS.index(name[3:])).cast("int") if name.startswith("is_") else s[name]
            odds = odds + w * value
        return s["certain"] | (odds > 0)

    plain = "struct<start:int,kind:int,end:int,certain:boolean,after:int>"
    follow = lambda items, counts: running(
        items, F.lit(0), lambda at, s: F.when(counts(s), F.greatest(at, s["end"])).otherwise(at),
        lambda at, s: F.struct(s["start"], s["kind"], s["end"], s["certain"], at.alias("after")), plain)
    chosen = follow(F.filter(spans, accepted), lambda s: s["certain"])
    free = F.filter(chosen, lambda s: s["certain"] | (s["start"] >= s["after"]))
    return follow(free, lambda s: F.lit(True))


def find_private_data(spark: SparkSession, docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """Adds ``spans``: start and end in code points (end exclusive), kind (place
    in KINDS), whether it is certain, and where earlier spans have ended.

    docs: text and any other columns, which stay; a column named spans is
    replaced. A null or empty text has no spans. Repeated rows are searched
    alike; an empty table gives no rows. The classifier learns from all rows.
    """
    found = find_spans(docs)
    found = stage(spark, found if keep_text else found.drop("text"), "private-spans")
    return found.withColumn("spans", decide(F.col("spans"), *train_classifier(found)))


def span_list(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets;
    overlapping spans give one replacement."""
    names = F.array(*(F.lit(f"<{k.upper()}>") for k in KINDS))
    parts = F.transform(spans, lambda s: F.when(s["start"] >= s["after"], F.concat(
        F.substr(text, s["after"] + 1, s["start"] - s["after"]), F.get(names, s["kind"]))).otherwise(""))
    last = F.array_max(F.transform(spans, lambda s: s["end"]))
    return F.when(F.size(spans) > 0, F.concat(F.array_join(parts, ""), F.substr(text, last + 1))).otherwise(text)
