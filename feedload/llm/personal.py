"""Personal data in text: rules find the sure cases, weak supervision decides the unsure ones.

Strict patterns with checks find e-mail and IP addresses, card numbers and phone numbers; these
always count. Looser patterns propose further spans: phone numbers without a country code and
credentials. For those, three labelers vote yes, no or nothing on each span: a check of its
form, a gazetteer of known parts, and cue words before it. No labels are needed:
expectation-maximisation over the vote counts estimates how reliable each labeler is, and its
soft labels train a naive Bayes classifier on the shape of the spans, which then decides.

Everything per row is a column expression. What reaches the driver is a table of counts per
kind, votes and shape, whose size doesn't depend on the data.
"""

from __future__ import annotations

import itertools
import math
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedload.llm.staging import Staging

LABELERS = ("form", "known", "context")
CONTEXT_CHARS = 32
BLOCK_PIECES = 256
EM_ROUNDS = 50


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    pattern: what a span looks like. holds: what it must also pass; others are dropped.
    sure: spans count without a vote. form, known, cues: patterns of the labelers, searched in
    the span, in the span, and in the text just before it.
    """

    name: str
    pattern: str
    sure: bool
    needs: str
    form: str = ""
    known: str = ""
    cues: str = ""

    def holds(self, found: Column) -> Column:
        digits = F.regexp_replace(found, "[^0-9]", "")
        if self.name == "ip":
            return found.rlike(r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$")
        if self.name == "card":
            return (F.length(digits) <= 19) & _luhn(digits)
        if self.name == "phone":
            return F.length(digits).between(10, 15)
        return F.lit(True)


def _luhn(digits: Column) -> Column:
    """Luhn's checksum: from the right, every second digit doubled, its digits summed."""
    each = F.split(F.reverse(digits), "")
    doubled = lambda d: F.when(d > 4, d * 2 - 9).otherwise(d * 2)
    values = F.transform(each, lambda d, i: F.when(i % 2 == 1, doubled(d.cast("int"))).otherwise(d.cast("int")))
    return F.aggregate(values, F.lit(0), lambda s, d: s + d) % 10 == 0


# A match starts where its run of characters starts or where the last match ended (\G), and
# repeated groups are possessive. Neither changes what matches; both keep long runs linear.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", True, "@"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", True, "."),
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){13,}+", True, ""),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", True, "+"),
    Kind(
        "local_phone",
        r"(?<![0-9+(.-])(?<!\+[0-9]{1,3}[ .-]?)(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9.-])",
        False,
        "",
        form=r"^\(?[2-9][0-9]{2}\)?[ .-]+[2-9]",
        known=r"^\(?(8(00|33|44|55|66|77|88)|212|213|312|415|617|202)\)?",
        cues=r"(?i)\b(phone|tel|telephone|call|mobile|cell|fax|contact)\b[^\p{L}]*$",
    ),
    Kind(
        "secret",
        r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{24,}+",
        False,
        "",
        form=r"^(?=.*[0-9].*[0-9].*[0-9])(?=.*[A-Za-z].*[A-Za-z].*[A-Za-z])",
        known=r"^(sk|pk|ghp|gho|xox[abp]|AKIA|AIza|eyJ)|^[0-9a-f]{32}$|^[0-9a-f]{40}$|^[0-9a-f]{64}$",
        cues=r"(?i)\b(token|secret|password|passwd|credential|api[ _-]?key|access[ _-]?key|bearer)\b[^\p{L}]*$",
    ),
)
NAMES = [k.name for k in KINDS]


def _pieces(text: Column, kind: Kind) -> Column:
    """The text as (gap, found) pairs in order; found is null after the last match."""
    gaps, found = F.split(text, kind.pattern, -1), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    pieces = F.zip_with(gaps, found, lambda gap, m: F.struct(gap.alias("gap"), m.alias("found")))
    whole = F.array(F.struct(text.alias("gap"), F.lit(None).cast("string").alias("found")))
    return F.when(F.contains(text, F.lit(kind.needs)), pieces).otherwise(whole)


def _vote(pattern: str, searched: Column, no: int) -> Column:
    return F.when(searched.rlike(pattern), 1).otherwise(no)


def _features(kind: Kind, gap: Column, found: Column) -> Column:
    """Votes (1, -1, or 0 for none) and shape of a proposed span, as one short text."""
    before = F.right(gap, F.lit(CONTEXT_CHARS))
    votes = [_vote(kind.form, found, -1), _vote(kind.known, found, 0), _vote(kind.cues, before, 0)]
    length = F.least(F.length(found) / 8, F.lit(9)).cast("int")
    digits = (F.length(F.regexp_replace(found, "[^0-9]", "")) * 4 / F.length(found)).cast("int")
    cased = (found.rlike("[a-z]").cast("int") + 2 * found.rlike("[A-Z]").cast("int")).cast("int")
    quoted = gap.rlike(r"[\"'=:]\s?$").cast("int")
    return F.concat_ws("|", F.lit(kind.name), *votes, length, digits, cased, quoted)


def _spans(text: Column, rank: int) -> Column:
    """Spans of one kind: start and end in characters, rank of the kind, features unless sure.

    ``aggregate`` copies what it has gathered at every step, so pieces are handled in blocks.
    """
    kind = KINDS[rank]
    sure = F.lit(None).cast("string")
    span = lambda x, end: F.struct(
        (end - F.length(x.found)).alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
        (sure if kind.sure else _features(kind, x.gap, x.found)).alias("features"),
    )
    none = F.array().cast("array<struct<start:bigint,rank:int,end:bigint,features:string>>")
    after = lambda at, x: at + F.length(x.gap) + F.coalesce(F.length(x.found), F.lit(0))

    def step(s: Column, x: Column) -> Column:
        end = after(s.at, x)
        holds = x.found.isNotNull() & kind.holds(x.found)
        return F.struct(end.alias("at"), F.when(holds, F.concat(s.spans, F.array(span(x, end)))).otherwise(s.spans).alias("spans"))

    def cut(pieces: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(pieces), F.lit(BLOCK_PIECES))
        return F.transform(firsts, lambda first: F.slice(pieces, first, F.lit(BLOCK_PIECES)))

    def placed(blocks: Column) -> Column:
        lengths = F.transform(F.slice(blocks, F.lit(1), F.size(blocks) - 1), lambda b: F.aggregate(b, F.lit(0).cast("long"), after))
        starts = F.aggregate(lengths, F.array(F.lit(0).cast("long")), lambda s, n: F.concat(s, F.array(F.element_at(s, -1) + n)))
        found = lambda b, at: F.aggregate(b, F.struct(at.alias("at"), none.alias("spans")), step, lambda s: s.spans)
        return F.flatten(F.zip_with(blocks, starts, found))

    return _once(_once(_pieces(text, kind), cut), placed)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that it may name several times but that is computed only once."""
    return F.transform(F.array(value), use)[0]


def proposed_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) with the sure and the proposed spans of every whole text."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.array_sort(F.concat(*[_spans(text, i) for i in range(len(KINDS))])).alias("spans"))


@dataclass
class SpanClassifier:
    """Probability that a proposed span is personal data, by its features.

    reliability: per kind and labeler, how often its votes are right by the estimate.
    """

    chances: dict[str, float]
    reliability: dict[tuple[str, str], float]

    def accepts(self, features: Column) -> Column:
        yes = [k for k, p in self.chances.items() if p >= 0.5]
        return features.isin(yes) if yes else F.lit(False)


def _estimate(counts: dict[tuple[int, ...], float]) -> tuple[dict[tuple[int, ...], float], list[float]]:
    """EM: probability of yes for each vote pattern, and each labeler's reliability.

    A labeler that votes is right with its reliability; a share of spans is truly personal.
    Reliabilities stay within 0.55 and 0.99, so labelers are never taken to be worse than
    chance, which would turn yes into no.
    """
    right, share, total = [0.8] * len(LABELERS), 0.5, sum(counts.values())
    for _ in range(EM_ROUNDS):
        yes = {}
        for votes in counts:
            a, b = share, 1 - share
            for v, r in zip(votes, right):
                a, b = (a, b) if v == 0 else (a * r, b * (1 - r)) if v > 0 else (a * (1 - r), b * r)
            yes[votes] = a / (a + b)
        share = min(0.95, max(0.05, sum(n * yes[v] for v, n in counts.items()) / total))
        for i in range(len(LABELERS)):
            cast = 2 + sum(n for v, n in counts.items() if v[i])
            agreed = 1.6 + sum(n * (yes[v] if v[i] > 0 else 1 - yes[v]) for v, n in counts.items() if v[i])
            right[i] = min(0.99, max(0.55, agreed / cast))
    return yes, right


def train(features: DataFrame) -> SpanClassifier:
    """Fit on the features of all unsure spans, an array per text. Without any, only sure spans count."""
    each = features.toDF("features").select(F.explode("features").alias("features"))
    table = [(r[0], r[1]) for r in each.groupBy("features").count().collect()]
    parsed = [(f, f.split("|"), n) for f, n in table]
    chances, reliability = {}, {}
    for kind, rows in itertools.groupby(sorted(parsed, key=lambda x: x[1]), key=lambda x: x[1][0]):
        rows, counts = list(rows), defaultdict(float)
        votes = lambda parts: tuple(map(int, parts[1 : 1 + len(LABELERS)]))
        for _, parts, n in rows:
            counts[votes(parts)] += n
        yes, right = _estimate(counts)
        reliability |= {(kind, name): r for name, r in zip(LABELERS, right)}
        # Naive Bayes on votes and shape, each feature's counts weighted by the soft labels.
        sums: dict[tuple, list[float]] = defaultdict(lambda: [0.5, 0.5])
        for _, parts, n in rows:
            p = yes[votes(parts)]
            for key in [(-1, ""), *enumerate(parts[1:])]:
                sums[key][0] += n * p
                sums[key][1] += n * (1 - p)
        whole = sums[(-1, "")]
        for features, parts, _ in rows:
            odds = math.log(whole[0] / whole[1])
            odds += sum(math.log(sums[k][0] / whole[0]) - math.log(sums[k][1] / whole[1]) for k in enumerate(parts[1:]))
            chances[features] = 1 / (1 + math.exp(-max(-500, min(500, odds))))
    return SpanClassifier(chances, reliability)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) per row of ``docs`` (doc_id, text); a span has start, end, kind and sure.

    Starts and ends count characters, the end exclusive. Spans are ordered by start, then kind.
    A null or empty text has none. Repeated rows stay repeated; other columns are ignored.
    """
    proposed = Staging(docs.sparkSession).keep(proposed_spans(docs))
    model = train(proposed.select(F.transform(F.filter("spans", lambda s: s.features.isNotNull()), lambda s: s.features)))
    kept = F.filter("spans", lambda s: s.features.isNull() | model.accepts(s.features))
    name = lambda s: F.element_at(F.array(*map(F.lit, NAMES)), s["rank"] + 1)
    return proposed.select(
        "doc_id",
        F.transform(kept, lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), name(s).alias("kind"), s.features.isNull().alias("sure"))).alias("spans"),
    )


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data in text replaced by its kind, as in [email].

    Kinds are replaced one after another, so what overlaps an earlier kind is gone with it. A
    null text stays null; all other columns stay as they are.
    """
    unsure = lambda kind: F.filter(_pieces(F.coalesce("text", F.lit("")), kind), lambda x: x.found.isNotNull())
    votes = lambda kind: F.transform(unsure(kind), lambda x: _features(kind, x.gap, x.found))
    model = train(docs.select(F.concat(*[votes(k) for k in KINDS if not k.sure])))

    def cleaned(kind: Kind) -> Column:
        def part(x: Column) -> Column:
            drop = kind.holds(x.found) if kind.sure else model.accepts(_features(kind, x.gap, x.found))
            return F.concat(x.gap, F.when(x.found.isNull(), "").when(drop, f"[{kind.name}]").otherwise(x.found))

        return F.array_join(F.transform(_pieces(F.col("text"), kind), part), "")

    for kind in KINDS:
        docs = docs.withColumn("text", F.when(F.col("text").isNotNull(), cleaned(kind)))
    return docs
