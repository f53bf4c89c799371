"""Finding personal data by weak supervision.

Well-formed e-mail addresses, IP addresses, payment cards and international
phone numbers are always reported.  Looser candidates - national phone numbers,
numbers laid out like an identity number, spelled-out addresses and names after
a title - are reported when a trained classifier says so.  Nobody labels them
by hand.  Instead, three kinds of labelers vote on every candidate: patterns
(is its form valid?), gazetteers (does it hold a known name, prefix or domain?)
and context (do the words before it announce it, or something else?).
Expectation-maximisation estimates how reliable each labeler is from how they
agree over all documents, and a logistic classifier of the candidate's features
is trained on the resulting probabilities.

What is gathered is a count for each combination of kind, votes and features,
of which there are at most a few thousand however many documents there are.

A null text counts as empty and has no spans.  Repeated rows get the same
spans.  Positions count code points, ends are exclusive.  With no candidates at
all, only the well-formed spans are reported.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classlake.llm.rows import each, free_name, read, with_measures

KINDS = ("email", "ip", "card", "phone")
#: Kinds that only the classifier reports, besides looser forms of the ones above.
MORE_KINDS = ("national_id", "name")
REPORT_ABOVE = 0.5
EM_ROUNDS = 50

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+\Z")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is either matched from its start or not at all, so the
# patterns don't try again inside one.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

#: Groups of digits as in phone numbers.  A group with letters behind it isn't part of one.
GROUP = r"[0-9]++(?!\w|-\D|-\Z)"
RUN = re.compile(rf"(?<![\w+.-])\(?{GROUP}(?:(?:\)[ \xa0\u202f./-]{{0,3}}| [/-] \(?|[ \xa0\u202f./-]\(?){GROUP})*+", re.A)
#: Usual layouts: ten digits in pairs, or an area code and two groups.
LAID_OUT = re.compile(r"(?<![\w+.-])(?:0[1-9](?:[ \xa0\u202f./-][0-9]{2}){4}(?![\w-]|\.[0-9])|"
                      r"(?:\([0-9]{2,5}\) ?|0?[0-9]{2,4}[ /.-])[0-9]{3}[ .-]?[0-9]{3,4}(?![\w-]|\.[0-9]))", re.A)
DATE = re.compile(r"(?<![0-9])(?:[0-9]{1,2}([ ./-])[0-9]{1,2}\1(?:19|20)[0-9]{2}|(?:19|20)[0-9]{2}([ ./-]?)[01][0-9]\2[0-3][0-9])(?![0-9])")
LEAST_DIGITS, MOST_DIGITS = 8, 15

#: Other forms that may hold personal data but need a verdict.
LOOSE = {
    "national_id": re.compile(r"(?<![\w.-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])", re.A),
    "email": re.compile(r"(?<!\S)[A-Za-z0-9._-]{2,40} ?[\[(](?:at|AT)[\])] ?[A-Za-z0-9-]{2,40}"
                        r" ?[\[(](?:dot|DOT)[\])] ?[A-Za-z]{2,12}\b"),
    "name": re.compile(r"(?<!\w)(?:Mr|Mrs|Ms|Dr|Herr|Frau|Mme|Monsieur|Madame|Sr|Sra|Señor|Señora)\.? "
                       r"[^\W\d_a-z][\w'-]+(?: [^\W\d_a-z][\w'-]+)?"),
}
#: One of these marks stands in every loose candidate, so other texts are passed over quickly.
MARKS = re.compile(r"[0-9]|[\[(](?:at|AT)[\])]|(?:M[rs]|Mrs|Dr|Herr|Frau|Mme|Monsieur|Madame|Sra?|Señora?)\.? ")

#: Common given names, for the gazetteer.
NAMES = frozenset("""Alexander Ana Andrea Anna Antonio Carlos Carmen Charles Christine Claire Daniel David
Elena Elizabeth Emma François Hans Helen Isabel Jacques James Jean John José Juan Julia Karl Laura Lucas
Luis Maria María Marie Martin Mary Michael Miguel Nicolas Patricia Paul Peter Pierre Robert Sarah Sofia
Sophie Stefan Thomas William""".split())
#: Top-level domains under which most private addresses lie.
ADDRESS_ENDS = frozenset("at ch com de edu es fr io net org uk".split())
#: Words that announce personal data, and words that announce another kind of number.
ANNOUNCE = re.compile(r"\b(?:call|cell|contact|e-?mail|fax|mail|mobile|phone|tel|telefon|tél|teléfono|ssn|"
                      r"social security|born|name|my|reach)\b[^\n]{0,20}\Z", re.I)
OTHERWISE = re.compile(r"\b(?:article|version|no|nr|order|isbn|page|part|invoice|section|ticket|item|id)\b"
                       r"[^\n]{0,12}\Z", re.I)
CONTEXT_CHARS = 40


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    """The check that payment card numbers satisfy."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def emails(text: str) -> Iterator[Span]:
    """Addresses, found from their @ signs, which a local part can't contain."""
    end, at = 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > end and (local := LOCAL_PART.search(text, max(end, begin - 64), begin)):
            begin = local.start()
            if local.start() > max(end, local.end() - 64):
                break
        found = DOMAIN.match(text, at) if begin < at else None
        if found:
            end = found.end()
            yield Span("email", begin, end)
        at = text.find("@", max(at + 1, end))


def certain(text: str) -> list[Span]:
    """The well-formed spans by kind, then position.  A match that fails its check is passed over."""
    spans = list(emails(text))
    if not DIGIT.search(text):
        return spans
    spans += [Span("ip", *m.span()) for m in IP.finditer(text)
              if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split("."))]
    for kind, pattern, least, most in (("card", CARD, 16, 19), ("phone", PHONE, 8, 15)):
        for found in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", found[0])
            if least <= len(digits) <= most and (kind == "phone" or passes_luhn(digits)):
                spans.append(Span(kind, *found.span()))
    return spans


def digits_in(text: str) -> int:
    return len(re.sub("[^0-9]", "", text))


def numbers(text: str) -> Iterator[tuple[int, int]]:
    """Runs of digit groups with as many digits as a phone number has.

    A run that starts like a national number is taken whole.  Others may hold
    further numbers, so usual layouts are taken out of them first.
    """
    for run in RUN.finditer(text):
        begin, end = run.span()
        size = digits_in(run[0])
        if size < LEAST_DIGITS:
            continue
        if size <= MOST_DIGITS and run[0][0] in "(0" and not DATE.match(run[0]):
            yield begin, end
            continue
        for start, stop in [*(m.span() for m in LAID_OUT.finditer(text, begin, end)), (end, end)]:
            yield from grouped(text, begin, start)
            if start < stop:
                yield start, stop
            begin = stop


def grouped(text: str, begin: int, end: int) -> Iterator[tuple[int, int]]:
    """Neighbouring digit groups, parted where a new national number begins or there are too many digits for one."""
    first, last, size = begin, begin, 0
    for group in re.compile(r"\(?[0-9]+\)?").finditer(text, begin, end):
        more = digits_in(group[0])
        if size and (size + more > MOST_DIGITS or size >= LEAST_DIGITS and group[0][0] in "(0"
                     or DATE.fullmatch(text, first, last)):
            if LEAST_DIGITS <= size <= MOST_DIGITS:
                yield first, last
            size = 0
        first = first if size else group.start()
        last, size = group.end(), size + more
    if LEAST_DIGITS <= size <= MOST_DIGITS:
        yield first, last


def candidates(text: str, taken: list[Span]) -> Iterator[tuple[Span, tuple[int, ...], tuple[int, ...]]]:
    """Loose spans outside ``taken`` with their votes (1 yes, 0 no, -1 none) and features (0 or 1)."""
    if not MARKS.search(text):
        return
    found = [Span(kind, *m.span()) for kind, pattern in LOOSE.items() for m in pattern.finditer(text)]
    in_order = sorted(taken, key=lambda s: s.start)
    starts = [s.start for s in in_order]
    # The furthest end of all spans up to each; the 0 stands before the first.
    reach = [0, *accumulate((s.end for s in in_order), max)]
    found = [span for span in found if reach[bisect_left(starts, span.end)] <= span.start]
    # Numbers beside a span that is already settled are runs of their own.  Five groups with dots aren't an IP address.
    settled = [s for s in taken if s.kind != "ip" or not re.match(r"\.[0-9]", text[s.end:s.end + 2])]
    parts, end = [], 0
    for span in sorted([*settled, *(s for s in found if s.kind == "national_id")], key=lambda s: s.start):
        if span.end > end:
            start = max(span.start, end)
            parts += [text[end:start], "\0" * (span.end - start)]
            end = span.end
    found += [Span("phone", *place) for place in numbers("".join([*parts, text[end:]]))]
    for span in found:
        yield span, *votes_and_features(span.kind, text[span.start:span.end],
                                        text[max(0, span.start - CONTEXT_CHARS):span.start])


def votes_and_features(kind: str, span: str, before: str) -> tuple[tuple[int, ...], tuple[int, ...]]:
    """What the pattern, gazetteer and context labelers say, and what the classifier sees."""
    digits = re.sub("[^0-9]", "", span)
    announced, otherwise = bool(ANNOUNCE.search(before)), bool(OTHERWISE.search(before))
    if kind == "phone":
        dated, national = bool(DATE.search(span)), span.startswith(("(", "0"))
        usual = national or bool(LAID_OUT.fullmatch(span))
        form = int(9 <= len(digits) <= 12 and len(set(digits)) > 2 and usual and not dated)
        known = 0 if dated or not usual else 1 if national else -1
    elif kind == "national_id":
        form = int(digits[:3] not in ("000", "666") and digits[0] != "9" and digits[3:5] != "00" and digits[5:] != "0000")
        known = -1
    elif kind == "email":
        form, known = 1, int(re.split(r"\W+", span)[-1].lower() in ADDRESS_ENDS)
    else:
        form, known = int(span.count(" ") == 2), 1 if NAMES & set(re.split(r"[\s.]+", span)) else -1
    context = 1 if announced else 0 if otherwise else -1
    features = (form, int(known == 1), int(announced), int(otherwise), int(len(span) > 12), int("-" in span),
                int(before[-1:] in ("", " ", "\n")), int(before.rstrip()[-1:] in (":", ",")))
    return (form, known, context), features


class Classifier(NamedTuple):
    """Logistic weights by kind: a constant, then one for each feature."""

    weights: dict[str, tuple[float, ...]]

    def probability(self, kind: str, features: tuple[int, ...]) -> float:
        constant, *rest = self.weights.get(kind, (-np.inf,))
        return float(1 / (1 + np.exp(-(constant + np.dot(rest, features[:len(rest)])))))


def reliabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = EM_ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Chance that each vote pattern is a true span, and that each labeler is right when it votes.

    Labelers err independently given the truth.  They start out right in seven
    cases of ten, which settles which of the two classes is the true one.
    Before any vote, a candidate is as likely true as not.
    """
    right = np.full((2, votes.shape[1]), 0.7)
    for _ in range(rounds):
        chance = np.stack([
            np.where(votes < 0, 0, np.log(np.where(votes == truth, right[truth], 1 - right[truth]))).sum(1)
            for truth in (0, 1)])
        true = 1 / (1 + np.exp(np.clip(chance[0] - chance[1], -500, 500)))
        for truth, weight in ((0, counts * (1 - true)), (1, counts * true)):
            voted = weight @ (votes >= 0)
            right[truth] = np.clip((weight @ (votes == truth) + 7) / (voted + 10), 0.05, 0.99)
    return true, right


def fit_logistic(features: np.ndarray, target: np.ndarray, counts: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Ridge-regularised logistic regression on probabilities, by Newton steps."""
    x = np.column_stack([np.ones(len(features)), features])
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (counts * (target - p)) - w
        w += np.linalg.solve((x * (counts * p * (1 - p))[:, None]).T @ x + np.eye(len(w)), slope)
    return w


def train(docs: DataFrame, text: str = "text") -> Classifier:
    """A classifier of loose candidates from the labelers' votes over all of ``docs``."""
    def make():
        def measure(value: str | None) -> tuple:
            value = value or ""
            return [f"{span.kind} {' '.join(map(str, votes))} {' '.join(map(str, features))}"
                    for span, votes, features in candidates(value, certain(value))],
        return each(measure)

    seen = with_measures(docs, "seen", {"patterns": "array<string>"}, make, [], text)
    counted = seen.select(F.explode("seen.patterns").alias("pattern")).groupBy("pattern").count().collect()
    weights = {}
    for kind in sorted({row.pattern.split()[0] for row in counted}):
        rows = [(list(map(int, row.pattern.split()[1:])), row["count"]) for row in counted if row.pattern.split()[0] == kind]
        table, counts = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], float)
        true, _ = reliabilities(table[:, :3], counts)
        weights[kind] = tuple(fit_logistic(table[:, 3:], true, counts).tolist())
    return Classifier(weights)


def joined(spans: list[Span]) -> str:
    """Spans as text, by kind in the order of the lists above, then by position."""
    order = {kind: i for i, kind in enumerate(KINDS + MORE_KINDS)}
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in sorted(spans, key=lambda s: (order[s.kind], s.start)))


def masked(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in brackets; overlapping spans share one."""
    parts, end = [], 0
    for span in sorted(spans, key=lambda s: (s.start, -s.end)):
        if span.start >= end:
            parts += [text[end:span.start], f"[{span.kind.upper()}]"]
        end = max(end, span.end)
    return "".join([*parts, text[end:]])


FIELDS = {**{f"n_{kind}": "long" for kind in KINDS}, "base_sha256": "string", "spans": "string"}


def with_personal_data(docs: DataFrame, into: str, carry: list[str], mask: bool = False,
                       text: str = "text") -> DataFrame:
    """Columns ``carry`` and a struct ``into``: counts, digest and list of spans, and with ``mask`` the cleaned text."""
    classifier = train(docs, text)

    def make() -> Callable:
        def measure(value: str | None) -> tuple:
            found = certain(value or "")
            more = [span for span, _, features in candidates(value or "", found)
                    if classifier.probability(span.kind, features) > REPORT_ABOVE]
            counts = [sum(span.kind == kind for span in found) for kind in KINDS]
            digest = hashlib.sha256(joined(found).encode()).hexdigest()
            out = (*counts, digest, joined(found + more))
            return (*out, None if value is None else masked(value, found + more)) if mask else out
        return each(measure)

    return with_measures(docs, into, FIELDS | ({"masked": "string"} if mask else {}), make, carry, text)


def mask_personal_data(docs: DataFrame, text: str = "text", length: str = "n_chars") -> DataFrame:
    """The rows of ``docs`` with personal data masked; a column ``length`` gets the new text's length."""
    found = free_name(docs, "personal_data")
    new = with_personal_data(docs, found, [c for c in docs.columns if c != text], mask=True, text=text)
    clean = F.col(found)["masked"]
    changed = {text: clean} | ({length: F.length(clean).cast(docs.schema[length].dataType)} if length in docs.columns else {})
    return new.withColumns(changed).select(*docs.columns)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of the well-formed spans, and all spans."""
    return with_personal_data(read(spark, data_dir, "documents"), "found", ["doc_id"]).select("doc_id", "found.*")
