"""Personal data in texts: pattern matches, and further mentions found from them.

Four kinds are matched by pattern: ``email``, ``ip``, ``card`` and ``phone``. A text often
repeats such data in a form the patterns miss: the name part of an address without its
domain, a phone number without its country sign, a card number cut short. A skip-chain
conditional random field over the text's tokens finds these as kind ``mention``: tokens
that equal or resemble a match share a potential with it over any distance, and loopy
message passing settles one consistent labelling of the document.
"""

from __future__ import annotations

import math
import os
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopkeep.session import ship_package

KINDS = ("email", "ip", "card", "phone", "mention")


class Span(NamedTuple):
    """A match in code points, end exclusive."""
    start: int
    end: int
    kind: str


DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The second branch steps over a whole run of digits, so a long run is read only once.
ADDRESS = re.compile(r"([0-9]++(?:\.[0-9]++){3})|[0-9]++")
DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])+")
PLUS_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOCAL_RUN = re.compile(r"[A-Za-z0-9._%+-]")


def emails(text: str) -> Iterator[Span]:
    """Leftmost matches of ``[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\\.[A-Za-z0-9-]+)+``. Looking
    back from each ``@`` keeps long runs without one cheap."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and LOCAL_RUN.match(text, start - 1):
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            yield Span(start, found.end(), "email")
        free = found.end() if found else at + 1
        at = text.find("@", free)


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """All matches of the four patterns that hold up: ip parts at most 255, cards of 12 to 19
    digits with a valid check digit, phones of 9 to 15 digits. Sorted by start, then kind."""
    spans = list(emails(text))
    for m in ADDRESS.finditer(text):
        if m.group(1) and all(
                len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m.group(1).split(".")):
            spans.append(Span(m.start(), m.end(), "ip"))
    for m in DIGIT_GROUPS.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(Span(m.start(), m.end(), "card"))
    if "+" in text:
        for m in PLUS_NUMBER.finditer(text):
            if 9 <= sum(c.isdigit() for c in m.group()) <= 15:
                spans.append(Span(m.start(), m.end(), "phone"))
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind)))


# Log-potentials of the field. A token starts out as ordinary text; a match is certain; a
# token that resembles the core of a match (the name part, or the digits) is pulled towards it, the
# more so the more characters they share, and equal tokens are pulled towards each other. A name
# of three letters is just enough by itself.
ORDINARY = -3.0
CERTAIN = 12.0
SAME_CORE = 5.0
SHARED_CHARS = 3.0
SAME_TOKEN = 2.0
NEIGHBOUR = 0.3
SWEEPS = 20
INDEXED_DIGITS = 6
NUMBER = re.compile(r"[0-9](?:[ ().-]{0,2}[0-9]){5,}")
NAME = re.compile(r"[A-Za-z0-9._%+-]*[A-Za-z0-9]")
NOT_NAME = re.compile("[^a-z0-9]+")
NOT_LETTERS = re.compile("[^a-z]+")


def core(text: str, span: Span) -> str:
    """What identifies a match when it is written another way."""
    found = text[span.start:span.end]
    if span.kind == "email":
        return found.partition("@")[0].lower()
    return re.sub("[^0-9]", "", found)


def resemblance(shared: int, length: int) -> float:
    """The potential between a token and a core of which ``shared`` of ``length`` characters agree."""
    return SAME_CORE * (1 - math.exp(-shared / SHARED_CHARS)) * (shared / length) ** 2


def number_pull(digits: str, key: str) -> float:
    """The potential between two numbers. A number may be cut short or lack its first digits, and a
    zero may stand for the country sign."""
    digits = digits.lstrip("0") or digits
    if digits in key or key in digits:
        return resemblance(min(len(digits), len(key)), min(len(digits), len(key)))
    shared = len(os.path.commonprefix([digits[::-1], key[::-1]]))
    return resemblance(shared, min(len(digits), len(key)))


def linked_mentions(text: str, base: list[Span]) -> list[Span]:
    """Spans of kind ``mention``: tokens outside ``base`` that the field labels as the same
    data as a match in this text. Only tokens that share a core can leave the ordinary label,
    so the field holds these and the matches; all other tokens are ordinary and send nothing.
    """
    cores = defaultdict(list)
    for i, span in enumerate(base):
        cores[core(text, span)].append(i)
    if not cores:
        return []
    names = {k for k in cores if not k.isdigit()}
    numbers = {k for k in cores if k.isdigit()}
    letters = {only: k for k in names if (only := NOT_LETTERS.sub("", k))}
    ends = defaultdict(set)
    for k in numbers:
        ends[k[:INDEXED_DIGITS]].add(k)
        ends[k[-INDEXED_DIGITS:]].add(k)
    starts = [s.start for s in base]
    reach = list(accumulate((s.end for s in base), max))
    tokens: list[tuple[Span, str, float]] = []

    def free(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return before == 0 or reach[before - 1] <= start

    if names:
        for m in NAME.finditer(text):
            word = m.group().lower()
            only = NOT_LETTERS.sub("", word)
            key = word if word in names else letters.get(only)
            if key and free(m.start(), m.end()):
                shared = len(word) if word == key else len(only)
                longest = max(shared, *(len(NOT_NAME.sub("", name)) for name in (word, key)))
                tokens.append((Span(m.start(), m.end(), "mention"), key, resemblance(shared, longest)))
    if numbers:
        for m in NUMBER.finditer(text):
            digits = re.sub("[^0-9]", "", m.group())
            short = digits.lstrip("0")
            near = ends.get(short[:INDEXED_DIGITS], set()) | ends.get(digits[-INDEXED_DIGITS:], set())
            if digits in numbers:
                near = {digits}
            if near and free(m.start(), m.end()):
                weight, key = max((number_pull(digits, k), k) for k in near)
                tokens.append((Span(m.start(), m.end(), "mention"), key, weight))
    if not tokens:
        return []

    # Nodes: one for each group of matches with the same core, then the tokens. Edges: each
    # token to its group, and a chain through equal or neighbouring tokens.
    groups = {key: i for i, key in enumerate(cores)}
    bias = [CERTAIN] * len(groups) + [ORDINARY] * len(tokens)
    edges = []
    last_equal: dict[str, int] = {}
    for i, (span, key, pull) in enumerate(tokens, len(groups)):
        edges.append((groups[key], i, pull))
        if key in last_equal:
            edges.append((last_equal[key], i, SAME_TOKEN))
        last_equal[key] = i
        if i > len(groups) and span.start - tokens[i - 1 - len(groups)][0].end < 2:
            edges.append((i - 1, i, NEIGHBOUR))
    belief = settle(bias, edges)
    return [span for (span, _, _), b in zip(tokens, belief[len(groups):]) if b > 0]


def settle(bias: list[float], edges: list[tuple[int, int, float]]) -> list[float]:
    """Log-odds of the label "personal" at each node after loopy sum-product passing. An edge
    rewards equal labels at its ends by its weight."""
    message = {(a, b): 0.0 for a, b, _ in edges} | {(b, a): 0.0 for a, b, _ in edges}
    belief = list(bias)
    for _ in range(SWEEPS):
        change = 0.0
        for x, y, weight in edges:
            for a, b in ((x, y), (y, x)):
                inner = math.tanh((belief[a] - message[b, a]) / 2) * math.tanh(weight / 2)
                new = 2 * math.atanh(max(-1 + 1e-12, min(1 - 1e-12, inner)))
                belief[b] += new - message[a, b]
                change = max(change, abs(new - message[a, b]))
                message[a, b] = new
        if change < 1e-3:
            break
    return belief


def joined(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): the count of pattern matches of each kind,
    ``base`` (the pattern matches) and ``spans`` (those and the mentions), both written as
    ``kind:start:end`` joined by commas, in code points, by start.

    Texts are searched whole. A NULL or empty text has no spans; repeated rows each get a row;
    a NULL id is kept; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    out = pa.schema([("doc_id", pa.int64()), *[(f"n_{k}", pa.int64()) for k in KINDS[:4]],
                     ("base", pa.string()), ("spans", pa.string())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, value in zip(batch["doc_id"].to_pylist(), batch["text"]):
                text = value.as_py()
                base = pattern_spans(text)
                found = sorted(base + linked_mentions(text, base), key=lambda s: (s.start, KINDS.index(s.kind)))
                kinds = [s.kind for s in base]
                rows.append({"doc_id": doc_id, **{f"n_{k}": kinds.count(k) for k in KINDS[:4]},
                             "base": joined(base), "spans": joined(found)})
            yield pa.RecordBatch.from_pylist(rows, out)

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    return texts.mapInArrow(search, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, "
                                    "base string, spans string")
