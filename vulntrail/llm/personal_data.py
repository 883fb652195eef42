"""Spans of personal data: fixed patterns, and further spans on which weak labelers agree.

E-mail addresses, IP addresses, card numbers and phone numbers are found by their patterns. Other
words with digits in them, such as account numbers or access tokens, have no pattern that is sure.
Three labelers vote on each: one looks at its form, one for cue words before it, one at the
characters around it. Expectation-maximisation over the votes of the whole corpus estimates how
reliable each labeler is and how likely each span is personal; a logistic classifier trained on
these probabilities then decides from the span's own features as well.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("email", "ip", "card", "phone", "number", "secret")
BASE_KINDS = KINDS[:4]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)

_WITH_DIGIT = re.compile(r"[0-9]\S*+")
_AROUND = "\"'`.,;:()[]{}<>#*$%&|!?="
_CUES = frozenset("account api auth bearer card credential customer iban id key konto login passport passwd password phone pin pwd secret serial session ssn tax tel token user".split())
_OTHER_CUES = frozenset("article chapter figure line page no number page release section seite step table version vol volume year".split())
_WORDS_BEFORE = 40  # characters before a span in which cue words count


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    values = [ord(d) - 48 for d in reversed(digits)]
    return (sum(values[::2]) + sum(_DOUBLED[d] for d in values[1::2])) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """E-mail addresses, IP addresses, card and phone numbers, by start and then kind."""
    spans, at, end = [], text.find("@"), 0
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            spans.append(Span("email", start, end))
        at = text.find("@", max(at + 1, end))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or "0") <= 255 for part in m[0].split(".")):
            spans.append(Span("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(Span("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            spans.append(Span("phone", *m.span()))
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind)))


def _votes(text: str, start: int, end: int, digits: int) -> str:
    """What the three labelers say of a span: ``+`` personal, ``-`` not, ``0`` nothing."""
    size = end - start
    form = "+" if digits >= 9 or (size >= 20 and digits >= 4) else "-" if digits <= 4 and size <= 8 else "0"
    before = re.split(r"[^a-z]+", text[max(0, start - _WORDS_BEFORE) : start].lower())[-4:]
    cues = "+" if _CUES.intersection(before) else "-" if _OTHER_CUES.intersection(before) else "0"
    left, right = text[max(0, start - 2) : start], text[end : end + 1]
    context = "+" if left[-1:] in ('"', "'", "=", ":") and left else "-" if right in ("%", "/", "°") or left[-1:] in ("/", "#", "$") else "0"
    return form + cues + context


def candidate_spans(text: str, taken: list[Span]) -> list[tuple[Span, str]]:
    """Words with digits outside the spans ``taken``, each with its votes and features as a short signature."""
    found, at, past = [], 0, 0
    for m in _WITH_DIGIT.finditer(text):
        start, end = m.span()
        while start > past and not text[start - 1].isspace():
            start -= 1
        past = end
        while start < end and text[start] in _AROUND:
            start += 1
        while end > start and text[end - 1] in _AROUND:
            end -= 1
        while at < len(taken) and taken[at].end <= start:
            at += 1
        if start == end or (at < len(taken) and taken[at].start < end):
            continue
        digits = len(_NOT_DIGIT.sub("", text[start:end]))
        kind = "number" if 5 * digits >= 4 * (end - start) else "secret"
        size = min(5, (end - start).bit_length() - 1)
        found.append((Span(kind, start, end), f"{_votes(text, start, end, digits)}{kind[0]}{size}{4 * digits // (end - start)}"))
    return found


def reliable_signatures(counts: dict[str, int], rounds: int = 50) -> list[str]:
    """The signatures whose spans are personal, from how often each occurs in the corpus.

    There are at most a few thousand signatures, whatever the corpus.
    """
    if not counts:
        return []
    names = sorted(counts)
    weight = np.array([counts[n] for n in names], dtype=float)
    votes = np.array([["-0+".index(v) for v in n[:3]] for n in names])
    personal = 1 / (1 + np.exp(-1.5 * (votes - 1).sum(axis=1)))
    for _ in range(rounds):
        odds = np.log((weight @ personal + 1) / (weight @ (1 - personal) + 1)) * np.ones(len(names))
        for labeler in range(3):
            said = votes[:, labeler]
            yes = np.bincount(said, weight * personal, 3) + (0.5, 1, 2)
            no = np.bincount(said, weight * (1 - personal), 3) + (2, 1, 0.5)
            odds += np.log(yes / yes.sum())[said] - np.log(no / no.sum())[said]
        personal = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    parts = [[f"{i}{c}" for i, c in enumerate(n)] for n in names]
    columns = {c: i for i, c in enumerate(sorted({c for p in parts for c in p}))}
    x = np.zeros((len(names), len(columns)))
    for row, p in enumerate(parts):
        x[row, [columns[c] for c in p]] = 1
    w = np.zeros(len(columns))
    v = np.log1p(weight)
    for _ in range(30):  # Newton steps of a logistic regression on the probabilities
        p = 1 / (1 + np.exp(-x @ w))
        w += np.linalg.solve((x.T * (v * p * (1 - p))) @ x + 0.1 * np.eye(len(w)), x.T @ (v * (personal - p)) - 0.1 * w)
    return [n for n, odds in zip(names, x @ w) if odds > 0]


@F.pandas_udf(T.ArrayType(T.StringType()))
def _signatures(texts: pd.Series) -> pd.Series:
    return pd.Series([[s for _, s in candidate_spans(t, pattern_spans(t))] for t in texts.fillna("")], dtype=object)


def fit_signatures(docs: DataFrame) -> list[str]:
    """Estimate the labelers' reliability over all documents; the signatures to accept."""
    found = docs.select(F.explode(_signatures("text")).alias("signature")).groupBy("signature").count()
    return reliable_signatures({r["signature"]: r["count"] for r in found.collect()})


def all_spans(text: str, accepted: frozenset[str]) -> list[Span]:
    """The pattern spans and the accepted further ones, by start and then kind."""
    base = pattern_spans(text)
    more = [span for span, signature in candidate_spans(text, base) if signature in accepted]
    return sorted(base + more, key=lambda s: (s.start, KINDS.index(s.kind))) if more else base


def spans_column(accepted: list[str]):
    """Column function from a text to its spans: ``kind, start, end`` in code points, the end excluded. Null has none."""
    chosen = frozenset(accepted)
    span = T.StructType().add("kind", T.StringType()).add("start", T.IntegerType()).add("end", T.IntegerType())

    @F.pandas_udf(T.ArrayType(span))
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[s._asdict() for s in all_spans(t, chosen)] for t in texts.fillna("")], dtype=object)

    return spans


def redact(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind in brackets; spans that overlap become one."""
    out, past = [], 0
    for kind, start, end in spans:
        if start >= past:
            out += [text[past:start], f"[{kind.upper()}]"]
        past = max(past, end)
    return "".join([*out, text[past:]])


def redacted_column(accepted: list[str]):
    """Column function from a text to the text without personal data. Null stays null."""
    chosen = frozenset(accepted)

    @F.pandas_udf(T.StringType())
    def redacted(texts: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else redact(t, all_spans(t, chosen)) for t in texts], dtype=object)

    return redacted


def joined_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
