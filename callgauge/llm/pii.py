"""Detection and redaction of personally identifiable information (PII).

For each PII type, a regex finds candidate spans, a validator checks their checksum or range, and
context words raise or lower the score. Types with a distinctive format have a base score high
enough to meet the default threshold in any context. Types that resemble ordinary numbers need a
positive context word to meet it. Every pattern runs in time linear in the length of the text.
"""

import ipaddress
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, make_valid_utf8, size, when

from callgauge.llm.batches import make_row_udf
from callgauge.llm.rows import pack_rows, unpack_rows

MIN_SCORE = 0.5

_CONTEXT_CHARS = 40
_POSITIVE_CONTEXT_BONUS = 0.3
_NEGATIVE_CONTEXT_PENALTY = 0.25
# Context words suggesting that a nearby number identifies an object rather than a person.
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "build invoice isbn order part serial sku ticket tracking version".split()
)
_WORD_PATTERN = re.compile(r"(?<![^\W\d_])[^\W\d_]+")
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, score: double>>"


class Span(NamedTuple):
    """A PII match from code point `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int
    score: float


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in the text."""
    return re.sub("[^0-9]", "", text)


def passes_luhn(text: str) -> bool:
    """Return whether the text has 12 to 19 digits that pass the Luhn check for payment cards."""
    digits = extract_digits(text)
    weighted = (int(digit) << (i % 2) for i, digit in enumerate(reversed(digits)))
    return 12 <= len(digits) <= 19 and sum(n // 10 + n % 10 for n in weighted) % 10 == 0


def passes_mod_97(text: str) -> bool:
    """Return whether the text has a valid IBAN length and check digits."""
    compact = text.replace(" ", "")
    number = "".join(str(int(char, 36)) for char in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def passes_mod_11(text: str) -> bool:
    """Validate a Brazilian CPF: eleven digits, not all identical, with correct check digits."""
    digits = [int(digit) for digit in extract_digits(text)]
    sums = (
        sum(d * (end + 1 - i) for i, d in enumerate(digits[:end])) for end in (9, 10)
    )
    return (
        len(set(digits)) > 1 and [10 * total % 11 % 10 for total in sums] == digits[9:]
    )


def _has_valid_octets(text: str) -> bool:
    octets = (octet.lstrip("0").zfill(3) for octet in text.split("."))
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def _is_ipv6(text: str) -> bool:
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return len(extract_digits(text)) > 3


def _is_issuable_ssn(text: str) -> bool:
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one PII type.

    `pattern` finds leftmost, non-overlapping candidates. Texts are prefiltered on the characters
    in `needs` and on the cheap `trigger` regex. A match that fails the `confirm` validator is
    dropped, unless `trim` is set and removing trailing space-separated groups makes it valid.
    `run` is a character class whose entire run is consumed at the start of a match, so a failed
    run does not have to be retried from each of its characters.
    """

    kind: str
    pattern: str
    confirm: Callable[[str], bool]
    score: float
    cues: str
    needs: str = "0123456789"
    trigger: str = "[0-9]"
    run: str = ""
    trim: bool = False

    def find(self, text: str) -> Iterator[Span]:
        """Yield the validated spans with their scores."""
        for match in self._propose(text):
            candidate = match[0]
            while candidate and not self.confirm(candidate):
                candidate = candidate.rpartition(" ")[0] if self.trim else ""
            if candidate:
                start = match.start()
                end = match.start() + len(candidate)
                yield Span(self.kind, start, end, self._score(text, start, end))

    def _propose(self, text: str) -> Iterator[re.Match]:
        base_regex = re.compile(self.pattern)
        search_regex = (
            re.compile(f"(?<!{self.run}){self.pattern}") if self.run else base_regex
        )
        end = 0
        while match := base_regex.match(text, end) or search_regex.search(text, end):
            end = match.end()
            yield match

    def _score(self, text: str, start: int, end: int) -> float:
        words_before = _WORD_PATTERN.findall(
            text, max(start - _CONTEXT_CHARS, 0), start
        )
        context = {
            word.lower()
            for word in words_before
            + _WORD_PATTERN.findall(text, end, end + _CONTEXT_CHARS)
        }
        bonus = _POSITIVE_CONTEXT_BONUS * bool(context.intersection(self.cues.split()))
        return round(
            min(
                self.score
                + bonus
                - _NEGATIVE_CONTEXT_PENALTY * bool(context & _NEGATIVE_CONTEXT_WORDS),
                1.0,
            ),
            2,
        )


RECOGNIZERS = (
    Recognizer(
        kind="email",
        pattern=r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+",
        confirm=bool,
        score=0.9,
        cues="contact email mail mailto write",
        needs="@",
        trigger="@",
        run="[A-Za-z0-9._%+-]",
    ),
    Recognizer(
        kind="ip",
        pattern=r"[0-9]++(?:\.[0-9]++){3}",
        confirm=_has_valid_octets,
        score=0.75,
        cues="address client host ip login",
        trigger=r"\.[0-9]",
        run="[0-9]",
    ),
    Recognizer(
        kind="card",
        pattern=r"[0-9](?:[ -]?[0-9])+",
        confirm=passes_luhn,
        score=0.8,
        cues="amex card credit debit expires mastercard visa",
    ),
    Recognizer(
        kind="phone",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        confirm=lambda text: 9 <= len(extract_digits(text)) <= 15,
        score=0.75,
        cues="call fax mobile phone tel telephone",
        trigger=r"\+[0-9]",
    ),
    Recognizer(
        kind="iban",
        pattern=r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        confirm=passes_mod_97,
        score=0.8,
        cues="account bank iban transfer",
        trigger="[A-Z][0-9]",
        trim=True,
    ),
    Recognizer(
        kind="cpf",
        pattern=r"\b[0-9]{3}\.?[0-9]{3}\.?[0-9]{3}-?[0-9]{2}\b",
        confirm=passes_mod_11,
        score=0.45,
        cues="contribuinte cpf documento tax taxpayer",
    ),
    Recognizer(
        kind="ssn",
        pattern=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        confirm=_is_issuable_ssn,
        score=0.5,
        cues="security social ssn",
        trigger="-[0-9]",
    ),
    Recognizer(
        kind="local_phone",
        pattern=r"(?<![\w+])(?<![0-9][ .-])(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])"
        r"[0-9]{3,5}[ .-][0-9]{4}\b",
        confirm=lambda text: 9 <= len(extract_digits(text)) <= 12,
        score=0.3,
        cues="call fax mobile phone tel telephone",
        trigger="[0-9][ .-][0-9]",
    ),
    Recognizer(
        kind="ipv6",
        pattern=r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        confirm=_is_ipv6,
        score=0.6,
        cues="address client host ip ipv login",
        trigger=":[0-9A-Fa-f]",
    ),
)


def find_personal_data(
    docs: DataFrame,
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Add `spans`: the `kind`, `start`, `end` and `score` of every PII match in the full text.

    Spans are sorted by start, with ties in the order of `recognizers`. Spans of different types
    may overlap. Null or empty text has no spans.
    """
    return unpack_rows(
        pack_rows(docs, spans=_detect_spans(min_score, recognizers)), "spans"
    )


def redact_personal_data(
    docs: DataFrame,
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Replace each PII match in `text` with a placeholder such as `[EMAIL]`, preserving nulls.

    Overlapping matches are merged and use the placeholder of the first match.
    """
    packed = pack_rows(
        docs, text=make_valid_utf8("text"), spans=_detect_spans(min_score, recognizers)
    )
    redacted = make_row_udf(_redact, "string")(
        when(size("spans") > 0, col("text")), "spans"
    )
    return unpack_rows(packed, text=coalesce(redacted, "text"))


def _detect_spans(min_score: float, recognizers: Sequence[Recognizer]) -> Column:
    """Build the spans column, sending only texts that could contain PII to the Python UDF."""
    text = make_valid_utf8("text")
    prefilter_chars = sorted(
        {char for recognizer in recognizers for char in recognizer.needs}
    )
    prefilter_pattern = (
        "[" + "".join(rf"\x{{{ord(char):X}}}" for char in prefilter_chars) + "]"
    )
    scan_udf = make_row_udf(
        partial(_scan_text, min_score=min_score, recognizers=recognizers), _SPANS_SCHEMA
    )
    return scan_udf(when(text.rlike(prefilter_pattern), text))


def _scan_text(
    text: str | None, min_score: float, recognizers: Sequence[Recognizer]
) -> list[Span]:
    triggered = (
        recognizer
        for recognizer in recognizers
        if text and re.search(recognizer.trigger, text)
    )
    spans = (span for recognizer in triggered for span in recognizer.find(text))
    return sorted(
        (span for span in spans if span.score >= min_score), key=lambda span: span.start
    )


def _redact(text: str | None, spans: list[dict]) -> str | None:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return text and "".join(parts) + text[cursor:]
