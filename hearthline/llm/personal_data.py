"""Detect and mask PII (email addresses, IP addresses, card numbers and phone numbers), even when obfuscated."""

import re
import string
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, make_valid_utf8

from hearthline.llm.deobfuscation import PREFILTER_PATTERN, DeobfuscatedText
from hearthline.llm.expressions import TEXT_EXPR

PII_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_RE = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP_RE = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD_RE = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SEQUENTIAL_DIGITS = "01234567890 09876543210"

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "stop": pa.int32(),
            "disguised": pa.bool_(),
        }
    )
)

Span = tuple[str, int, int]


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Add ``personal_spans``, an array of (kind, start, stop, disguised) sorted by kind and then position.

    Offsets are in code points of the source text, stop exclusive. Plain-text matches are always included,
    along with any additional matches found after deobfuscation. A null or empty text has no spans. Rows are
    processed independently, so duplicate rows and null ids need no special handling. An existing column of the
    same name is replaced.
    """

    @arrow_udf("array<struct<kind: string, start: int, stop: int, disguised: boolean>>")
    def detect_pii(texts: pa.Array) -> pa.Array:
        candidate_mask = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
        return pa.array(
            [
                find_all_spans(text.as_py()) if is_candidate else []
                for text, is_candidate in zip(texts, candidate_mask)
            ],
            _SPANS_TYPE,
        )

    return documents.withColumn("personal_spans", detect_pii(expr(TEXT_EXPR)))


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """Run ``find_personal_data`` and replace each span in ``text`` with a placeholder such as ``[email]``.

    Overlapping spans are merged into one placeholder, and a null text stays null.
    """

    @arrow_udf("string")
    def mask_pii(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_mask_spans, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    return find_personal_data(documents).withColumn(
        "text", mask_pii(make_valid_utf8("text"), "personal_spans")
    )


def find_plain_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each PII kind in turn, skipping those that fail validation."""
    yield from _find_emails(text)
    for match in _IP_RE.finditer(text):
        if all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")):
            yield "ip", *match.span()
    for match in _CARD_RE.finditer(text):
        if 16 <= len(digits := _extract_digits(match[0])) <= 19 and _passes_luhn(
            digits
        ):
            yield "card", *match.span()
    for match in _PHONE_RE.finditer(text):
        if 8 <= len(_extract_digits(match[0])) <= 15:
            yield "phone", *match.span()


def find_all_spans(source: str) -> list[tuple[str, int, int, bool]]:
    """Return the plain spans, plus any obfuscated spans not fully covered by plain spans of the same kind."""
    spans = [(*span, False) for span in find_plain_spans(source)]
    normalized = DeobfuscatedText(source)
    if normalized.text != source:
        covered_offsets = {
            (kind, offset)
            for kind, start, stop, _ in spans
            for offset in range(start, stop)
        }
        for kind, start, stop in _find_obfuscated_spans(source, normalized):
            if any(
                (kind, offset) not in covered_offsets for offset in range(start, stop)
            ):
                spans.append((kind, start, stop, True))
    return sorted(spans, key=lambda span: (PII_KINDS.index(span[0]), span[1:]))


def _find_obfuscated_spans(source: str, normalized: DeobfuscatedText) -> Iterator[Span]:
    """Yield PII matches in the normalized text, mapped back to source offsets.

    An email address must have an alphabetic top-level domain, since deobfuscation can join unrelated words.
    Conversely, a phone-length number needs no country code if most of its digits were obfuscated.
    """
    for kind, start, stop in find_plain_spans(normalized.text):
        if kind != "email" or normalized.text[start:stop].rpartition(".")[2].isalpha():
            yield kind, *normalized.source_span(start, stop)
    text_without_phones = _PHONE_RE.sub(
        lambda phone: "+" * len(phone[0]), normalized.text
    )
    for match in _CARD_RE.finditer(text_without_phones):
        if (
            10 <= len(digits := _extract_digits(match[0])) <= 15
            and digits not in _SEQUENTIAL_DIGITS
        ):
            start, stop = normalized.source_span(*match.span())
            if 2 * len(_extract_digits(source[start:stop])) < len(digits):
                yield "phone", start, stop


def _mask_spans(text: str | None, spans: list[dict]) -> str | None:
    parts, position = [], 0
    for span in sorted(spans, key=lambda span: span["start"]):
        if span["start"] >= position:
            parts += [text[position : span["start"]], f"[{span['kind']}]"]
        position = max(position, span["stop"])
    return "".join([*parts, text[position:]]) if spans else text


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain, then scan backwards for the local part, to keep linear time on long runs of letters."""
    min_start = 0
    for match in _DOMAIN_RE.finditer(text):
        start = min_start + len(
            text[min_start : match.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < match.start():
            yield "email", start, match.end()
            min_start = match.end()
        else:
            min_start = match.start() + 1


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _passes_luhn(digits: str) -> bool:
    digit_sums = (
        sum(divmod(int(digit) * (1 + index % 2), 10))
        for index, digit in enumerate(reversed(digits))
    )
    return sum(digit_sums) % 10 == 0
