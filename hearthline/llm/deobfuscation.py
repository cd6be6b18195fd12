"""Transducers that deobfuscate addresses and numbers while tracking character offsets in the source text."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from typing import NamedTuple

# Maps Cyrillic and Greek letters, and other symbols, to their ASCII lookalikes.
HOMOGLYPHS = str.maketrans(
    "аеорсухіјѕԁһԛԝӏАВЕКМНОРСТХІЈЅЗ" "αοινρυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ" "ɑɡ。·∙․−",
    "aeopcyxijsdhqwlABEKMHOPCTXIJS3" "aoivpuABEZHIKMNOPTYX" "ag....-",
)
LETTER_TO_DIGIT = str.maketrans("OoIl", "0011")

# The names of the digits 0 to 9 in English, German, French and Spanish.
DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
WORD_TO_DIGIT = {
    name: str(digit)
    for names in DIGIT_NAMES
    for digit, name in enumerate(names.split())
} | {"oh": "0"}
DIGIT_MULTIPLIERS = {"double": 2, "triple": 3}
# Common words that are only treated as digits when adjacent to another spelled-out digit.
AMBIGUOUS_DIGITS = ("un", "oh")

# Domains that usually indicate an email address rather than a website.
MAIL_PROVIDERS = (
    "aol",
    "gmail",
    "gmx",
    "hotmail",
    "icloud",
    "outlook",
    "protonmail",
    "yahoo",
)

_NON_LATIN_PATTERN = "[^\x00-\x7f\xc0-\u024f]"
_SPELLED_DIGIT_PATTERN = (
    rf"(?:(?:{'|'.join(DIGIT_MULTIPLIERS)})[ -])?(?:{'|'.join(WORD_TO_DIGIT)})\b"
)
_DOMAIN_LABEL_PATTERN = "[A-Za-z0-9-]{1,63}"
_LOCAL_PART_SUFFIX_PATTERN = r"(?:[._]\w{1,32}|[a-z][0-9]{1,8})"
_PLAIN_DOMAIN_PATTERN = (
    rf"(?:{_DOMAIN_LABEL_PATTERN}\.){{1,8}}[A-Za-z]{{2,24}}\b(?![\w.%+-]{{0,64}}@)"
)


def _obfuscated_symbol_pattern(word: str, symbol: str) -> str:
    """Build a regex that matches the word or symbol in any brackets, or the word between underscores or hyphens."""
    return rf" {{0,3}}[\[({{<] ?(?:{word}|{symbol}) ?[\])}}>] {{0,3}}| ?_{word}_ ?| -{word}- "


_DOT_PATTERN = (
    rf"(?i:{_obfuscated_symbol_pattern('dot', '[.]')}| dot |-dot-)|&#46;| \. "
)
_AT_PATTERN = rf"(?i:{_obfuscated_symbol_pattern('at', '@')})|&#64;|%40| @ "

# Text that does not match contains no identifiers, plain or obfuscated. The syntax is valid in both Python and RE2.
PREFILTER_PATTERN = (
    rf"[0-9@]|{_NON_LATIN_PATTERN}|(?i:[\[({{<_-] ?at ?[\])}}>_-]|[^a-z]dot[^a-z]| at [a-z-]+(?:\.[a-z]|[ \[({{<]+\.)"
    rf"|\b(?:{'|'.join(name for name in WORD_TO_DIGIT if name not in AMBIGUOUS_DIGITS)})\b)"
)


class Edit(NamedTuple):
    """Maps the output span ``start:stop`` to the input span ``source_start:source_stop`` that it replaced."""

    start: int
    stop: int
    source_start: int
    source_stop: int


class Transducer(NamedTuple):
    """Replaces every match of ``pattern`` with the result of calling ``rewrite`` on the matched text."""

    pattern: re.Pattern
    rewrite: Callable[[str], str]

    def apply(self, text: str) -> tuple[str, list[Edit]]:
        edits = []

        def replace(match: re.Match) -> str:
            replacement = self.rewrite(match[0])
            if len(replacement) != len(match[0]):
                start = match.start() + (
                    edits[-1].stop - edits[-1].source_stop if edits else 0
                )
                edits.append(Edit(start, start + len(replacement), *match.span()))
            return replacement

        return self.pattern.sub(replace, text), edits


class DeobfuscatedText:
    """The result of applying all transducers to a text, with a mapping back to source offsets."""

    def __init__(self, source: str):
        self.text, self._passes = source, []
        for transducer in TRANSDUCERS:
            self.text, edits = transducer.apply(self.text)
            self._passes.append(edits)

    def source_span(self, start: int, stop: int) -> tuple[int, int]:
        """Map a non-empty span of the deobfuscated text to the corresponding span of the source."""
        for edits in reversed(self._passes):
            start = _map_to_source_span(edits, start)[0]
            stop = _map_to_source_span(edits, stop - 1)[1]
        return start, stop


def _map_to_source_span(edits: list[Edit], position: int) -> tuple[int, int]:
    index = bisect_right(edits, position, key=lambda edit: edit.start)
    if index:
        edit = edits[index - 1]
        if position < edit.stop:
            return edit.source_start, edit.source_stop
        position += edit.source_stop - edit.stop
    return position, position + 1


def _normalize_character(character: str) -> str:
    category = unicodedata.category(character)
    if category in ("Cf", "Me") or character == "\ufe0f":
        return ""
    if category == "Pd":
        return "-"
    if (digit := unicodedata.digit(character, None)) is not None:
        return str(digit)
    normalized = unicodedata.normalize("NFKC", character.translate(HOMOGLYPHS))
    return normalized if normalized.isascii() else character


def _words_to_digits(spelled: str) -> str:
    if spelled.lower() in AMBIGUOUS_DIGITS:
        return spelled
    digits, repeat_count = [], 1
    for word in re.findall(r"\w+", spelled.casefold()):
        digits.append(WORD_TO_DIGIT.get(word, "") * repeat_count)
        repeat_count = DIGIT_MULTIPLIERS.get(word, 1)
    return "".join(digits)


def _make_replacer(pattern: str, replacement: str) -> Transducer:
    return Transducer(re.compile(pattern), lambda _: replacement)


# A bare "at" is a common word, so it is only replaced with "@" if the domain is also obfuscated, it is uppercase,
# it is followed by a mail provider, or the preceding token looks like the local part of an email address.
TRANSDUCERS = (
    Transducer(re.compile(_NON_LATIN_PATTERN), _normalize_character),
    Transducer(
        re.compile(
            rf"\b{_SPELLED_DIGIT_PATTERN}(?:[\s,-]{{1,3}}{_SPELLED_DIGIT_PATTERN})*",
            re.IGNORECASE,
        ),
        _words_to_digits,
    ),
    Transducer(
        re.compile(r"\b[OoIl]*[0-9][0-9OoIl]*\b"),
        lambda number: number.translate(LETTER_TO_DIGIT),
    ),
    _make_replacer(r"(?i:\bplus |[\[(]plus[\])] ?)(?=[0-9])", "+"),
    _make_replacer(
        rf"(?i: at |-at-)(?!(?i:the|an?|this|that) )(?=(?:{_DOMAIN_LABEL_PATTERN}\.){{0,8}}{_DOMAIN_LABEL_PATTERN}?(?:{_DOT_PATTERN})\w)",
        "@",
    ),
    _make_replacer(rf" AT (?<=[a-z0-9] AT )(?={_PLAIN_DOMAIN_PATTERN})", "@"),
    _make_replacer(
        rf" at (?=(?:{'|'.join(MAIL_PROVIDERS)})\.)(?={_PLAIN_DOMAIN_PATTERN})", "@"
    ),
    Transducer(
        re.compile(f"{_LOCAL_PART_SUFFIX_PATTERN} at (?={_PLAIN_DOMAIN_PATTERN})"),
        lambda matched: matched[:-4] + "@",
    ),
    _make_replacer(rf"(?<=\w)(?:{_AT_PATTERN})(?=\w)", "@"),
    _make_replacer(
        rf"(?<=\w)(?:{_DOT_PATTERN})(?=\w)|(?<=[0-9]) (?i:point|punkt|punto) (?=[0-9])",
        ".",
    ),
)
