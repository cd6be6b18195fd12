"""Keys under which differently typed names compare as equal."""

import unicodedata

from hearthline.functions.literals import literal

# Legal forms that a business may or may not append to its name.
LEGAL_FORMS = (
    "co",
    "company",
    "corp",
    "corporation",
    "inc",
    "incorporated",
    "llc",
    "llp",
    "ltd",
)

_LATIN_LETTERS = [chr(code) for code in range(0xC0, 0x250)]
_ACCENTED = [
    letter
    for letter in _LATIN_LETTERS
    if letter.islower() and len(unicodedata.normalize("NFD", letter)) > 1
]
_UNACCENTED = [unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED]


def normalize_key(text: str) -> str:
    """The text in lower case without surrounding spaces; null if nothing is left."""
    return f"nullif(lower(trim({text})), '')"


def normalize_business_name(name: str) -> str:
    """A business name without case, accents, punctuation or legal form, and with '&' spelled out."""
    plain = f"translate(lower({name}), {literal(''.join(_ACCENTED))}, {literal(''.join(_UNACCENTED))})"
    joined = rf"regexp_replace(replace({plain}, '&', ' and '), r'[\p{{M}}.\x27\x{{2019}}]', '')"
    words = rf"trim(regexp_replace({joined}, r'[^\p{{L}}\p{{N}}]+', ' '))"
    return rf"regexp_replace({words}, r' ({'|'.join(LEGAL_FORMS)})(?=( \d+)?$)', '')"
