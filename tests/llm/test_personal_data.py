"""All addresses and numbers are synthetic test data; the card number is a well-known test number."""

import random
import re

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from hearthline.llm.deobfuscation import PREFILTER_PATTERN
from hearthline.llm.personal_data import (
    find_all_spans,
    find_personal_data,
    mask_personal_data,
    find_plain_spans,
)
from hearthline.llm.queries import personal_data_spans
from tests.llm.corpora import EDGE_CASE_ROWS, make_numbered_documents_df
from tests.support import rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def brute_force_pii(text):
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])]
            luhn_sum = sum(digits[-1::-2]) + sum(
                (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[digit] for digit in digits[-2::-2]
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 16 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 8 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


def test_plain_spans_match_reference_regexes_and_are_always_included():
    rng, seen_kinds = random.Random(1), set()
    fragments = [
        "a",
        "b.",
        "@",
        ".",
        "1.",
        "0002.",
        "256",
        "4111",
        "1111 ",
        "+4",
        "-",
        " ",
        "(",
        "é",
    ]
    fragments += [" at ", " dot ", "one"]
    for _ in range(4000):
        text = "".join(rng.choices(rng.sample(fragments, 5), k=30))
        expected = list(brute_force_pii(text))
        assert (
            list(find_plain_spans(text))
            == expected
            == [span[:3] for span in find_all_spans(text) if not span[3]]
        )
        seen_kinds.update(kind for kind, _, _ in expected)
    assert seen_kinds == set(PATTERNS)


@pytest.mark.parametrize(
    "kind, disguised",
    [
        ("email", "ada [at] mail [dot] example [dot] org"),
        ("email", "ada(AT)example(.)org"),
        ("email", "ada dot quill at example dot org"),
        ("email", "ada.quill at example.org"),
        ("email", "ada AT example.org"),
        ("email", "ada  {at}  example DOT org"),
        ("email", "ada at gmail.example"),
        ("email", "ada＠example．org"),
        ("email", "\u0430da@ex\u0430mple.\u043erg"),
        ("email", "a\u200bda@exam\u200bple.org"),
        ("ip", "192[.]0[.]2[.]7"),
        ("ip", "one nine two dot zero dot two dot seven"),
        ("ip", "１９２.０.２.７"),
        ("card", "four triple one 1111 1111 one one one one"),
        ("card", "4lll 1111 11l1 1111"),
        ("card", "𝟒𝟏𝟏𝟏–1111–1111–1111"),
        ("phone", "plus one five five five zero one zero zero one two three"),
        ("phone", "+49 null drei null 555 0100"),
        ("phone", "two oh two, five five five, zero one four seven"),
    ],
)
def test_obfuscated_pii_maps_to_source_offsets(kind, disguised):
    text = f"😀 ﬁrst\u200b, two things: {disguised}; ﬁnally"
    assert [
        (span_kind, text[start:stop])
        for span_kind, start, stop, obfuscated in find_all_spans(text)
        if obfuscated
    ] == [(kind, disguised)]
    assert pc.match_substring_regex(pa.array([disguised]), PREFILTER_PATTERN)[0].as_py()


@pytest.mark.parametrize(
    "text",
    [
        "We met at noon. Look at the dot com boom, or read it at example.org today.",
        "Count: zero one two three four five six seven eight nine, plus one more at 10.30.",
        "Un chat, un chien. Версия 2.0 вышла в 2020 году.",
        "x" * 300_000 + " 1 " + "7" * 300_000,
    ],
    ids=["at", "counting", "foreign", "long"],
)
def test_text_without_pii_has_no_spans(text):
    assert find_all_spans(text) == []


def test_word_before_plain_identifier_adds_no_obfuscated_span():
    assert [
        span[3]
        for span in find_all_spans(
            "mail at ada.7@mail.example.org, ping at 192.0.2.7 un jour"
        )
    ] == [False] * 2


def test_masking_replaces_spans_and_merges_overlaps(spark):
    texts = ["😀 ada@mail.example [dot] org or 192.0.2.7.", None, "nothing"]
    masked_df = mask_personal_data(make_numbered_documents_df(spark, texts)).orderBy(
        "doc_id"
    )
    assert rows(masked_df, "text") == [("😀 [email] or [ip].",), (None,), ("nothing",)]


def test_handles_edge_case_rows_and_empty_input(awkward, empty):
    assert rows(find_personal_data(awkward), "personal_spans") == [([],)] * len(
        EDGE_CASE_ROWS
    )
    assert find_personal_data(empty).collect() == []


def test_report_lists_plain_spans_for_sample_data(spark, sample_dir):
    texts = dict(
        rows(spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text")
    )
    for row in personal_data_spans(spark, sample_dir).collect():
        expected = list(brute_force_pii(texts[row.doc_id]))
        assert row.spans == ",".join(":".join(map(str, span)) for span in expected)
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(expected)
