import random

from hearthline.llm.line_dedup import (
    find_common_blocks,
    dedup_lines,
    drop_repeated_blocks,
    find_patience_matches,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    sort_rows,
    make_numbered_documents_df,
    generate_text,
)
from tests.support import make_df, rows


def make_line(seed):
    return generate_text(seed, 12)


def text(*seeds):
    return "\n".join(make_line(seed) if seed else "" for seed in seeds)


def test_patience_diff_anchors_on_unique_lines():
    assert find_patience_matches("xA}B}Cy", "zC}A}Bw") == [(1, 3), (2, 4), (3, 5)]
    assert list(find_common_blocks("abXcd", "abcYd")) == [(0, 2), (2, 3), (4, 5)]
    assert find_patience_matches("", "abc") == []


def test_aligns_block_that_occurs_twice():
    assert list(find_common_blocks("xABCy", "uABCvABCw")) == [(1, 4)]
    assert list(find_common_blocks("uABCvABCw", "xABCy")) == [(1, 4)]


def test_alignment_is_common_subsequence_and_longest_when_lines_are_unique():
    rng = random.Random(2)
    for allow_repeats in (True, False) * 200:
        earlier, later = (
            rng.choices(range(6), k=12) if allow_repeats else rng.sample(range(15), 12)
            for _ in "ab"
        )
        matches = find_patience_matches(earlier, later)
        assert all(earlier[left] == later[right] for left, right in matches)
        assert all(a < c and b < d for (a, b), (c, d) in zip(matches, matches[1:]))
        lcs_lengths = [0] * (len(later) + 1)
        for earlier_line in earlier:
            prev_lengths = lcs_lengths[:]
            for j, later_line in enumerate(later, 1):
                lcs_lengths[j] = max(
                    prev_lengths[j],
                    lcs_lengths[j - 1],
                    prev_lengths[j - 1] + (earlier_line == later_line),
                )
        assert allow_repeats or len(matches) == lcs_lengths[-1]


def test_removes_duplicate_blocks_from_later_documents(spark, large_table_plans):
    passage = generate_text("passage", 60)
    cases = [
        (text("a", "b", "", "notice", "c"), text("a", "b", "", "notice", "c")),
        (text("d", "b", "", "notice", "e"), text("d", "e")),
        (text("f", "notice"), text("f")),
        (text("notice", "g") + "\nShort.", text("g") + "\nShort."),
        (
            f"Short.\n  {make_line('a')}\r\n{text('h', 'e')}",
            f"Short.\n{make_line('h')}",
        ),
        (text("f", "notice"), ""),
        ("tiny", "tiny"),
        ("tiny", "tiny"),
        (f"{make_line(0)}\n{passage}", f"{make_line(0)}\n{passage}"),
        *((f"{passage}\n{make_line(i)}", make_line(i)) for i in range(1, 30)),
    ]
    actual = (
        dedup_lines(
            make_numbered_documents_df(spark, [input_text for input_text, _ in cases])
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in actual] == [expected for _, expected in cases]
    assert (actual[1].removed_lines, actual[1].n_removed_lines) == ([(1, 4)], 3)


def test_removes_frequently_duplicated_block_of_short_lines(spark):
    verse = "\n".join(
        generate_text(f"verse {i}", 5) if i != 6 else "" for i in range(13)
    )
    couplet = "\n".join(verse.split("\n")[:2])
    input_texts = [
        f"{make_line(f'above {i}')}\n{verse}\n{make_line(f'below {i}')}"
        for i in range(80)
    ]
    input_texts.append(f"{make_line('quoting')}\n{couplet}")
    actual = rows(
        dedup_lines(make_numbered_documents_df(spark, input_texts)).orderBy("doc_id"),
        "text",
    )
    without_verse = [text(f"above {i}", f"below {i}") for i in range(1, 80)]
    assert [deduped for (deduped,) in actual] == [
        input_texts[0],
        *without_verse,
        make_line("quoting"),
    ]


def test_removes_reordered_and_repeated_blocks(spark):
    cases = {
        "swapped": (
            text("a", "b", "c", "d"),
            text("c", "d", "own", "a", "b"),
            make_line("own"),
        ),
        "crossed": (
            f"{make_line('e')}\nShare this.",
            f"Share this.\n{make_line('e')}",
            "Share this.",
        ),
        "outvoted": (
            f"{make_line('f')}\nOne\nTwo\nThree",
            f"One\nTwo\nThree\n{make_line('f')}",
            "One\nTwo\nThree",
        ),
        "twice": (
            text("g", "h", "", "i"),
            text("j", "h", "", "i", "k", "h", "", "i", "l"),
            text("j", "k", "l"),
        ),
        "far in": (text(*range(1, 40)), text(31, "m", 30), make_line("m")),
    }
    input_texts = [
        doc for earlier, later, _ in cases.values() for doc in (earlier, later)
    ]
    actual = [
        deduped
        for (deduped,) in rows(
            dedup_lines(make_numbered_documents_df(spark, input_texts)).orderBy(
                "doc_id"
            ),
            "text",
        )
    ]
    assert actual[::2] == input_texts[::2]
    assert dict(zip(cases, actual[1::2])) == {
        name: expected for name, (_, _, expected) in cases.items()
    }


def test_removes_minimum_length_block_regardless_of_document_frequency(spark):
    input_texts, expected = [], []
    for num_docs in (50, 51, 300):
        chars = generate_text(num_docs, 60).replace(" ", "")
        for block, should_remove in (
            (chars[:50], True),
            (f"{chars[50:75]}\n{chars[75:100]}", True),
            (chars[100:149], False),
        ):
            for i in range(num_docs):
                unique_line = make_line(f"own {len(input_texts)}")
                input_texts.append(f"{unique_line}\n{block}")
                expected.append(unique_line if should_remove and i else input_texts[-1])
    assert [
        deduped
        for (deduped,) in rows(
            dedup_lines(make_numbered_documents_df(spark, input_texts)).orderBy(
                "doc_id"
            ),
            "text",
        )
    ] == expected


def test_non_blank_line_removal_matches_brute_force(spark, either_plan):
    rng = random.Random(5)
    line_pool = [
        "",
        *(
            letter * rng.choice([4, 12, 20, 30, 49, 50, 80])
            for letter in "abcdefghijklmn"
        ),
    ]
    documents = [
        rng.choices(line_pool, k=rng.choice([2, 5, 12, 40])) for _ in range(200)
    ]
    result_df = dedup_lines(
        make_numbered_documents_df(spark, ["\n".join(lines) for lines in documents])
    ).orderBy("doc_id")
    seen_blocks = set()
    for lines, (deduped,) in zip(documents, rows(result_df, "text"), strict=True):
        blocks = {
            range(start, stop): tuple(lines[start:stop])
            for stop in range(len(lines) + 1)
            for start in range(stop)
        }
        removed_indices = {
            i for span, block in blocks.items() if block in seen_blocks for i in span
        }
        assert deduped.split() == [
            line for i, line in enumerate(lines) if line and i not in removed_indices
        ]
        seen_blocks.update(
            block for block in blocks.values() if sum(map(len, block)) >= 50
        )


def test_null_and_blank_texts_are_unchanged(spark):
    blank_texts = [None, "", " \n\t\n"]
    assert rows(
        dedup_lines(make_numbered_documents_df(spark, blank_texts)).orderBy("doc_id"),
        "text",
    ) == [(doc,) for doc in blank_texts]


def test_deduplicates_long_compilation_against_earlier_and_later_documents(spark):
    sources = [text(f"{i}a", "", f"{i}b") for i in range(200)]
    input_texts = [
        *sources[:100],
        "\n".join(reversed(sources)),
        *(f"{source}\nNew." for source in sources[100:]),
    ]
    actual = rows(
        dedup_lines(make_numbered_documents_df(spark, input_texts)).orderBy("doc_id"),
        "text",
    )
    assert [deduped for (deduped,) in actual] == [
        *sources[:100],
        "\n".join(reversed(sources[100:])),
        *["New."] * 100,
    ]


def test_drops_only_null_id_duplicate_from_edge_case_rows(awkward):
    deduped_df = drop_repeated_blocks(awkward)
    assert deduped_df.columns == awkward.columns
    assert sort_rows(rows(deduped_df, "doc_id", "text", "source")) == sort_rows(
        EDGE_CASE_ROWS[:-1]
    )


def test_updates_n_chars_when_text_changes(spark):
    input_rows = [(1, text("a"), None), (2, text("a") + "\néé", 99)]
    df = make_df(spark, "doc_id long, text string, n_chars long", input_rows)
    assert sort_rows(rows(drop_repeated_blocks(df))) == [
        (1, text("a"), None),
        (2, "éé", 2),
    ]


def test_empty_input_returns_no_rows(empty):
    assert dedup_lines(empty).collect() == []
