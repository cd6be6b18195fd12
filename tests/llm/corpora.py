"""Small test corpora. All text is synthetic."""

import random

from pyspark.sql.functions import lit

from tests.support import make_df

# Output and intermediate column names used by the operators, added to inputs to test for name collisions.
CLASHING_COLUMNS = (
    "id text_key text_id n_words kept host blocks rank keeper class_id removed_lines removed_spans kept_bytes "
    "personal_spans ids shard slot bucket digest record lines bytes masks"
).split()


def generate_text(seed, num_words):
    """Generate random words whose n-grams are unlikely to occur with any other seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("bcdfghjklmnpqrstvwxzéü", k=rng.randint(3, 9)))
        for _ in range(num_words)
    )


def replace_random_words(text, seed, num_edits):
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_documents_df(spark, rows):
    """Build a DataFrame from (doc_id, text) or (doc_id, text, source) rows, adding all ``CLASHING_COLUMNS``."""
    df = make_df(
        spark,
        "doc_id long, text string, source string",
        [(*row, "site")[:3] for row in rows],
    )
    return df.withColumns({name: lit("extra") for name in CLASHING_COLUMNS})


def make_numbered_documents_df(spark, texts):
    return make_documents_df(spark, list(enumerate(texts)))


def sort_rows(rows):
    return sorted(rows, key=repr)


LONG_TEXT = "\n".join(generate_text(f"long {line}", 50) for line in range(1000))

# Covers nulls in every column, empty and blank texts, a very long text, a duplicate row and an ID with two texts.
EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \n\t", None),
    (4, LONG_TEXT, "b"),
    (5, generate_text("twice", 60), "b"),
    (5, generate_text("twice", 60), "b"),
    (6, generate_text("one", 60), None),
    (6, generate_text("other", 60), "b"),
    (None, generate_text("nameless", 60), "b"),
    (None, generate_text("one", 60), "b"),
]
