import hashlib
import os
import random

import pyarrow as pa
import pytest
import sentencepiece

from hearthline.llm.queries import token_digests
from hearthline.llm.sentence_pieces import (
    MODEL_FILE,
    Decoder,
    Encoder,
    PieceModel,
    decode,
    encode,
)
from tests.llm.corpora import EDGE_CASE_ROWS, sort_rows
from tests.support import rows


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{MODEL_FILE}"
    )


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


def test_token_ids_match_sentencepiece(library, model):
    rng, pieces = random.Random(5), list(model.ids)
    edge_cases = [" ", "  ", "\n", "\t", "\r", "\0", "▁", "<s>", "<0x41>", "<unk>"]
    edge_cases += ["\ufffd", "\ufeff", "🫠", "e\u0301", "a", "="]
    texts = [
        "".join(
            rng.choice(rng.choice([pieces, edge_cases]))
            for _ in range(rng.randint(0, 12))
        )
        for _ in range(6000)
    ]
    texts += [
        char * count + suffix
        for char in " -a."
        for count in range(70)
        for suffix in ("", "the")
    ]
    texts += [*pieces[::7], "ab" * 20_000]
    encoded = pa.concat_arrays(
        [ids for _, ids in Encoder(model).encode_texts(pa.array(texts))]
    )
    assert encoded.to_pylist() == library.encode(texts)
    assert Decoder(model).decode_lists(encoded).to_pylist() == [
        library.decode(ids) for ids in encoded.to_pylist()
    ]


def test_decoding_arbitrary_ids_matches_sentencepiece(library, model):
    rng = random.Random(6)
    id_lists = [
        [rng.randrange(rng.choice([3, 270, 32_000])) for _ in range(rng.randint(0, 6))]
        for _ in range(3000)
    ]
    id_lists += [[model.ids[" "]] * 3, [1, model.byte_ids[32], model.ids[" a"]]]
    decoded = Decoder(model).decode_lists(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids) for ids in id_lists]


def test_round_trip_handles_edge_case_rows_and_empty_input(awkward, empty, model):
    decoded_df = decode(encode(awkward, model), model)
    assert sort_rows(rows(decoded_df)) == sort_rows(
        (doc_id, text or "") for doc_id, text, _ in EDGE_CASE_ROWS
    )
    assert decode(encode(empty, model), model).collect() == []


def test_report_checksums_match_sentencepiece(spark, sample_dir, library):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for doc_id, text in rows(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    ):
        ids = library.encode(text)
        expected.append(
            (
                doc_id,
                len(ids),
                sha256_hex(",".join(map(str, ids))),
                sha256_hex(library.decode(ids)),
            )
        )
    assert sorted(rows(token_digests(spark, sample_dir))) == sorted(expected)
