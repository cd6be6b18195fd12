"""Encode and decode text with a SentencePiece BPE model, using dynamic programming over word prefixes.

A sequence of pieces is a valid BPE encoding if and only if every adjacent pair is compatible, meaning that
encoding the pair's text yields the same two pieces. Each prefix of a word therefore has a unique last piece: of
the Aho-Corasick matches ending there, the one compatible with the last piece of the preceding prefix. The table
of last pieces is filled left to right and then backtracked, in time linear in the word length. Text is split
into words between any two characters that are never adjacent in a piece, since no merge can cross there.
"""

import math
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from hearthline.functions.sizes import quote_identifier
from hearthline.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    flatten_binary,
    flatten_lists,
    to_list_array,
    iter_slices,
    iter_text_chunks,
)
from hearthline.llm.expressions import TEXT_EXPR

MODEL_FILE = "piece_bpe_32k.model"
SPACE_MARK = "\u2581"

# Each distinct word is encoded once per text chunk of this size.
_CHUNK_BYTES = 16 * 1024 * 1024
_ROW_BATCH_SIZE = 256
_WORD_BATCH_SIZE = 16_384
_MAX_CACHED_PAIRS = 400_000
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


@dataclass(frozen=True)
class PieceModel:
    """A BPE vocabulary with ``SPACE_MARK`` replaced by spaces. ``surfaces`` holds the decoded bytes of each id."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    surfaces: list[bytes]

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a model from ``path``, which defaults to ``$TOKENIZER_DIR/piece_bpe_32k.model``.

        It must be a BPE model with byte fallback and no text normalization.
        """
        processor = sentencepiece.SentencePieceProcessor(
            model_file=path or f"{os.environ['TOKENIZER_DIR']}/{MODEL_FILE}"
        )
        ids, scores, byte_ids, surfaces = {}, {}, [], []
        for token_id in range(len(processor)):
            piece = processor.id_to_piece(token_id).replace(SPACE_MARK, " ")
            if processor.is_byte(token_id):
                byte_ids.append(token_id)
                surfaces.append(bytes([int(piece[1:-1], 16)]))
            elif processor.is_control(token_id) or processor.is_unknown(token_id):
                surfaces.append(processor.decode([token_id]).encode())
            else:
                ids[piece], scores[piece] = token_id, processor.get_score(token_id)
                surfaces.append(piece.encode())
        model = cls(ids, scores, byte_ids, surfaces)
        if len(byte_ids) != 256:
            raise ValueError("the model must have byte fallback")
        sample_text = " \uff21  b\tc\u0301\n " + "".join(list(ids)[::97])
        if next(Encoder(model).encode_texts(pa.array([sample_text])))[
            1
        ].to_pylist() != [processor.encode(sample_text)]:
            raise ValueError(
                "the model must be of the merge type and must not normalize text"
            )
        return model


def encode(
    documents_df: DataFrame,
    model: PieceModel,
    id_column: str = "doc_id",
    decode_again: bool = False,
) -> DataFrame:
    """Return ``id_column`` and the token ``ids`` of each full text, matching SentencePiece without BOS or EOS.

    If ``decode_again`` is set, the round-tripped ``decoded`` text is added in the same pass. Each input row yields
    one row, even if its id is null or duplicated; other columns are ignored. Null or empty text yields no tokens.
    """

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = Encoder(model), Decoder(model)
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            for offset, ids in encoder.encode_texts(chunk["text"]):
                decoded = {"decoded": decoder.decode_lists(ids)} if decode_again else {}
                yield pa.record_batch(
                    {"id": chunk["id"].slice(offset, len(ids)), "ids": ids, **decoded}
                )
            pa.default_memory_pool().release_unused()

    texts_df = documents_df.selectExpr(
        f"{quote_identifier(id_column)} AS id", f"{TEXT_EXPR} AS text"
    )
    output_fields = (
        "ids array<int>, decoded string" if decode_again else "ids array<int>"
    )
    return texts_df.mapInArrow(
        encode_batches, f"id {texts_df.dtypes[0][1]}, {output_fields}"
    ).withColumnRenamed("id", id_column)


def decode(
    encoded_df: DataFrame, model: PieceModel, id_column: str = "doc_id"
) -> DataFrame:
    """Return ``id_column`` and the ``text`` decoded from each row's token ``ids``.

    Null decodes to an empty string, and each invalid UTF-8 byte decodes to U+FFFD. An out-of-vocabulary id
    raises an error.
    """

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(model)
        for batch in batches:
            for row_slice in iter_slices(len(batch), _ROW_BATCH_SIZE):
                yield pa.record_batch(
                    {
                        "id": batch["id"][row_slice],
                        "text": decoder.decode_lists(batch["ids"][row_slice]),
                    }
                )

    tokens_df = encoded_df.selectExpr(f"{quote_identifier(id_column)} AS id", "ids")
    return tokens_df.mapInArrow(
        decode_batches, f"id {tokens_df.dtypes[0][1]}, text string"
    ).withColumnRenamed("id", id_column)


class Encoder:
    """Encodes texts as token ids, caching the compatibility of piece pairs."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.automaton = ahocorasick.Automaton()
        for piece in model.ids:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.separable = _build_byte_boundary_table(model.ids)
        self.merges: dict[str, list | None] = {}
        self.pairs: dict[tuple[str, str], bool] = {}

    def encode_texts(self, texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
        """Encode the texts, yielding (first row index, token id lists) for each batch of rows."""
        distinct_words, word_indices, text_offsets = _dictionary_encode_words(
            texts, self.separable
        )
        order = pc.sort_indices(distinct_words)
        sorted_batches = (
            distinct_words.take(order[word_slice]).to_pylist()
            for word_slice in iter_slices(len(order) or 1, _WORD_BATCH_SIZE)
        )
        encodings = pa.concat_arrays(
            [self._encode_sorted(batch) for batch in sorted_batches]
        ).take(np.argsort(order))
        for start_row in range(0, len(texts), _ROW_BATCH_SIZE):
            batch_offsets = text_offsets[start_row : start_row + _ROW_BATCH_SIZE + 1]
            ids, word_offsets = flatten_lists(
                encodings.take(
                    word_indices[batch_offsets[0] : batch_offsets[-1]].combine_chunks()
                )
            )
            yield start_row, to_list_array(
                ids, word_offsets[batch_offsets - batch_offsets[0]]
            )

    def _encode_sorted(self, words: list[str]) -> pa.Array:
        """Encode sorted words, reusing the table entries for the prefix shared with the previous word.

        This is safe because the last piece of a prefix does not depend on the characters that follow it.
        """
        ids = []
        offsets = [0]
        last_pieces = []
        previous_word = ""
        for word in words:
            del last_pieces[len(os.path.commonprefix((previous_word, word))) :]
            self._extend_table(word, last_pieces)
            ids += self._read_backwards(last_pieces)
            offsets.append(len(ids))
            previous_word = word
        return to_list_array(pa.array(ids, pa.int32()), np.array(offsets))

    def _extend_table(self, word: str, last_pieces: list[str]) -> None:
        """Append the last piece of each remaining prefix, or its last character if no piece is compatible."""
        pair_cache = self.pairs
        num_filled = len(last_pieces)
        for end, piece in self.automaton.iter(word):
            if end < num_filled:
                continue
            if end > num_filled:
                last_pieces += word[num_filled:end]
                num_filled = end
            pair = last_pieces[end - len(piece)] if end >= len(piece) else "", piece
            is_compatible = pair_cache.get(pair)
            if is_compatible is None:
                if len(pair_cache) >= _MAX_CACHED_PAIRS:
                    pair_cache.clear()
                is_compatible = pair_cache[pair] = self._compatible(*pair)
            if is_compatible:
                last_pieces.append(piece)
                num_filled += 1
        last_pieces += word[num_filled:]

    def _read_backwards(self, last_pieces: list[str]) -> list[int]:
        vocab = self.model.ids
        ids = []
        end = len(last_pieces)
        while end:
            piece = last_pieces[end - 1]
            if piece in vocab:
                ids.append(vocab[piece])
            else:
                ids += [self.model.byte_ids[byte] for byte in reversed(piece.encode())]
            end -= len(piece)
        return ids[::-1]

    def _compatible(self, left: str, right: str) -> bool:
        """Return whether BPE builds both adjacent pieces without a merge across their boundary taking priority.

        The merges of both pieces are replayed by score, with ties going to the leftmost merge.
        """
        right_merges = self._merges_of(right)
        if right_merges is None or not left:
            return right_merges is not None
        sentinel = (-math.inf, "", "")
        left_iter = iter(self._merges_of(left))
        right_iter = iter(right_merges)
        left_merge = next(left_iter, sentinel)
        right_merge = next(right_iter, sentinel)
        left_tail = left[-1]
        right_head = right[0]
        while True:
            boundary_score = self.model.scores.get(left_tail + right_head, -math.inf)
            if boundary_score > left_merge[0] and boundary_score >= right_merge[0]:
                return False
            if left_merge is sentinel and right_merge is sentinel:
                return True
            if left_merge[0] >= right_merge[0]:
                left_tail = left_merge[2]
                left_merge = next(left_iter, sentinel)
            else:
                right_head = right_merge[1]
                right_merge = next(right_iter, sentinel)

    def _merges_of(self, piece: str) -> list[tuple[float, str, str]] | None:
        """Return the merges that build ``piece``, or None if no sequence of merges produces it.

        Each entry is (score, first symbol, last symbol), with the symbols taken after that merge is applied.
        """
        if piece not in self.merges:
            symbols, merges = list(piece), []
            while len(symbols) > 1:
                scores = [
                    self.model.scores.get(first + second, -math.inf)
                    for first, second in zip(symbols, symbols[1:])
                ]
                if (best_score := max(scores)) == -math.inf:
                    break
                index = scores.index(best_score)
                symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
                merges.append((best_score, symbols[0], symbols[-1]))
            self.merges[piece] = merges if len(symbols) == 1 else None
        return self.merges[piece]


class Decoder:
    """Decodes lists of token ids into texts."""

    def __init__(self, model: PieceModel):
        self.surfaces = pa.array(model.surfaces, pa.binary())
        self.opens_word = np.zeros(len(model.surfaces), bool)
        self.opens_word[
            [token_id for piece, token_id in model.ids.items() if piece.startswith(" ")]
        ] = True

    def decode_lists(self, id_lists: pa.Array) -> pa.Array:
        """Concatenate the pieces of each list and strip the single leading space added during encoding."""
        ids, id_offsets = flatten_lists(id_lists)
        data, piece_offsets = flatten_binary(self.surfaces.take(ids))
        text_offsets = piece_offsets[id_offsets]
        has_prefix_space = np.diff(text_offsets) > 0
        has_prefix_space[has_prefix_space] = self.opens_word[
            ids[
                np.searchsorted(
                    piece_offsets, text_offsets[:-1][has_prefix_space], "right"
                )
                - 1
            ]
        ]
        # A UTF-8 sequence must not span two texts or a control token, which decodes to zero bytes.
        segment_offsets = np.union1d(
            text_offsets, piece_offsets[:-1][np.diff(piece_offsets) == 0]
        )
        try:
            to_binary_array(data, segment_offsets).cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                segment.decode(errors="surrogateescape")
                for segment in to_binary_array(data, segment_offsets).to_pylist()
            )
            data, repaired_offsets = flatten_binary(
                pa.array(
                    [
                        _ESCAPED_BYTE_PATTERN.sub("\ufffd", segment)
                        for segment in escaped
                    ]
                )
            )
            text_offsets = repaired_offsets[
                np.searchsorted(segment_offsets, text_offsets)
            ]
        return to_binary_array(
            np.delete(data, text_offsets[:-1][has_prefix_space]),
            text_offsets - sizes_to_offsets(has_prefix_space),
        ).view(pa.string())


def _build_byte_boundary_table(pieces: Iterable[str]) -> np.ndarray:
    """Flag the byte pairs that are safe to split: the second byte starts a character and no piece has the pair."""
    separable = np.ones((256, 256), bool)
    separable[:, 0x80:0xC0] = False
    data, offsets = flatten_binary(pa.array(list(pieces)))
    interior_indices = np.setdiff1d(np.arange(len(data)), offsets)
    separable[data[interior_indices - 1], data[interior_indices]] = False
    return separable


def _dictionary_encode_words(
    texts: pa.Array, separable: np.ndarray
) -> tuple[pa.Array, pa.ChunkedArray, np.ndarray]:
    """Return the distinct words, the dictionary index of every word, and each text's offsets into those indices."""
    words, word_counts = zip(
        *(
            _split_words(texts[row_slice], separable)
            for row_slice in iter_slices(len(texts) or 1, _ROW_BATCH_SIZE)
        )
    )
    encoded_chunks = pa.chunked_array(words).dictionary_encode().chunks
    distinct_words = (
        encoded_chunks[-1].dictionary if encoded_chunks else pa.array([], pa.string())
    )
    return (
        distinct_words,
        pa.chunked_array([chunk.indices for chunk in encoded_chunks], pa.int32()),
        sizes_to_offsets(np.concatenate(word_counts)),
    )


def _split_words(texts: pa.Array, separable: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Prepend a space to each non-empty text and split at separable byte pairs. Return words and per-text counts."""
    data, text_offsets = flatten_binary(pc.replace_substring(texts, SPACE_MARK, " "))
    has_text = np.diff(text_offsets) > 0
    data = np.insert(data, text_offsets[:-1][has_text], ord(" "))
    text_offsets = text_offsets + sizes_to_offsets(has_text)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = separable[data[:-1], data[1:]]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(data, word_offsets).view(pa.string()), np.diff(
        np.searchsorted(word_offsets, text_offsets)
    )
