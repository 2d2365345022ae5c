"""Tokenize a corpus in cached pieces, so that repeated words are encoded only once."""

import json
import os
from collections.abc import Callable, Iterable
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from staffgauge.llm.batches import (
    LETTERS,
    WHITE_SPACE,
    Words,
    byte_classes,
    flatten_list_array,
    to_list_array,
    broadcast_factory,
    split_words,
    text_udf,
)
from staffgauge.llm.piece_cache import PieceCache

# A piece is looked up once per chunk, so large chunks save lookups.
LARGE_CHUNK_BYTES = 4 << 20
_PIECES_PER_CALL = 1024

# The split pattern of word-level tokenizers: contractions, letters, single digits, other symbols.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
# Normalizers that use no context across whitespace or ASCII punctuation.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

_SPACE, _LETTER, _SIGN = range(3)
_CLASSES = byte_classes(WHITE_SPACE, LETTERS, b'!"#$%&()*+,-./:;=?', others=3)


def read_tokenizer(path: str) -> str:
    """Read a tokenizer's JSON definition. Relative paths resolve against ``$TOKENIZER_DIR``."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(encoding="utf-8")


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled, leaving parallelism to Spark."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def max_token_id(config: dict) -> int:
    """Return the largest token id that the tokenizer can produce."""
    vocabulary = config["model"]["vocab"]
    vocab_ids = (
        vocabulary.values() if isinstance(vocabulary, dict) else range(len(vocabulary))
    )
    return max([*vocab_ids, *(token["id"] for token in config["added_tokens"])])


def id_bytes(tokenizer_path: str) -> int:
    """Return the number of bytes (2 or 4) needed to store one of the tokenizer's ids."""
    return (
        2 if max_token_id(json.loads(read_tokenizer(tokenizer_path))) < 1 << 16 else 4
    )


class PieceEncoder:
    """Encodes texts piece by piece, calling ``encode`` only for cache misses.

    Texts are split at whitespace and between a letter and punctuation if the tokenizer in
    ``config`` uses no context across those boundaries. Otherwise, each text is a single piece.
    """

    def __init__(
        self,
        config: dict,
        max_id: int,
        encode: Callable[[list[str]], Iterable[list[int]]],
    ):
        self._encode = encode
        self._cache = PieceCache(max_id) if _is_word_level(config) else None

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the offsets of each text."""
        if self._cache is None:
            return flatten_list_array(self._encoded(texts))
        pieces = _split_pieces(texts)
        distinct = pieces.values.dictionary_encode()
        hits, cached_ids = self._cache.recall(distinct.dictionary)
        misses = np.delete(np.arange(len(distinct.dictionary)), hits)
        new_ids = self._encoded(new_pieces := distinct.dictionary.take(misses))
        self._cache.offer(new_pieces, new_ids)
        ids_by_piece = pa.concat_arrays([cached_ids, new_ids]).take(
            np.argsort(np.append(hits, misses))
        )
        ids, offsets = flatten_list_array(ids_by_piece.take(distinct.indices))
        return ids, offsets[pieces.bounds]

    def _encoded(self, pieces: pa.Array) -> pa.Array:
        texts = (piece.decode(errors="replace") for piece in pieces.to_numpy(False))
        encoded_batches = map(self._encode, map(list, batched(texts, _PIECES_PER_CALL)))
        return pa.chunked_array(
            map(list, encoded_batches), pa.list_(pa.int32())
        ).combine_chunks()


def _split_pieces(texts: pa.Array) -> Words:
    def is_boundary(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return ((left == _SPACE) != (right == _SPACE)) | (
            (left == _LETTER) & (right == _SIGN)
        )

    return split_words(texts, _CLASSES, apart=is_boundary)


def _is_word_level(config: dict) -> bool:
    def get_steps(stage: dict | None, key: str) -> list[dict]:
        return stage.get(key, [stage]) if stage else []

    def is_single_piece(token: dict) -> bool:
        content = [token["content"].encode()]
        is_plain = not (token["single_word"] or token["normalized"])
        return (
            is_plain and _split_pieces(pa.array(content)).values.to_pylist() == content
        )

    pre_tokenizers = get_steps(config["pre_tokenizer"], "pretokenizers")
    return (
        pre_tokenizers[:1] == [_WORD_SPLIT]
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and all(
            step in _LOCAL_NORMALIZERS
            for step in get_steps(config["normalizer"], "normalizers")
        )
        and all(map(is_single_piece, config["added_tokens"]))
    )


def tokenize(
    documents: DataFrame, tokenizer_path: str, end_id: int | None = None
) -> DataFrame:
    """Add an ``ids`` column with each full text as encoded by the tokenizers library.

    ``end_id`` is appended if given; no other special tokens are added. Null texts count as empty.
    """

    def build_encoder(tokenizer_json: str) -> PieceEncoder:
        config = json.loads(tokenizer_json)
        library_encoder = _LibraryEncoder(config, load_tokenizer(tokenizer_json))
        return PieceEncoder(config, max_token_id(config), library_encoder)

    get_encoder = broadcast_factory(
        documents.sparkSession, build_encoder, read_tokenizer(tokenizer_path)
    )

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids, offsets = get_encoder()(texts)
        if end_id is None:
            return to_list_array(ids, offsets)
        return to_list_array(
            np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
        )

    return documents.withColumn(
        "ids", text_udf(encode_batch, "ARRAY<INT>", LARGE_CHUNK_BYTES)("text")
    )


class _LibraryEncoder:
    """Encodes pieces with the tokenizers library, which has a high per-text overhead.

    If the tokenizer has an end-of-word suffix, alphabetic pieces are encoded as one text and split
    at the end-of-word tokens. Each piece yields at least one such token, so the split is correct
    whenever their count equals the number of pieces.
    """

    def __init__(self, config: dict, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        suffix = (
            config["model"].get("end_of_word_suffix")
            if _is_word_level(config)
            else None
        )
        tokens = self._tokenizer.get_vocab().items()
        self._word_ends = {
            token_id for token, token_id in tokens if suffix and token.endswith(suffix)
        }

    def __call__(self, pieces: list[str]) -> list[list[int]]:
        words = list(filter(str.isalpha, pieces)) if self._word_ends else []
        [ids] = self._encode([" ".join(words)])
        ends = [
            position
            for position, token_id in enumerate(ids, 1)
            if token_id in self._word_ends
        ]
        ids_by_word = {
            word: ids[start:end] for word, start, end in zip(words, [0, *ends], ends)
        }
        ids_by_piece = ids_by_word if len(ends) == len(words) else {}
        remaining = [piece for piece in pieces if piece not in ids_by_piece]
        ids_by_piece.update(zip(remaining, self._encode(remaining)))
        return list(map(ids_by_piece.get, pieces))

    def _encode(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]
