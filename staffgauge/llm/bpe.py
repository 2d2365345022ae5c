"""Byte-pair encoding (using a contiguous rank array) and decoding for ``tokenizer.json`` files.

This module implements merging and decoding. Normalization and pre-tokenization are delegated to
the components configured in the file, so Unicode handling matches the reference tokenizer.
"""

import heapq
import json
import re
import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from staffgauge.llm.batches import (
    chunks,
    flatten_list_array,
    to_list_array,
    broadcast_factory,
    records,
)
from staffgauge.llm.frames import expand_struct
from staffgauge.llm.pieces import (
    PieceEncoder,
    max_token_id,
    load_tokenizer,
    read_tokenizer,
)

# Up to this many symbols, a linear scan of the rank array is faster than maintaining a heap.
SHORT_WORD_LENGTH = 128

_NO_MERGE = sys.maxsize
_DECODE_BATCH_SIZE = 256

MergeRanks = dict[tuple[int, int], int]


def encode_texts(
    documents: DataFrame, tokenizer_path: str, and_decode: bool = False
) -> DataFrame:
    """Tokenize each text into an ``ids`` column, without extra tokens, truncation or padding.

    Special tokens that appear in the text are mapped to their ids. Null text is treated as empty.
    ``and_decode`` also adds the output of :func:`decode_ids`, avoiding a second worker per task.
    All rows are preserved, including duplicates, as are all columns not overwritten by an output
    column. Empty input produces empty output.
    """
    spark = documents.sparkSession
    config = _read_validated_config(tokenizer_path)

    def build_encoder(
        base_config: dict, merges: np.ndarray, max_id: int
    ) -> PieceEncoder:
        encoder = _Encoder(base_config, merges)
        return PieceEncoder(
            base_config, max_id, lambda pieces: map(encoder.encode, pieces)
        )

    get_encoder = broadcast_factory(
        spark, build_encoder, *_build_encoding_tables(config), max_token_id(config)
    )
    get_decoder = (
        broadcast_factory(spark, _Decoder, *_spellings(config, False))
        if and_decode
        else None
    )

    # The output is several times larger than the input text, so yield it one chunk at a time.
    @arrow_udf("ids ARRAY<INT>, decoded STRING" if and_decode else "ids ARRAY<INT>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for (texts,) in chunks(batch):
                ids = to_list_array(*get_encoder()(texts))
                yield records(
                    ids=ids,
                    **{"decoded": get_decoder().decode(ids)} if get_decoder else {},
                )

    # Mark the UDF nondeterministic so Spark evaluates it once, however often the ids are used.
    return expand_struct(documents, encode.asNondeterministic()("text"))


def decode_ids(df: DataFrame, tokenizer_path: str, readable: bool = False) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column, keeping special tokens.

    If the tokenizer has no decoder, the token strings are joined with spaces. In that case,
    ``readable`` restores their original bytes instead and replaces each end-of-word suffix with a
    space. Null and unknown ids are skipped, and a null list decodes to an empty string.
    """
    decoder_args = _spellings(_read_validated_config(tokenizer_path), readable)
    get_decoder = broadcast_factory(df.sparkSession, _Decoder, *decoder_args)

    @arrow_udf("STRING")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for start in range(0, len(ids), _DECODE_BATCH_SIZE):
                yield get_decoder().decode(ids.slice(start, _DECODE_BATCH_SIZE))

    return df.withColumn("decoded", decode("ids"))


def merge_short(symbols: list[int], ranks: MergeRanks, results: list[int]) -> list[int]:
    """Apply BPE merges to one word, lowest rank first, breaking ties by leftmost position.

    ``pair_ranks[i]`` is the rank of merging tokens ``i`` and ``i + 1``, and ``results[rank]`` is
    the merged token id. Each merge only changes the ranks of the two adjacent pairs.
    """
    tokens = list(symbols)
    pair_ranks = [ranks.get(pair, _NO_MERGE) for pair in pairwise(tokens)]
    while pair_ranks and (min_rank := min(pair_ranks)) != _NO_MERGE:
        pos = pair_ranks.index(min_rank)
        tokens[pos] = merged = results[min_rank]
        del tokens[pos + 1], pair_ranks[pos]
        if pos:
            pair_ranks[pos - 1] = ranks.get((tokens[pos - 1], merged), _NO_MERGE)
        if pos < len(pair_ranks):
            pair_ranks[pos] = ranks.get((merged, tokens[pos + 1]), _NO_MERGE)
    return tokens


def merge_long(symbols: list[int], ranks: MergeRanks, results: list[int]) -> list[int]:
    """Heap-based equivalent of :func:`merge_short` for words too long to scan on every merge."""
    tokens: list[int | None] = [None, *symbols, None]
    prev_pos = list(range(-1, len(tokens)))
    next_pos = list(range(1, len(tokens) + 1))
    heap = [
        (ranks[pair], pos) for pos, pair in enumerate(pairwise(tokens)) if pair in ranks
    ]
    heapq.heapify(heap)
    while heap:
        rank, pos = heapq.heappop(heap)
        right = next_pos[pos]
        if ranks.get((tokens[pos], tokens[right])) == rank:
            tokens[pos], tokens[right] = results[rank], None
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos):
                if (pair := (tokens[left], tokens[next_pos[left]])) in ranks:
                    heapq.heappush(heap, (ranks[pair], left))
    return [token for token in tokens if token is not None]


def _read_validated_config(path: str) -> dict:
    """Read the tokenizer config, raising on unsupported options rather than ignoring them."""
    config = json.loads(read_tokenizer(path))
    model = config["model"]
    decoder_type = (config["decoder"] or {}).get("type", "ByteLevel")
    options = "dropout unk_token continuing_subword_prefix byte_fallback ignore_merges".split()
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    unsupported = [
        *({model["type"], decoder_type} - {"BPE", "ByteLevel"}),
        *(option for option in options if model.get(option)),
        *(
            flag
            for flag in flags
            if any(token[flag] for token in config["added_tokens"])
        ),
    ]
    if unsupported:
        raise ValueError(
            f"{path} uses {', '.join(unsupported)}, which is not supported"
        )
    return config


def _build_encoding_tables(config: dict) -> tuple[dict, np.ndarray]:
    """Return the data workers need: the config reduced to its base alphabet, and a merge table.

    Each row of the merge table holds the left, right and merged token ids.
    """
    model = config["model"]
    vocab = config["model"]["vocab"]
    suffix = model.get("end_of_word_suffix") or ""
    alphabet = {
        token: token_id
        for token, token_id in vocab.items()
        if token[1:] in ("", suffix)
    }
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    merges = [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
    base_config = {**config, "model": {**model, "vocab": alphabet, "merges": []}}
    return base_config, np.array(merges, np.int32).reshape(-1, 3)


class _Encoder:
    def __init__(self, config: dict, merges: np.ndarray):
        tokenizer = load_tokenizer(json.dumps({**config, "added_tokens": []}))
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._ids = config["model"]["vocab"]
        self._word_end = config["model"].get("end_of_word_suffix") or ""
        left_ids, right_ids, self._results = merges.T.tolist()
        self._ranks = {pair: rank for rank, pair in enumerate(zip(left_ids, right_ids))}
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = map(re.escape, sorted(self._special, key=len, reverse=True))
        self._around_special = re.compile(f"({'|'.join(longest_first) or '(?!)'})")

    def encode(self, text: str) -> list[int]:
        ids = []
        for part in filter(None, self._around_special.split(text)):
            if part in self._special:
                ids.append(self._special[part])
            else:
                for word in filter(None, self._words(part)):
                    ids += self._merge(word)
        return ids

    def _words(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        if self._splitter is None:
            return [text]
        return [word for word, _ in self._splitter.pre_tokenize_str(text)]

    def _merge(self, word: str) -> list[int]:
        char_ids = map(self._ids.get, (*word[:-1], word[-1] + self._word_end))
        symbols = [symbol for symbol in char_ids if symbol is not None]
        merge = merge_short if len(symbols) <= SHORT_WORD_LENGTH else merge_long
        return merge(symbols, self._ranks, self._results)


def _spellings(config: dict, readable: bool) -> tuple[pa.Array, bytes]:
    """Return the bytes of each token id (null for unused ids) and the token separator."""
    tokens = {token_id: token for token, token_id in config["model"]["vocab"].items()}
    tokens |= {token["id"]: token["content"] for token in config["added_tokens"]}
    if readable or config["decoder"]:
        suffix = config["model"].get("end_of_word_suffix") if readable else None
        token_bytes = _decode_byte_level_tokens(tokens, suffix)
        separator = b""
    else:
        token_bytes = {token_id: token.encode() for token_id, token in tokens.items()}
        separator = b" "
    return (
        pa.array(map(token_bytes.get, range(max(tokens) + 1)), pa.binary()),
        separator,
    )


class _Decoder:
    def __init__(self, token_bytes: pa.Array, separator: bytes):
        self._spellings = token_bytes
        self._separator = separator
        self._known = np.flatnonzero(token_bytes.is_valid())

    def decode(self, rows: pa.Array) -> pa.Array:
        ids, offsets = flatten_list_array(rows)
        valid_indices = np.flatnonzero(np.isin(ids, self._known))
        tokens = self._spellings.take(ids[valid_indices].astype(np.int32))
        joined = pc.binary_join(
            to_list_array(tokens, np.searchsorted(valid_indices, offsets)),
            self._separator,
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def _decode_byte_level_tokens(
    tokens: dict[int, str], word_suffix: str | None
) -> dict[int, bytes]:
    """Reverse the byte-level encoding, which maps space and non-printable bytes to U+0100 up."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = sorted(set(range(256)) - set(printable))
    alphabet = {chr(byte): byte for byte in printable}
    alphabet |= {chr(code_point): byte for code_point, byte in enumerate(remapped, 256)}

    def decode_token(token: str) -> bytes:
        if word_suffix and token.endswith(word_suffix):
            return decode_token(token.removesuffix(word_suffix)) + b" "
        return (
            bytes(map(alphabet.get, token))
            if alphabet.keys() >= set(token)
            else token.encode()
        )

    return {token_id: decode_token(token) for token_id, token in tokens.items()}
