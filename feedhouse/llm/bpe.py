"""Byte-level BPE encoding and decoding, with token ids that match the tokenizers library.

The encoder does not apply merges. A token sequence is a valid encoding if and only if every
adjacent pair is the encoding of its own text, so each prefix has exactly one possible last token.
An Aho-Corasick automaton finds the tokens ending at each byte, a pair compatibility check selects
the right one, and the ids are recovered by backtracking from the end. The running time is linear
in the text length, regardless of word length.

Documents are encoded within their partitions, without a shuffle. Only the vocabulary is broadcast.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col

from feedhouse.llm.batches import BoundedCache, apply_batch_udf
from feedhouse.llm.documents import pack, unpack

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Letters and digits added after Unicode 16. The tokenizers library treats them as symbols.
_NEWER_UNICODE_CHARS = (
    r"\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2"
    r"\ua7f1\uab6c\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    r"\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011df1\U0001246f\U00012475-\U0001247f"
    r"\U00012550-\U00012686\U00016ea0-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff"
    r"\U00018cd6-\U00018cda\U00018d09-\U000191d2\U0001b123-\U0001b128\U0001b168\U0001d6a6"
    r"\U0001df1f-\U0001df24\U0001df2b-\U0001dfff\U0001e6c0-\U0001e6ff\U0002b73a-\U0002b73f"
    r"\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U0003ffff"
)
_LETTER = rf"[\p{{L}}--[{_NEWER_UNICODE_CHARS}]]"
_DIGIT = rf"[\p{{N}}--[{_NEWER_UNICODE_CHARS}]]"
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# The byte-level pre-tokenizer's pattern. Tokens never cross a pre-token boundary.
_PRETOKENIZE_PATTERN = regex.compile(
    r"(?V1)'s|'t|'re|'ve|'m|'ll|'d"
    rf"| ?{_LETTER}+| ?{_DIGIT}+| ?[^\s{_LETTER}{_DIGIT}]+|\s+(?!\S)|\s+"
)
# A pre-token always ends where whitespace begins, and this boundary is much cheaper to find.
_CHUNK = re.compile(rf"[{_SPACE}]*+[^{_SPACE}]+|[{_SPACE}]+")

# Vocabulary files store these bytes unchanged and map the others to U+0100 and up.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE)), start=0x100)
)


def encode_texts(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add the token ``ids`` of each ``text``. Null or empty text produces an empty array.

    ``tokenizer_path`` is a byte-level BPE file in the tokenizers library's format, defaulting to
    the 50k tokenizer in ``TOKENIZER_DIR``. No truncation or padding is applied, and no tokens are
    added. Special token strings in the text are encoded as those tokens.
    """
    ids = _apply_tokenizer(
        docs,
        tokenizer_path,
        Vocabulary.encode,
        "array<int>",
        col("text").cast("binary"),
    )
    return docs.withColumn("ids", ids)


def decode_ids(df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Decode each list of ``ids`` into a ``decoded`` column, including special tokens.

    Null lists are treated as empty. Null and unknown ids are skipped; invalid UTF-8 becomes U+FFFD.
    """
    ids = coalesce(col("ids").cast("array<int>"), array())
    return df.withColumn(
        "decoded",
        _apply_tokenizer(df, tokenizer_path, Vocabulary.decode, "string", ids),
    )


def round_trip(
    docs: DataFrame, tokenizer_path: str | None = None, packed: bool = False
) -> DataFrame:
    """Encode and decode in a single pass, adding ``ids``, ``n_tokens`` and ``decoded``.

    With ``packed``, ``ids`` is binary: 4-byte little-endian integers, as training loaders expect.
    """

    def encode_and_decode(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
        ids = vocabulary.encode(texts)
        columns = [
            _pack_ids(ids) if packed else ids,
            ids.value_lengths(),
            vocabulary.decode(ids),
        ]
        return pa.StructArray.from_arrays(columns, ["ids", "n_tokens", "decoded"])

    return_type = (
        f"ids {'binary' if packed else 'array<int>'}, n_tokens int, decoded string"
    )
    result = _apply_tokenizer(
        docs, tokenizer_path, encode_and_decode, return_type, col("text").cast("binary")
    )
    return unpack(
        pack(docs, result.alias("coded")),
        {
            "ids": col("coded.ids"),
            "n_tokens": col("coded.n_tokens").cast("long"),
            "decoded": col("coded.decoded"),
        },
    )


def _apply_tokenizer(
    df: DataFrame,
    tokenizer_path: str | None,
    func: Callable,
    return_type: str,
    column: Column,
) -> Column:
    path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    spark = df.sparkSession
    vocabulary = spark.sparkContext.broadcast(Vocabulary.read(path))
    return apply_batch_udf(
        spark, lambda batch: func(vocabulary.value, batch), return_type, column
    )


def _pack_ids(ids: pa.ListArray) -> pa.Array:
    values = ids.values.to_numpy().astype("<u4")
    offsets = ids.offsets.to_numpy()
    return pa.array(
        [values[start:end].tobytes() for start, end in zip(offsets, offsets[1:])],
        pa.binary(),
    )


class Vocabulary:
    """BPE tokens and merge rules. The automaton and caches are built lazily, once per worker."""

    def __init__(
        self,
        ids: dict[str, int],
        merges: list[list[str]],
        special_tokens: dict[str, int],
    ):
        vocab_size = max([*ids.values(), *special_tokens.values()]) + 1
        self._special = {
            text: struct.pack("<I", token) for text, token in special_tokens.items()
        }
        self._spelling = [b""] * vocab_size
        for text, token in ids.items():
            self._spelling[token] = text.translate(_CODE_POINT_TO_BYTE).encode(
                "latin-1", "replace"
            )
        for text, token in special_tokens.items():
            self._spelling[token] = text.encode()

        # Skip unreachable merges, whose two tokens can never be adjacent.
        self._merge_rank: dict[tuple[int, int], int] = {}
        self._rank = [-1] * vocab_size
        self._halves = [None] * vocab_size
        for rank, (left, right) in enumerate(merges):
            pair, token = (ids[left], ids[right]), ids[left + right]
            if all(map(self._occurs, pair)) and self._compatible(pair):
                self._merge_rank[pair], self._rank[token], self._halves[token] = (
                    rank,
                    rank,
                    pair,
                )

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        added_tokens = spec["added_tokens"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
            or spec["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(map(model.get, unsupported_options))
            or any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added_tokens
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        return cls(
            model["vocab"],
            merges,
            {token["content"]: token["id"] for token in added_tokens},
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode a batch of UTF-8 texts into lists of token ids."""
        strings = (str(data or b"", "utf-8", "replace") for data in texts.to_pylist())
        encoded = list(map(self._encode_text, strings))
        offsets = np.cumsum([0, *map(len, encoded)]) // 4
        return pa.ListArray.from_arrays(
            offsets.astype("i4"), np.frombuffer(b"".join(encoded), "<i4")
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode a batch of token id lists into strings."""
        unknown_id = len(self._spelling)
        tokens = np.minimum(
            ids.values.fill_null(unknown_id).to_numpy().view("u4"), unknown_id
        )
        token_bytes = pa.ListArray.from_arrays(
            ids.offsets, self._spelling_array.take(tokens)
        )
        joined = pc.binary_join(token_bytes, b"").to_pylist()
        return pa.array(
            [data.decode("utf-8", "replace") for data in joined], pa.string()
        )

    def _encode_text(self, text: str) -> bytes:
        parts = self._special_pattern.split(text)
        encode_chunk = self._chunks.__getitem__
        parts[0::2] = [
            b"".join(map(encode_chunk, _CHUNK.findall(part))) for part in parts[0::2]
        ]
        parts[1::2] = [self._special[part] for part in parts[1::2]]
        return b"".join(parts)

    def _encode_piece(self, piece: str) -> bytes:
        data = piece.encode().decode("latin-1")
        last_token = [None] * len(data)
        compatible = self._pairs
        for end, (token, length) in self._automaton.iter(data):
            if last_token[end] is not None:
                continue
            if length > end or compatible[last_token[end - length], token]:
                last_token[end] = token
        ids, end = [], len(data) - 1
        while end >= 0:
            ids.append(last_token[end])
            end -= len(self._spelling[ids[-1]])
        return struct.pack(f"<{len(ids)}I", *reversed(ids))

    def _compatible(self, pair: tuple[int, int]) -> bool:
        """Check whether BPE encodes the concatenated text of two tokens as the same two tokens.

        Merges at the boundary are undone in reverse rank order. The pair is incompatible if, at
        any step, a merge across the boundary would have been applied before the one just undone.
        """
        (left, right), rank_limit = pair, float("inf")
        rank = self._rank
        halves = self._halves
        merge_rank = self._merge_rank
        while merge_rank.get((left, right), rank_limit) >= rank_limit:
            if rank[left] > rank[right]:
                rank_limit, left = rank[left], halves[left][1]
            elif rank[right] >= 0:
                # Equal-rank merges apply left to right, so the one across the boundary goes first.
                rank_limit = rank[right] + 1
                right = halves[right][0]
            else:
                return True
        return False

    def _occurs(self, token: int) -> bool:
        return self._rank[token] >= 0 or len(self._spelling[token]) == 1

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """Aho-Corasick automaton that finds all tokens ending at each position of a text."""
        automaton = ahocorasick.Automaton()
        for token, token_bytes in enumerate(self._spelling):
            if self._occurs(token):
                automaton.add_word(
                    token_bytes.decode("latin-1"), (token, len(token_bytes))
                )
        automaton.make_automaton()
        return automaton

    @cached_property
    def _pairs(self) -> BoundedCache:
        return BoundedCache(self._compatible)

    @cached_property
    def _chunks(self) -> BoundedCache:
        encode_piece = BoundedCache(self._encode_piece).__getitem__
        return BoundedCache(
            lambda chunk: b"".join(
                map(encode_piece, _PRETOKENIZE_PATTERN.findall(chunk))
            )
        )

    @cached_property
    def _special_pattern(self) -> re.Pattern:
        longest_first = sorted(self._special, key=len, reverse=True)
        return re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")

    @cached_property
    def _spelling_array(self) -> pa.Array:
        return pa.array([*self._spelling, b""], pa.binary())
