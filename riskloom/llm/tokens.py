"""Encode text as token ids using a `tokenizers` vocabulary file."""

import json
import os
import re
import struct
from collections.abc import Callable, Sequence
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

ID_BYTES = 4

_WORD_CACHE_SIZE = 400_000

# A plain word consists of Latin letters followed by optional trailing punctuation.
_TRAILING_PUNCTUATION = ".,;:!?#$%&*"
_LATIN_LETTERS = "".join(
    chr(code) for code in (*range(0x80), *range(0xC0, 0x100)) if chr(code).isalpha()
)
_PLAIN_WORD_PATTERN = f"^[{_LATIN_LETTERS}]{{1,40}}[{_TRAILING_PUNCTUATION}]*$"

# Pipeline config of a tokenizer that lowercases, drops whitespace and encodes each run of letters independently.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Byte-level vocabularies map bytes with no visible Latin-1 character to code points starting at 256.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte <= 0x20 or 0x7F <= byte <= 0xA0 or byte == 0xAD
]
_BYTE_TO_CODEPOINT = {byte: 256 + i for i, byte in enumerate(_NON_PRINTABLE_BYTES)}


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a tokenizer file from `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def pack_ids(ids: Sequence[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def create_text_encoder(tokenizer_json: str) -> Callable[[pa.Array], pa.BinaryArray]:
    """Return a function that encodes texts as packed token ids, without adding special tokens. Nulls yield no ids.

    If the tokenizer config shows that words are encoded independently, each distinct word is encoded once, and the
    letters of plain words are passed directly to the tokenizer model. This produces the same ids many times faster.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenize = tokenizer.model.tokenize

    def encode_text(text: str) -> bytes:
        return pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)

    @lru_cache(_WORD_CACHE_SIZE)
    def encode_letters(letters: str) -> bytes:
        byte_chars = (
            letters
            if letters.isascii()
            else letters.encode().decode("latin-1").translate(_BYTE_TO_CODEPOINT)
        )
        return pack_ids([token.id for token in tokenize(byte_chars)])

    def encode_by_word(texts: pa.Array) -> pa.BinaryArray:
        words = pc.ascii_split_whitespace(texts.fill_null(""))
        dict_array = words.flatten().dictionary_encode()
        distinct = dict_array.dictionary
        is_plain = pc.match_substring_regex(dict_array.dictionary, _PLAIN_WORD_PATTERN)
        letters = pc.if_else(
            is_plain, pc.utf8_lower(pc.ascii_rtrim(distinct, _TRAILING_PUNCTUATION)), ""
        )
        remainders = pc.if_else(
            is_plain, pc.utf8_ltrim(distinct, _LATIN_LETTERS), distinct
        )
        ids = pc.binary_join_element_wise(
            _encode_distinct(encode_letters, letters),
            _encode_distinct(encode_text, remainders),
            b"",
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids.take(dict_array.indices)), b""
        )

    if _is_wordwise(json.loads(tokenizer_json)):
        return encode_by_word
    return lambda texts: _encode_distinct(encode_text, texts.fill_null(""))


def _encode_distinct(encode: Callable[[str], bytes], texts: pa.Array) -> pa.BinaryArray:
    dict_array = texts.dictionary_encode()
    return pa.array(
        list(map(encode, dict_array.dictionary.to_numpy(zero_copy_only=False))),
        pa.binary(),
    ).take(dict_array.indices)


def _is_wordwise(config: dict) -> bool:
    added_tokens = config["added_tokens"]
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORDWISE_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORDWISE_PRE_TOKENIZERS
        and all(re.fullmatch(r"<\S+>", token["content"]) for token in added_tokens)
        and not config["model"].get("dropout")
    )
