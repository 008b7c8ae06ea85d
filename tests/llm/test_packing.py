"""Sequence packing preserves the token stream exactly and fills every sequence except the last."""

import random
import zlib
from collections import defaultdict

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from riskloom.llm.packing import assemble_sequences, pack_documents
from riskloom.llm.queries import TOKENIZER_FILE, packed_pieces
from riskloom.llm.tokens import pack_ids, read_tokenizer, create_text_encoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import get_query_plan, records, read_arrow_table


def reference_token_ids(texts, tokenizer_file: str = TOKENIZER_FILE) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(read_tokenizer(tokenizer_file))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(name):
    parts = [
        *"aAeZsßÉéíÿÞàİΣ1.,!#&'̌́ ­\x1c\x85\x00😀 \n\x0b",
        "  ",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    texts = [
        "<|ENDOFTEXT|>",
        *("".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(20_000)),
    ]
    encode = create_text_encoder(read_tokenizer(name))
    assert encode(pa.array(texts)).to_pylist() == list(
        map(pack_ids, reference_token_ids(texts, name))
    )


def test_pieces_cover_documents_and_sequences_contiguously_without_shuffle(
    spark, tiny_dir
):
    docs = read_arrow_table(tiny_dir, "documents").to_pydict()
    ids_by_doc = {
        doc_id: [*token_ids, 1]
        for doc_id, token_ids in zip(
            docs["doc_id"], reference_token_ids(docs["text"]), strict=True
        )
    }
    pieces = packed_pieces(spark, tiny_dir)
    position = 0
    consumed = defaultdict(int)
    for piece in records(pieces, "sequence_id", "offset"):
        token_ids, start, length = (
            ids_by_doc[piece["doc_id"]],
            consumed[piece["doc_id"]],
            piece["length"],
        )
        assert (piece["sequence_id"], piece["offset"]) == divmod(
            position, 2048
        ) and piece["offset"] + length <= 2048
        assert (piece["start"], piece["doc_tokens"]) == (start, len(token_ids))
        assert piece["ids_crc32"] == zlib.crc32(
            pack_ids(token_ids[start : start + length])
        )
        position, consumed[piece["doc_id"]] = position + length, start + length
    assert consumed == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert "hashpartitioning" not in get_query_plan(pieces)


def test_edge_case_rows_across_partitions_form_one_padded_stream(spark):
    texts = [*EDGE_CASE_TEXTS, " ".join(generate_words(1, 20_000)), "twice", "twice"]
    docs = with_conflicting_columns(
        documents(spark, texts, [None, *range(8), 9, 9]), "ids"
    )
    pieces = pack_documents(
        docs, read_tokenizer(TOKENIZER_FILE), end_id=1, sequence_length=100
    )
    sequences = records(
        assemble_sequences(pieces, pad_id=7, sequence_length=100), "sequence_id"
    )
    stream = [
        token for token_ids in reference_token_ids(texts) for token in (*token_ids, 1)
    ]
    assert b"".join(row["ids"] for row in sequences) == pack_ids(
        stream + [7] * (-len(stream) % 100)
    )
    assert sequences[0]["boundaries"][0] == {
        "offset": 0,
        "length": 1,
        "doc_id": None,
        "start": 0,
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(
            documents(spark, []), read_tokenizer(TOKENIZER_FILE), end_id=1
        ).count()
        == 0
    )
