"""Pack documents into training sequences by concatenating their tokens and splitting at a fixed length.

The first pass tokenizes each partition and records each document's offset within it. A prefix sum over the partition
totals converts these to offsets in a global token stream, which the second pass splits. No shuffle is needed.
"""

from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
)

from riskloom.llm.text import lengths_to_offsets, slice_text_batches
from riskloom.llm.tokens import ID_BYTES, pack_ids, create_text_encoder
from riskloom.plans.skew import broadcast_if_small
from riskloom.sources.tables import create_local_df
from riskloom.workspace import materialize

_TOKENIZE_BATCH_BYTES = 2**23
_TOKENIZED_SCHEMA = (
    "doc_id bigint, part int, before bigint, doc_tokens bigint, ids binary"
)


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Concatenate token ids in row order, appending `end_id` to each document, and split them into sequences.

    `tokenizer` is the content of a tokenizer file; see `read_tokenizer`. Every sequence but the last is full.
    Returns a boundary record per document segment: `doc_id`, `start` (token offset in the document), `length`,
    `doc_tokens`, `sequence_id`, `offset` (in the sequence) and `ids` (little-endian unsigned 32-bit integers).

    Null or empty text produces only `end_id`. Each row is a separate document, even if `doc_id` is duplicated or
    null. Other columns are ignored. Tokens are materialized before global offsets are assigned, so task retries
    cannot change the offsets.
    """
    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    tokenized = materialize(
        texts.mapInArrow(
            lambda batches: _tokenize(batches, tokenizer, end_id), _TOKENIZED_SCHEMA
        ),
        "tokens",
    )
    totals = dict(sorted(tokenized.groupBy("part").sum("doc_tokens").collect()))
    partition_offsets = create_local_df(
        spark,
        zip(totals, accumulate(totals.values(), initial=0)),
        "part int, base bigint",
    )

    doc_start = col("base") + col("before")
    doc_end = doc_start + col("doc_tokens")
    sequence_id_bounds = [
        call_function("div", position, lit(sequence_length))
        for position in (doc_start, doc_end - 1)
    ]
    sequence_start = col("sequence_id") * sequence_length
    segment_start = greatest(doc_start, sequence_start)
    start = segment_start - doc_start
    length = least(doc_end, sequence_start + sequence_length) - segment_start
    return (
        tokenized.join(broadcast_if_small(partition_offsets, len(totals)), "part")
        .withColumn("sequence_id", explode(sequence(*sequence_id_bounds)))
        .select(
            "doc_id",
            start.alias("start"),
            length.alias("length"),
            "doc_tokens",
            "sequence_id",
            (segment_start - sequence_start).alias("offset"),
            substring(
                "ids",
                (start * ID_BYTES + 1).cast("int"),
                (length * ID_BYTES).cast("int"),
            ).alias("ids"),
        )
    )


def assemble_sequences(
    segments: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Combine segments from `pack_documents` into rows of `sequence_id`, padded `ids`, `n_tokens` and `boundaries`."""
    segment_struct = struct("offset", "length", "doc_id", "start", "ids")
    sequences = segments.groupBy("sequence_id").agg(
        sort_array(collect_list(segment_struct)).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    ids = aggregate(
        col("pieces.ids"), lit(b""), lambda acc, segment_ids: concat(acc, segment_ids)
    )
    return sequences.select(
        "sequence_id",
        rpad(ids, sequence_length * ID_BYTES, lit(pack_ids([pad_id]))).alias("ids"),
        "n_tokens",
        transform("pieces", lambda segment: segment.dropFields("ids")).alias(
            "boundaries"
        ),
    )


def _tokenize(
    batches: Iterable[pa.RecordBatch], tokenizer: str, end_id: int
) -> Iterator[pa.RecordBatch]:
    encode = None
    end_id_bytes = pack_ids([end_id])
    token_offset = 0
    for batch in slice_text_batches(batches, _TOKENIZE_BATCH_BYTES):
        encode = encode or create_text_encoder(tokenizer)
        ids = pc.binary_join_element_wise(encode(batch["text"]), end_id_bytes, b"")
        counts = pc.binary_length(ids).to_numpy().astype(np.int64) // ID_BYTES
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "part": np.full(len(ids), TaskContext.get().partitionId(), np.int32),
                "before": token_offset + lengths_to_offsets(counts)[:-1],
                "doc_tokens": counts,
                "ids": ids,
            }
        )
        token_offset += int(counts.sum())
