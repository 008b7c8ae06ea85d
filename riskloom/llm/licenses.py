"""License notice detection using an exact set-containment join between text blocks and templates.

Tokens are word bigrams, so scattered words cannot match a notice. Blocks are twice as long as the longest template
and overlap by half, so every notice is fully contained in a block regardless of line wrapping.
Tokens are ordered by the number of blocks containing them across the corpus, rarest first. A block and a template
with enough overlap must then share a token in their prefixes, and prefix, length and positional filters (following
Xiao, Wang, Lin and Yu) leave few candidate pairs to verify.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_min,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    transform,
)

from riskloom.llm.frames import long_array_literal
from riskloom.llm.text import LOWERCASE_ALNUM_TABLE, WordBatch, slice_text_batches
from riskloom.plans.skew import broadcast_if_small
from riskloom.sources.tables import create_local_df
from riskloom.workspace import materialize


class LicenseTemplate(NamedTuple):
    label: str
    text: str


# The shortest phrases that name a license.
NAME_TEMPLATES = (
    LicenseTemplate("mit", "under the MIT license"),
    LicenseTemplate("apache-2", "Apache License Version 2"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
)

# The name templates plus distinctive sentences from the standard notices of common licenses.
STANDARD_TEMPLATES = (
    *NAME_TEMPLATES,
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    LicenseTemplate(
        "apache-2",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    LicenseTemplate("gpl", "under the GNU General Public License"),
    LicenseTemplate("gpl", "terms of the GNU General Public License"),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("agpl", "GNU Affero General Public License"),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
)

_BLOCK_SCHEMA = "row bigint, doc_id bigint, n_words bigint, start bigint, places array<bigint>, tokens array<bigint>"
_PREFIX_SCHEMA = "rank bigint, template int, needed int, template_rest int"
_TEMPLATE_SCHEMA = (
    "template int, label string, wording array<bigint>, ranks array<bigint>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = STANDARD_TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Find templates with at least a `threshold` fraction of their word bigrams in a single block of `text`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased, indexed from 0. Returns
    `doc_id`, `n_words` and `matches` for each row. A match has `template` (its index), `label`, `containment` (in
    the best block), `first_block` (the word offset of the first matching block) and `verbatim_at` (the word
    offsets of all exact matches).

    Null or empty text has no words and no matches. Rows are scanned independently, even if `doc_id` is
    duplicated or null. Other columns are ignored.
    """
    if not templates or not 0 < threshold <= 1:
        raise ValueError(
            "There must be a template, and the threshold must be above 0 and at most 1."
        )
    vocabulary, template_tokens = _tokenize_templates(templates)
    stride = max(map(len, template_tokens)) + 1
    texts = docs.select(
        monotonically_increasing_id().alias("row"), col("doc_id").cast("bigint"), "text"
    )
    blocks = materialize(
        texts.mapInArrow(
            lambda batches: _split_into_blocks(batches, vocabulary, stride),
            _BLOCK_SCHEMA,
        ),
        "blocks",
    )

    template_matches = (
        _containment_join(
            blocks,
            templates,
            template_tokens,
            _rank_tokens_by_rarity(blocks, len(vocabulary)),
            threshold,
        )
        .groupBy("row", "template", "label")
        .agg(
            F.max("containment").alias("containment"),
            F.min("start").alias("first_block"),
            sort_array(flatten(collect_list(_exact_match_positions(stride)))).alias(
                "verbatim_at"
            ),
        )
    )
    match = struct(*template_matches.columns[1:])
    matches = template_matches.groupBy("row").agg(
        sort_array(collect_list(match)).alias("matches")
    )
    scanned = blocks.filter("start = 0").join(matches, "row", "left")
    return scanned.select(
        "doc_id", "n_words", coalesce("matches", array()).alias("matches")
    )


def _tokenize_templates(
    templates: Sequence[LicenseTemplate],
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the sorted vocabulary of bigram hashes, and each template as a sequence of vocabulary indexes."""
    words = WordBatch(
        pa.array([template.text for template in templates]), LOWERCASE_ALNUM_TABLE
    )
    if words.counts.min() < 2:
        raise ValueError("A template needs at least two words.")
    vocabulary, tokens = np.unique(
        words.run_hashes(2, np.flatnonzero(words.begins_run(2))), return_inverse=True
    )
    return vocabulary, np.split(tokens, np.cumsum(words.counts - 1)[:-1])


def _split_into_blocks(
    batches: Iterable[pa.RecordBatch], vocabulary: np.ndarray, stride: int
) -> Iterator[pa.RecordBatch]:
    """Yield each text's first block and any other blocks that contain a template token.

    Out-of-vocabulary tokens are dropped because they cannot contribute to an overlap.
    """
    for batch in slice_text_batches(batches):
        words = WordBatch(batch["text"], LOWERCASE_ALNUM_TABLE)
        bigram_starts = np.flatnonzero(words.begins_run(2))
        hashes = words.run_hashes(2, bigram_starts)
        tokens = np.searchsorted(vocabulary[:-1], hashes)
        in_vocabulary = vocabulary[tokens] == hashes
        bigram_starts = bigram_starts[in_vocabulary]
        tokens = tokens[in_vocabulary]
        positions = words.places[bigram_starts]

        primary_block_keys = words.owners[bigram_starts] << 32 | positions // stride
        overlap_indices = np.flatnonzero(positions >= stride)
        token_block_keys = np.concatenate(
            [primary_block_keys, primary_block_keys[overlap_indices] - 1]
        )
        order = np.argsort(token_block_keys, kind="stable")
        token_indices = np.concatenate([np.arange(len(positions)), overlap_indices])[
            order
        ]
        block_keys = np.union1d(token_block_keys, np.arange(batch.num_rows) << 32)
        offsets = np.append(
            np.searchsorted(token_block_keys[order], block_keys), len(token_indices)
        ).astype(np.int32)
        yield pa.record_batch(
            {
                "row": batch["row"].take(block_keys >> 32),
                "doc_id": batch["doc_id"].take(block_keys >> 32),
                "n_words": words.counts[block_keys >> 32],
                "start": (block_keys & 0xFFFFFFFF) * stride,
                "places": pa.ListArray.from_arrays(offsets, positions[token_indices]),
                "tokens": pa.ListArray.from_arrays(offsets, tokens[token_indices]),
            }
        )


def _rank_tokens_by_rarity(blocks: DataFrame, token_count: int) -> np.ndarray:
    """Return each token's global rank, rarest first. Collects one count per template token to the driver."""
    block_tokens = blocks.select(explode(array_distinct("tokens")).alias("token"))
    counts = dict(block_tokens.groupBy("token").count().collect())
    return np.argsort(
        np.argsort(
            [counts.get(token, 0) for token in range(token_count)], kind="stable"
        )
    )


def _containment_join(
    blocks: DataFrame,
    templates: Sequence[LicenseTemplate],
    template_tokens: list[np.ndarray],
    token_ranks: np.ndarray,
    threshold: float,
) -> DataFrame:
    """Return each (block, template) pair that meets the threshold exactly once, with its `containment`."""
    prefix_rows, template_rows = [], []
    for template_id, (template, tokens) in enumerate(
        zip(templates, template_tokens, strict=True)
    ):
        ranks = np.unique(token_ranks[tokens]).tolist()
        min_overlap = math.ceil(Fraction(str(threshold)) * len(ranks))
        prefix_rows += [
            (ranks[i], template_id, min_overlap, len(ranks) - i)
            for i in range(len(ranks) - min_overlap + 1)
        ]
        template_rows.append((template_id, template.label, tokens.tolist(), ranks))
    token_count = sum(map(len, template_tokens))
    prefix_index = broadcast_if_small(
        create_local_df(blocks.sparkSession, prefix_rows, _PREFIX_SCHEMA), token_count
    )
    templates_df = broadcast_if_small(
        create_local_df(blocks.sparkSession, template_rows, _TEMPLATE_SCHEMA),
        token_count,
    )

    global_min_overlap = min(min_overlap for _, _, min_overlap, _ in prefix_rows)
    ranks = long_array_literal(token_ranks)
    block_ranks = sort_array(
        transform(array_distinct("tokens"), lambda token: ranks[token.cast("int")])
    )
    size = F.size("held")
    block_prefix = F.slice("held", 1, greatest(size - global_min_overlap + 1, lit(0)))
    length_filter = size >= col("needed")
    positional_filter = least(size - col("at"), col("template_rest")) >= col("needed")
    overlap = array_intersect("held", "ranks")
    return (
        blocks.filter(F.size("tokens") >= global_min_overlap)
        .withColumn("held", block_ranks)
        .select("*", posexplode(block_prefix).alias("at", "rank"))
        .join(prefix_index, "rank")
        .filter(length_filter & positional_filter)
        .join(templates_df, "template")
        .filter(
            (array_min(overlap) == col("rank")) & (F.size(overlap) >= col("needed"))
        )
        .withColumn("containment", F.size(overlap) / F.size("ranks"))
    )


def _exact_match_positions(stride: int) -> Column:
    """Return the word offsets of exact template matches that start in the first half of a block."""
    length = F.size("wording")

    def is_match_start(position: Column, index: Column) -> Column:
        is_contiguous = get("places", index + length - 1) == position + length - 1
        tokens_match = F.slice("tokens", index + 1, length) == col("wording")
        return (position < col("start") + stride) & is_contiguous & tokens_match

    return F.filter("places", is_match_start)
