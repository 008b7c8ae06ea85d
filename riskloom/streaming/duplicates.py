"""Duplicate payment detection: exact within the watermark, or approximate with no time limit."""

import math
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from riskloom.functions.clock import to_micros
from riskloom.schema import PAYMENT_KEY
from riskloom.sources.tables import drop_null_rows
from riskloom.streaming.bloom import PAGE_CAPACITY, BloomPage
from riskloom.streaming.feeds import EVENT_INSTANT, Feed
from riskloom.streaming.sinks import (
    StreamingTable,
    append_to_table,
    get_or_init_stream_setting,
    write_batch,
)

_OUTPUT_COLUMNS = ["record_id", "transaction_id", "maybe_duplicate"]


def drop_resent(feed: Feed, progress_dir: str, table_dir: str) -> StreamingTable:
    """Deduplicate payments, appending the first on-time delivery of each in the batch in which it arrives.

    A row without a transaction id is always a distinct payment. A payment's state is evicted once a duplicate
    could no longer be on time. `dropDuplicates` would keep an arbitrary duplicate within a batch, so the state
    holds the earliest delivery instead, tagged with the timestamp of its batch.
    """
    delivery = struct(
        "received_at",
        "record_id",
        "batch_time",
        struct(*feed.rows.columns).alias("row"),
    )
    fallback_key = when(col("transaction_id").isNull(), col("record_id")).alias(
        "on_its_own"
    )
    payments = (
        replace(feed, closing=None)
        .timely_rows()
        .withColumn("batch_time", current_timestamp())
        .groupBy(EVENT_INSTANT, *PAYMENT_KEY, fallback_key)
        .agg(F.min(delivery).alias("first"), F.max("batch_time").alias("this_batch"))
        .where("first.batch_time = this_batch")
        .select("first.row.*")
    )
    writer = feed.writer(payments, f"{progress_dir}/checkpoint").outputMode("update")
    query = writer.foreachBatch(
        lambda batch, batch_id: write_batch(batch, table_dir, batch_id)
    ).start()
    return StreamingTable.of_files(feed.spark, query, table_dir, payments.schema)


def screen_duplicates(
    feed: Feed, progress_dir: str, table_dir: str, capacity: int = 10**9
) -> StreamingTable:
    """Flag each row with a transaction id as `maybe_duplicate` if its id, user and amount may have been seen before.

    There are no false negatives, however late a duplicate arrives, and the false positive rate is under 1%. The
    Bloom filter uses two bytes for each of `capacity` payments, and its size is fixed when the stream first starts.
    It is kept in Spark's state store as small pages, and a batch accesses only the pages its payments hash to. Far
    beyond its capacity, the stream fails rather than produce more false positives.
    """
    n_pages = get_or_init_stream_setting(
        feed.spark, progress_dir, "pages", max(1, math.ceil(capacity / PAGE_CAPACITY))
    )

    def flag_and_assign_pages(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Flag duplicates within a chunk. They need no Bloom lookup, so they are spread across pages to avoid skew."""
        for chunk in chunks:
            chunk = _flag_batch_duplicates(chunk)
            yield chunk.assign(
                page=np.where(
                    chunk["maybe_duplicate"],
                    chunk["page"],
                    chunk["fingerprint"] % n_pages,
                )
            )

    fingerprinted = drop_null_rows(feed.rows, ["transaction_id"]).select(
        "record_id",
        "transaction_id",
        to_micros("received_at").alias("received_us"),
        xxhash64("transaction_id", isnull("user_id"), "user_id", "amount").alias(
            "fingerprint"
        ),
        pmod(xxhash64("record_id"), lit(n_pages)).alias("page"),
        lit(False).alias("maybe_duplicate"),
    )
    flagged = (
        fingerprinted.mapInPandas(flag_and_assign_pages, fingerprinted.schema)
        .groupBy("page")
        .applyInPandasWithState(
            _flag_duplicates_with_bloom_page,
            fingerprinted.select(*_OUTPUT_COLUMNS).schema,
            "bits binary, n_items bigint",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    return append_to_table(feed, flagged, progress_dir, table_dir)


def _flag_batch_duplicates(pdf: pd.DataFrame) -> pd.DataFrame:
    sorted_pdf = pdf.sort_values(["received_us", "record_id"], ignore_index=True)
    return sorted_pdf.assign(
        maybe_duplicate=sorted_pdf["maybe_duplicate"]
        | sorted_pdf.duplicated("fingerprint")
    )


def _flag_duplicates_with_bloom_page(
    _: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    bloom_page = BloomPage(*state.get) if state.exists else BloomPage()
    pending = None
    # Only the earliest row of each payment needs to be buffered until the last chunk.
    for chunk in chunks:
        pending = _flag_batch_duplicates(pd.concat([pending, chunk]))
        yield pending.loc[pending["maybe_duplicate"], _OUTPUT_COLUMNS]
        pending = pending[~pending["maybe_duplicate"]].copy()
    fingerprints = pending["fingerprint"].to_numpy()
    pending["maybe_duplicate"] |= bloom_page.may_contain(fingerprints)
    bloom_page.add(fingerprints[~pending["maybe_duplicate"]])
    state.update((bloom_page.to_bytes(), bloom_page.n_items))
    yield pending[_OUTPUT_COLUMNS]
