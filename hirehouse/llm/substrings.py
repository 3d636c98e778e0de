"""Substring deduplication: use recompression to remove passages that occur earlier in the corpus.

1. Recompression assigns every window of words an anchor, a high-level symbol shared by all
   identical windows. Consecutive windows with the same anchor form a span (a ``STRETCH`` record).
   Only spans are shuffled.
2. Spans are grouped by anchor. A span with a unique anchor has no duplicates. A span whose
   fingerprint matches an earlier span's is a duplicate in its entirety.
3. This leaves distinct spans that share an anchor, e.g. at the edges of a copied passage. The
   windows of these candidates are verified individually, using the same shuffle logic.

There are no false negatives. Words are compared by one 64-bit hash, and spans by two.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirehouse.llm import arrays, documents, worker_memory
from hirehouse.llm.cluster import prepare_workers, checkpoint_and_clean_shuffle
from hirehouse.llm.documents import DOC_KEY
from hirehouse.llm.expressions import total
from hirehouse.llm.recompression import find_window_anchors
from hirehouse.llm.words import SpanHasher, Words

# A task parses PARSE_BYTES of text at a time, and deduplicates within SEND_BYTES before shuffling.
PARSE_BYTES = 2**19
SEND_BYTES = 2**24
TEXT_BYTES_PER_BUCKET = 2**22

# A span: the windows of one document that start at word offsets ``first`` through ``last``.
STRETCH = np.dtype(
    [
        ("doc_order", "<i8"),
        ("text_hash", "<i8"),
        ("first", "<i4"),
        ("last", "<i4"),
        ("anchor", "<u8"),
        ("fingerprint", "<u8"),
    ]
)
PARCELS = "bucket long, is_repeat boolean, stretches binary"
VERDICTS = "doc_order long, text_hash long, first int, last int, is_repeat boolean"
CLEANED = "text string, n_words long, removed array<struct<start: long, length: long>>"


def remove_repeated_spans(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove from each ``text`` all words covered by a window that also occurs earlier.

    "Earlier" means in a document with a smaller ``doc_id``, or at a smaller offset in the same
    document, and is evaluated against the input. Words are split on ASCII whitespace and compared
    without normalization. Whitespace between two words that remain adjacent is preserved.

    Returns every row with its cleaned ``text``, plus ``n_words`` (before removal), ``n_removed``
    and ``removed`` (the removed spans, as zero-based word offsets). Existing columns with these
    names are overwritten.

    A null text stays null and has no words. A text shorter than the window is unchanged. Texts are
    parsed in full, regardless of length. Duplicate rows count as one document, so they get the same
    result and are not deduplicated against each other. Different texts with the same id are ordered
    by hash; null ids sort last.
    """
    return documents.unnest_columns(
        _with_cleaned_text(docs, window),
        text=F.col("cut.text"),
        n_words=F.col("cut.n_words"),
        n_removed=total(F.col("cut.removed.length")),
        removed=F.col("cut.removed"),
    )


def deduplicate_substrings(docs: DataFrame, window: int = 20) -> DataFrame:
    """Like ``remove_repeated_spans``, but add no columns and drop rows with every word removed."""
    first_span_length = F.get("cut.removed", 0)["length"]
    retained_df = _with_cleaned_text(docs, window).filter(
        ~first_span_length.eqNullSafe(F.col("cut.n_words"))
    )
    return documents.unnest_columns(retained_df, text=F.col("cut.text"))


def find_repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """Return ``[*DOC_KEY, first, last]``: the word offset ranges where duplicate windows start."""
    if window < 1:
        raise ValueError("a window holds at least one word")
    prepare_workers(docs.sparkSession)
    texts = documents.select_keyed_texts(docs)
    buckets = 1 + documents.total_text_bytes(texts) // TEXT_BYTES_PER_BUCKET
    anchor_matches = _compare_spans_by_anchor(
        texts, partial(_build_anchored_spans, window=window), buckets
    )
    candidates = texts.join(
        _collect_spans_by_document(anchor_matches.filter(~F.col("is_repeat"))), DOC_KEY
    )
    window_matches = _compare_spans_by_anchor(
        candidates, partial(_expand_to_windows, window=window), buckets
    )
    return anchor_matches.union(window_matches).filter("is_repeat").drop("is_repeat")


def _with_cleaned_text(docs: DataFrame, window: int) -> DataFrame:
    """Return the nested rows with an added ``cut`` struct that follows the ``CLEANED`` schema."""
    repeated_spans = _collect_spans_by_document(find_repeated_windows(docs, window))

    @F.arrow_udf(CLEANED)
    def clean_texts(texts: pa.Array, stretches: pa.Array) -> pa.Array:
        slices = arrays.iter_block_slices(texts, PARSE_BYTES)
        return pa.concat_arrays(
            [_remove_spans(texts[part], stretches[part], window) for part in slices]
        )

    joined = documents.nest_columns(docs, *documents.key_columns()).join(
        repeated_spans, DOC_KEY, "left"
    )
    # Mark the UDF nondeterministic so that a downstream filter does not evaluate it a second time.
    clean_udf = clean_texts.asNondeterministic()
    return joined.withColumn(
        "cut", clean_udf(F.col("row.text").cast("string"), "stretches")
    )


def _collect_spans_by_document(stretches: DataFrame) -> DataFrame:
    span_list = F.collect_list(F.struct("first", "last")).alias("stretches")
    return stretches.groupBy(DOC_KEY).agg(span_list)


def _compare_spans_by_anchor(
    texts: DataFrame,
    extract_spans: Callable[[pa.RecordBatch], np.ndarray],
    buckets: int,
) -> DataFrame:
    """Shuffle spans by anchor, and checkpoint the duplicates and the unverified candidates."""

    def emit_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_memory.reset_worker_memory()
        for batch in batches:
            for block in (
                batch[part]
                for part in arrays.iter_block_slices(batch["text"], SEND_BYTES)
            ):
                slices = arrays.iter_block_slices(block["text"], PARSE_BYTES)
                spans = np.concatenate([extract_spans(block[part]) for part in slices])
                yield from _partition_spans(spans, buckets)

    # Sort so that a retried task builds the same blocks and emits the same shuffle records.
    serialized_spans = texts.sortWithinPartitions(DOC_KEY).mapInArrow(
        emit_spans, PARCELS
    )
    return checkpoint_and_clean_shuffle(
        serialized_spans.groupBy("bucket").applyInArrow(_classify_spans, VERDICTS)
    )


def _build_anchored_spans(block: pa.RecordBatch, window: int) -> np.ndarray:
    words = Words.of(block["text"])
    hashes = words.hashes()
    symbols, anchor_idx = find_window_anchors(hashes, window)
    n_windows = np.maximum(words.counts - window + 1, 0)
    starts = arrays.concat_ranges(words.bounds[:-1], n_windows)
    doc_idx = arrays.lengths_to_segment_ids(n_windows)
    run_starts, lengths = arrays.find_runs(
        arrays.mark_run_starts(anchor_idx[starts], doc_idx)
    )
    first = starts[run_starts]
    last = starts[run_starts] + lengths - 1
    anchors = symbols.take(anchor_idx[first])
    hasher = SpanHasher(hashes)
    spans = _build_spans(block, words, doc_idx[run_starts], first, last)
    # Identical windows also share the anchor's context, so hashing it avoids most false matches.
    spans["anchor"] = anchors.name + hasher(anchors.low, anchors.high)
    spans["fingerprint"] = hasher(first, last + window)
    return spans


def _expand_to_windows(block: pa.RecordBatch, window: int) -> np.ndarray:
    """Expand the block's spans into one span per window, each with two fingerprints."""
    words = Words.of(block["text"])
    hashes = words.hashes()
    doc_idx, first, last = _flatten_spans(block["stretches"], words)
    starts = arrays.concat_ranges(first, last - first + 1)
    spans = _build_spans(
        block, words, np.repeat(doc_idx, last - first + 1), starts, starts
    )
    spans["anchor"] = SpanHasher(arrays.mix64(hashes))(starts, starts + window)
    spans["fingerprint"] = SpanHasher(hashes)(starts, starts + window)
    return spans


def _build_spans(
    block: pa.RecordBatch,
    words: Words,
    doc_idx: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
) -> np.ndarray:
    """Build spans from block-level word offsets, setting only the document key and offsets."""
    spans = np.empty(len(doc_idx), STRETCH)
    for name in DOC_KEY:
        spans[name] = block[name].to_numpy()[doc_idx]
    spans["first"], spans["last"] = (
        first - words.bounds[doc_idx],
        last - words.bounds[doc_idx],
    )
    return spans


def _flatten_spans(
    span_lists: pa.ListArray, words: Words
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each span's document index and its first and last window offsets within the block."""
    doc_idx = arrays.lengths_to_segment_ids(
        span_lists.value_lengths().fill_null(0).to_numpy()
    )
    first, last = (
        field.to_numpy() + words.bounds[doc_idx]
        for field in span_lists.flatten().flatten()
    )
    return doc_idx, first, last


def _partition_spans(stretches: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """Partition a block's spans into buckets. To limit skew, at most two per anchor go to its bucket.

    Later occurrences within the block are known duplicates, and two distinct spans are enough to
    make every span with that anchor a candidate. The other spans are therefore already classified,
    and are partitioned by document key instead.
    """
    distinct_spans, duplicates = _split_duplicate_spans(stretches)
    anchor_order = np.argsort(distinct_spans["anchor"], kind="stable")
    anchors = distinct_spans["anchor"][anchor_order]
    overflow_idx = anchor_order[2:][anchors[2:] == anchors[:-2]]
    unclassified = np.delete(distinct_spans, overflow_idx)
    yield _serialize_spans(
        unclassified, unclassified["anchor"] % buckets, is_repeat=None
    )
    for classified, is_repeat in (
        (duplicates, True),
        (distinct_spans.take(overflow_idx), False),
    ):
        doc_hash = arrays.mix64(
            (classified["doc_order"] ^ classified["text_hash"]).view(np.uint64)
        )
        yield _serialize_spans(classified, doc_hash % buckets, is_repeat)


def _serialize_spans(
    stretches: np.ndarray, bucket: np.ndarray, is_repeat: bool | None
) -> pa.RecordBatch:
    order = np.argsort(bucket, kind="stable")
    run_starts, lengths = arrays.find_runs(arrays.mark_run_starts(bucket[order]))
    return pa.record_batch(
        {
            "bucket": bucket[order[run_starts]].view(np.int64),
            "is_repeat": pa.repeat(pa.scalar(is_repeat, pa.bool_()), len(run_starts)),
            "stretches": arrays.pack_binary(
                stretches.take(order), arrays.lengths_to_offsets(lengths)
            ),
        }
    )


def _split_duplicate_spans(stretches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first occurrence of each distinct span, and the duplicates at later positions."""
    fingerprint_order = np.argsort(stretches["fingerprint"])
    has_match = _is_duplicated(stretches["fingerprint"][fingerprint_order])
    matched_idx = fingerprint_order[has_match]
    sort_keys = [
        stretches[name][matched_idx]
        for name in ("fingerprint", "anchor", *DOC_KEY, "first")
    ]
    order = np.lexsort(sort_keys[::-1])
    sort_keys, matched_idx = [key[order] for key in sort_keys], matched_idx[order]
    is_duplicate = ~arrays.mark_run_starts(*sort_keys[:2])
    duplicate_idx = np.sort(
        matched_idx[is_duplicate & arrays.mark_run_starts(*sort_keys[2:])]
    )
    return np.delete(stretches, matched_idx[is_duplicate]), stretches.take(
        duplicate_idx
    )


def _is_duplicated(ordered: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur more than once in a sorted array."""
    is_first = arrays.mark_run_starts(ordered)
    return ~(is_first & np.roll(is_first, -1))


def _classify_spans(parcels: pa.Table) -> pa.Table:
    repeat_flag = parcels["is_repeat"]
    unclassified, known_duplicates, known_candidates = (
        arrays.unpack_binary(parcels.filter(condition)["stretches"], STRETCH)[0]
        for condition in (repeat_flag.is_null(), repeat_flag, pc.invert(repeat_flag))
    )
    distinct_spans, duplicates = _split_duplicate_spans(unclassified)
    anchor_order = np.argsort(distinct_spans["anchor"])
    candidates = distinct_spans.take(
        anchor_order[_is_duplicated(distinct_spans["anchor"][anchor_order])]
    )
    matches = np.concatenate(
        [known_duplicates, duplicates, known_candidates, candidates]
    )
    columns = {name: matches[name].copy() for name in (*DOC_KEY, "first", "last")}
    is_repeat = np.arange(len(matches)) < len(known_duplicates) + len(duplicates)
    return pa.table(columns | {"is_repeat": is_repeat})


def _remove_spans(
    texts: pa.Array, repeated_spans: pa.ListArray, window: int
) -> pa.StructArray:
    words = Words.of(texts)
    doc_idx, first, last = _flatten_spans(repeated_spans, words)
    order = np.argsort(first)
    doc_idx = doc_idx[order]
    first = first[order]
    max_end = np.maximum.accumulate(last[order] + window)
    run_starts, lengths = arrays.find_runs(
        arrays.mark_run_starts(doc_idx) | (first > np.roll(max_end, 1))
    )
    doc_idx = doc_idx[run_starts]
    start = first[run_starts]
    end = max_end[run_starts + lengths - 1]

    # Remove each span's trailing whitespace too, or its leading whitespace if it ends the text.
    at_end = end == words.bounds[doc_idx + 1]
    trim_leading = at_end & (start > words.bounds[doc_idx])
    byte_start = np.where(trim_leading, words.ends[start - 1], words.starts[start])
    byte_end = np.where(
        at_end, words.ends[end - 1], words.starts.take(end, mode="clip")
    )
    data, text_offsets = arrays.unpack_binary(texts, np.uint8)
    # The words' byte offsets include one separator per preceding text, so subtract those.
    removed_idx = arrays.concat_ranges(byte_start - doc_idx, byte_end - byte_start)
    cleaned = arrays.pack_binary(
        np.delete(data, removed_idx),
        text_offsets - np.searchsorted(removed_idx, text_offsets),
    )

    nullable_idx = pa.array(
        np.arange(len(texts)), mask=texts.is_null().to_numpy(zero_copy_only=False)
    )
    spans = pa.StructArray.from_arrays(
        [start - words.bounds[doc_idx], end - start], ["start", "length"]
    )
    removed = pa.ListArray.from_arrays(
        np.searchsorted(doc_idx, np.arange(len(texts) + 1)), spans
    )
    return pa.StructArray.from_arrays(
        [cleaned.take(nullable_idx).view(pa.string()), words.counts, removed],
        ["text", "n_words", "removed"],
    )
