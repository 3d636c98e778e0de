"""Word shingling and prefix filtering by corpus-wide document frequency.

Two sets with Jaccard similarity of at least ``t`` share one of the first ``n - ceil(t * n) + 1`` of
their ``n`` shingles, under any global ordering. Ordered by ascending frequency, that prefix mostly
contains shingles unique to the document and excludes boilerplate.

Counting takes two shuffles. Each block of documents sends its distinct shingles, packed, to the
buckets that aggregate the counts, so even a very common shingle is shuffled only once per block.
The totals are sent back to the block, whose posting lists map shingles to documents. Shingles are
counted by token (a truncated hash). A token collision only produces a false-positive candidate.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from hirehouse.llm import arrays, documents, worker_memory
from hirehouse.llm.documents import DOC_KEY
from hirehouse.llm.words import SpanHasher, Words

BLOCK_BYTES = 2**22
TEXT_BYTES_PER_BUCKET = 2**23

# Posting lists are concatenated in token order. This bit flags the first document of each list.
FIRST_HOLDER = np.uint16(2**15)

SUMMARY = np.dtype(
    [(name, "<i8") for name in (*DOC_KEY, "n_shingles", "digest_a", "digest_b")]
)
PARCEL = pa.schema(
    {"bucket": pa.int64(), "block": pa.int64()}
    | dict.fromkeys(["tokens", "counts", "holders", "summaries"], pa.binary())
)


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes and their text indices, sorted by hash.

    Only ASCII letters are lowercased. A text with fewer than ``width`` words yields one shingle of
    all its words, and a text with no words yields none.
    """
    words = Words.of(pc.ascii_lower(texts))
    widths = np.minimum(words.counts, width)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    starts = arrays.concat_ranges(words.bounds[:-1], counts)
    doc_idx = arrays.lengths_to_segment_ids(counts)
    hashes = SpanHasher(words.hashes())(starts, starts + widths[doc_idx])
    order = np.argsort(hashes, kind="stable")
    hashes, doc_idx = hashes[order], doc_idx[order]
    is_first = arrays.mark_run_starts(hashes, doc_idx)
    return hashes[is_first], doc_idx[is_first]


def min_required_overlap(
    size: np.ndarray | int, threshold: Fraction
) -> np.ndarray | int:
    """Compute ``ceil(threshold * size)`` using integer arithmetic."""
    return -(-size * threshold.numerator // threshold.denominator)


def compute_rare_prefixes(
    texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return ``[*DOC_KEY, n_shingles, digest_a, digest_b, prefix]`` per ``[*DOC_KEY, text]`` row.

    The digests fingerprint the shingle set. ``prefix`` contains only the prefix tokens that also
    occur in another row.
    """
    bucket_bits = (
        documents.total_text_bytes(texts) // TEXT_BYTES_PER_BUCKET
    ).bit_length()

    def emit_frequency_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        worker_memory.reset_worker_memory()
        block_id = TaskContext.get().partitionId() << 32
        for batch in batches:
            for block_slice in arrays.iter_block_slices(
                batch["text"], BLOCK_BYTES, int(FIRST_HOLDER)
            ):
                block_id += 1
                yield from _build_frequency_requests(
                    batch[block_slice], block_id, width, bucket_bits
                ).to_batches()

    message_schema = from_arrow_schema(PARCEL)
    output_schema = (
        "".join(f"{name} long, " for name in SUMMARY.names) + "prefix array<long>"
    )
    # Sort so that a retried task builds the same blocks and emits the same messages.
    return (
        texts.sortWithinPartitions(DOC_KEY)
        .mapInArrow(emit_frequency_requests, message_schema)
        .groupBy("bucket")
        .applyInArrow(_build_frequency_responses, message_schema)
        .groupBy("block")
        .applyInArrow(
            lambda responses: _select_prefixes(responses, threshold), output_schema
        )
    )


def _build_frequency_requests(
    block: pa.RecordBatch, block_id: int, width: int, bucket_bits: int
) -> pa.Table:
    """Build one message of tokens and counts per bucket.

    The block's posting lists and document summaries go to a dedicated negative bucket.
    """
    hashes, doc_idx = compute_shingle_sets(block["text"], width)
    summaries = np.zeros(len(block), SUMMARY)
    for name in DOC_KEY:
        summaries[name] = block[name].to_numpy()
    summaries["n_shingles"] = np.bincount(doc_idx, minlength=len(block))
    np.add.at(summaries["digest_a"], doc_idx, hashes.view(np.int64))
    np.add.at(summaries["digest_b"], doc_idx, arrays.mix64(hashes).view(np.int64))

    # A token's upper bits are its bucket id, so only the lower 32 bits need to be sent.
    tokens = hashes >> (32 - bucket_bits)
    is_first = arrays.mark_run_starts(tokens)
    token_starts, counts = arrays.find_runs(is_first)
    tokens = tokens[token_starts].view(np.int64)
    bucket_starts, lengths = arrays.find_runs(arrays.mark_run_starts(tokens >> 32))
    offsets = arrays.lengths_to_offsets(lengths)
    requests = _build_message_table(
        bucket=tokens[bucket_starts] >> 32,
        block=np.full(len(lengths), block_id),
        tokens=arrays.pack_binary(tokens.astype(np.uint32), offsets),
        counts=arrays.pack_binary(counts.clip(max=0xFFFF).astype(np.uint16), offsets),
    )
    postings = _build_message_table(
        bucket=[-block_id],
        block=[block_id],
        holders=[(doc_idx.astype(np.uint16) | is_first * FIRST_HOLDER).tobytes()],
        summaries=[summaries.tobytes()],
    )
    return pa.concat_tables([requests, postings])


def _build_frequency_responses(questions: pa.Table) -> pa.Table:
    """Return, per block, each token's log-scale frequency (0 if unique) and the shared tokens."""
    if questions["bucket"][0].as_py() < 0:
        return questions
    tokens, offsets = arrays.unpack_binary(questions["tokens"], np.uint32)
    counts, _ = arrays.unpack_binary(questions["counts"], np.uint16)
    _, inverse_idx = np.unique(tokens, return_inverse=True)
    log_frequency = np.ceil(4 * np.log2(np.bincount(inverse_idx, counts))).astype(
        np.uint8
    )[inverse_idx]
    shared_idx = np.flatnonzero(log_frequency)
    return _build_message_table(
        bucket=questions["bucket"],
        block=questions["block"],
        tokens=arrays.pack_binary(
            tokens[shared_idx], np.searchsorted(shared_idx, offsets)
        ),
        counts=arrays.pack_binary(log_frequency, offsets),
    )


def _select_prefixes(responses: pa.Table, threshold: Fraction) -> pa.Table:
    responses = responses.sort_by("bucket")
    summaries, _ = arrays.unpack_binary(responses["summaries"], SUMMARY)
    postings, _ = arrays.unpack_binary(responses["holders"], np.uint16)
    log_frequency, _ = arrays.unpack_binary(responses["counts"], np.uint8)
    lower_bits, offsets = arrays.unpack_binary(responses["tokens"], np.uint32)
    upper_bits = np.repeat(responses["bucket"].to_numpy(), np.diff(offsets))
    tokens = np.zeros(len(log_frequency), np.int64)
    tokens[log_frequency > 0] = upper_bits << 32 | lower_bits

    doc_idx = postings & ~FIRST_HOLDER
    token_idx = np.cumsum(postings >= FIRST_HOLDER) - 1
    is_shared = log_frequency[token_idx] > 0
    n_shared = np.bincount(doc_idx[is_shared], minlength=len(summaries))
    prefix_lengths = (
        n_shared - min_required_overlap(summaries["n_shingles"], threshold) + 1
    ).clip(0, n_shared)
    candidate_idx = np.flatnonzero(is_shared & (prefix_lengths > 0)[doc_idx])
    doc_idx = doc_idx[candidate_idx]
    token_idx = token_idx[candidate_idx]
    # The sort is stable, so equally frequent tokens stay in ascending order.
    order = np.lexsort((log_frequency[token_idx], doc_idx))
    starts = np.searchsorted(doc_idx[order], np.arange(len(summaries)))
    prefix_tokens = tokens[
        token_idx[order[arrays.concat_ranges(starts, prefix_lengths)]]
    ]
    prefix = pa.ListArray.from_arrays(
        arrays.lengths_to_offsets(prefix_lengths), prefix_tokens
    )
    return pa.table(
        {name: summaries[name].copy() for name in SUMMARY.names} | {"prefix": prefix}
    )


def _build_message_table(**columns) -> pa.Table:
    null_column = pa.nulls(len(columns["bucket"]), pa.binary())
    return pa.table(
        {name: columns.get(name, null_column) for name in PARCEL.names}, PARCEL
    )
