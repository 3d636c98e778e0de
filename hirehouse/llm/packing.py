"""Pack tokenized documents into fixed-length training sequences."""

from collections.abc import Iterator
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hirehouse.llm import arrays, worker_memory
from hirehouse.llm.cluster import prepare_workers
from hirehouse.llm.sum_of_squares import Piece, SumOfSquaresPacker, PackedWindow
from hirehouse.llm.tokens import TOKEN, BatchTokenizer

BLOCK_BYTES = 2**20
PIECES_PER_BATCH = 512
PIECES_SCHEMA = pa.schema(
    dict.fromkeys(
        ["doc_id", "doc_tokens", "start", "length", "sequence_id", "offset"], pa.int64()
    )
    | {"ids": pa.binary()}
)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    length: int = 1024,
    eos_id: int = 0,
    max_open: int = 8192,
) -> DataFrame:
    """Tokenize ``[doc_id, text]``, append ``eos_id``, and apply sum-of-squares bin packing.

    Returns one row per piece: ``[doc_id, doc_tokens, start, length, sequence_id, offset, ids]``. A
    piece contains ``length`` of the document's ``doc_tokens`` tokens, beginning at ``start``, and
    is placed at ``offset`` in its sequence. ``ids`` holds little-endian uint32 token ids.

    Each task packs its partition in input order, so there is no shuffle. A document that fits in a
    sequence is split only to flush the open windows, either at the end of a task or when more than
    ``max_open`` are open; a flush leaves at most one sequence partially filled. Sequence ids are
    unique but not consecutive. Input order should be deterministic (e.g. read from files or
    sorted) so that a retried task produces the same packing.

    A null or empty text yields only the EOS token. A long text fills whole sequences first. Every
    row is packed separately, including duplicates and rows with a null id. Other columns are
    ignored.
    """
    if length < 1:
        raise ValueError("a sequence holds at least one token")
    prepare_workers(docs.sparkSession)
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def iter_packed_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[PackedWindow]:
        # Cache the tokenizer on the worker so that later tasks reuse its word cache.
        tokenizer = worker_memory.kept(BatchTokenizer, tokenizer_json)
        packer = SumOfSquaresPacker(length, max_open)
        for batch in batches:
            worker_memory.release_unused_memory()
            for block_slice in arrays.iter_block_slices(batch["text"], BLOCK_BYTES):
                token_ids, offsets = tokenizer.encode(batch["text"][block_slice])
                end_offsets = offsets[1:] + np.arange(1, len(offsets))
                docs_with_eos = np.split(
                    np.insert(token_ids, offsets[1:], eos_id), end_offsets[:-1]
                )
                for doc_id, tokens in zip(
                    batch["doc_id"][block_slice].to_pylist(), docs_with_eos
                ):
                    yield from packer.add(Piece((doc_id, len(tokens)), 0, tokens))
        yield from packer.close()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _iter_piece_rows(
            iter_packed_windows(batches), first_id=TaskContext.get().partitionId() << 33
        )
        while batch_rows := list(islice(rows, PIECES_PER_BATCH)):
            yield pa.record_batch(
                list(map(list, zip(*batch_rows))), schema=PIECES_SCHEMA
            )

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(pack_partition, from_arrow_schema(PIECES_SCHEMA))


def assemble_sequences(
    pieces: DataFrame, length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into padded sequences: ``[sequence_id, ids, offsets, n_tokens]``.

    ``offsets`` holds the start position of each piece.
    """
    padding = F.lit(np.array([pad_id], TOKEN).tobytes())
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces, F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            F.rpad(concatenated_ids, length * TOKEN.itemsize, padding).alias("ids"),
            F.col("pieces.offset").alias("offsets"),
            "n_tokens",
        )
    )


def _iter_piece_rows(windows: Iterator[PackedWindow], first_id: int) -> Iterator[tuple]:
    for sequence_id, window in enumerate(windows, first_id):
        offset = 0
        for doc_metadata, start, token_ids in window:
            yield *doc_metadata, start, len(
                token_ids
            ), sequence_id, offset, token_ids.tobytes()
            offset += len(token_ids)
