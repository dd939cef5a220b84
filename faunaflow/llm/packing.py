"""Pack tokenised documents into context windows with a target mix, using deficit round-robin.

Each source is a queue of tokens. In every round, a queue is credited its share of one window and
sends as many whole packets as its credit covers. The remainder, its deficit, carries over
(Shreedhar and Varghese, 1996). The output stream is split into windows, so only the last window
can be partially filled.

Every queue starts with half a packet of credit, which is the mean deficit. Otherwise the first
round would underfill its window, and the first queue would be served twice in that window.

After r rounds, a queue has sent min(its length, floor(r * quantum + 1/2) packets). This closed
form lets each task compute the exact deficits for any round, so all partitions follow one global
schedule without coordination, and a source of any size can be distributed across them.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faunaflow.llm.corpus import sum_by_source
from faunaflow.llm.texts import concat_ranges, run_starts, slice_by_bytes, sanitize_text
from faunaflow.llm.tokens import Encoder
from faunaflow.operators.joins import join_lookup
from faunaflow.sources.scratch import materialize

CONTEXT_LENGTH = 1024
PACKET_SIZE = 4

# Credit units per packet. Fixed-point arithmetic keeps the schedule exact.
_CREDIT_SCALE = 1 << 16
_INITIAL_CREDIT = _CREDIT_SCALE // 2
_TOKEN_ID_DTYPE = np.dtype("<u4")
_TOKENS_SCHEMA = (
    "doc_id bigint, source string, doc_tokens bigint, in_slice bigint, ids binary"
)
_PIECES_SCHEMA = (
    "doc_id bigint, source string, doc_tokens bigint, start bigint, length bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)


def pack_documents(
    docs: DataFrame,
    proportions: Mapping[str | None, float] | None = None,
    window: int = CONTEXT_LENGTH,
    packet: int = PACKET_SIZE,
    tokenizer_file: str | None = None,
    end_id: int = 0,
    seed: int = 0,
) -> DataFrame:
    """Tokenise and pack documents into sequences, returning one row per document piece.

    The output columns are (doc_id, source, doc_tokens, start, length, sequence_id, offset, ids).
    Each document is terminated with `end_id`, and every token belongs to exactly one piece. `ids`
    holds the token ids as little-endian uint32. Queues are in seeded random order, independent of
    input partitioning. A larger `packet` gives longer pieces and a coarser mix within a window.

    `proportions` must have a positive weight for every source, with None for the null source.
    When a queue is exhausted, its share is redistributed to the others. By default, sources are
    weighted by token count, which keeps the mix constant through the last window.

    A null text is treated as empty and yields only `end_id`. Long texts span multiple windows.
    Rows with null or duplicate ids, and duplicate rows, are each packed separately. Other columns
    are ignored, and empty input produces no pieces.
    """
    if not 1 <= packet <= window:
        raise ValueError("a packet must have from one token to a whole window")
    encoder = Encoder(tokenizer_file)
    stored_as = np.min_scalar_type(max(encoder.largest_id(), end_id)).newbyteorder("<")
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    shuffle_key = F.xxhash64(F.lit(seed), "doc_id", "text").alias("rank")
    tokens_df = materialize(
        docs.select(
            F.col("doc_id").cast("long"),
            "source",
            sanitize_text().alias("text"),
            shuffle_key,
        )
        .repartitionByRange("rank")
        .sortWithinPartitions("rank", "doc_id")
        .mapInArrow(
            partial(_tokenize, broadcast_encoder, end_id, stored_as), _TOKENS_SCHEMA
        )
        .withColumn("slice", F.spark_partition_id())
    )
    running_total = F.sum("size").over(Window.partitionBy("source").orderBy("slice"))
    partition_offsets_df = materialize(
        tokens_df.groupBy("slice", "source")
        .agg(F.sum("doc_tokens").alias("size"))
        .withColumn("before_slice", running_total - F.col("size"))
    )
    schedule = RoundRobinSchedule.of(
        sum_by_source(partition_offsets_df, F.col("size")), proportions, window, packet
    )
    queued_df = join_lookup(
        tokens_df, partition_offsets_df.drop("size"), ["slice", "source"]
    )
    return queued_df.mapInArrow(
        partial(_split_into_pieces, schedule, stored_as), _PIECES_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, window: int = CONTEXT_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into training sequences (sequence_id, tokens, offsets, ids).

    `offsets` holds the start position of each piece. `ids` is padded to `window` tokens, unless
    the unpadded count in `tokens` is a power of two.
    """
    grouped_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    num_bytes = (
        F.when(F.bit_count("tokens") == 1, F.col("tokens")).otherwise(window)
        * _TOKEN_ID_DTYPE.itemsize
    )
    padded_ids = F.rpad(
        concatenated_ids,
        num_bytes.cast("int"),
        F.lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes()),
    )
    return grouped_df.select(
        "sequence_id",
        "tokens",
        F.col("pieces.offset").alias("offsets"),
        padded_ids.alias("ids"),
    )


@dataclass(frozen=True)
class RoundRobinSchedule:
    """Source queues in service order, with their token counts and quanta (credit per round)."""

    sources: Sequence[str | None]
    lengths: Sequence[int]
    quanta: Sequence[int]
    window: int
    packet: int

    @classmethod
    def of(
        cls, lengths: Mapping, proportions: Mapping | None, window: int, packet: int
    ):
        """Build a schedule in which each round grants one window's worth of credit."""
        source_weights = lengths if proportions is None else proportions
        weights = [source_weights.get(source, 0) for source in lengths]
        if invalid_sources := [
            source for source, weight in zip(lengths, weights) if not weight > 0
        ]:
            raise ValueError(
                f"these sources need a positive proportion: {invalid_sources}"
            )
        credit_per_weight = _CREDIT_SCALE * window / packet / (sum(weights) or 1)
        quanta = [max(1, round(credit_per_weight * weight)) for weight in weights]
        return cls(list(lengths), list(lengths.values()), quanta, window, packet)

    def round_of(self, queues: np.ndarray, packets: np.ndarray) -> np.ndarray:
        """Return the 1-based round in which each queue has enough credit for the given packet."""
        return -(
            (_INITIAL_CREDIT - (packets + 1) * _CREDIT_SCALE)
            // np.take(self.quanta, queues)
        )

    def sent_by_others(self, queues: np.ndarray, rounds: np.ndarray) -> np.ndarray:
        """Count the tokens sent by all other queues before each queue's turn in the given round."""
        total = np.zeros_like(rounds)
        for other_queue, (length, quantum) in enumerate(zip(self.lengths, self.quanta)):
            last_round = self.round_of(other_queue, length // self.packet)
            rounds_served = np.minimum(rounds - (other_queue > queues), last_round) * (
                other_queue != queues
            )
            total += np.minimum(
                (_INITIAL_CREDIT + rounds_served * quantum)
                // _CREDIT_SCALE
                * self.packet,
                length,
            )
        return total


def _tokenize(
    encoder: Broadcast,
    end_id: int,
    stored_as: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each document's token ids and its token offset within its source and partition."""
    next_offsets = {}
    end_bytes = np.array(end_id, stored_as).tobytes()
    for docs in (
        batch[rows] for batch in batches for rows in slice_by_bytes(batch["text"])
    ):
        encoded = map(encoder.value.encode, docs["text"].to_pylist())
        ids = [tokens.astype(stored_as).tobytes() + end_bytes for tokens in encoded]
        sizes = [len(tokens) // stored_as.itemsize for tokens in ids]
        offsets = []
        for source, size in zip(docs["source"].to_pylist(), sizes):
            offsets.append(next_offsets.get(source, 0))
            next_offsets[source] = offsets[-1] + size
        passthrough_columns = {"doc_id": docs["doc_id"], "source": docs["source"]}
        yield pa.record_batch(
            {
                **passthrough_columns,
                "doc_tokens": sizes,
                "in_slice": offsets,
                "ids": ids,
            }
        )


def _split_into_pieces(
    schedule: RoundRobinSchedule, stored_as: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[rows] for batch in batches for rows in slice_by_bytes(batch["ids"])
    ):
        queues = pc.index_in(
            docs["source"], pa.array(schedule.sources, pa.string())
        ).to_numpy()
        doc_starts = docs["before_slice"].to_numpy() + docs["in_slice"].to_numpy()
        sizes = docs["doc_tokens"].to_numpy()

        # A run is the tokens one document sends in one round; it stays contiguous in the output.
        rows, packets, starts, lengths = _split_intervals(
            doc_starts, sizes, schedule.packet
        )
        rounds = schedule.round_of(queues[rows], packets)
        run_indices = run_starts(rows, rounds)
        shifts = schedule.sent_by_others(queues[rows[run_indices]], rounds[run_indices])
        # Merge a document's consecutive runs when no other queue's tokens fall between them.
        merged_starts = run_starts(rows[run_indices], shifts)
        run_indices = run_indices[merged_starts]
        shifts = shifts[merged_starts]
        piece_runs, sequence_ids, stream_offsets, lengths = _split_intervals(
            starts[run_indices] + shifts,
            np.add.reduceat(lengths, run_indices),
            schedule.window,
        )

        doc_indices = rows[run_indices][piece_runs]
        ids = np.frombuffer(b"".join(docs["ids"].to_pylist()), stored_as).astype(
            _TOKEN_ID_DTYPE
        )
        byte_offsets = np.append(
            0, np.cumsum(lengths) * _TOKEN_ID_DTYPE.itemsize
        ).astype(np.int32)
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
        yield pa.record_batch(
            {
                **{
                    name: docs[name].take(doc_indices)
                    for name in ("doc_id", "source", "doc_tokens")
                },
                "start": stream_offsets - shifts[piece_runs] - doc_starts[doc_indices],
                "length": lengths,
                "sequence_id": sequence_ids,
                "offset": stream_offsets % schedule.window,
                "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
            }
        )


def _split_intervals(
    starts: np.ndarray, sizes: np.ndarray, step: int
) -> tuple[np.ndarray, ...]:
    """Split intervals at multiples of `step` into parts (interval index, bin, start, length)."""
    ends = starts + sizes
    num_parts = (ends - 1) // step - starts // step + 1
    interval_indices = np.repeat(np.arange(len(starts)), num_parts)
    bins = concat_ranges(starts // step, num_parts)
    part_starts = np.maximum(bins * step, starts[interval_indices])
    return (
        interval_indices,
        bins,
        part_starts,
        np.minimum((bins + 1) * step, ends[interval_indices]) - part_starts,
    )
