"""Shuffle small per-word or per-shingle records without the overhead of one Spark row per record.

Each task serializes all its records for a destination into one compressed message, and Spark shuffles the messages
as ``(bin, parcel)`` rows. This reduces the cost per record from a few dozen bytes to a few bytes.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from itertools import pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession

from tillwatch.llm.arrays import combine_byte_planes, lengths_to_offsets, run_offsets
from tillwatch.session import get_shuffle_partitions

MESSAGE_SCHEMA = "bin long, parcel binary"
RECORDS_PER_BIN = 2_000_000


def get_bin_count(
    spark: SparkSession, num_records: float, records_per_bin: int = RECORDS_PER_BIN
) -> int:
    """Return the number of bins needed to stay within ``records_per_bin``, and at least one per shuffle partition."""
    return max(math.ceil(num_records / records_per_bin), get_shuffle_partitions(spark))


@dataclass(frozen=True)
class ShuffleChannel:
    """Routes records with the given NumPy ``fields`` to one of ``bins`` destination bins.

    With a very large number of bins, each message would hold only a record or two. Messages are then routed in
    multiple hops so that no task writes more than ``max_fan_out`` of them. Each additional factor of ``max_fan_out``
    in the bin count costs one more shuffle.

    Fields listed in ``rising`` are delta-encoded, which saves space when consecutive values are close.
    """

    bins: int
    fields: Mapping[str, type]
    max_fan_out: int = 2048
    rising: Collection[str] = ()

    def send(self, to: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
        """Serialize records into :data:`MESSAGE_SCHEMA` rows. ``to`` holds each record's destination bin."""
        return self._pack({"to": to, **columns}, self._hops - 1)

    def deliver(self, messages_df: DataFrame) -> DataFrame:
        """Run the intermediate shuffles so that each message's ``bin`` is the final destination of its records."""
        for remaining_hops in reversed(range(self._hops - 1)):
            messages_df = self._forward(messages_df, remaining_hops)
        return messages_df

    def open(self, messages: pa.Table) -> SimpleNamespace:
        """Deserialize messages into one array per field. Record order is not guaranteed."""
        decompress = zstandard.ZstdDecompressor().decompress
        chunks = {name: [] for name in self._types}
        dtypes = self._types.items()
        for message in messages["parcel"].drop_null().to_pylist():
            payload = decompress(message)
            widths = payload[: len(dtypes)]
            body = np.frombuffer(payload, np.uint8, offset=len(dtypes))
            start = 0
            num_records = len(body) // sum(widths)
            for (name, dtype), width in zip(dtypes, widths):
                field = body[start : (start := start + num_records * width)]
                chunks[name].append(
                    field.reshape(width, num_records)
                    if dtype.kind == "i"
                    else field.view(dtype)[None]
                )
        columns = {
            name: _from_byte_planes(chunks[name], dtype) for name, dtype in dtypes
        }
        for name in self.rising:
            columns[name] = _delta_decode(
                columns[name],
                lengths_to_offsets([chunk.shape[1] for chunk in chunks["to"]]),
            )
        return SimpleNamespace(**columns)

    @property
    def _types(self) -> dict[str, np.dtype]:
        return {
            name: np.dtype(dtype)
            for name, dtype in {"to": np.int32, **self.fields}.items()
        }

    @property
    def _hops(self) -> int:
        return max(1, math.ceil(math.log(max(self.bins, 1), self.max_fan_out)))

    def _forward(self, messages_df: DataFrame, remaining_hops: int) -> DataFrame:
        def repack(messages: pa.Table) -> pa.Table:
            return pa.table(self._pack(vars(self.open(messages)), remaining_hops))

        return messages_df.groupBy("bin").applyInArrow(repack, MESSAGE_SCHEMA)

    def _pack(
        self, columns: Mapping[str, np.ndarray], remaining_hops: int
    ) -> pa.RecordBatch:
        """Build one hop's messages, routing on one digit of the bin. A hash fills the lower digits to balance load."""
        destinations = np.ascontiguousarray(columns["to"], np.int32)
        base = math.floor(self.bins ** (1 / self._hops)) + 1
        stride = base**remaining_hops
        digit = (
            destinations if self._hops == 1 else destinations // stride % base
        ).astype(np.min_scalar_type(base))
        order = np.argsort(digit, kind="stable")
        offsets = run_offsets(digit[order])
        planes = []
        for name, dtype in self._types.items():
            values = columns[name].astype(dtype, copy=False)
            if name in self.rising:
                planes.append(
                    _to_byte_planes(_delta_encode(values.take(order), offsets))
                )
            else:
                planes.append(_to_byte_planes(values, order))
        compress = zstandard.ZstdCompressor(level=1).compress
        widths = bytes(len(field) * field.itemsize for field in planes)
        # Slice each row separately: a contiguous slice is copied in bulk, but a strided one is copied byte by byte.
        row_buffers = [row.data for field in planes for row in field]
        payloads = (
            [widths, *(row[start:stop] for row in row_buffers)]
            for start, stop in pairwise(offsets.tolist())
        )
        messages = [compress(b"".join(payload)) for payload in payloads]
        bins = (
            destinations[order[offsets[:-1]]].astype(np.int64) // stride * stride
            + xxhash.xxh3_64_intdigest(destinations) % stride
        )
        return pa.record_batch({"bin": bins, "parcel": pa.array(messages, pa.binary())})


def _delta_encode(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the differences between consecutive values, keeping the first value of each run as is."""
    deltas = values - np.roll(values, 1)
    deltas[offsets[:-1]] = values[offsets[:-1]]
    return deltas


def _delta_decode(deltas: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Invert :func:`_delta_encode` with one cumulative sum, subtracting the previous run's total at each run start."""
    deltas[offsets[1:-1]] -= np.add.reduceat(deltas, offsets[:-1], dtype=deltas.dtype)[
        :-1
    ]
    return deltas.cumsum(dtype=deltas.dtype)


def _to_byte_planes(values: np.ndarray, order: np.ndarray | None = None) -> np.ndarray:
    """Split signed integers into byte planes, since they are small and compress best that way.

    Unsigned fields hold hashes and are not split. High bytes that are zero in every signed value are dropped before
    ``order`` is applied.
    """
    if values.dtype.kind != "i":
        return (values if order is None else values.take(order))[None]
    max_value = int(values.view(f"u{values.itemsize}").max(initial=1))
    narrowed = values.astype(np.min_scalar_type(max_value))
    if order is not None and (narrowed != narrowed[:1]).any():
        narrowed = narrowed.take(order)
    planes = np.empty((math.ceil(max_value.bit_length() / 8), len(values)), np.uint8)
    planes[0] = narrowed
    for plane in planes[1:]:
        narrowed >>= 8
        plane[:] = narrowed
    return planes


def _from_byte_planes(chunks: list[np.ndarray], dtype: np.dtype) -> np.ndarray:
    if not chunks:
        return np.zeros(0, dtype)
    if dtype.kind != "i":
        return np.concatenate(chunks, axis=1)[0]
    offsets = lengths_to_offsets([chunk.shape[1] for chunk in chunks]).tolist()
    planes = np.zeros((max(map(len, chunks)), offsets[-1]), np.uint8)
    for chunk, (start, stop) in zip(chunks, pairwise(offsets)):
        planes[: len(chunk), start:stop] = chunk
    values = combine_byte_planes(planes)
    return (
        values.view(dtype)
        if values.itemsize == dtype.itemsize
        else values.astype(dtype)
    )
