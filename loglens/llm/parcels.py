"""Batch small numeric values into compressed messages to reduce shuffle overhead.

Shuffling a Spark row costs about 20 bytes and a microsecond, which is too expensive for every word
in a corpus. A *message* (parcel) is a single row holding all of a task's values for one group as
compressed columns. Spark groups messages by address like any other rows. Responses return values
in request order, so they need no join keys.
"""

from __future__ import annotations

import io
import json
import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.arrays import find_run_starts

MESSAGE_SCHEMA = "kind string, address bigint, sender bigint, body binary"
_REQUEST_KIND = "question"
_ARROW_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "address": pa.int64(),
        "sender": pa.int64(),
        "body": pa.binary(),
    }
)


class Inbox(NamedTuple):
    """All messages sent to one address."""

    address: int
    parcels: pa.Table

    def open(self, kind: str) -> dict[int, list[np.ndarray]]:
        """Deserialize messages of the given kind into columns, keyed and sorted by sender."""
        messages = self.parcels.filter(pc.equal(self.parcels["kind"], kind))
        bodies = dict(zip(messages["sender"].to_pylist(), messages["body"]))
        return {sender: unpack(bodies[sender].as_buffer()) for sender in sorted(bodies)}

    def other_than(self, kind: str) -> Iterator[tuple]:
        """Return messages of all other kinds, still serialized, for forwarding."""
        others = self.parcels.filter(pc.not_equal(self.parcels["kind"], kind))
        return zip(*others.to_pydict().values())

    def columns(self, kind: str) -> list[np.ndarray]:
        """Concatenate columns across messages of the given kind. Return ``[]`` if there are none."""
        return concat_pieces(self.open(kind).values())

    def answers(self, kind: str, addresses: np.ndarray) -> list[np.ndarray]:
        """Gather responses for rows scattered to ``addresses``, in the original row order."""
        inverse_order = np.empty(len(addresses), np.int64)
        inverse_order[_argsort_by_address(addresses)] = np.arange(len(addresses))
        return [column[inverse_order] for column in self.columns(kind)]


def concat_pieces(chunks: Iterable[Iterable[np.ndarray]]) -> list[np.ndarray]:
    """Concatenate chunks that have the same columns."""
    return [np.concatenate(column) for column in zip(*chunks)]


def downcast(column: np.ndarray) -> np.ndarray:
    """Cast a non-negative integer array to the smallest dtype that fits; leave others unchanged."""
    if column.dtype.kind not in "iu" or column.min(initial=0) < 0:
        return column
    return column.astype(np.min_scalar_type(column.max(initial=0)), copy=False)


def pack(*columns: np.ndarray) -> bytes:
    """Serialize and compress arrays by byte plane, which works well for small or sorted values."""
    stored_columns = [downcast(column) for column in columns]
    header = [
        (a.dtype.str, b.dtype.str, a.shape) for a, b in zip(columns, stored_columns)
    ]
    stream = zstandard.ZstdCompressor(level=1).compressobj()
    parts = [stream.compress(json.dumps(header).encode() + b"\n")]
    for array in stored_columns:
        for plane in array.ravel().view(np.uint8).reshape(-1, array.itemsize).T:
            parts.append(stream.compress(plane.tobytes()))
            parts.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*parts, stream.flush()])


def unpack(body: bytes) -> list[np.ndarray]:
    """Decompress and deserialize arrays written by :func:`pack`."""
    data = io.BytesIO(zstandard.ZstdDecompressor().decompressobj().decompress(body))
    columns = []
    for original_dtype, stored_dtype, shape in json.loads(data.readline()):
        column = np.empty(math.prod(shape), stored_dtype)
        for plane in column.view(np.uint8).reshape(-1, column.itemsize).T:
            plane[:] = np.frombuffer(data.read(len(plane)), np.uint8)
        columns.append(column.astype(original_dtype, copy=False).reshape(shape))
    return columns


def make_message(kind: str, address: int, sender: int, *columns: np.ndarray) -> tuple:
    """Build a :data:`MESSAGE_SCHEMA` row. Each (kind, address, sender) must be unique."""
    return kind, int(address), int(sender), pack(*columns)


def scatter(
    kind: str, addresses: np.ndarray, sender: int, *columns: np.ndarray
) -> Iterator[tuple]:
    """Group the rows of ``columns`` by address and yield one message per address."""
    order = _argsort_by_address(addresses)
    for indices in np.split(order, find_run_starts(addresses[order]))[1:]:
        yield make_message(
            kind,
            addresses[indices[0]],
            sender,
            *[column[indices] for column in columns],
        )


def reply(
    kind: str,
    inbox: Inbox,
    indices_by_sender: dict[int, np.ndarray],
    *columns: np.ndarray,
) -> Iterator[tuple]:
    """Yield one response per sender containing the rows of ``columns`` that it requested."""
    for sender, indices in indices_by_sender.items():
        yield make_message(
            kind, sender, inbox.address, *[column[indices] for column in columns]
        )


def split_by_sender(
    values: np.ndarray, payloads: dict[int, list[np.ndarray]]
) -> dict[int, np.ndarray]:
    """Split ``values`` by sender, given one value per row of the deserialized ``payloads``."""
    ends = np.cumsum([len(columns[0]) for columns in payloads.values()])
    return dict(zip(payloads, np.split(values, ends)))


def to_arrow_table(parcels: Iterable[tuple]) -> pa.Table:
    """Convert messages to an Arrow table that a task can return."""
    return pa.Table.from_struct_array(pa.array(list(parcels), pa.struct(_ARROW_SCHEMA)))


def deliver(
    handler: Callable[[Inbox], Iterable[tuple] | pa.Table],
    parcels: DataFrame,
    other_df: DataFrame | None = None,
    schema: str = MESSAGE_SCHEMA,
) -> DataFrame:
    """Call ``handler`` per address. It returns new messages, or a table for a custom ``schema``."""

    def process_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        result = handler(Inbox(key[0].as_py(), group))
        return to_arrow_table(result) if schema == MESSAGE_SCHEMA else result

    def process_cogroup(
        key: tuple[pa.Scalar, ...], left: pa.Table, right: pa.Table
    ) -> pa.Table:
        tables = [table.cast(_ARROW_SCHEMA) for table in (left, right) if len(table)]
        return process_group(key, pa.concat_tables(tables))

    groups = parcels.groupBy("address")
    if other_df is None:
        return groups.applyInArrow(process_group, schema)
    return groups.cogroup(other_df.groupBy("address")).applyInArrow(
        process_cogroup, schema
    )


def filter_by_kind(parcels: DataFrame, kind: str) -> DataFrame:
    """Return only messages of the given kind."""
    return parcels.filter(F.col("kind") == kind)


@contextmanager
def at_their_addresses(parcels: DataFrame) -> Iterator[DataFrame]:
    """Repartition messages by address and cache them, so deliveries in the block share one shuffle.

    Partitions that do not fit in memory are re-read from the shuffle files, and those lost with an
    executor are recomputed. Messages must therefore be deterministic for a given input.
    """
    num_partitions = int(parcels.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = parcels.repartition(num_partitions, "address").persist(
        StorageLevel.MEMORY_ONLY
    )
    try:
        partitioned_df.count()
        yield partitioned_df
    finally:
        partitioned_df.unpersist()


@dataclass(frozen=True)
class Router:
    """Routes rows from any task to addresses in ``range(destinations)``, and responses back.

    With too many destinations, each message would hold a single row, so each task writes to at
    most ``fan_out`` addresses. Above that limit, rows go through intermediate *relays*, each
    serving a subset of senders and destinations. Each relay level adds a shuffle.
    """

    destinations: int
    fan_out: int

    def send(
        self, kind: str, addresses: np.ndarray, sender: int, *columns: np.ndarray
    ) -> Iterator[tuple]:
        """Build first-hop messages that route the rows of ``columns`` to their ``addresses``."""
        return self._send(self._widths()[0], kind, addresses, sender, columns)

    def answers(
        self, inbox: Inbox, kind: str, addresses: np.ndarray
    ) -> list[np.ndarray]:
        """Gather responses for rows sent from the inbox's address, in the original row order."""
        return inbox.answers(
            kind, _next_hops(self._widths()[0], addresses, inbox.address)
        )

    def forward(
        self,
        kind: str,
        messages_df: DataFrame,
        persist: Callable[[DataFrame], DataFrame] | None = None,
    ) -> list[DataFrame]:
        """Return the messages at each hop, destinations last. Pass ``persist`` if responses follow."""
        hops = [messages_df]
        for width in self._widths()[1:]:
            forwarded_df = deliver(partial(self._pass_on, width, kind), hops[-1])
            hops.append(persist(forwarded_df) if persist else forwarded_df)
        return hops

    def back(
        self, kind: str, responses_df: DataFrame, hops: list[DataFrame]
    ) -> DataFrame:
        """Route responses to the original senders by following the request ``hops`` in reverse."""
        for width, requests_df in reversed(list(zip(self._widths()[1:], hops))):
            tagged_df = requests_df.withColumn("kind", F.lit(_REQUEST_KIND))
            responses_df = deliver(
                partial(self._pass_back, width, kind), tagged_df, responses_df
            )
        return responses_df

    def _widths(self) -> list[int]:
        """Return the number of destinations served by one address at each hop."""
        levels = max(math.ceil(math.log(self.destinations, self.fan_out)), 1)
        branching_factor = math.ceil(self.destinations ** (1 / levels))
        return [branching_factor**level for level in reversed(range(levels))]

    def _send(
        self,
        width: int,
        kind: str,
        addresses: np.ndarray,
        sender: int,
        columns: Iterable[np.ndarray],
    ) -> Iterator[tuple]:
        payload = [*columns, addresses] if width > 1 else columns
        return scatter(kind, _next_hops(width, addresses, sender), sender, *payload)

    def _pass_on(self, width: int, kind: str, relay: Inbox) -> Iterator[tuple]:
        if columns := relay.columns(kind):
            yield from self._send(width, kind, columns.pop(), relay.address, columns)
        yield from relay.other_than(kind)

    def _pass_back(self, width: int, kind: str, relay: Inbox) -> Iterator[tuple]:
        requests = relay.open(_REQUEST_KIND)
        addresses = np.concatenate([columns[-1] for columns in requests.values()])
        columns = relay.answers(kind, _next_hops(width, addresses, relay.address))
        return reply(
            kind, relay, split_by_sender(np.arange(len(addresses)), requests), *columns
        )


def _next_hops(width: int, destinations: np.ndarray, sender: int) -> np.ndarray:
    """Pick next hops by sender hash. Each block of ``width`` destinations has ``width`` relays."""
    return (
        destinations // width * width + xxhash.xxh3_64_intdigest(b"%d" % sender) % width
    )


def chunk_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    """Group consecutive batches into chunks of roughly ``target_bytes`` bytes."""
    chunk: list[pa.RecordBatch] = []
    for batch in batches:
        chunk.append(batch)
        if sum(buffered.nbytes for buffered in chunk) >= target_bytes:
            yield chunk
            chunk = []
    if chunk:
        yield chunk


def _argsort_by_address(addresses: np.ndarray) -> np.ndarray:
    return np.argsort(downcast(addresses), kind="stable")
