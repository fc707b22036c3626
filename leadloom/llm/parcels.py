"""Exchange fixed-width records between slabs and hash buckets.

There is a record for every few bytes of a corpus, and one Spark row per record would multiply their
size. All records from one slab to one bucket are therefore shuffled as a packet: one compressed row.

Slab size is fixed, but the number of buckets grows with the corpus, until a packet would hold a
single record. At that scale records are routed through relays, as in a butterfly network: each
collects the records from a group of senders to a group of receivers and forwards them to subgroups.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.llm.arrays import mix, counts_to_offsets
from leadloom.llm.columns import shuffle_partitions
from leadloom.llm.slabs import Columns, slab_id, make_table_builder

PACKET_SCHEMA = "slab long, bucket long, size long, records binary"
RECORDS_PER_BUCKET = 500_000
_MAX_TASKS = 1 << 16
# Up to this many buckets, even small packets cost less than an extra shuffle.
MAX_DIRECT_BUCKETS = 8192
# Above that limit, a slab or relay splits its records into at most roughly this many packets.
MAX_FAN_OUT = 1024

BucketHandler = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def bucket_count(spark: SparkSession, records: int) -> int:
    """Return a bucket count that keeps buckets small and is at least the shuffle partition count."""
    return max(shuffle_partitions(spark), -(-records // RECORDS_PER_BUCKET))


def pack_for_buckets(
    slab: pa.Table, records: np.ndarray, buckets: np.ndarray
) -> Columns:
    """Pack a slab's records into one packet per destination bucket."""
    packets = _pack(records, "bucket", buckets)
    return packets | {"slab": [slab_id(slab)] * len(packets["size"])}


def repartition_by_bucket(packets: DataFrame, buckets: int) -> DataFrame:
    """Repartition packets for `answered`, with one bucket or an equal share of buckets per task."""
    num_tasks = _task_count(packets.sparkSession, buckets)
    return packets.withColumn("bucket", F.expr("int(bucket)")).repartitionById(
        num_tasks, "bucket"
    )


def answered(packets: DataFrame, dtype: np.dtype, handler: BucketHandler) -> DataFrame:
    """Apply `handler` to each bucket and return the reply packets for the slabs.

    `handler` receives all records of a bucket. It returns the replies and, for each, the index of
    the request record, which determines the destination slab.
    """
    as_table = make_table_builder(PACKET_SCHEMA)

    def process_bucket(bucket: pa.Table) -> pa.Table:
        senders = np.repeat(
            bucket["slab"].to_numpy(), bucket["size"].to_numpy() // dtype.itemsize
        )
        replies, request_indices = handler(unpack(bucket, dtype))
        reply_packets = _pack(replies, "slab", senders[request_indices])
        return as_table(
            reply_packets
            | {"bucket": [bucket["bucket"][0].as_py()] * len(reply_packets["size"])}
        )

    return packets.groupBy("bucket").applyInArrow(process_bucket, PACKET_SCHEMA)


def unpack(packets: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Decompress the packets and return their records, concatenated in packet order."""
    codec = pa.Codec("zstd")
    prefix_width = _text_bytes(dtype)
    sizes = packets["size"].to_numpy()
    offsets = counts_to_offsets(sizes // dtype.itemsize)
    rows = np.empty((offsets[-1], dtype.itemsize), np.uint8)
    for compressed, chunk in zip(
        packets["records"].to_pylist(), np.split(rows, offsets[1:-1])
    ):
        payload = np.frombuffer(codec.decompress(compressed, chunk.size), np.uint8)
        chunk[:, :prefix_width] = payload[: len(chunk) * prefix_width].reshape(
            len(chunk), prefix_width
        )
        chunk[:, prefix_width:] = (
            payload[len(chunk) * prefix_width :].reshape(-1, len(chunk)).T
        )
    return rows.ravel().view(dtype)


@dataclass(frozen=True)
class Exchange:
    """Routes records to `buckets` hash buckets and replies back, with one shuffle each way."""

    buckets: int

    def send(self, slab: pa.Table, records: np.ndarray, buckets: np.ndarray) -> Columns:
        """Pack a slab's records into outbound packets for their buckets."""
        return pack_for_buckets(slab, records, buckets)

    def exchange(
        self,
        requests: DataFrame,
        dtype: np.dtype,
        handler: BucketHandler,
        reply_dtype: np.dtype,
    ) -> DataFrame:
        """Process `requests` and return the reply packets, each keyed by its destination slab."""
        return answered(repartition_by_bucket(requests, self.buckets), dtype, handler)

    def receive(
        self, packets: pa.Table, dtype: np.dtype
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the replies in a slab's packets, and the source bucket of each."""
        record_counts = packets["size"].to_numpy() // dtype.itemsize
        return unpack(packets, dtype), np.repeat(
            packets["bucket"].to_numpy(), record_counts
        )


@dataclass(frozen=True)
class MultiHopExchange(Exchange):
    """Routes records over several `hops`, each wrapped in an envelope with its slab and bucket.

    Each bucket is a lane, and slabs are hashed into the same number of lanes. With every hop a
    packet covers `fan_out` times more sender lanes and `fan_out` times fewer receiver lanes, so a
    relay holds about as many records as a bucket.
    """

    hops: int
    fan_out: int

    def send(self, slab: pa.Table, records: np.ndarray, buckets: np.ndarray) -> Columns:
        return self.bundled(_wrap_records(records, slab_id(slab), buckets), "bucket", 1)

    def exchange(
        self,
        requests: DataFrame,
        dtype: np.dtype,
        handler: BucketHandler,
        reply_dtype: np.dtype,
    ) -> DataFrame:
        as_table = make_table_builder(PACKET_SCHEMA)

        def process_bucket(bucket: pa.Table) -> pa.Table:
            envelopes = unpack(bucket, _envelope_dtype(dtype))
            replies, request_indices = handler(_unwrap_records(envelopes, dtype))
            reply_envelopes = _wrap_records(
                replies, envelopes["slab"][request_indices], envelopes["bucket"][0]
            )
            return as_table(self.bundled(reply_envelopes, "slab", 1))

        partitioned = repartition_by_bucket(
            self._relayed(requests, dtype, "bucket"), self.buckets
        )
        replies = partitioned.groupBy("bucket").applyInArrow(
            process_bucket, PACKET_SCHEMA
        )
        return self._relayed(replies, reply_dtype, "slab")

    def receive(
        self, packets: pa.Table, dtype: np.dtype
    ) -> tuple[np.ndarray, np.ndarray]:
        envelopes = unpack(packets, _envelope_dtype(dtype))
        return _unwrap_records(envelopes, dtype), envelopes["bucket"]

    def bundled(self, envelopes: np.ndarray, receiver: str, hop: int) -> Columns:
        """Pack the envelopes collected so far into packets for the given one-based `hop`."""
        sender = "slab" if receiver == "bucket" else "bucket"
        hops_left = self.hops - hop
        groups = self._lanes(envelopes, receiver) // self.fan_out**hops_left
        packets = _pack(
            envelopes, receiver, groups if hops_left else envelopes[receiver]
        )
        senders = self._lanes(envelopes[:1], sender) // self.fan_out**hop
        return packets | {sender: np.repeat(senders, len(packets["size"]))}

    def _lanes(self, envelopes: np.ndarray, field: str) -> np.ndarray:
        ids = envelopes[field].astype(np.uint64)
        lanes = mix(ids) % np.uint64(self.buckets) if field == "slab" else ids
        return lanes.astype(np.int64)

    def _relayed(self, packets: DataFrame, dtype: np.dtype, receiver: str) -> DataFrame:
        as_table = make_table_builder(PACKET_SCHEMA)
        num_tasks = _task_count(packets.sparkSession, self.buckets)
        envelope_dtype = _envelope_dtype(dtype)

        def make_relay(hop: int) -> Callable[[pa.Table], pa.Table]:
            return lambda group: as_table(
                self.bundled(unpack(group, envelope_dtype), receiver, hop)
            )

        for hop in range(2, self.hops + 1):
            by_relay = packets.repartition(num_tasks, "slab", "bucket").groupBy(
                "slab", "bucket"
            )
            packets = by_relay.applyInArrow(make_relay(hop), PACKET_SCHEMA)
        return packets


def choose_exchange(buckets: int) -> Exchange:
    """Return the exchange with the fewest shuffles that keeps packets large for this bucket count."""
    if buckets <= MAX_DIRECT_BUCKETS:
        return Exchange(buckets)
    hops = next(hops for hops in count(2) if MAX_FAN_OUT**hops >= buckets)
    return MultiHopExchange(
        buckets, hops, next(fan_out for fan_out in count(2) if fan_out**hops >= buckets)
    )


def _task_count(spark: SparkSession, buckets: int) -> int:
    return max(shuffle_partitions(spark), min(buckets, _MAX_TASKS))


def _envelope_dtype(dtype: np.dtype) -> np.dtype:
    fields = dtype.descr if dtype.names else [("value", dtype)]
    return np.dtype([*fields, ("slab", "<i8"), ("bucket", "<i8")])


def _wrap_records(records: np.ndarray, slabs, buckets) -> np.ndarray:
    envelopes = np.empty(len(records), _envelope_dtype(records.dtype))
    _as_bytes(envelopes)[:, : records.itemsize] = _as_bytes(records)
    envelopes["slab"], envelopes["bucket"] = slabs, buckets
    return envelopes


def _unwrap_records(envelopes: np.ndarray, dtype: np.dtype) -> np.ndarray:
    return _as_bytes(envelopes)[:, : dtype.itemsize].flatten().view(dtype)


def _as_bytes(records: np.ndarray) -> np.ndarray:
    return records.view(np.uint8).reshape(-1, records.itemsize)


def _pack(records: np.ndarray, column: str, receivers: np.ndarray) -> Columns:
    """Compress records per receiver, byte-transposing numbers to get long runs of equal bytes."""
    order = np.argsort(receivers, kind="stable")
    receiver_ids, start_indices = np.unique(receivers[order], return_index=True)
    rows = _as_bytes(records)
    prefix_width = _text_bytes(records.dtype)
    chunks = np.split(rows[order], start_indices)[1:]
    payloads = (
        chunk[:, :prefix_width].tobytes() + chunk[:, prefix_width:].T.tobytes()
        for chunk in chunks
    )
    codec = pa.Codec("zstd", 3)
    return {
        column: receiver_ids.astype(np.int64),
        "size": [chunk.size for chunk in chunks],
        "records": [codec.compress(payload, asbytes=True) for payload in payloads],
    }


def _text_bytes(dtype: np.dtype) -> int:
    """Return the width of a record's leading raw-bytes field, or 0 if it has none."""
    return dtype[0].itemsize if dtype.names and dtype[0].kind == "V" else 0
