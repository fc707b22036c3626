import subprocess
import sys

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from leadloom.llm.parcels import MAX_FAN_OUT, choose_exchange

# Approximate anchor count per slab, and bucket counts for 1 TB and 100 TB corpora.
SLAB_RECORDS = 264_000
LARGE_BUCKET_COUNTS = [143_000, 14_300_000]


@pytest.mark.parametrize("buckets", LARGE_BUCKET_COUNTS)
def test_shuffle_batches_stay_large_at_high_bucket_counts(buckets):
    exchange = choose_exchange(buckets)
    record_ids = np.arange(SLAB_RECORDS, dtype="<u4")
    target_buckets = np.random.default_rng(0).integers(buckets, size=SLAB_RECORDS)
    batches = pa.table(
        exchange.send(pa.table({"slab": [7]}), record_ids, target_buckets)
    )
    assert len(batches) <= MAX_FAN_OUT and SLAB_RECORDS / len(batches) > 500
    received, bucket_ids = exchange.receive(batches, record_ids.dtype)
    assert (np.sort(received) == record_ids).all() and (
        bucket_ids == target_buckets[received]
    ).all()


def test_relay_exchange_unpickles_without_package_installed():
    script = "import pickle, sys; sys.modules['leadloom'] = None; pickle.load(sys.stdin.buffer)"
    payload = cloudpickle.dumps(choose_exchange(LARGE_BUCKET_COUNTS[0]))
    subprocess.run([sys.executable, "-c", script], input=payload, check=True)
