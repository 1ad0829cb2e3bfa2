"""Tests that training records are packed losslessly and serialized compactly."""

import numpy as np
import pyarrow as pa
import pytest

from panelcast.kernels.records import (
    PACKED_FIELDS,
    Codebook,
    from_parcel,
    iter_key_groups,
    serialize_rows,
)

RECORD_DTYPE = np.dtype(
    [("baseline", "f8"), ("codes", "i4", (12, 2)), ("numerics", "f4", (12, 100))]
)


def make_sparse_records(count, density, seed):
    rng = np.random.default_rng(seed)
    records = np.zeros(count, RECORD_DTYPE)
    shape = records["numerics"].shape
    counts = rng.geometric(0.5, shape) * (rng.random(shape) < density)
    records["numerics"] = counts / np.arange(7, 107)
    return records


@pytest.mark.parametrize("density", [0, 0.002, 0.06, 1])
@pytest.mark.parametrize("examples", [1, 300])
def test_records_round_trip_bit_for_bit_in_any_order(density, examples):
    rng = np.random.default_rng(1)
    records = make_sparse_records(60, density, seed=2)
    records[:3] = np.frombuffer(rng.bytes(3 * RECORD_DTYPE.itemsize), RECORD_DTYPE)
    records["numerics"][3:7, -1, -1] = -0.0, np.nan, np.inf, 1e-45
    codebook = Codebook.like(make_sparse_records(examples, 0.06, seed=3))
    order = rng.permutation(60)
    deserialized = from_parcel(
        serialize_rows(
            pa.record_batch(codebook.pack(records), PACKED_FIELDS).take(order)
        )
    )
    for row_slice in np.s_[:], np.s_[17:18], np.s_[20:45]:
        assert (
            codebook.unpack(deserialized[row_slice]).tobytes()
            == records[order][row_slice].tobytes()
        )


def test_key_groups_span_batch_boundaries():
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 1, 4], [], [4], [4, 7])]
    groups = [group["key"].to_pylist() for group in iter_key_groups(batches, "key")]
    assert groups == [[1, 1], [4, 4, 4], [7]]


def test_serialized_batch_is_under_a_third_of_per_record_lz4_size():
    codebook = Codebook.like(make_sparse_records(500, 0.06, seed=1))
    records = make_sparse_records(500, 0.06, 2)
    baseline_size = sum(
        len(pa.compress(record.tobytes(), "lz4_raw")) for record in records
    )
    assert (
        len(serialize_rows(pa.record_batch(codebook.pack(records), PACKED_FIELDS)))
        < baseline_size / 3
    )
