"""Conversions between Arrow columns and NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelcast.kernels.network import TableRows

SATURATION_VALUE = 1e15
STATE_ROW_TYPE = pa.struct(
    {"param_name": pa.string(), "code": pa.int32(), "vector": pa.list_(pa.float32())}
)


def slice_batch(batch: pa.RecordBatch, max_rows: int) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of up to ``max_rows`` so intermediate arrays fit in CPU cache."""
    return (
        batch.slice(start, max_rows) for start in range(0, batch.num_rows, max_rows)
    )


def to_tensor(column: pa.Array) -> np.ndarray:
    """Convert a column of possibly nested arrays to a tensor; raise on ragged or null arrays."""
    shape = [len(column)]
    while pa.types.is_list(column.type) or pa.types.is_large_list(column.type):
        lengths = np.diff(column.offsets.to_numpy())
        if column.null_count or lengths.min() != lengths.max():
            raise ValueError("model inputs must all have the same shape")
        shape.append(int(lengths[0]))
        column = column.flatten()
    return column.to_numpy().reshape(shape)


def replace_infinities(numerics: np.ndarray) -> np.ndarray:
    """Replace only infinite inputs with finite values that saturate the gates and avoid NaNs."""
    is_infinite = np.isinf(numerics)
    if not is_infinite.any():
        return numerics
    return np.where(is_infinite, np.sign(numerics) * SATURATION_VALUE, numerics)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_table_rows(rows: pa.Table) -> dict[str, TableRows]:
    """Group rows of ``param_name``, ``code`` and ``vector`` by embedding table."""
    tables = {}
    for name in rows["param_name"].unique():
        table_rows = rows.filter(pc.equal(rows["param_name"], name))
        vectors = to_tensor(table_rows["vector"].combine_chunks())
        tables[name.as_py()] = TableRows(table_rows["code"].to_numpy(), vectors)
    return tables


def from_table_rows(tables: Mapping[str, TableRows]) -> pa.StructArray:
    """Convert float32 table rows to an Arrow struct array; the inverse of ``to_table_rows``."""
    chunks = [pa.array([], STATE_ROW_TYPE)]
    for name, (codes, rows) in tables.items():
        columns = [
            pa.repeat(name, len(codes)),
            codes.astype(np.int32),
            to_list_array(rows),
        ]
        chunks.append(pa.StructArray.from_arrays(columns, fields=STATE_ROW_TYPE))
    return pa.concat_arrays(chunks)
