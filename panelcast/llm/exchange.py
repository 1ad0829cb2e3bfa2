"""A two-stage shuffle that keeps records batched when there are many destination addresses.

The number of addresses grows with the corpus while the records per sender do not, so messages sent
directly shrink until each row holds a single record. Above ``fan_out`` addresses, messages are
routed in two hops instead. A sender packs all its messages for a *district* (a contiguous address
range) into one row, a *bundle*. A *relay* unpacks one district's bundles from a subset of the
senders and concatenates messages with the same address. The number of districts, addresses per
district and relays per district are each about the square root of the address count. A relay
therefore handles as much data as one address, and no sender or relay emits more rows than that
square root. Both routes deliver the same records.

The relay is derived from the sender id, so a retried task takes the same route.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from panelcast.llm.arrays import (
    binary_column,
    lengths_to_offsets,
    column_bytes,
    run_offsets,
)
from panelcast.llm.parcels import message_schema, read_counts, to_messages

# Two hops at this fan-out reach 16 million addresses, enough for over 100 TB of text.
FAN_OUT = 4_096


def _concat_binary_runs(
    column: pa.Array | pa.ChunkedArray, runs: np.ndarray
) -> pa.Array:
    """Concatenate each run of rows in a binary column into a single value."""
    data, offsets = column_bytes(column)
    return binary_column(data, offsets[runs])


@dataclass(frozen=True)
class Exchange:
    """Routes messages with the binary ``fields`` to ``addresses`` destinations, numbered from 0."""

    addresses: int
    fields: tuple[str, ...]
    fan_out: int = FAN_OUT

    @property
    def is_direct(self) -> bool:
        return self.addresses <= self.fan_out

    @property
    def district_size(self) -> int:
        return isqrt(self.addresses - 1) + 1

    @property
    def schema(self) -> str:
        """The output schema of ``send``. For bundles, ``address`` holds the district id."""
        if self.is_direct:
            return message_schema(*self.fields)
        size_columns = (f"{field}_sizes" for field in self.fields)
        return message_schema("places", *size_columns, *self.fields) + ", sender long"

    def send(self, messages: pa.Table, sender_id: int) -> pa.Table:
        """Convert all of one sender's messages into shuffle rows. Runs inside a task."""
        if self.is_direct:
            return messages
        messages = messages.sort_by("address")
        districts, positions = np.divmod(
            messages["address"].to_numpy(), self.district_size
        )
        sizes = {
            f"{name}_sizes": np.diff(column_bytes(messages[name])[1])
            for name in self.fields
        }
        bundles = to_messages(districts, places=positions, **sizes)
        runs = run_offsets(districts)
        for field in self.fields:
            bundles = bundles.append_column(
                field, _concat_binary_runs(messages[field], runs)
            )
        return bundles.append_column(
            "sender", pa.repeat(pa.scalar(sender_id, pa.int64()), len(bundles))
        )

    def deliver(self, sent: DataFrame) -> DataFrame:
        """Convert the output of ``send`` into messages ready to be grouped by ``address``."""
        if self.is_direct:
            return sent
        relay_id = pmod(xxhash64("sender"), lit(self.district_size))
        grouped = sent.withColumn("relay", relay_id).groupBy("address", "relay")
        return grouped.applyInArrow(
            lambda bundles: self._relay(bundles), message_schema(*self.fields)
        )

    def _relay(self, bundles: pa.Table) -> pa.Table:
        address = bundles["address"][0].as_py() * self.district_size + read_counts(
            bundles["places"]
        )
        order = np.argsort(address, kind="stable")
        runs = run_offsets(address[order])
        columns = {"address": address[order[runs[:-1]]]}
        for field in self.fields:
            offsets = lengths_to_offsets(read_counts(bundles[f"{field}_sizes"]))
            payloads = binary_column(column_bytes(bundles[field])[0], offsets)
            columns[field] = _concat_binary_runs(payloads.take(order), runs)
        return pa.table(columns)
