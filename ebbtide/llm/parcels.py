"""Batch small records for shuffling: one row of arrays (a parcel) per sender and receiver pair."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ebbtide.llm.batches import find_runs

ROUTING_SCHEMA = "to long, sender long"


def pack(receivers: np.ndarray, sender: int, **fields: np.ndarray) -> pa.Table:
    """Group records into one row per receiver, preserving their order within each group."""
    sort_indices = np.argsort(receivers, kind="stable")
    run_starts, _ = find_runs(receivers[sort_indices])
    offsets = np.append(run_starts, len(sort_indices)).astype(np.int32)
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, values[sort_indices])
        for name, values in fields.items()
    }
    return pa.table(
        {
            "to": receivers[sort_indices[run_starts]],
            "sender": np.full(len(run_starts), sender, np.int64),
            **list_columns,
        }
    )


def unpack(packed: pa.Table) -> tuple[np.ndarray, ...]:
    """Flatten packed rows into an array of each record's sender, followed by one array per field."""
    list_columns = [
        packed[field.name] for field in packed.schema if pa.types.is_list(field.type)
    ]
    senders = np.repeat(
        packed["sender"].to_numpy(), pc.list_value_length(list_columns[0]).to_numpy()
    )
    return senders, *[pc.list_flatten(values).to_numpy() for values in list_columns]
