"""Pack many small records into one row of arrays per bucket, to avoid shuffling a row per record."""

import numpy as np
import pyarrow as pa

from factorsieve.llm.arrays import run_start_mask


class PackedRecords:
    """A binary record format, defined by the NumPy dtype of each field."""

    def __init__(self, **dtypes: str):
        self._types = dtypes
        self.schema = ", ".join(["bucket long", *(f"{name} binary" for name in dtypes)])

    def pack(self, buckets: np.ndarray, *fields: np.ndarray) -> pa.RecordBatch:
        # Downcast first, because NumPy uses radix sort for narrow integer types.
        order = np.argsort(
            buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
        )
        bucket_starts = np.flatnonzero(run_start_mask(buckets[order]))
        packed = {
            name: pa.array(
                [
                    chunk.tobytes()
                    for chunk in np.split(values[order].astype(dtype), bucket_starts)[
                        1:
                    ]
                ],
                pa.binary(),
            )
            for (name, dtype), values in zip(self._types.items(), fields, strict=True)
        }
        return pa.record_batch({"bucket": buckets[order[bucket_starts]], **packed})

    def unpack(self, table: pa.Table) -> list[np.ndarray]:
        return [
            np.frombuffer(b"".join(table[name].to_pylist()), dtype)
            for name, dtype in self._types.items()
        ]
