"""Shuffle string columns to a single partition using columnar compression.

Shuffle compression is lightweight and row-oriented. Values within a column are far more similar
than values within a row, so compressing by column greatly reduces the shuffle size.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

_PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "use_dictionary": False,
    "column_encoding": "DELTA_LENGTH_BYTE_ARRAY",
    "write_statistics": False,
}


def gather_to_single_partition(df: DataFrame) -> DataFrame:
    """Shuffle a DataFrame of string columns into a single partition.

    Map tasks encode each Arrow batch as a Parquet block. The final task decodes one block at a
    time, so its memory usage does not grow with the number of blocks.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer = pa.BufferOutputStream()
            pq.write_table(pa.table(batch), buffer, **_PARQUET_WRITE_OPTIONS)
            yield pa.record_batch({"block": [buffer.getvalue().to_pybytes()]})

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch["block"]:
                yield from pq.ParquetFile(block.as_buffer()).iter_batches(
                    use_threads=False
                )

    return (
        df.mapInArrow(encode, "block binary")
        .repartition(1)
        .mapInArrow(decode, df.schema)
    )
