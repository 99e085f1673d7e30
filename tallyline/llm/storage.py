"""Intermediate tables in the folder that all machines of a cluster share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyline.session import run_dir


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Writes ``df`` once below the shared checkpoint folder and reads it back.

    Later steps then neither repeat the work nor depend on an executor that may be lost.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows of equal ``key`` together, from batches that are sorted by this integer column."""
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        keys = table[key].to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        if held and held[0][key][0].as_py() != keys[0]:
            yield pa.concat_tables(held)
            held = []
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            held.append(table.slice(start, end - start))
            if end < len(keys):
                yield pa.concat_tables(held)
                held = []
    if held:
        yield pa.concat_tables(held)
