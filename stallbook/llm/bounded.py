"""Size-bounded helpers for sampling rows and broadcasting DataFrames and model files."""

import os
from collections.abc import Callable
from pathlib import Path
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    concat_ws,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

T = TypeVar("T")

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
ROW_OVERHEAD_BYTES = 32


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to a materialized `df` if it fits in `max_bytes`. Otherwise joins will shuffle.

    Adaptive query execution would make the same choice, but only after shuffling the join's large side.
    """
    row_bytes = octet_length(concat_ws("", *df.columns)) + ROW_OVERHEAD_BYTES
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return broadcast(df) if total_bytes <= max_bytes else df


def hash_to_unit_interval(*key_cols: Column | str) -> Column:
    """Hash the key columns to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*key_cols), 11) / float(2**53)


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic uniform sample of at most `max_rows` rows, independent of partitioning."""
    sample_key = hash_to_unit_interval(*df.columns)
    # Pre-filter so that the top-k does not collect `max_rows` rows from every partition.
    fraction = 2 * max_rows / max(df.count(), 1)
    return df.where(sample_key < fraction).orderBy(sample_key).limit(max_rows)


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"Give the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, name)


def load_per_worker(
    spark: SparkSession,
    path: str,
    loader: Callable[[bytes], T],
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> Callable[[], T]:
    """Broadcast a model file of at most `max_bytes`. Return a getter that tasks call for `loader(content)`.

    Each Python worker loads the model once and reuses it across tasks, so its caches stay warm.
    """
    if Path(path).stat().st_size > max_bytes:
        raise ValueError(f"{path} is larger than {max_bytes} bytes")
    model_broadcast = spark.sparkContext.broadcast({"content": Path(path).read_bytes()})

    def get_model() -> T:
        cache = model_broadcast.value
        if "model" not in cache:
            cache["model"] = loader(cache["content"])
        return cache["model"]

    return get_model
