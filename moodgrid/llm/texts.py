"""Running text scanners over document columns in Arrow batches.

A scanner is built once per task by a factory (automata, regular
expressions and vocabularies are costly to set up) and then called for every
whole text.  A null text reads as the empty string.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from moodgrid.session import new_run_dir

# Texts turned into Python objects at a time; a batch can hold many megabytes.
SLICE_ROWS = 256

# Lower-cases A-Z and blanks every other ASCII byte that is no digit or letter.
# Bytes of non-ASCII characters stay, so a word is a run of [0-9a-z] and those.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256))


def fold_words(text: str) -> list[bytes]:
    """Lower-cased words of letters and digits; punctuation separates them."""
    return text.encode("utf-8", "replace").translate(WORD_BYTES).split()


def free_name(df: DataFrame, name: str) -> str:
    """`name`, with leading underscores until no column of `df` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def release_memory() -> None:
    """Give back what earlier batches and tasks left in Arrow's pool: Python
    workers are reused, and would carry it through all later stages."""
    pa.default_memory_pool().release_unused()


def scanner(factory: Callable, args: tuple, result: str | T.DataType) -> Callable[[Column], Column]:
    """Column function calling `factory(*args)(text)` on every text.

    `args` must be small enough to travel with each task; the factory must be
    importable on the executors.
    """
    schema = T._parse_datatype_string(result) if isinstance(result, str) else result
    arrow = to_arrow_type(schema)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scan = factory(*args)  # dropped with the task: the worker may serve other stages next
        for texts in batches:  # results leave in small pieces, as they can be larger than the texts
            release_memory()
            for i in range(0, len(texts), SLICE_ROWS):
                yield pa.array([scan(t or "") for t in texts.slice(i, SLICE_ROWS).to_pylist()], arrow)

    return F.arrow_udf(run, schema)


def byte_blocks(texts: pa.Array, limit: int = 1 << 18) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bytes, row offsets) of consecutive texts, about `limit` bytes at a time.

    A null text has no bytes.  A single longer text makes a block of its own.
    """
    release_memory()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """`df` written to the shared folder and read back, so that a lost
    executor never repeats what led to it."""
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
