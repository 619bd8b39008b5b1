"""The per-key previous count on a stream, kept in state across micro-batches.

Spark has no ``lag`` on streams, so the closed windows coming out of the window
count go to a stateful processor that remembers, per ``(dimension, key)``, the
count of the key's last emitted window. A micro-batch can close several windows
of one key, so they are ordered by start first. State never expires: a key's
previous window may be arbitrarily old.

Two processors keep the same state. ``BucketedPreviousCountProcessor`` (the
default) groups keys into fixed hash buckets and handles a bucket's windows in
one vectorised pandas call with a map from key to last count; it does about
half the work of ``PreviousCountProcessor``, which handles one key per call.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Row
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

# The processor runs in Python workers. Pickling this small module by value lets
# them run it even where the package is not installed (deployments normally ship
# the package with --py-files as well).
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LAST_COUNT_SCHEMA = StructType([StructField("last_count", LongType(), True)])

COUNTS_WITH_PREVIOUS = StructType(
    [
        StructField("dimension", StringType(), True),
        StructField("key", StringType(), True),
        StructField("window_start", TimestampType(), True),
        StructField("window_end", TimestampType(), True),
        StructField("count", LongType(), True),
        StructField("prev_count", LongType(), True),
    ]
)


class PreviousCountProcessor(StatefulProcessor):
    """Adds ``prev_count`` to each closed window and remembers the key's last count.

    Runs on the row-based ``transformWithState``: a key usually closes one or two
    windows per micro-batch, so plain rows cost far less than a DataFrame per key.
    One state read and one write per key and batch.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last_count", LAST_COUNT_SCHEMA)

    def handleInitialState(self, key, initialState: Row, timerValues) -> None:
        """Seeds a key's last count (``last_count``) from stored results on a first start."""
        if initialState["last_count"] is not None:
            self.last.update((int(initialState["last_count"]),))

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        stored = self.last.get()
        previous = int(stored[0]) if stored is not None else 0
        for window in sorted(rows, key=lambda r: r["window_start"]):
            count = int(window["count"])
            yield Row(
                dimension=window["dimension"],
                key=window["key"],
                window_start=window["window_start"],
                window_end=window["window_end"],
                count=count,
                prev_count=previous,
            )
            previous = count
        self.last.update((previous,))

    def close(self) -> None:
        pass


KEY_SCHEMA = StructType([StructField("key", StringType(), True)])


class BucketedPreviousCountProcessor(StatefulProcessor):
    """The previous-count carry for many keys at once.

    Keys are grouped into a fixed number of hash buckets per dimension; each
    bucket keeps a map from key to its last count. One call handles all windows
    of a bucket closing in a micro-batch with vectorised pandas operations, so
    Python work grows with windows, not with calls per key. State still holds
    exactly one entry per key and never expires.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getMapState("last_count", KEY_SCHEMA, LAST_COUNT_SCHEMA)

    def handleInitialState(self, key, initialState, timerValues) -> None:
        """Seeds the bucket's keys from stored last counts on a first start."""
        for k, c in zip(initialState["key"], initialState["last_count"]):
            if c is not None and not pd.isna(c):
                self.last.updateValue((k,), (int(c),))

    def handleInputRows(self, key, rows, timerValues):
        windows = pd.concat(list(rows), ignore_index=True)
        # Sorted as numbers, which is several times faster than sorting texts.
        codes, keys = pd.factorize(windows["key"], use_na_sentinel=False)
        order = np.lexsort((windows["window_start"].to_numpy(), codes))
        codes, counts = codes[order], windows["count"].to_numpy(dtype="int64")[order]
        first = np.append(True, codes[1:] != codes[:-1])
        prev = np.append(0, counts[:-1])
        # In a new bucket no key has a count yet, so none is looked up.
        prev[first] = [self.last_count(k) for k in keys] if self.last.exists() else 0
        for k, c in zip(keys, counts[np.append(first[1:], True)]):
            self.last.updateValue((k,), (int(c),))
        out = np.empty_like(prev)
        out[order] = prev
        yield windows.assign(prev_count=out)[[f.name for f in COUNTS_WITH_PREVIOUS.fields]]

    def last_count(self, key: str) -> int:
        stored = self.last.getValue((key,))
        return int(stored[0]) if stored is not None else 0
