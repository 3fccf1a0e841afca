"""Live trigger panes: a stateful streaming operator per key and window.

State for each (key, window) holds the open pane (first arrival, rows, sum),
the pane index and the window's running totals. Each micro-batch's rows of a
group are taken in arrival order ``(ts, seq)``: a row arriving when the pane
already holds ``count_n`` rows, or at least ``delay`` after the pane's first
row, closes it and opens the next. Closed panes are emitted at once as
``EARLY``. When the watermark passes the window end the group times out and
the pane still open is emitted, ``EARLY`` if its delay had already run out by
then and ``ON_TIME`` otherwise; the state is then dropped, and sales that
still arrive for that window are late and dropped. With
``accumulate`` each pane carries the window's totals so far.

Pane boundaries, sizes and sums equal those of
:func:`panecraft.operators.panes.count_or_delay` on in-order input. The
close time a live query sees is the watermark of the micro-batch in which
the window closed, so ``timing`` of a window's last pane is the batch
watermark's judgement.
"""

from __future__ import annotations

import math
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..functions.timecols import MICROS

EARLY, ON_TIME = "EARLY", "ON_TIME"
STATE_SCHEMA = T.StructType([
    T.StructField("t0", T.LongType()), T.StructField("n", T.LongType()), T.StructField("v", T.LongType()),
    T.StructField("pane", T.LongType()), T.StructField("acc_n", T.LongType()),
    T.StructField("acc_v", T.LongType()), T.StructField("end", T.LongType()),
])


def live_count_or_delay(rows: DataFrame, keys: list[str], ts: str, seq: str, value: str,
                        size_s: int, count_n: int | None, delay_s: float, watermark_delay: str = "0 seconds",
                        accumulate: bool = False, once: bool = False,
                        value_out: str | None = None) -> DataFrame:
    """Streaming panes every ``count_n`` rows or ``delay`` after a pane's first row.

    ``rows`` is a streaming DataFrame with ``keys``, ``ts``, ``seq`` and an
    integer ``value``. ``count_n=None`` closes panes on the delay only (early
    panes, then the on-time pane); ``once`` keeps only the first pane and
    loses the window's later rows. Returns panes as rows (append output mode).
    """
    value_out = value_out or value
    size = size_s * MICROS
    delay = 2 ** 62 if math.isinf(delay_s) else int(round(delay_s * MICROS))
    n_max = int(count_n) if count_n else 2 ** 62
    key_types = {f.name: f.dataType for f in rows.schema.fields}
    out_schema = T.StructType(
        [T.StructField(k, key_types[k]) for k in keys]
        + [T.StructField("__ws", T.LongType()), T.StructField("__we", T.LongType()),
           T.StructField("pane_index", T.LongType()), T.StructField("timing", T.StringType()),
           T.StructField("n_rows", T.LongType()), T.StructField(value_out, T.LongType())])

    out_names = [f.name for f in out_schema.fields]
    prepared = (rows.withWatermark(ts, watermark_delay)
                    .withColumn("__us", F.unix_micros(F.col(ts)))
                    .withColumn("__ws", F.floor(F.col("__us") / size).cast("long") * size)
                    .select(*keys, F.col(ts), "__ws", "__us", F.col(seq).alias("__seq"),
                            F.col(value).cast("long").alias("__v")))

    early, on_time = EARLY, ON_TIME

    # Defined here so that the function and everything it uses travel to the
    # Python workers by value.
    def pane_row(group_key, ws, end, pane, timing, n, v, acc_n, acc_v):
        return (*group_key, ws, end, pane, timing, acc_n if accumulate else n, acc_v if accumulate else v)

    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        group_key, ws = tuple(key[:-1]), int(key[-1])
        if state.exists:
            t0, n, v, pane, acc_n, acc_v, end = state.get
        else:
            t0, n, v, pane, acc_n, acc_v, end = None, 0, 0, 0, 0, 0, ws + size
        out = []
        watermark = state.getCurrentWatermarkMs() * 1000
        if state.hasTimedOut or end <= watermark:
            # The watermark has passed the window end: emit the pane still open
            # and drop the state. Sales arriving now for this window are late
            # (allowed lateness 0) and are dropped, never a second pane.
            if n > 0:
                timing = early if n == n_max or t0 + delay <= watermark else on_time
                out.append(pane_row(group_key, ws, end, pane, timing, n, v, acc_n, acc_v))
            if state.exists:
                state.remove()
        else:
            frames = [b for b in batches if len(b)]
            if frames:
                batch = pd.concat(frames).sort_values(["__us", "__seq"], kind="stable")
                for us, val in zip(batch["__us"].tolist(), batch["__v"].tolist()):
                    if once and pane > 0:
                        break
                    if n > 0 and (n == n_max or us >= t0 + delay):
                        out.append(pane_row(group_key, ws, end, pane, early, n, v, acc_n, acc_v))
                        pane, n, v = pane + 1, 0, 0
                        if once:
                            break
                    if n == 0:
                        t0 = us
                    n, v = n + 1, v + (0 if val is None else int(val))
                    acc_n, acc_v = acc_n + 1, acc_v + (0 if val is None else int(val))
            state.update((t0, n, v, pane, acc_n, acc_v, end))
            state.setTimeoutTimestamp(end // 1000)
        yield pd.DataFrame(out, columns=out_names)

    panes = prepared.groupBy(*keys, "__ws").applyInPandasWithState(
        step, out_schema, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)
    return panes.select(*keys, F.timestamp_micros("__ws").alias("window_start"),
                        F.timestamp_micros("__we").alias("window_end"),
                        F.col("pane_index").cast("int"), "timing", "n_rows", value_out)
