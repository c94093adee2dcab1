"""User-function entry points, for logic that built-in column expressions cannot state.

Prefer column expressions; these run Python over Arrow batches, never row by row.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from sensorkit.session import expose_package


def map_with_lifecycle(df: DataFrame, fn: Callable[[pd.DataFrame, dict], pd.DataFrame], schema: T.StructType | str,
                       setup: Callable[[dict], None] | None = None,
                       teardown: Callable[[dict], None] | None = None) -> DataFrame:
    """Map Arrow batches with per-task setup and teardown.

    ``setup(ctx)`` runs once before a task's first batch and ``teardown(ctx)`` once after its
    last (also when the task fails), where ``ctx`` holds the task's ``task`` index and
    anything setup stores, such as a client connection.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tc = TaskContext.get()
        ctx = {"task": tc.partitionId() if tc else 0, "attempt": tc.attemptNumber() if tc else 0}
        if setup:
            setup(ctx)
        try:
            for batch in batches:
                yield fn(batch, ctx)
        finally:
            if teardown:
                teardown(ctx)

    expose_package(df.sparkSession)
    return df.mapInPandas(run, schema)


def with_task_index(df: DataFrame, key: str = "id", order: str = "seq",
                    setup: Callable[[dict], None] | None = None,
                    teardown: Callable[[dict], None] | None = None) -> DataFrame:
    """Each row's key and the 0-based index of the parallel task that mapped it."""
    schema = T.StructType([
        T.StructField(order, T.LongType()), T.StructField(key, T.StringType()),
        T.StructField("task", T.IntegerType()),
    ])

    def tag(batch: pd.DataFrame, ctx: dict) -> pd.DataFrame:
        return pd.DataFrame({order: batch[order], key: batch[key],
                             "task": pd.Series(ctx["task"], index=batch.index, dtype="int32")})

    return map_with_lifecycle(df.select(order, key), tag, schema, setup, teardown)


def grouped_fold(df: DataFrame, keys: list[str], order: str, fold: Callable[[pd.DataFrame], pd.DataFrame],
                 schema: T.StructType | str) -> DataFrame:
    """Apply ``fold`` to each group's rows sorted by ``order`` (a custom keyed reduce or
    window function). Use it for bounded groups such as (key, window); unbounded keys should
    be expressed with ``sensorkit.plans.scan``.
    """

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return fold(pdf.sort_values(order, kind="stable").reset_index(drop=True))

    expose_package(df.sparkSession)
    return df.groupBy(*keys).applyInPandas(run, schema)


def mergeable_aggregate(df: DataFrame, keys: list[str], value: str, create: Callable[[], object],
                        add: Callable[[object, object], object], merge: Callable[[object, object], object],
                        result: Callable[[object], object], result_type: T.DataType | None = None) -> DataFrame:
    """A user aggregate given as accumulator functions, with map-side combining.

    Each task folds its rows into one accumulator per key (``create``, ``add``); the partial
    accumulators are shuffled by key and combined (``merge``) before ``result`` turns them
    into the output. A hot key therefore sends one partial per task, not all its rows.
    Accumulators travel as pickled bytes. Output: keys, ``result`` (a double unless
    ``result_type`` says otherwise).
    """
    key_fields = [f for f in df.schema.fields if f.name in keys]
    partial_schema = T.StructType([*key_fields, T.StructField("_acc", T.BinaryType())])

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        accs: dict = {}
        for batch in batches:
            for key_values, group in batch.groupby(keys, sort=False, dropna=False):
                k = key_values if isinstance(key_values, tuple) else (key_values,)
                acc = accs.get(k)
                if acc is None:
                    acc = create()
                for v in group[value].tolist():
                    acc = add(acc, v)
                accs[k] = acc
        if accs:
            frame = pd.DataFrame([list(k) for k in accs], columns=keys)
            frame["_acc"] = [pickle.dumps(a) for a in accs.values()]
            yield frame

    out_schema = T.StructType([*key_fields, T.StructField("result", result_type or T.DoubleType())])

    def combine(pdf: pd.DataFrame) -> pd.DataFrame:
        acc = create()
        for blob in pdf["_acc"].tolist():
            acc = merge(acc, pickle.loads(blob))
        row = {k: [pdf[k].iloc[0]] for k in keys}
        row["result"] = [result(acc)]
        return pd.DataFrame(row)

    expose_package(df.sparkSession)
    return df.select(*keys, value).mapInPandas(partials, partial_schema).groupBy(*keys).applyInPandas(
        combine, out_schema)
