"""User-supplied Python functions, run in Arrow batches.

These are the slow path: use them only for logic that Spark's built-in functions
cannot express.  Values cross to Python in Arrow record batches (never row by row
through pickling), and per-key accumulation is combined inside each partition
before the shuffle, so a hot key reaches the final merge as one state per
partition.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import BinaryType, DataType, StructField, StructType

#: Shares in which the states of one key are merged first.
MERGE_SHARES = 32


def apply_scalar(df: DataFrame, col: str, fn: Callable, dtype: DataType | str, name: str | None = None) -> DataFrame:
    """``fn`` applied to every non-NULL value of ``col`` (one value in, one out); NULL stays NULL."""
    kind = to_arrow_type(DataType.fromDDL(dtype) if isinstance(dtype, str) else dtype)

    def run(values: pa.Array) -> pa.Array:
        return pa.array([None if v is None else fn(v) for v in values.to_pylist()], kind)
    return df.withColumn(name or col, F.arrow_udf(run, dtype)(F.col(col)))


def apply_batches(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: StructType | str,
                  with_partition: bool = False) -> DataFrame:
    """``fn`` maps each batch of rows (a pandas frame) to any number of output rows.

    With ``with_partition`` the input gains a ``partition`` column holding the
    index of the Spark partition the rows come from.
    """
    src = df.withColumn("partition", F.spark_partition_id()) if with_partition else df

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)
    return src.mapInPandas(run, schema)


def same_key(row: tuple) -> tuple:
    """A key whose equality is Spark's: NaN equals itself."""
    return tuple("NaN" if v != v else (v,) for v in row)


def combine_by(df: DataFrame, keys: list[str], col: str, create: Callable, add: Callable, merge: Callable,
               result: DataType | str, finish: Callable | None = None, name: str = "result", most_states: int = 100_000) -> DataFrame:
    """A user's mergeable accumulator per key (no keys: one global result).

    ``create(v)`` starts a state from a value, ``add(s, v)`` adds a value,
    ``merge(s, t)`` joins two states and ``finish(s)`` gives the result.  NULL values are
    passed as None.

    Each task folds its rows into a table of states by key and sends the table on whenever it holds ``most_states``
    keys.  States are merged one after the other in two steps, first in ``MERGE_SHARES`` shares per key, so no
    task keeps more than that table, and a key found everywhere is not merged by one task alone.
    """
    keyed = keys or ["_all"]
    src = df if keys else df.withColumn("_all", F.lit(0))
    key_fields = src.select(*keyed).schema.fields
    state_schema = StructType([*key_fields, StructField("_state", BinaryType())])
    final_schema = StructType([*key_fields, StructField(name, DataType.fromDDL(result) if isinstance(result, str) else result)])

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sent() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(keyed, k), _state=pickle.dumps(s)) for k, s in states.values()], to_arrow_schema(state_schema))

        states: dict = {}
        for batch in batches:
            for key, value in zip(zip(*(batch[c].to_pylist() for c in keyed)), batch[col].to_pylist()):
                at = same_key(key)
                if at in states:
                    states[at] = key, add(states[at][1], value)
                    continue
                if len(states) >= most_states:
                    yield sent()
                    states.clear()
                states[at] = key, create(value)
        yield sent()

    def merged(last: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        schema = final_schema if last else state_schema

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Merge neighbouring states of equal keys."""
            def ended() -> dict:
                return dict(zip(keyed, open_), **({name: finish(state) if finish else state} if last else {"_state": pickle.dumps(state)}))

            open_, state = None, None
            for batch in batches:
                rows = []
                for key, blob in zip(zip(*(batch[c].to_pylist() for c in keyed)), batch["_state"].to_pylist()):
                    if open_ is not None and same_key(open_) == same_key(key):
                        state = merge(state, pickle.loads(blob))
                        continue
                    if open_ is not None:
                        rows.append(ended())
                    open_, state = key, pickle.loads(blob)
                yield pa.RecordBatch.from_pylist(rows, to_arrow_schema(schema))
            if open_ is not None:
                yield pa.RecordBatch.from_pylist([ended()], to_arrow_schema(schema))
        return run

    states = src.select(*keyed, col).mapInArrow(partial, state_schema)
    shares = (states.withColumn("_share", F.pmod(F.spark_partition_id(), F.lit(MERGE_SHARES))).repartition(*keyed, "_share")
              .sortWithinPartitions(*keyed).drop("_share").mapInArrow(merged(False), state_schema))
    combined = shares.repartition(*keyed).sortWithinPartitions(*keyed).mapInArrow(merged(True), final_schema)
    return combined if keys else combined.drop("_all")


def go_through(df: DataFrame, keys: list[str], order: list[str], start: Callable[[], object], step: Callable[[object, dict], tuple],
               result: DataType | str, name: str = "result") -> DataFrame:
    """``df`` with a value that a user's function gives each row while it goes through its group in order.

    For jobs whose next decision depends on all before it.  ``start()`` makes the state of a group, and ``step(state, row)`` returns
    the next state and the value of the row, a dictionary.  Rows stream past in Arrow batches, so a group may be of any size,
    but one task sees all of it.
    """
    kind = to_arrow_type(DataType.fromDDL(result) if isinstance(result, str) else result)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, state = None, None
        for batch in batches:
            values = []
            for row in batch.to_pylist():
                own = same_key(tuple(row[k] for k in keys))
                if own != group:
                    group, state = own, start()
                state, value = step(state, row)
                values.append(value)
            yield batch.append_column(name, pa.array(values, kind))

    rows = df.drop(name)
    return (rows.repartition(*keys).sortWithinPartitions(*keys, *order)
            .mapInArrow(run, StructType([*rows.schema.fields, StructField(name, DataType.fromDDL(result) if isinstance(result, str) else result)])))
