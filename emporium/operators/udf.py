"""User-supplied code: per-record Python functions and named SQL steps.

Column expressions cover every built-in transformation; these hooks exist
for code a user brings. A Python record function runs in Arrow batches via
``mapInArrow`` with per-record error capture, so one bad record becomes an
error row instead of failing the task.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def map_records(df: DataFrame, fn: Callable[[dict], dict], output_schema: str,
                key: Sequence[str] = ()) -> DataFrame:
    """Apply ``fn`` to every row (as a dict); returns key columns, ``fn``'s fields and an error.

    A record whose call raises keeps its key, NULL outputs and the error text.
    """
    ship_by_value(map_records, fn)
    out_struct = T._parse_datatype_string(output_schema)
    key_fields = [df.schema[k] for k in key]
    schema = T.StructType([*key_fields, *out_struct.fields, T.StructField("error", T.StringType())])
    out_names = [f.name for f in out_struct.fields]

    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for record in batch.to_pylist():
                base = {k: record[k] for k in key}
                try:
                    result = fn(dict(record))
                    rows.append({**base, **{n: result.get(n) for n in out_names}, "error": None})
                except Exception as exc:
                    rows.append({**base, **{n: None for n in out_names}, "error": f"{type(exc).__name__}: {exc}"})
            yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)

    return df.mapInArrow(run, schema)


def ship_by_value(*functions) -> None:
    """Pickle this package's modules by value, so executors need not have it installed."""
    for f in functions:
        module = sys.modules.get(getattr(f, "__module__", ""), None)
        if module is not None and module.__name__.startswith("emporium."):
            cloudpickle.register_pickle_by_value(module)


def run_sql_steps(spark: SparkSession, steps: Sequence[tuple[str, str, Mapping]],
                  views: Mapping[str, DataFrame]) -> DataFrame:
    """Run named, parameterised SQL steps in order; stop at the first failure.

    Each step's result is registered as a temporary view under its name, so
    later steps can read earlier ones. Returns step, status, row count and error.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    report = []
    failed = False
    for name, query, params in steps:
        if failed:
            report.append((name, "skipped", None, None))
            continue
        try:
            result = spark.sql(query, args=dict(params) or None)
            result.createOrReplaceTempView(name)
            report.append((name, "ok", result.count(), None))
        except Exception as exc:
            failed = True
            report.append((name, "failed", None, str(exc)))
    return spark.createDataFrame(report, "step string, status string, rows bigint, error string")
