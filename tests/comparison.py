"""Compare two results as multisets of rows, with a tolerance for floating-point columns only."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

TOLERANCE = 1e-9


def _to_arrow(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def _sort_rows(table: pa.Table) -> pa.Table:
    float_cols = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in table.column_names if name not in float_cols]
    sort_keys = pa.table(
        {name: table[name] for name in exact_cols}
        | {name: pc.round(table[name], 6) for name in float_cols}
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both inputs have the same columns, types and rows, ignoring row order."""
    actual = _to_arrow(actual)
    expected = _to_arrow(expected)
    assert actual.column_names == expected.column_names, (
        actual.schema,
        expected.schema,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for field in actual.schema:
        left, right = actual[field.name], expected[field.name]
        matches = left.is_null().to_numpy() == right.is_null().to_numpy()
        if pa.types.is_floating(field.type):
            values = (column.fill_null(0.0).to_numpy() for column in (left, right))
            matches &= np.isclose(*values, rtol=TOLERANCE, atol=TOLERANCE)
        else:
            matches &= pc.equal(left, right).fill_null(True).to_numpy()
        mismatches = np.flatnonzero(~matches)
        assert not len(mismatches), (
            f"{len(mismatches)} rows differ in {field.name}, first {actual.take(mismatches[:1]).to_pylist()} "
            f"instead of {expected.take(mismatches[:1]).to_pylist()}"
        )
