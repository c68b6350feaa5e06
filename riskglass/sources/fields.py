"""Vectorized validation, splitting and casting of CSV lines with Arrow compute functions."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def parse_typed_fields(
    lines: pa.Array, patterns: Sequence[str], columns: Sequence[pa.Field]
) -> pa.StructArray:
    """Parse each line into a struct of ``columns`` followed by a ``well_formed`` flag.

    A line is well-formed if it has one matching field per pattern and every field satisfies its
    column's type and nullability.
    """
    named_groups = ",".join(
        f"(?P<field_{i}>{pattern})" for i, pattern in enumerate(patterns)
    )
    line_pattern, arrays = rf"\A{named_groups}\z", []
    well_formed = pc.match_substring_regex(lines, line_pattern).fill_null(False)
    sanitized = pc.if_else(well_formed, lines, "," * (len(columns) - 1))
    for raw_values, column in zip(
        _split_fields(sanitized, line_pattern, len(columns)), columns
    ):
        arrays.append(_try_cast(raw_values, column.type))
        is_allowed_null = pc.and_(raw_values.is_null(), column.nullable)
        well_formed = pc.and_(
            well_formed, pc.or_(arrays[-1].is_valid(), is_allowed_null)
        )
    names = [*(column.name for column in columns), "well_formed"]
    return pa.StructArray.from_arrays([*arrays, well_formed], names)


def _split_fields(
    lines: pa.Array, line_pattern: str, num_columns: int
) -> Iterator[pa.Array]:
    """Split lines matching the pattern into one unquoted array per column; empty fields are null."""
    tokens = pc.split_pattern(lines, ",")
    # Fall back to the regex to find field boundaries only for lines with a comma inside quotes.
    fallback_rows = np.flatnonzero(tokens.value_lengths().to_numpy() != num_columns)
    extracted = pc.extract_regex(lines.take(fallback_rows), line_pattern).flatten()
    fields = pa.concat_arrays([tokens.values, *extracted])
    is_empty = pc.binary_length(fields).to_numpy() == 0
    offsets = tokens.offsets.to_numpy()[:-1]
    for i in range(num_columns):
        indices = offsets + i
        indices[fallback_rows] = (
            len(tokens.values) + i * len(fallback_rows) + np.arange(len(fallback_rows))
        )
        yield _unquote(fields.take(pa.array(indices, mask=is_empty[indices])))


def _unquote(fields: pa.Array) -> pa.Array:
    is_quoted = pc.starts_with(fields, '"')
    if not is_quoted.true_count:
        return fields
    inner = pc.utf8_slice_codeunits(fields.filter(is_quoted), 1, -1)
    inner = pc.replace_substring(inner, '""', '"')
    return pc.replace_with_mask(
        fields, is_quoted, pc.if_else(pc.equal(inner, ""), None, inner)
    )


def _try_cast(values: pa.Array, dtype: pa.DataType) -> pa.Array:
    """Cast strings that already match the type's pattern. Out-of-range integers become null."""
    try:
        return values.cast(dtype)
    except pa.ArrowInvalid:
        values = pc.ascii_ltrim(values, "+")
    if pa.types.is_integer(dtype):
        bound = 2 ** (dtype.bit_width - 1)
        max_abs = pc.if_else(pc.starts_with(values, "-"), str(bound), str(bound - 1))
        digits = pc.ascii_lpad(
            pc.ascii_ltrim(values, "-0"), width := len(str(bound)), "0"
        )
        in_range = pc.and_(
            pc.equal(pc.binary_length(digits), width), pc.less_equal(digits, max_abs)
        )
        values = pc.if_else(in_range, values, None)
    return values.cast(dtype)
