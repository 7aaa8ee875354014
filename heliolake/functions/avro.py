"""Avro binary encoding and decoding of flat records, where the schema may vary by row.

Spark's built-in Avro functions allow only one schema per query. These are Arrow UDFs, so they take and
return Columns. They are vectorised, processing one field position at a time across a batch of records.
"""

import base64

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

PRIMITIVES = ("null", "boolean", "int", "long", "float", "double", "string", "bytes")
VALUES_SCHEMA = (
    "array<struct<whole bigint, fractional double, flag boolean, text_value string>>"
)
_MAX_VARINT_BYTES = 10
# Matches well-formed UTF-8 byte sequences, as defined by RFC 3629.
_UTF8_PATTERN = (
    r"\A(?:[\x00-\x7F]|(?:[\xC2-\xDF]|\xE0[\xA0-\xBF]|\xED[\x80-\x9F]"
    r"|(?:[\xE1-\xEC\xEE\xEF]|\xF0[\x90-\xBF]|[\xF1-\xF3][\x80-\xBF]|\xF4[\x80-\x8F])"
    r"[\x80-\xBF])[\x80-\xBF])*\z"
)


def decode(body: Column, field_types: Column) -> Column:
    """Decode a record into one typed value per field; null if it is malformed or has trailing bytes.

    ``field_types`` has one comma-separated entry per field: a primitive, or a union written as
    ``|null|string``. Bytes fields are returned as base64 strings.
    """
    return arrow_udf(decode_batch, VALUES_SCHEMA)(body, field_types)


def encode_long(value: Column) -> Column:
    """Encode a non-null long."""
    return arrow_udf(_encode_long, "binary")(value)


def encode_floats(*values: Column) -> Column:
    """Encode a record of non-null floats."""
    return arrow_udf(_encode_floats, "binary")(*values)


def encode_lists(*lists: Column) -> Column:
    """Encode a record of non-empty arrays of non-null doubles, each as one block."""
    return arrow_udf(_encode_lists, "binary")(*lists)


def decode_lists(body: Column, count: int) -> Column:
    """Decode a record of ``count`` arrays of doubles; null if it is malformed or has trailing bytes."""

    def decode_lists_batch(bodies: pa.Array) -> pa.Array:
        cursors = _Cursors(bodies)
        lists = [cursors.doubles() for _ in range(count)]
        return pa.StructArray.from_arrays(lists, names, mask=pa.array(cursors.failed()))

    names = [f"list_{index}" for index in range(count)]
    return arrow_udf(
        decode_lists_batch, ", ".join(f"{name} array<double>" for name in names)
    )(body)


class _Cursors:
    """Batch reader with one read offset per record. Truncated or malformed records are marked ``broken``."""

    def __init__(self, bodies: pa.Array):
        bodies = bodies.cast(pa.large_binary()).fill_null(b"")
        _, offset_buffer, data_buffer = bodies.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64)[bodies.offset :][
            : len(bodies) + 1
        ]
        self.data = np.append(np.frombuffer(data_buffer, np.uint8), np.uint8(0))
        self.at = offsets[:-1].copy()
        self.end = offsets[1:]
        self.broken = np.zeros(len(bodies), bool)

    def skip(self, rows: np.ndarray, widths: np.ndarray | int) -> np.ndarray:
        start = self.at[rows]
        in_bounds = (widths >= 0) & (widths <= self.end[rows] - start)
        self.broken[rows] |= ~in_bounds
        self.at[rows] += np.where(in_bounds, widths, 0)
        return start

    def fixed(self, rows: np.ndarray, dtype: str) -> np.ndarray:
        width = np.dtype(dtype).itemsize
        positions = self.skip(rows, width)[:, None] + np.arange(width)
        return self.data.take(positions, mode="clip").view(dtype)[:, 0]

    def varint(self, rows: np.ndarray) -> np.ndarray:
        zigzag = np.zeros(len(rows), np.uint64)
        pending = np.arange(len(rows))
        for index in range(_MAX_VARINT_BYTES):
            byte = self.fixed(rows[pending], "u1").astype(np.uint64)
            zigzag[pending] |= (byte & 0x7F) << (7 * index)
            pending = pending[byte > (0x7F if index < _MAX_VARINT_BYTES - 1 else 1)]
            if not len(pending):
                break
        self.broken[rows[pending]] = True
        return (zigzag >> 1).astype(np.int64) ^ -(zigzag & 1).astype(np.int64)

    def texts(self, rows: np.ndarray, primitive: str) -> np.ndarray | list[str]:
        starts = self.skip(rows, self.varint(rows))
        lengths = self.at[rows] - starts
        raw = _build_binary_array(self.data[_strided_indices(starts, lengths)], lengths)
        if primitive == "bytes":
            return [base64.b64encode(value).decode() for value in raw.to_pylist()]
        valid = pc.match_substring_regex(raw, _UTF8_PATTERN)
        self.broken[rows] |= ~np.asarray(valid)
        return (
            pc.if_else(valid, raw, b"").cast(pa.string()).to_numpy(zero_copy_only=False)
        )

    def doubles(self) -> pa.Array:
        """Read a block-encoded double array per record. A negative block count is followed by a byte size."""
        rows = np.arange(len(self.at))
        blocks = [np.empty((3, 0), np.int64)]
        while len(rows):
            counts = self.varint(rows).clip(-(2**40), 2**40)
            self.varint(rows[counts < 0])
            starts = self.skip(rows, 8 * np.abs(counts))
            has_block = (counts != 0) & ~self.broken[rows]
            blocks.append(np.stack([rows, starts, np.abs(counts)])[:, has_block])
            rows = rows[has_block]
        block_rows, starts, counts = np.concatenate(blocks, axis=1)
        order = np.argsort(starts)
        unaligned = np.ndarray(
            max(len(self.data) - 7, 0), "<f8", self.data, strides=(1,)
        )
        ends = np.bincount(block_rows, counts, len(self.at)).cumsum().astype(np.int32)
        return pa.ListArray.from_arrays(
            np.append(0, ends),
            unaligned[_strided_indices(starts[order], counts[order], 8)],
        )

    def failed(self) -> np.ndarray:
        return self.broken | (self.at != self.end)

    def read(
        self, rows: np.ndarray, primitive: str
    ) -> tuple[str, np.ndarray | list[str]]:
        """Read one value per row, and return the output field name and the values."""
        if primitive in ("string", "bytes"):
            return "text_value", self.texts(rows, primitive)
        if primitive in ("float", "double"):
            return "fractional", self.fixed(
                rows, "<f4" if primitive == "float" else "<f8"
            )
        if primitive == "boolean":
            byte = self.fixed(rows, "u1")
            self.broken[rows] |= byte > 1
            return "flag", byte
        integers = self.varint(rows)
        if primitive == "int":
            self.broken[rows] |= integers != integers.astype(np.int32)
        return "whole", integers


def decode_batch(bodies: pa.Array, field_types: pa.Array) -> pa.Array:
    """Decode one Arrow batch of records, as described in :func:`decode`."""
    cursors = _Cursors(bodies)
    schemas = pc.dictionary_encode(field_types.fill_null(""))
    schema_indices = schemas.indices.to_numpy()
    fields = [
        schema.split(",") if schema else [] for schema in schemas.dictionary.to_pylist()
    ]
    offsets = np.append(
        0, np.cumsum(np.array(list(map(len, fields)), int)[schema_indices])
    )
    dtypes = {
        "whole": np.int64,
        "fractional": np.float64,
        "flag": bool,
        "text_value": object,
    }
    buffers = {name: np.zeros(offsets[-1], dtype) for name, dtype in dtypes.items()}
    null_masks = {name: np.ones(offsets[-1], bool) for name in dtypes}
    for schema_index, types in enumerate(fields):
        rows = np.flatnonzero(schema_indices == schema_index)
        for position, field_type in enumerate(types):
            for primitive, branch_rows in _split_by_union_branch(
                cursors, rows, field_type
            ):
                name, values = cursors.read(branch_rows, primitive)
                with np.errstate(invalid="ignore"):
                    buffers[name][offsets[branch_rows] + position] = values
                null_masks[name][offsets[branch_rows] + position] = False
    columns = [
        pa.array(
            buffers[name],
            pa.string() if dtype is object else None,
            mask=null_masks[name],
        )
        for name, dtype in dtypes.items()
    ]
    has_null_input = pc.or_(bodies.is_null(), field_types.is_null())
    failed = pc.or_(has_null_input, pa.array(cursors.failed()))
    values = pa.StructArray.from_arrays(columns, list(dtypes))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values, mask=failed)


def _split_by_union_branch(
    cursors: _Cursors, rows: np.ndarray, field_type: str
) -> list[tuple[str, np.ndarray]]:
    """Group the rows by the primitive type of this field's value, omitting nulls."""
    if field_type.startswith("|"):
        primitives = field_type.split("|")[1:]
        branch = cursors.varint(rows)
        cursors.broken[rows] |= (branch < 0) | (branch >= len(primitives))
        groups = [
            (primitive, rows[branch == index])
            for index, primitive in enumerate(primitives)
        ]
    else:
        groups = [(field_type, rows)]
    return [
        (primitive, indices)
        for primitive, indices in groups
        if primitive != "null" and len(indices)
    ]


def _encode_long(values: pa.Array) -> pa.Array:
    signed = values.to_numpy()
    zigzag = ((signed << 1) ^ (signed >> 63)).view(np.uint64)
    remaining = zigzag[:, None] >> (7 * np.arange(_MAX_VARINT_BYTES, dtype=np.uint64))
    byte_mask = remaining > 0
    byte_mask[:, 0] = True
    varint_bytes = (remaining & 0x7F).astype(np.uint8) | (
        (remaining > 0x7F).astype(np.uint8) << 7
    )
    return _build_binary_array(varint_bytes[byte_mask], byte_mask.sum(axis=1))


def _encode_floats(*values: pa.Array) -> pa.Array:
    records = np.column_stack([value.to_numpy() for value in values]).astype("<f4")
    return _build_binary_array(records, np.full(len(records), 4 * len(values)))


def _encode_lists(*lists: pa.Array) -> pa.Array:
    parts = []
    for values in lists:
        counts = values.value_lengths().cast(pa.int64())
        flat = values.flatten().to_numpy()
        canonical = np.where(np.isnan(flat), np.nan, flat).astype("<f8")
        parts += (
            _encode_long(counts),
            _build_binary_array(canonical, 8 * counts.to_numpy()),
            b"\0",
        )
    return pc.binary_join_element_wise(*parts, b"")


def _strided_indices(
    starts: np.ndarray, counts: np.ndarray, step: int = 1
) -> np.ndarray:
    return step * np.arange(counts.sum()) + np.repeat(
        starts - step * (np.cumsum(counts) - counts), counts
    )


def _build_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)
