"""Split large CSV files into records in parallel, even when quoted fields span multiple lines.

Spark reads such a file in one task, because it cannot tell whether a split starts inside quotes.
Here a first pass computes each split's final quote state for both possible initial states, and
chaining these transitions gives every split's actual initial state. A second pass assembles the
lines into records. Only the few records that cross a split boundary are shuffled.
"""

import sys
from collections.abc import Iterator
from itertools import batched, groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    make_valid_utf8,
    sort_array,
    struct,
)

from newsloom.sources.scratch import materialize

# Pickle these functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sentinel ``part`` for a record contained in one split. Other fragments use their split's offset.
_COMPLETE_RECORD = -1
_FRAGMENT_SCHEMA = (
    "_file string, _split bigint, _row bigint, part bigint, record string"
)
_FRAGMENT_BATCH_SIZE = 1000


def read_records(
    spark: SparkSession, path: str, separator: str, escape: str
) -> DataFrame:
    """Return ``_file, _split, _row, record`` for each non-blank record, including headers.

    ``_row`` is the zero-based index among records that start in the same split. Files must be
    UTF-8 with LF or CRLF line endings.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        "_metadata.file_path", "_metadata.file_block_start", make_valid_utf8("value")
    )
    unclosed_quote_pattern = _build_unclosed_quote_pattern(separator, escape)

    def compute_quote_states(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (file, split), split_lines in _iter_splits(batches, unclosed_quote_pattern):
            from_unquoted = False
            from_quoted = True
            has_closed = False
            for _, _, *end_states in split_lines:
                from_unquoted = end_states[from_unquoted]
                from_quoted = end_states[from_quoted]
                has_closed |= not from_quoted
            values = file, split, [from_unquoted, from_quoted], has_closed
            yield pa.record_batch(
                [[v] for v in values], ["file", "split", "ends", "closes"]
            )

    # This collects one row per split, no more than the driver already holds to plan the scan.
    state_schema = "file string, split bigint, ends array<boolean>, closes boolean"
    origin_by_split, open_origin_by_file = {}, {}
    for file, split, end_states, closes_record in sorted(
        lines.mapInArrow(compute_quote_states, state_schema).collect()
    ):
        origin_split = origin_by_split[file, split] = open_origin_by_file.pop(
            file, None
        )
        if end_states[origin_split is not None]:
            open_origin_by_file[file] = (
                split if origin_split is None or closes_record else origin_split
            )
    broadcast_origins = spark.sparkContext.broadcast(origin_by_split)

    def assemble_fragments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (file, split), split_lines in _iter_splits(batches, unclosed_quote_pattern):
            for chunk in batched(
                _iter_record_fragments(
                    split_lines, split, broadcast_origins.value[file, split]
                ),
                _FRAGMENT_BATCH_SIZE,
            ):
                columns = [[file] * len(chunk), *map(list, zip(*chunk))]
                yield pa.record_batch(
                    columns, ["_file", "_split", "_row", "part", "record"]
                )

    fragments = materialize(lines.mapInArrow(assemble_fragments, _FRAGMENT_SCHEMA))
    sorted_fragments = sort_array(collect_list(struct("part", "record")))["record"]
    cross_split_records = (
        fragments.filter(col("part") != _COMPLETE_RECORD)
        .groupBy("_file", "_split")
        .agg(
            F.max("_row").alias("_row"),
            array_join(sorted_fragments, "\n").alias("record"),
        )
    )
    return (
        fragments.filter(col("part") == _COMPLETE_RECORD)
        .drop("part")
        .unionByName(cross_split_records)
    )


def _build_unclosed_quote_pattern(separator: str, escape: str) -> str:
    """Build a regex that matches a record's first line if it ends inside a quoted field.

    A quote only opens a quoted field when it is the field's first character.
    """
    separator, escape = (
        f"\\x{{{ord(character):x}}}" for character in (separator, escape)
    )
    if escape == r"\x{22}":
        quoted_text = '(?:[^"]|"")*'
        trailing_text = f'(?:[^"{separator}][^{separator}]*)?'
    else:
        quoted_text = f'(?:[^"{escape}]|{escape}(?:.|$))*'
        trailing_text = f"[^{separator}]*"
    field = f'(?:"{quoted_text}"{trailing_text}|[^"{separator}][^{separator}]*)?'
    return f'^(?:{field}{separator})*"{quoted_text}$'


def _iter_splits(
    batches: Iterator[pa.RecordBatch], unclosed_quote_pattern: str
) -> Iterator[tuple]:
    """Group lines by split, with each line's final quote state for unquoted and quoted starts."""

    def iter_lines() -> Iterator[tuple]:
        for files, splits, texts in (batch.columns for batch in batches):
            variants = texts, pc.binary_join_element_wise('"', texts, "")
            end_states = (
                pc.match_substring_regex(variant, unclosed_quote_pattern).to_pylist()
                for variant in variants
            )
            yield from zip(
                zip(files.to_pylist(), splits.to_pylist()),
                texts.to_pylist(),
                *end_states,
            )

    return groupby(iter_lines(), key=lambda line: line[0])


def _iter_record_fragments(
    lines: Iterator[tuple], split: int, origin_split: int | None
) -> Iterator[tuple]:
    """Yield a split's complete records and the fragments of records that cross its boundaries.

    If the split starts mid-record, ``origin_split`` is the earlier split where that record began.
    """
    is_quoted = origin_split is not None
    buffer = []
    row_index = 0
    for _, text, *end_states in lines:
        buffer.append(text.removesuffix("\r"))
        if is_quoted := end_states[is_quoted]:
            continue
        if origin_split is not None:
            yield origin_split, 0, split, "\n".join(buffer)
        elif buffer != [""]:
            yield split, row_index, _COMPLETE_RECORD, "\n".join(buffer)
            row_index += 1
        origin_split, buffer = None, []
    if buffer:
        yield (
            split if origin_split is None else origin_split
        ), row_index, split, "\n".join(buffer)
