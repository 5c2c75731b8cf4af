"""Group a block of CSV lines into records before it is known whether the block starts inside a quoted field.

Both initial states are evaluated, as in speculative parsing (Ge, Li, Eilebrecht, Chandramouli and Kossmann, SIGMOD
2019). They converge at the first line that determines the quote state, so few lines depend on the preceding blocks.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from jobloom.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# For each initial state: the start position of the fragment's record, if it starts in this block; whether the
# fragment ends the record; and the number of records started in the block so far, excluding empty lines.
_PARSE_STATE_TYPE = "struct<record: bigint, closes: boolean, started: bigint>"
FRAGMENT_SCHEMA = f"""
    file_path string, block bigint, place bigint, text string, ends_block boolean,
    if_outside {_PARSE_STATE_TYPE}, if_inside {_PARSE_STATE_TYPE}
"""


def join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group lines, in scan order, into fragments: runs of lines that share a record under both initial states.

    Each input line has ``file_path``, ``split``, a unique ``line_id``, ``text``, and flags for whether it ends inside
    quotes when it starts outside (``opens``) or inside (``stays_open``) them. A block consists of the lines from one
    batch and split. The output follows ``FRAGMENT_SCHEMA``.
    """
    current_split, position = None, 0
    for batch in batches:
        split_changed = pc.or_(
            *(
                pc.not_equal(batch[name][1:], batch[name][:-1])
                for name in ("file_path", "split")
            )
        )
        for start, end in pairwise(
            [0, *(np.flatnonzero(split_changed) + 1), len(batch)]
        ):
            file_path = batch["file_path"][start].as_py()
            split = batch["split"][start].as_py()
            if (file_path, split) != current_split:
                # A split contains the lines that start after its offset, up to the next split's offset. Numbered from
                # there, a line's position never exceeds its byte offset, so positions increase across the whole file.
                current_split = (file_path, split)
                position = split + (split > 0)
            yield _build_fragment_batch(
                batch[start:end], position + np.arange(end - start)
            )
            position += end - start


def _build_fragment_batch(lines: pa.RecordBatch, places: np.ndarray) -> pa.RecordBatch:
    opens = np.asarray(lines["opens"])
    stays_open = np.asarray(lines["stays_open"])
    is_nonempty = ~np.asarray(pc.is_in(lines["text"], pa.array(["", "\r"])))
    # A line preserves the quote state, toggles it, or resets it to a fixed value. The 2-D arrays below have one row
    # per initial state.
    initial_states = np.array([[False], [True]])
    toggle_parity = np.logical_xor.accumulate(opens & ~stays_open)
    last_reset = np.maximum.accumulate(
        np.where(opens == stays_open, np.arange(len(lines)), -1)
    )
    ends_inside = (
        np.where(last_reset < 0, initial_states, (opens ^ toggle_parity)[last_reset])
        ^ toggle_parity
    )
    starts_record = ~np.hstack((initial_states, ends_inside[:, :-1]))
    record_starts = np.maximum.accumulate(np.where(starts_record, places, -1), axis=1)
    record_counts = np.cumsum(starts_record & is_nonempty, axis=1)

    bounds = np.append(np.flatnonzero(starts_record.any(axis=0)), len(lines)).astype(
        np.int32
    )
    first_idx, last_idx = bounds[:-1], bounds[1:] - 1
    parse_states = [
        pa.StructArray.from_arrays(
            [pa.array(start, mask=start < 0), ~inside, count],
            ["record", "closes", "started"],
        )
        for start, inside, count in zip(
            record_starts[:, last_idx],
            ends_inside[:, last_idx],
            record_counts[:, last_idx],
        )
    ]
    return pa.record_batch(
        {
            "file_path": lines["file_path"][: len(first_idx)],
            "block": pa.repeat(lines["line_id"][0], len(first_idx)),
            "place": places[first_idx],
            "text": pc.binary_join(
                pa.ListArray.from_arrays(bounds, lines["text"]), "\n"
            ),
            "ends_block": last_idx == len(lines) - 1,
            "if_outside": parse_states[0],
            "if_inside": parse_states[1],
        }
    )
