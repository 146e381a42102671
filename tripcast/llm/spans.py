"""Half-open spans of bytes or words, as arrays with one (start, end) row each."""

import numpy as np

# How a row holds its spans.
SPANS_TYPE = "array<struct<start: int, end: int>>"


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The maximal runs that the spans cover, in order. Spans that touch become one."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    reach = np.maximum.accumulate(ends[order])
    gaps = starts[1:] > reach[:-1]
    return np.column_stack(
        (
            np.append(starts[:1], starts[1:][gaps]),
            np.append(reach[:-1][gaps], reach[-1:]),
        )
    )


def remove_spans(content: bytes, spans: np.ndarray) -> bytes:
    """What is left of `content` outside merged spans."""
    edges = [0, *spans.ravel().tolist(), len(content)]
    return b"".join(content[start:end] for start, end in zip(edges[::2], edges[1::2]))


def find_true_runs(
    flags: np.ndarray, breaks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the runs of true flags, none of which goes on across one of the positions `breaks`."""
    joined = np.zeros(len(flags) + 1, bool)
    joined[1:-1], joined[breaks] = flags[:-1] & flags[1:], False
    return np.flatnonzero(flags & ~joined[:-1]), np.flatnonzero(flags & ~joined[1:]) + 1
