"""Text fingerprints and span comparisons based on polynomial prefix hashes.

These column functions process whole texts row by row, need no shuffle, and do not affect ids,
duplicate rows or other columns. Null text is treated as empty. Offsets are zero-based code points.
"""

from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct, transform, zip_with

from linkcast.llm.kernels import prefix_hashes

_COMPARISON_SCHEMA = (
    "left string, right string, common_prefix long, common_suffix long, likeness double"
)


def fingerprint(text: Column | str) -> Column:
    """Return a deterministic 16-digit hex hash of the text. Collisions are very unlikely."""
    return arrow_udf(prefix_hashes.fingerprints, "string")(text)


def compare_texts(left: Column | str, right: Column | str) -> Column:
    """Return ``left, right`` fingerprints, ``common_prefix``, ``common_suffix`` and ``likeness``.

    The suffix never overlaps the prefix. ``likeness`` is the fraction of the longer text that the
    two cover, so it is 1 only for equal texts and decreases as the differing span grows.
    """
    return arrow_udf(prefix_hashes.comparisons, _COMPARISON_SCHEMA)(left, right)


def longest_common_extensions(
    left: Column | str, right: Column | str, probes: Column | str
) -> Column:
    """Return the common prefix length at each ``(left_start, right_start)`` in ``probes``.

    Each row's texts are hashed once, and each probe is then a binary search. A probe with a null or
    out-of-bounds offset returns null. A null array is treated as empty.
    """
    offsets = transform(
        probes, lambda probe: struct(probe["left_start"], probe["right_start"])
    )
    return arrow_udf(prefix_hashes.extensions, "array<long>")(left, right, offsets)


def spans_equal(left: Column | str, right: Column | str, spans: Column | str) -> Column:
    """Check whether the texts match over each ``(left_start, right_start, length)`` in ``spans``.

    Returns false for a span that runs past the end of its text, or null if it starts out of bounds.
    """
    match_lengths = longest_common_extensions(left, right, spans)
    return zip_with(
        match_lengths, spans, lambda match_len, span: match_len >= span["length"]
    )
