from os.path import commonprefix

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from linkcast.llm import fingerprints
from linkcast.llm.kernels import prefix_hashes
from tests.llm.support import documents, edge_case_documents, with_clashing_columns

TEXTS = st.text("ab\0é😀", max_size=40)


def polynomial_hash(text):
    params = zip(
        prefix_hashes.BASES.ravel().tolist(),
        prefix_hashes.MODULI.ravel().tolist(),
        strict=True,
    )
    hashes = (
        sum((ord(c) + 1) * pow(b, i, m) for i, c in enumerate(text)) % m
        for b, m in params
    )
    return "".join(f"{value:08x}" for value in hashes)


@settings(deadline=None)
@given(st.lists(st.tuples(TEXTS, TEXTS, TEXTS, TEXTS), min_size=1, max_size=5))
def test_hash_comparisons_match_character_comparisons(parts):
    pairs = [(start + a + end, start + b + end) for start, a, b, end in parts]
    results = prefix_hashes.comparisons(
        *map(pa.array, zip(*pairs, strict=True))
    ).to_pylist()
    for (left, right), result in zip(pairs, results, strict=True):
        prefix_len = len(commonprefix([left, right]))
        suffix_len = len(
            commonprefix([left[prefix_len:][::-1], right[prefix_len:][::-1]])
        )
        similarity = (
            1
            if left == right
            else (prefix_len + suffix_len) / max(len(left), len(right))
        )
        assert list(result.values()) == [
            polynomial_hash(left),
            polynomial_hash(right),
            prefix_len,
            suffix_len,
            similarity,
        ]


def test_longest_common_extensions_for_all_offset_pairs(spark):
    left, right = "abaab😀abaabab", "baab😀abab"
    offsets = [(i, j) for i in range(len(left) + 1) for j in range(len(right) + 1)]
    rows = [
        (left, right, offsets),
        (left, None, [(0, 0), (0, 1), (-1, 0), (None, 0), None]),
        ("", "", None),
    ]
    df = spark.createDataFrame(
        rows, "a string, b string, at array<struct<left_start int, right_start int>>"
    )
    actual = [
        row[0]
        for row in df.select(
            fingerprints.longest_common_extensions("a", "b", "at")
        ).collect()
    ]
    assert actual[0] == [len(commonprefix([left[i:], right[j:]])) for i, j in offsets]
    assert actual[1:] == [[0, None, None, None, None], []]


def test_span_equality(spark):
    spans = [(0, 7, 4), (0, 7, 5), (1, 8, 3), (0, 1, 1), (11, 0, 0), (12, 0, 0)]
    schema = (
        "text string, spans array<struct<left_start int, right_start int, length int>>"
    )
    df = spark.createDataFrame([("abracadabra", spans)], schema)
    actual = df.select(fingerprints.spans_equal("text", "text", "spans")).first()[0]
    assert actual == [True, False, True, False, True, None]


def test_thue_morse_sequence_does_not_collide_with_its_complement():
    text = "".join("ab"[index.bit_count() % 2] for index in range(4096))
    texts = pa.array([text, text.translate(str.maketrans("ab", "ba"))])
    assert len(prefix_hashes.fingerprints(texts).unique()) == 2


def test_handles_edge_case_documents(spark):
    docs = with_clashing_columns(documents(spark, edge_case_documents()))
    rows = docs.select("text", fingerprints.fingerprint("text")).collect()
    pairs = {(text or "", digest) for text, digest in rows}
    assert len(rows) == len(edge_case_documents())
    assert len(pairs) == len(dict(pairs)) == len({digest for _, digest in pairs})
    assert (
        docs.limit(0).select(fingerprints.compare_texts("text", "text")).collect() == []
    )
