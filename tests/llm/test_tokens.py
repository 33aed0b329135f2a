from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkcast.llm.kernels import bpe
from linkcast.llm.kernels.ragged import Ragged
from linkcast.llm.tokens import tokenize
from tests.llm import brute_force
from tests.llm.support import (
    to_multiset,
    documents,
    edge_case_documents,
    make_text,
    with_clashing_columns,
)

PIECES = [
    *"ab Z9.,'!<|\n\t\r\0é…😀\x85\xa0 　",
    " ",
    "\n",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(PIECES), max_size=30).map("".join), min_size=1, max_size=4
)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(name):
    encoder = bpe.Encoder(Path(brute_force.tokenizer_path(name)).read_text())

    @settings(deadline=None, max_examples=500)
    @given(TEXTS)
    def assert_matches_reference(texts):
        ids = encoder.encode(Ragged.from_arrow(pa.array(texts)))
        expected = brute_force.tokenizer(name).encode_batch(
            texts, add_special_tokens=False
        )
        assert [ids[i].tolist() for i in range(len(ids))] == [
            encoding.ids for encoding in expected
        ]

    assert_matches_reference()


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED_WORDS", 300)
    encoder = bpe.Encoder(Path(brute_force.tokenizer_path()).read_text())
    for seed in (1, 2, 1, 3, 1):
        text = make_text(seed, 900)
        ids = encoder.encode(Ragged.from_arrow(pa.array([text])))
        assert [*ids.values, 0] == brute_force.token_ids(text)


def test_handles_edge_case_documents(spark):
    tokens_df = tokenize(with_clashing_columns(documents(spark, edge_case_documents())))
    expected = [
        (doc_id, brute_force.id_bytes(brute_force.token_ids(text)))
        for doc_id, text in edge_case_documents()
    ]
    assert to_multiset(tokens_df.collect()) == to_multiset(expected)
    assert tokenize(documents(spark, [])).collect() == []
