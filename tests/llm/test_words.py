from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.arrays import HashIndex, mix64
from skyledger.llm.words import TEXT_BATCH_BYTES, TokenBatch, split_text_batches
from tests.llm.corpus import reference_tokenize, shingles

TEXTS = st.lists(
    st.none()
    | st.text("aAbé\0\xa0 \t\n\x0b", max_size=60)
    | st.text("ab", max_size=40),
    max_size=8,
)


@given(TEXTS)
@settings(deadline=None)
def test_hashes_are_equal_iff_tokens_are_equal(texts):
    hashes = TokenBatch(pa.array(["skipped", *texts], pa.string()).slice(1)).hashes
    assert hashes.sizes.tolist() == [len(reference_tokenize(text)) for text in texts]
    tokens = [token for text in texts for token in reference_tokenize(text)]
    assert (
        len(set(zip(tokens, hashes.values)))
        == len(set(tokens))
        == len(set(hashes.values))
    )


@given(TEXTS, st.integers(1, 7))
@settings(deadline=None)
def test_hashed_shingles_preserve_set_and_intersection_sizes(texts, shingle_size):
    hashed = TokenBatch(pa.array(texts, pa.string())).shingle_sets(shingle_size)
    expected = [shingles(reference_tokenize(text), shingle_size) for text in texts]
    for i in range(len(texts)):
        assert len(hashed[i]) == len(expected[i])
        for j in range(i):
            assert len(np.intersect1d(hashed[i], hashed[j])) == len(
                expected[i] & expected[j]
            )


def test_splitting_batches_preserves_rows():
    batch = pa.record_batch(
        {"text": [None, "a" * 3 * TEXT_BATCH_BYTES, "", "b" * TEXT_BATCH_BYTES, "c"]}
    )
    sub_batches = list(split_text_batches([batch, batch.slice(0, 0)]))
    assert len(sub_batches) > 1
    assert pa.Table.from_batches(sub_batches).to_pylist() == batch.to_pylist()


def test_hash_index_finds_exactly_the_indexed_hashes():
    hashes = mix64(np.arange(50_000, dtype=np.uint64))
    index = HashIndex(np.sort(hashes[::7]))
    query_positions, index_positions = index.find(hashes)
    assert query_positions.tolist() == list(range(0, 50_000, 7))
    assert (index.hashes[index_positions] == hashes[::7]).all()
    assert not len(HashIndex(hashes[:0]).find(hashes)[0])
