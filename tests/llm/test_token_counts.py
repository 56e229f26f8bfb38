from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quayside.llm.token_counts import (
    TokenCounter,
    count_tokens,
    prefix_scan_transitions,
)
from quayside.llm.transducer import END, START, BpeTransducer, MergeTable
from tests.helpers import assert_same_rows
from tests.llm.samples import make_dataframe, make_prose

TEXT_FRAGMENTS = [
    *[
        "'",
        "'s",
        "'re",
        "'ll",
        "'L",
        "l",
        "e",
        " ",
        " ",
        "\n",
        "\r",
        "\t",
        "\x85",
        "\x1c",
        "　",
    ],
    *[
        "a",
        "the",
        "É",
        "漢",
        "😀",
        "́",
        "7",
        "½",
        "!",
        "...",
        "<|endoftext|>",
        "<|endof",
        "text|>",
    ],
]


@pytest.fixture(scope="module")
def merges(tokenizer_file):
    return MergeTable.load(tokenizer_file)


@pytest.fixture(scope="module", params=[5, 128])
def counter(request, merges):
    return TokenCounter(merges, chunk_symbols=request.param)


@pytest.fixture(scope="module")
def library_counts(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda texts: [
        len(tokenizer.encode(t or "", add_special_tokens=False)) for t in texts
    ]


@settings(max_examples=150)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
def test_counts_match_reference_tokenizer_for_arbitrary_text(
    counter, library_counts, texts
):
    assert counter.count(pa.array(texts)).to_pylist() == library_counts(texts)


def test_counts_are_exact_for_pretokens_spanning_many_chunks(counter, library_counts):
    rng = random.Random(0)
    texts = [
        prefix + unit * 700 for prefix in ("", "x", "!?") for unit in (*"a-=0é", "ha")
    ]
    texts += [
        "".join(rng.choices(units, k=3000))
        for units in ("ab", "etaoinshr", "-=_*", TEXT_FRAGMENTS)
    ]
    assert counter.count(pa.array(texts)).to_pylist() == library_counts(texts)


@pytest.mark.parametrize("seed", range(30))
def test_transducer_matches_sequential_bpe_merges(seed):
    rng = random.Random(seed)
    vocab = {97: "a", 98: "b"}
    merge_pairs = []
    while len(merge_pairs) < 12:
        left, right = rng.choices(list(vocab), k=2)
        if vocab[left] + vocab[right] not in vocab.values():
            vocab[256 + len(merge_pairs)] = vocab[left] + vocab[right]
            merge_pairs.append((left, right))
    transducer = BpeTransducer(MergeTable(tuple(merge_pairs)))
    for _ in range(50):
        text = merged = "".join(rng.choices(list(vocab.values()), k=6))
        for token_id, pair in enumerate(merge_pairs, 256):
            merged = merged.replace("".join(map(chr, pair)), chr(token_id))
        assert transducer.run(START, [*text.encode(), END]) == (START, len(merged))


def test_prefix_scan_matches_sequential_transitions():
    exit_states, counts = np.random.default_rng(0).integers(3, size=(2, 37, 3))
    state, total = 2, 0
    for chunk, prefix_sum in enumerate(
        prefix_scan_transitions(exit_states, counts)[:, state]
    ):
        state, total = exit_states[chunk, state], total + counts[chunk, state]
        assert prefix_sum == total


def test_splitting_texts_across_tasks_preserves_counts_and_rows(
    spark, merges, library_counts
):
    mixed_text = "".join(random.Random(1).choices(TEXT_FRAGMENTS, k=5000))
    rows = [
        (1, mixed_text),
        (1, mixed_text),
        (1, make_prose(1)),
        (None, "a" * 999),
        (2, None),
        (3, "short"),
    ]
    token_counts = count_tokens(
        make_dataframe(spark, "documents", rows), merges, section_chars=40
    )
    ids, texts = zip(*rows)
    assert_same_rows(token_counts.drop("n_bytes"), zip(ids, library_counts(texts)))


def test_rejects_non_byte_level_tokenizer(tokenizer_file):
    with pytest.raises(ValueError, match="not a plain byte-level"):
        MergeTable.load(
            os.path.join(os.path.dirname(tokenizer_file), "word_bpe_49k.json")
        )
