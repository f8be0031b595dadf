"""Test the array helpers and the caching tokenizer against plain Python implementations."""

import json
import re
from os import environ
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import bookmart
from bookmart.llm.queries import FILE_VOCABULARY, PACKING_VOCABULARY
from bookmart.llm.text import iter_text_blocks
from bookmart.llm.tokens import Encoder, Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_text_block,
    ids_of,
    generate_text,
    split_words,
)

TEXT_FRAGMENTS = [
    *"aas'.,1 \n\t\x00\x1c\x85\xa0é×東\u0301\u1680\u2003\u2028\u3000Σ",
    "<|endoftext|>",
    "  ",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
    min_size=1,
    max_size=5,
)


def encode_texts(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(make_text_block(texts))
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


def read_tokenizer_definition(vocabulary: Vocabulary) -> str:
    return Path(environ["TOKENIZER_DIR"], vocabulary.path).read_text()


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_hashes_match_only_for_equal_words(texts):
    block = make_text_block([*texts, "a" * 8 + "b" * 8, "b" * 8 + "a" * 8, "a a\x00"])
    words = [word for text in block.texts for word in split_words(text.decode())]
    hashes = block.hashes(*block.words()).tolist()
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )


def test_blocks_cover_each_row_once_and_isolate_oversized_text():
    texts = [b"", b"a" * 300, b"b" * 5_000, b"c", b"d"]
    batches = [
        (texts[row_slice], block.texts)
        for row_slice, block in iter_text_blocks(pa.array(texts), 1_000)
    ]
    assert batches == [(batch, batch) for batch in (texts[:2], texts[2:3], texts[3:])]


@pytest.mark.parametrize("vocabulary", [FILE_VOCABULARY, PACKING_VOCABULARY])
def test_per_word_encoding_matches_full_text_encoding(vocabulary):
    encoder = Encoder(read_tokenizer_definition(vocabulary), vocabulary.end_id)

    @settings(deadline=None, database=None, max_examples=200)
    @given(TEXTS | st.just(EDGE_CASE_TEXTS[:-1]))
    def assert_matches_reference(texts):
        assert encode_texts(encoder, texts) == [
            ids_of(text, vocabulary) for text in texts
        ]

    assert_matches_reference()


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr("bookmart.llm.tokens._MEMORY_BYTES", 500)
    encoder = Encoder(
        read_tokenizer_definition(FILE_VOCABULARY), FILE_VOCABULARY.end_id
    )
    for text in [generate_text(seed % 3, 200) for seed in range(6)]:
        assert encode_texts(encoder, [text]) == [ids_of(text, FILE_VOCABULARY)]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    definition = json.loads(read_tokenizer_definition(FILE_VOCABULARY))
    definition["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "spaced.json").write_text(json.dumps(definition))
    vocabulary = Vocabulary(str(tmp_path / "spaced.json"), 7)
    texts = [generate_text(1, 50), "\n", ""]
    assert encode_texts(Encoder(read_tokenizer_definition(vocabulary), 7), texts) == [
        ids_of(t, vocabulary) for t in texts
    ]


def test_other_modules_do_not_depend_on_llm_package():
    package_dir = Path(bookmart.__file__).parent
    other_modules = [
        path for path in package_dir.rglob("*.py") if path.parent.name != "llm"
    ]
    assert not [
        path for path in other_modules if re.search(r"\bllm\b", path.read_text())
    ]
