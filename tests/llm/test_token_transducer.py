"""The compiled tokenizer counts as the library does, wherever its chunks are cut."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from offsetlens.llm.text_arrays import text_bytes
from offsetlens.llm.token_transducer import TokenTransducer, states_before

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
#: Made-up parts of texts: contractions, white space of all kinds, characters of one to four bytes, the added token and its halves.
PARTS = [
    "'s", "'re", "'r", "'l", "'ll", "'ve", "'v", "'", "''", "'S", " ", "  ", "\n", "\t", "　", "\xa0", "\x85", "​", "\x1c",
    "a", "the", " The", "12", "½", "!", "...", "é", "中文", "\U0001f600", "<|endoftext|>", "<|endof", "text|>", "s", "e", "l", "ing", "aaaaaaa",
]


@pytest.fixture(scope="module")
def transducer():
    return TokenTransducer(TOKENIZER)


def _same_counts(transducer: TokenTransducer, texts: list[str | None], chunk: int = 512) -> None:
    encoded = Tokenizer.from_file(TOKENIZER).encode_batch([t or "" for t in texts], add_special_tokens=False)
    found = transducer.counts(*text_bytes(pa.array(texts, pa.string())), chunk)
    assert found.tolist() == [len(e.ids) for e in encoded]


@pytest.mark.parametrize("chunk", [1, 2, 3, 7, 512])
def test_chunks_may_end_at_any_byte(transducer, chunk):
    random.seed(chunk)
    _same_counts(transducer, ["".join(random.choices(PARTS, k=random.randint(0, 12))) for _ in range(5000)], chunk)


def test_random_characters_and_words(transducer):
    random.seed(2)
    ranges = [range(1, 128), range(128, 0x3000), range(0xE000, 0x20000)]
    _same_counts(transducer, ["".join(chr(random.choice(random.choice(ranges))) for _ in range(random.randint(0, 20))) for _ in range(5000)])
    _same_counts(transducer, ["".join(random.choices("etaoinshrdlu", k=random.randint(1, 40))) for _ in range(5000)])


def test_empty_texts_and_long_pieces(transducer):
    random.seed(3)
    _same_counts(transducer, [None, "", "a" * 5000, "", "".join(random.choices("ab", k=3000)), " " * 700, None])
    _same_counts(transducer, [None, ""])


def test_counts_stay_when_states_are_forgotten(transducer, monkeypatch):
    monkeypatch.setattr("offsetlens.llm.token_transducer.MOST_STATES", 50)
    random.seed(4)
    for _ in range(3):
        _same_counts(transducer, ["".join(random.choices("etaoin ", k=200)), "".join(random.choices("etaoin", k=900))])


def test_state_maps_compose_as_steps_do():
    maps = np.random.default_rng(1).integers(0, 13, (37, 13)).astype(np.uint8)
    state, want = 0, []
    for step in maps:
        want.append(state)
        state = step[state]
    assert states_before(maps).tolist() == want


def test_other_kinds_of_tokenizers_are_refused():
    with pytest.raises(ValueError, match="byte-level"):
        TokenTransducer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
