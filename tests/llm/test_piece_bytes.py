"""Decoding pieces needs their bytes only, not the lattice for sampling them."""

from __future__ import annotations

import os

from offsetlens.llm import piece_sampling


def test_texts_are_decoded_without_a_lattice():
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    before = piece_sampling.piece_lattice.cache_info().misses
    bytes_of = piece_sampling.piece_bytes(model)
    assert piece_sampling.piece_lattice.cache_info().misses == before
    assert bytes_of == piece_sampling.PieceLattice(model, 1.0).bytes_of
