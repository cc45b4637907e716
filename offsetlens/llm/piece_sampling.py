"""Sampled SentencePiece segmentations, and their exact inverse.

All ways to write a text in pieces form a lattice.  Forward filtering sums the
weight of all paths to each position, and backward sampling then draws a path from the end, each
with the probability of its weight.  Draws are hashes of the row's
key and the position, so a row gets the same pieces in every run and on any
cluster.  Pieces weigh ``1 / (rank + 10)``, as words do by Zipf's law; a larger
``sharpness`` prefers likely segmentations more.

No piece spans the end of a word, so the lattice falls into segments.  Forward
weights are found once for each different segment of a run of texts, for all of them at once,
and draws are made for all segments at once, too.

Characters without a piece, and the visible-space character that the model keeps for itself, become
byte pieces, so that decoding gives back every text as it was.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from offsetlens.llm.segments import segments
from offsetlens.llm.text_arrays import mix, runs, span_hashes

_SPACE_MARK = "▁"
#: Log weight of a byte piece: hardly ever taken where another piece fits.
_BYTE_WEIGHT = -40.0


def _model(path: str) -> sentencepiece.SentencePieceProcessor:
    with open(path, "rb") as file:
        return sentencepiece.SentencePieceProcessor(model_proto=file.read())


def _piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes that each piece of the model stands for."""
    found = []
    for i in range(model.vocab_size()):
        text = model.id_to_piece(i)
        if model.is_byte(i):
            found.append(bytes([int(text[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            found.append(b"")
        else:
            found.append(text.replace(_SPACE_MARK, " ").encode("utf-8"))
    return found


def decode_pieces(bytes_of: list[bytes], pieces: list[int]) -> str:
    return b"".join(map(bytes_of.__getitem__, pieces))[1:].decode("utf-8")


class PieceLattice:
    """The pieces of a model as a trie over bytes, with their weights."""

    def __init__(self, path: str, sharpness: float):
        model = _model(path)
        self.bytes_of = _piece_bytes(model)
        pieces = {x: i for i, x in enumerate(self.bytes_of) if x and not model.is_byte(i)}
        self.byte_piece = np.zeros(256, np.int64)
        for i in range(model.vocab_size()):
            if model.is_byte(i):
                self.byte_piece[self.bytes_of[i][0]] = i
        self.weight = -sharpness * np.log(np.arange(model.vocab_size()) + 10.0)
        nodes: list[dict[int, int]] = [{}]
        ends = {}
        for text, i in pieces.items():
            node = 0
            for b in text:
                if b not in nodes[node]:
                    nodes[node][b] = len(nodes)
                    nodes.append({})
                node = nodes[node][b]
            ends[node] = i
        self.next = np.zeros((len(nodes), 256), np.int32)
        for node, following in enumerate(nodes):
            if following:
                self.next[node, list(following)] = list(following.values())
        self.piece = np.full(len(nodes), -1, np.int64)
        self.piece[list(ends)] = list(ends.values())

    def _edges(self, data: np.ndarray, limit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and piece of all pieces in ``data`` that end within their start's ``limit``."""
        at = np.arange(len(data))
        starts, ends, ids = [at], [at + 1], [self.byte_piece[data]]
        node, end = np.zeros(len(data), np.int32), at
        while len(at):
            node = self.next[node, data[end]]
            end = end + 1
            full = (node > 0) & (self.piece[node] >= 0)
            starts.append(at[full])
            ends.append(end[full])
            ids.append(self.piece[node[full]])
            on = (node > 0) & (end < limit[at])
            at, node, end = at[on], node[on], end[on]
        return np.concatenate(starts), np.concatenate(ends), np.concatenate(ids)

    def sample(self, data: np.ndarray, offsets: np.ndarray, keys: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of all texts end to end, and each text's first; ``keys`` are one number per text."""
        # The model puts a space before every text.
        filled = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][filled], 0x20)
        offsets = offsets + np.concatenate([[0], np.cumsum(filled)])
        starts, ends, first = segments(data, offsets)
        _, example, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)

        # The different segments end to end, each followed by one spare position for its end.
        lengths = (ends - starts)[example]
        base = np.concatenate([[0], np.cumsum(lengths + 1)])
        place = np.arange(base[-1]) - np.repeat(base[:-1], lengths + 1)
        source = np.minimum(np.repeat(starts[example], lengths + 1) + place, max(len(data) - 1, 0))
        limit = np.repeat(base[1:] - 1, lengths + 1)
        a, b, piece = self._edges(data[source], limit)
        inside = b <= limit[a]
        a, b, piece = a[inside], b[inside], piece[inside]
        weight = np.where(piece == self.byte_piece[data[source[a]]], _BYTE_WEIGHT, self.weight[piece])
        order = np.lexsort((b, place[b]))
        a, b, piece, weight = a[order], b[order], piece[order], weight[order]

        total = np.zeros(base[-1])
        odds = np.empty(len(a))
        steps = np.flatnonzero(np.diff(place[b], prepend=-1)) if len(b) else np.zeros(0, int)
        for i, j in zip(steps, [*steps[1:], len(a)], strict=True):
            odds[i:j] = total[a[i:j]] + weight[i:j]
            groups = np.flatnonzero(np.diff(b[i:j], prepend=-1))
            total[b[i + groups]] = np.logaddexp.reduceat(odds[i:j], groups)

        # The pieces that end at a position, likeliest first, and the running sum of their shares.
        share = np.exp(odds - total[b])
        order = np.argsort(b - np.minimum(share, 1.0) * 0.999, kind="stable")
        a, b, piece, share = a[order], b[order], piece[order], share[order]
        group = np.flatnonzero(np.diff(b, prepend=-1))
        running = np.cumsum(share)
        running -= np.repeat(running[group] - share[group], np.diff(np.append(group, len(b))))
        running[np.append(group[1:], len(b)) - 1] = 2.0
        likeliest = np.zeros(base[-1], np.int64)
        likeliest[b[group]] = group

        taken = np.full(len(data), -1, np.int32)
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        salt = mix(keys.astype(np.int64).view(np.uint64) + np.uint64(seed))[text]
        here, shift = base[which] + (ends - starts), starts - base[which]
        within = shift - offsets[text]
        while len(here):
            draw = mix(salt + (here + within).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            draw = (draw >> np.uint64(11)) * 2.0**-53
            e = likeliest[here]
            later = np.flatnonzero(running[e] <= draw)
            while len(later):
                e[later] += 1
                later = later[running[e[later]] <= draw[later]]
            here = a[e]
            taken[here + shift] = piece[e]
            on = here + shift > starts
            here, shift, starts, within, salt = here[on], shift[on], starts[on], within[on], salt[on]
        at = np.flatnonzero(taken >= 0)
        return taken[at], np.searchsorted(at, offsets)

    def decode(self, pieces: list[int]) -> str:
        return decode_pieces(self.bytes_of, pieces)


@lru_cache(maxsize=2)
def piece_lattice(path: str, sharpness: float = 1.0) -> PieceLattice:
    """One lattice per worker process and model."""
    return PieceLattice(path, sharpness)


@lru_cache(maxsize=2)
def piece_bytes(path: str) -> list[bytes]:
    """What decoding needs of a model, once per worker process: much less than a lattice."""
    return _piece_bytes(_model(path))


def with_sampled_pieces(
    docs: DataFrame, model_file: str, seed: int = 0, sharpness: float = 1.0, name: str = "pieces"
) -> DataFrame:
    """``docs`` with a column of sampled piece ids of each ``text``.

    ``doc_id`` is the row's key: rows with equal ``doc_id`` and text get equal
    pieces, rows without ``doc_id`` share one key.  Null and empty texts have
    no pieces.  A column already called ``name`` is replaced; all others are kept.
    """
    rest = docs.drop(name)
    schema = T.StructType([*rest.schema, T.StructField(name, T.ArrayType(T.IntegerType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = piece_lattice(model_file, sharpness)
        for rows, data, offsets in runs(batches, most=1 << 19):
            keys = rows.column("doc_id").cast(pa.int64()).fill_null(-1).to_numpy()
            ids, bounds = lattice.sample(data, offsets, keys, seed)
            column = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([*rows.columns, column], names=[*rows.schema.names, name])

    return rest.mapInArrow(run, schema)


def with_decoded_text(docs: DataFrame, model_file: str, pieces: str = "pieces", name: str = "decoded") -> DataFrame:
    """``docs`` with the text that the ids in ``pieces`` stand for; null ids give an empty text."""
    rest = docs.drop(name)
    schema = T.StructType([*rest.schema, T.StructField(name, T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bytes_of = piece_bytes(model_file)
        for rows in batches:
            texts = pa.array([decode_pieces(bytes_of, p.tolist()) if p is not None else "" for p in _lists(rows.column(pieces))], pa.string())
            yield pa.RecordBatch.from_arrays([*rows.columns, texts], names=[*rows.schema.names, name])

    return rest.mapInArrow(run, schema)


def _lists(column: pa.Array) -> Iterator[np.ndarray | None]:
    for x in column:
        yield x.values.to_numpy(zero_copy_only=False) if x.is_valid else None
