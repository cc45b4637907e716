"""A byte-level BPE tokenizer compiled into two transducers that count its tokens.

The first one splits texts into the pieces that the tokenizer never merges across.  It reads
kinds of characters and says where a piece begins, sometimes one character late, since white
space and contractions depend on what follows.  It has few states, so a chunk of bytes becomes
a map from every state before it to the state after it.  Chunks may begin at any byte: their
maps are composed by a parallel prefix scan, which gives the state before each chunk.

The second one reads the bytes of a piece.  Every transition carries the tokens that its byte
adds to those of the bytes before (fewer than none where tokens grow together), so the
sum over a piece is its number of tokens.  A state knows all vocabulary entries that
could still end later: how far each has come, and which token stands before it.  Two tokens
may stand side by side if no earlier merge joins them across their border, and a sequence
is the tokenizer's own if all its neighbours may.  There are too many states to list, so
a transition is compiled when a text first takes it.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: Bytes of a chunk whose state map is computed by itself.
CHUNK = 512
#: Longer pieces are followed one by one, all others side by side.
LONG_PIECE = 256
#: States a worker keeps (about 500 bytes each) before it compiles anew.
MOST_STATES = 400_000

# Kinds of characters.  SHORT letters end a contraction by themselves ('s), R, V and L need one more letter ('re, 've, 'll).
SPACE, WHITE, LETTER, NUMBER, OTHER, QUOTE, SHORT, R, V, E, L, NOTHING = range(12)
_LETTERS = {LETTER, SHORT, R, V, E, L}
_SPECIAL = {" ": SPACE, "'": QUOTE, "s": SHORT, "t": SHORT, "m": SHORT, "d": SHORT, "r": R, "v": V, "e": E, "l": L}

# States of the splitting: what the current piece holds so far.
(START, WORD, DIGITS, SIGNS, ONE_SPACE, SPACES, ONE_WHITE, WHITES, APOSTROPHE, WITH_R, WITH_V, WITH_L, CONTRACTION) = range(13)
_STATES = 13
#: What a transition says: a piece begins at this character, or at the one before.
HERE, BEFORE = 1, 2


def _begin(kind: int) -> int:
    """The state after the first character of a piece."""
    return {SPACE: ONE_SPACE, WHITE: ONE_WHITE, NUMBER: DIGITS, OTHER: SIGNS, QUOTE: APOSTROPHE}.get(kind, WORD)


def _split(state: int, kind: int) -> tuple[int, int]:
    """The next state, and where pieces begin."""
    if kind == NOTHING:
        return state, 0
    blank, letter = kind in (SPACE, WHITE), kind in _LETTERS
    if state in (WITH_R, WITH_V, WITH_L):
        if kind == (L if state == WITH_L else E):
            return CONTRACTION, 0
        after, begins = _split(WORD, kind)
        return after, begins | BEFORE
    if state in (ONE_SPACE, SPACES, ONE_WHITE, WHITES):
        if blank:
            return (SPACES if kind == SPACE else WHITES), 0
        late = BEFORE if state in (SPACES, WHITES) else 0
        if state in (ONE_WHITE, WHITES):
            return _begin(kind), HERE | late
        return (SIGNS if kind == QUOTE else _begin(kind)), late  # a space belongs to what follows it
    if state == APOSTROPHE and kind in (SHORT, R, V, L):
        return {SHORT: CONTRACTION, R: WITH_R, V: WITH_V, L: WITH_L}[kind], 0
    same = (
        (state == WORD and letter) or (state == DIGITS and kind == NUMBER)
        or (state in (SIGNS, APOSTROPHE) and kind in (OTHER, QUOTE))
    )
    return ((SIGNS if state == APOSTROPHE else state), 0) if same else (_begin(kind), HERE)


def _splitting_table() -> tuple[np.ndarray, np.ndarray]:
    """Next states and beginnings by ``symbol * _STATES + state``.

    A symbol is a kind of character, plus ``NOTHING + 1`` for the first character of a text.
    """
    after, begins = np.zeros((2, 2 * (NOTHING + 1), _STATES), np.uint8)
    for kind in range(NOTHING + 1):
        for state in range(_STATES):
            after[kind, state], begins[kind, state] = _split(state, kind)
            unfinished = BEFORE if state in (WITH_R, WITH_V, WITH_L) else 0
            after[kind + NOTHING + 1, state], begins[kind + NOTHING + 1, state] = _begin(kind), HERE | unfinished
    return after.ravel(), begins.ravel()


_AFTER, _BEGINS = _splitting_table()


def states_before(maps: np.ndarray) -> np.ndarray:
    """The state before each chunk, from the state maps of all chunks (one row each), by a parallel prefix scan."""
    maps, reach = maps.copy(), 1
    while reach < len(maps):
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach], axis=1)
        reach *= 2
    return np.concatenate([[START], maps[:-1, START]]).astype(np.uint8)


def _byte_letters() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenTransducer:
    """Counts the tokens of texts as the tokenizer in the JSON file at ``path`` does."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = file.read()
        self.splitter = Tokenizer.from_str(content).pre_tokenizer
        described = json.loads(content)
        model, splitting = described["model"], described["pre_tokenizer"] or {}
        added = described["added_tokens"]
        if (
            model["type"] != "BPE" or described["normalizer"] or splitting.get("type") != "ByteLevel"
            or splitting["add_prefix_space"] or not splitting["use_regex"] or model.get("ignore_merges")
            or any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added)
        ):
            raise ValueError(f"not a plain byte-level BPE tokenizer: {path}")
        names = sorted((t["content"].encode() for t in added), key=len, reverse=True)
        self.added = re.compile(b"|".join(map(re.escape, names))) if names else None
        self.kinds = np.full(0x110000, 255, np.uint8)
        self._compile_merges(model)
        self._forget()

    # Splitting

    def _kinds(self, points: np.ndarray) -> np.ndarray:
        """The kinds of characters, found by asking the tokenizer what it keeps together."""
        found = self.kinds[points]
        if (found == 255).any():
            for block in np.unique(points[found == 255] >> 8):
                for point in range(block << 8, (block + 1) << 8):
                    if 0xD800 <= point < 0xE000:
                        continue
                    kept = [k for k, c in ((LETTER, "a"), (NUMBER, "1"), (OTHER, "!")) if len(self.splitter.pre_tokenize_str(c + chr(point))) == 1]
                    self.kinds[point] = _SPECIAL.get(chr(point), kept[0] if kept else WHITE)
            found = self.kinds[points]
        return found

    def _symbols(self, data: np.ndarray) -> np.ndarray:
        """The kind of each character at its first byte, and nothing at its other bytes."""
        symbols = np.full(len(data), NOTHING, np.uint8)
        plain = data < 0x80
        symbols[plain] = self._kinds(np.arange(128))[data[plain]]
        for least, most, size in ((0xC0, 0xE0, 2), (0xE0, 0xF0, 3), (0xF0, 0xF8, 4)):
            at = np.flatnonzero((data >= least) & (data < most))
            points = data[at].astype(np.int64) & (0x7F >> size)
            for i in range(1, size):
                points = points << 6 | data[at + i] & 0x3F
            symbols[at] = self._kinds(points)
        return symbols

    def _added_tokens(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int]]:
        """Where added tokens stand in texts."""
        whole, found, at = data.tobytes(), [], 0
        while self.added and (match := self.added.search(whole, at)):
            begin, at = match.span()
            border = offsets[np.searchsorted(offsets, begin, "right")]
            if border < at:  # the end of one text and the beginning of the next
                at = begin + 1
            else:
                found.append((begin, at))
        return found

    def pieces(self, data: np.ndarray, offsets: np.ndarray, chunk: int = CHUNK) -> tuple[np.ndarray, np.ndarray]:
        """Where the pieces of all texts begin, and which of them are added tokens."""
        symbols = self._symbols(data)
        first = offsets[:-1][np.diff(offsets) > 0]
        added = self._added_tokens(data, offsets)
        for begin, end in added:
            symbols[begin], symbols[begin + 1 : end] = OTHER, NOTHING
        edges = np.unique(np.concatenate([first, np.array(added, np.int64).ravel()]))
        symbols[edges[edges < len(data)]] += NOTHING + 1

        chunks = -(-len(data) // chunk)
        padded = np.full(chunks * chunk, NOTHING, np.uint8)
        padded[: len(data)] = symbols
        rows = np.ascontiguousarray(padded.reshape(chunks, chunk).T).astype(np.int64) * _STATES
        maps = np.tile(np.arange(_STATES, dtype=np.uint8), (chunks, 1))
        for row in rows:
            maps = _AFTER[row[:, None] + maps]
        state, begins = states_before(maps), np.zeros((chunk, chunks), np.uint8)
        for i, row in enumerate(rows):
            at = row + state
            begins[i], state = _BEGINS[at], _AFTER[at]
        begins = begins.T.ravel()[: len(data)]

        late = np.flatnonzero(begins & BEFORE)
        characters = np.flatnonzero((data & 0xC0) != 0x80)
        cut = (begins & HERE).astype(bool)
        cut[characters[np.searchsorted(characters, late) - 1]] = True
        if len(state) and state[-1] in (WITH_R, WITH_V, WITH_L):
            cut[-1] = True
        starts = np.flatnonzero(cut)
        return starts, np.searchsorted(starts, np.array([begin for begin, _ in added], np.int64))

    # Merging

    def _compile_merges(self, model: dict) -> None:
        letters = _byte_letters()
        spelled = {name: bytes(letters[c] for c in name) for name in model["vocab"] if all(c in letters for c in name)}
        #: Of each token its merge's place in the order of merges, and the two tokens merged.
        self.rank, self.halves = dict.fromkeys((model["vocab"][n] for n in spelled), -1), {}
        self.merged: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(model["merges"]):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            pair, token = (model["vocab"][a], model["vocab"][b]), model["vocab"][a + b]
            self.merged[pair], self.rank[token], self.halves[token] = rank, rank, pair
        #: The vocabulary as a tree: children by node and byte, the token that ends at a node, and whether it goes on.
        self.children, self.token, self.inner = {}, [-1], [True]
        for name, spelling in spelled.items():
            node = 0
            for byte in spelling:
                self.inner[node] = True
                below = self.children.setdefault(node << 8 | byte, len(self.token))
                if below == len(self.token):
                    self.token.append(-1)
                    self.inner.append(False)
                node = below
            self.token[node] = model["vocab"][name]

    def _forget(self) -> None:
        #: Of each state the vocabulary entries under way: tree node, token before the entry, and tokens up to it less those up to now.
        self.states: list[tuple] = [((0, -1, 0),)]
        self.numbers = {self.states[0]: 0}
        self.borders: dict[tuple[int, int], bool] = {}
        self.known: dict[int, int] = {}
        self.keys, self.values = np.full(1 << 16, -1, np.int64), np.zeros(1 << 16, np.int64)

    def _apart(self, left: int, right: int) -> bool:
        """Whether two tokens may stand side by side: merges are undone, latest first, and none before them joins across."""
        pair = (left, right)
        if pair not in self.borders:
            before = len(self.merged)
            while (joins := self.merged.get((left, right), before) >= before) and max(self.rank[left], self.rank[right]) >= 0:
                if self.rank[left] > self.rank[right]:
                    before, left = self.rank[left], self.halves[left][1]
                else:  # equal merges go from left to right
                    before, right = self.rank[right] + 1, self.halves[right][0]
            self.borders[pair] = joins
        return self.borders[pair]

    def _transition(self, key: int) -> int:
        """The next state and the tokens gained, packed, for a state and a byte."""
        if key in self.known:
            return self.known[key]
        gained, last, under_way = 0, -1, []
        for node, before, count in self.states[key >> 8]:
            node = self.children.get(node << 8 | key & 255)
            if node is None:
                continue
            token = self.token[node]
            if token >= 0 and last < 0 and (before < 0 or self._apart(before, token)):
                gained, last = count + 1, token
            if self.inner[node]:
                under_way.append((node, before, count))
        state = (*((node, before, count - gained) for node, before, count in under_way), (0, last, 0))
        number = self.numbers.setdefault(state, len(self.states))
        if number == len(self.states):
            self.states.append(state)
        self.known[key] = number << 16 | gained + (1 << 15)
        return self.known[key]

    def _places(self, keys: np.ndarray) -> np.ndarray:
        """Where each key is, or could be put, in the table of transitions."""
        mask = len(self.keys) - 1
        at = (keys * 0x9E3779B1 >> 15) & mask
        other = np.flatnonzero((self.keys[at] != keys) & (self.keys[at] >= 0))
        while len(other):
            at[other] = (at[other] + 1) & mask
            held = self.keys[at[other]]
            other = other[(held != keys[other]) & (held >= 0)]
        return at

    def _put(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add different new keys to the table."""
        while len(keys):
            at = self._places(keys)
            self.keys[at] = keys  # of several keys for one place, the last one stays
            stays = self.keys[at] == keys
            self.values[at[stays]] = values[stays]
            keys, values = keys[~stays], values[~stays]

    def _transitions(self, keys: np.ndarray) -> np.ndarray:
        at = self._places(keys)
        new = np.unique(keys[self.keys[at] < 0])
        if len(new):
            found = np.fromiter(map(self._transition, new.tolist()), np.int64, len(new))
            if 2 * len(self.known) > len(self.keys):
                size = 4 << len(self.known).bit_length()
                self.keys, self.values = np.full(size, -1, np.int64), np.zeros(size, np.int64)
                new, found = (np.fromiter(x, np.int64, len(self.known)) for x in (self.known.keys(), self.known.values()))
            self._put(new, found)
            at = self._places(keys)
        return self.values[at]

    def _long_piece(self, piece: bytes) -> int:
        state = total = 0
        for byte in piece:
            if len(self.states) > MOST_STATES:
                here = self.states[state]
                self._forget()
                state = self.numbers.setdefault(here, len(self.states))
                if state:
                    self.states.append(here)
            found = self._transition(state << 8 | byte)
            state, total = found >> 16, total + (found & 0xFFFF) - (1 << 15)
        return total

    def piece_counts(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The number of tokens of each piece."""
        if len(self.states) > MOST_STATES:
            self._forget()
        lengths = np.diff(starts, append=len(data))
        counts = np.zeros(len(starts), np.int64)
        for i in np.flatnonzero(lengths > LONG_PIECE):
            counts[i] = self._long_piece(data[starts[i] : starts[i] + lengths[i]].tobytes())
        order = np.flatnonzero(lengths <= LONG_PIECE)
        order = order[np.argsort(-lengths[order], kind="stable")]
        at, state, total = starts[order], np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
        longer = len(order) - np.cumsum(np.bincount(lengths[order], minlength=1))
        for step, n in enumerate(longer[longer > 0]):
            found = self._transitions(state[:n] << 8 | data[at[:n] + step])
            state[:n] = found >> 16
            total[:n] += (found & 0xFFFF) - (1 << 15)
        counts[order] = total
        return counts

    def counts(self, data: np.ndarray, offsets: np.ndarray, chunk: int = CHUNK) -> np.ndarray:
        """The number of tokens of each text, given the texts' bytes end to end and where they begin and end."""
        if not len(data):
            return np.zeros(len(offsets) - 1, np.int64)
        starts, added = self.pieces(data, offsets, chunk)
        counts = self.piece_counts(data, starts)
        counts[added] = 1
        return np.diff(np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(starts, offsets)])


@lru_cache(maxsize=2)
def token_transducer(path: str) -> TokenTransducer:
    """One transducer per worker process and file."""
    return TokenTransducer(path)
