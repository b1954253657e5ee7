"""Byte-level BPE encoding and decoding with a finite-state transducer.

Text is split by a pattern and each match is encoded on its own. For every
prefix of a match there is exactly one token that can end its encoding, and it
depends only on those last bytes that may begin a longer token and on the tokens
before them. That makes merging a finite-state machine: a state stands for those
bytes and tokens, a byte leads to the next state, and each state names the token
that ends there.
States are made when a text first needs them (lazy determinisation) and found by
a lookup afterwards. A token is emitted as soon as every encoding that can still
follow contains it, which needs a bounded number of further bytes.

Decoding joins the tokens' bytes and runs them through an incremental UTF-8
state machine, so characters split between tokens or pieces come out whole.
"""

from __future__ import annotations

import base64
import codecs
import gc
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate
from operator import getitem

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from barlake.llm.common import in_slices

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# The split pattern that belongs to the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ANY_TEXT = regex.compile(SPLIT)
#: The same splits, faster, for texts of Latin characters only. There the classes
#: \w and \d of the re module agree with the letters and numbers of Unicode.
LATIN = re.compile("[\t-\r -\x7f\xa0-\xb1\xb4-\xb8\xba\xbb\xbf-ɏ]*")
LATIN_TEXT = re.compile(r" ?[^\W\d_]+|'(?:[stmd]|re|ve|ll)| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
#: Known matches, states and token pairs are forgotten beyond these numbers, to bound memory.
MOST_PIECES, MOST_STATES, MOST_PAIRS = 200_000, 180_000, 300_000
#: Bytes of a match that may wait before the settled tokens are emitted, and
#: tokens decoded at a time.
PENDING, DECODED = 2048, 1 << 16
NEVER = 1 << 62
#: In place of a token: the match starts here; no longer token can begin here.
START, CLOSED = -1, -2


class Pieces(dict):
    """Token ids by match; a new match is learned when it is looked up."""

    def __init__(self, learn: Callable[[str], bytes]):
        super().__init__()
        self.learn = learn

    def __missing__(self, piece: str) -> bytes:
        return self.learn(piece)


def read_tokens(rank_file: bytes) -> dict[int, bytes]:
    """The bytes of each token, from lines of a base64 token and its rank."""
    return {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, rank_file.splitlines())}


class State(dict):
    """A state of the transducer, and the states that bytes lead to from here.

    ``recent`` are the bytes that may begin a longer token, ``before`` the token
    before each place where one may begin, ``token`` the one that ends here.
    """

    __slots__ = ("machine", "recent", "before", "token", "size")

    def __missing__(self, byte: int) -> State:
        found = self[byte] = self.machine.step(self, byte)
        return found


class Transducer:
    """Encoder for the tokens of one rank file. ``room`` is the part of the usual
    number of matches, states and pairs that it may remember."""

    def __init__(self, tokens: dict[int, bytes], room: float = 1.0):
        self.room = room
        self.tokens = tokens
        self.ranks = {token: rank for rank, token in tokens.items()}
        self.longest = max(map(len, self.ranks))
        self.beginnings = {token[:n] for token in self.ranks for n in range(1, len(token))}
        self.edges_of: dict[int, tuple] = {}
        self.apart: dict[int, bool] = {}
        self.pieces = Pieces(self._learn)
        self.known: dict[tuple, State] = {}
        self.first = self._state(b"", (), START)

    def encode(self, text: str) -> bytes:
        """The token ids as 32-bit numbers, one after the other."""
        split = LATIN_TEXT if LATIN.fullmatch(text) else ANY_TEXT
        return b"".join(map(self.pieces.__getitem__, split.findall(text)))

    def _learn(self, piece: str) -> bytes:
        if len(self.pieces) >= MOST_PIECES * self.room:
            self.pieces.clear()
        raw = piece.encode()
        whole = self.ranks.get(raw)
        ids = array("i", [whole] if whole is not None else self._run(raw)).tobytes()
        if len(raw) <= PENDING:
            self.pieces[piece] = ids
        return ids

    def _run(self, raw: bytes) -> list[int]:
        """The tokens of one match. ``path`` holds the state after each byte that
        still waits, and the one before them."""
        out: list[int] = []
        path = [self.first]
        for start in range(0, len(raw), PENDING):
            if len(self.known) > MOST_STATES * self.room or len(self.apart) > MOST_PAIRS * self.room:
                self._forget()
            path[-1:] = accumulate(raw[start : start + PENDING], getitem, initial=path[-1])
            cut = self._settled(path) if start + PENDING < len(raw) else len(path) - 1
            out += self._trace(path, cut)
            del path[:cut]
        return out

    def _forget(self) -> None:
        """Drop what was learned about states; those in use find their way again."""
        for state in self.known.values():
            state.clear()
        self.first.clear()
        self.known.clear()
        self.apart.clear()

    def _trace(self, path: list[State], end: int) -> list[int]:
        """The tokens up to position ``end``, found from the last one back."""
        found = []
        while end > 0:
            state = path[end]
            found.append(state.token)
            end -= state.size
        return found[::-1]

    def _settled(self, path: list[State]) -> int:
        """The last token boundary that every continuation has in common. A
        later token starts at one of the last ``longest`` positions."""
        common: set[int] | None = None
        for end in range(len(path) - 1 - self.longest, len(path)):
            chain = set()
            while end > 0:
                chain.add(end)
                end -= path[end].size
            common = chain if common is None else common & chain
        return max(common or {0})

    def step(self, state: State, byte: int) -> State:
        """The state that ``byte`` leads to. The longest token that may end here
        and stays apart from the one before it is the one that does."""
        recent, before, token = state.recent + bytes((byte,)), [], None
        apart = self.apart
        for start, previous in enumerate((*state.before, state.token)):
            if previous != CLOSED:
                tail = recent[start:]
                if token is None:
                    token = self.ranks.get(tail)
                    if token is not None:
                        pair = previous << 32 | token
                        if not (apart[pair] if pair in apart else self._stay_apart(previous, token)):
                            token = None
                if tail not in self.beginnings:
                    previous = CLOSED
            if before or previous != CLOSED:
                before.append(previous)
        return self._state(recent[len(recent) - len(before) :], tuple(before), token)

    def _state(self, recent: bytes, before: tuple[int, ...], token: int) -> State:
        key = (recent, before, token)
        state = self.known.get(key)
        if state is None:
            state = self.known[key] = State()
            state.machine, state.recent, state.before, state.token = self, recent, before, token
            state.size = len(self.tokens.get(token, b""))
        return state

    def _edges(self, token: int) -> tuple:
        """How the first and the last part of a token grow while it is merged:
        two lists of (part, rank at which it is merged into the next one). Empty
        for a token that merging cannot make."""
        found = self.edges_of.get(token)
        if found is None:
            raw = self.tokens[token]
            parts = [raw[i : i + 1] for i in range(len(raw))]
            first, last, time = [], [], -1
            while len(parts) > 1:
                rank, at = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == NEVER:
                    break
                time = max(time, rank)
                if at == 0:
                    first.append((parts[0], time))
                if at == len(parts) - 2:
                    last.append((parts[-1], time))
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            found = (first + [(raw, NEVER)], last + [(raw, NEVER)]) if len(parts) == 1 else ()
            self.edges_of[token] = found
        return found

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging makes the right token and leaves both side by side.

        Replays how the last part of one and the first part of the other grow.
        They would merge across the seam if that comes before either grows on;
        of equal merges the leftmost is first.
        """
        firsts = self._edges(right)
        if left == START or not firsts:
            found = bool(firsts)
        else:
            found = self._seam_holds(self._edges(left)[1], firsts[0])
        self.apart[left << 32 | right] = found
        return found

    def _seam_holds(self, lasts: list, firsts: list) -> bool:
        i = j = 0
        while True:
            (a, a_until), (b, b_until) = lasts[i], firsts[j]
            across = self.ranks.get(a + b, NEVER)
            if across < a_until and across <= b_until:
                return False
            if a_until == b_until == NEVER:
                return True
            if a_until <= b_until:
                i += 1
            else:
                j += 1


def decode(tokens: dict[int, bytes], ids: list[int]) -> str:
    """The text of these ids; bytes that are no UTF-8 become U+FFFD."""
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    runs = (ids[start : start + DECODED] for start in range(0, len(ids), DECODED))
    text = [machine.decode(b"".join(map(tokens.__getitem__, run))) for run in runs]
    return "".join(text) + machine.decode(b"", True)


@lru_cache(1)
def _tokens(rank_file: bytes) -> dict[int, bytes]:
    """Kept from task to task by each Python worker, like the transducer."""
    return read_tokens(rank_file)


@lru_cache(1)
def _transducer(rank_file: bytes, room: float) -> Transducer:
    return Transducer(_tokens(rank_file), room)


def _drop_encoder() -> None:
    """Give back what a worker learned for encoding before it turns to decoding. Workers
    are kept by Spark, and other jobs need the memory."""
    if _transducer.cache_info().currsize:
        _transducer.cache_clear()
        gc.collect()


def load_vocabulary(spark: SparkSession, folder: str | None = None, name: str = VOCABULARY) -> Broadcast:
    """Send a rank file (under 1 MB) from the driver to all workers. ``folder``
    defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def bpe_encode(text: str, vocabulary: Broadcast, room: float = 1.0) -> Column:
    """The token ids of the text in this column; none for null or empty texts. With
    less ``room``, workers need less memory and more time; see ``Transducer``."""

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        machine = _transducer(vocabulary.value, room)
        for part in in_slices(batches):
            ids = [machine.encode(value.as_py() or "") for value in part]
            offsets = np.concatenate(([0], np.cumsum([len(x) // 4 for x in ids]))).astype(np.int32)
            flat = pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, pa.py_buffer(b"".join(ids))])
            yield pa.ListArray.from_arrays(pa.array(offsets), flat)

    return encoded(F.col(text))


def bpe_decode(ids: str, vocabulary: Broadcast) -> Column:
    """The text of the token ids in this column; empty for null."""

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _drop_encoder()
        tokens = _tokens(vocabulary.value)
        for part in in_slices(batches):
            numbers, ends = part.values.to_numpy(), part.offsets.to_numpy()
            rows = zip(part.is_valid().to_pylist(), ends, ends[1:])
            yield pa.array([decode(tokens, numbers[a:b].tolist() if valid else []) for valid, a, b in rows], pa.string())

    return decoded(F.col(ids))
