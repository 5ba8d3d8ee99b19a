"""SentencePiece BPE encoding and decoding by vectorised merge rounds.

A batch of texts becomes one flat array of symbols. Each round finds the best
pair of every word with a segmented minimum, merges those pairs at once and
compacts the array; words without a pair left drop out. Words repeat a lot, so
each is merged once and its ids are looked up afterwards.

Supported are BPE models with byte fallback that keep the text as it is
(identity normalisation, white space kept, a space put in front).
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SPACE = "▁"
NO_PAIR = np.iinfo(np.int32).max
_WORD = re.compile(" *[^ ]+| +")
_PROBE = " a  bﬁ ½"


class PieceCodec:
    """Encodes and decodes texts with the pieces of one model file."""

    def __init__(self, model: str | bytes, max_words: int = 150_000):
        """``model`` is a path or the file's content; ``max_words`` bounds the table of known words."""
        import sentencepiece

        source = {"model_proto": model} if isinstance(model, bytes) else {"model_file": model}
        library = sentencepiece.SentencePieceProcessor(**source)
        size = library.vocab_size()
        pieces = library.id_to_piece(list(range(size)))
        if library.normalize(_PROBE) != SPACE + _PROBE.replace(" ", SPACE) or not library.is_byte(library.piece_to_id("<0x00>")):
            raise ValueError("only BPE models with byte fallback and unchanged text are supported")
        special = np.array([library.is_control(i) or library.is_unknown(i) or library.is_byte(i) for i in range(size)])
        self._max_words = max_words
        self._byte_ids = np.array([library.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self._pairs(pieces, special, np.array([library.get_score(i) for i in range(size)]))
        self._surfaces(pieces, special, library)
        self._forget()

    def _pairs(self, pieces: list[str], special: np.ndarray, scores: np.ndarray) -> None:
        """Which symbols merge into which piece, and in what order."""
        own = {p: i for i, p in enumerate(pieces) if not special[i]}
        ids = np.fromiter(own.values(), np.int64)
        rank = np.full(len(pieces), NO_PAIR, np.int32)
        rank[ids], times = np.unique(-scores[ids], return_inverse=True, return_counts=True)[1:]
        left, right, into = [], [], []
        early = np.zeros(len(pieces), bool)
        early[ids] = times[rank[ids]] > 1
        joined = set()
        for piece, i in own.items():
            joined.update(zip(piece, piece[1:]))
            for cut in range(1, len(piece)):
                a, b = own.get(piece[:cut]), own.get(piece[cut:])
                for part in (a, b):
                    if part is not None and rank[part] >= rank[i]:
                        early[part] = True
                if a is not None and b is not None:
                    left.append(a), right.append(b), into.append(i)
        keys = np.array(left, np.int64) << 32 | np.array(right, np.int64)
        order = np.argsort(keys)
        self._pair_keys, self._pair_into = keys[order], np.array(into, np.int32)[order]
        self._rank = rank
        # Merging such a piece can open a pair that comes first, so a round merges only its first occurrence in a word.
        self._one_by_one = early
        self._joined = np.sort(np.array([ord(a) << 32 | ord(b) for a, b in joined], np.int64))
        self._symbol = np.full(0x110000, -1, np.int32)
        for piece, i in own.items():
            if len(piece) == 1:
                self._symbol[ord(piece)] = i
        self._space_run = max((len(p) for p in own if not p.strip(SPACE)), default=1)

    def _surfaces(self, pieces: list[str], special: np.ndarray, library) -> None:
        """The bytes that each id decodes to, one after another."""
        surface = []
        for i, piece in enumerate(pieces):
            if library.is_byte(i):
                surface.append(bytes([int(piece[3:5], 16)]))
            elif special[i]:
                surface.append(library.decode([i]).encode() if library.is_unknown(i) else b"")
            else:
                surface.append(piece.replace(SPACE, " ").encode())
        self._surface_size = np.array([len(s) for s in surface], np.int64)
        self._surface_at = np.cumsum(self._surface_size) - self._surface_size
        self._surface = np.frombuffer(b"".join(surface), np.uint8)

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._word_ids = np.zeros(0, np.int32)
        self._word_at = np.zeros(1, np.int64)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of all texts, and the offsets at which each text begins (one more than texts)."""
        if len(self._known) > self._max_words:
            self._forget()
        words: list[str] = []
        ends = np.zeros(len(texts) + 1, np.int64)
        for i, text in enumerate(texts):
            if text:
                text = text.replace(SPACE, " ")
                if "  " in text or text[0] == " " or text[-1] == " ":
                    words += _WORD.findall(" " + text)
                else:
                    words += [" " + w for w in text.split(" ")]
            ends[i + 1] = len(words)
        new = [w for w in dict.fromkeys(words) if w not in self._known]
        if new:
            ids, at = self._merge(new)
            self._known.update(zip(new, range(len(self._known), len(self._known) + len(new))))
            self._word_at = np.concatenate([self._word_at, at[1:] + self._word_at[-1]])
            self._word_ids = np.concatenate([self._word_ids, ids])
        index = np.fromiter(map(self._known.__getitem__, words), np.int64, len(words))
        sizes = self._word_at[index + 1] - self._word_at[index]
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        return self._word_ids[_spans(self._word_at[index], sizes)], offsets[ends]

    def _merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each word, flat, and where each word begins."""
        code = np.frombuffer("".join(words).replace(" ", SPACE).encode("utf-32-le"), np.uint32).astype(np.int64)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        owner = np.repeat(np.arange(len(words)), sizes)
        symbol = self._symbol[code]
        symbol = np.where(symbol < 0, -1 - code, symbol)
        place = np.arange(len(code))
        # No merge crosses two characters that no piece holds side by side: each stretch between is merged alone.
        apart = ~_within(self._joined, code[:-1] << 32 | code[1:]) | (owner[1:] != owner[:-1])
        # A long run of spaces falls into whole pieces of the longest run.
        space = code == ord(SPACE)
        starts = np.flatnonzero(space & np.concatenate([[True], apart | ~space[:-1]]))
        ends = np.flatnonzero(space & np.concatenate([apart | ~space[1:], [True]])) + 1
        for i in np.flatnonzero(ends - starts >= 3 * self._space_run):
            apart[starts[i] + self._space_run - 1:ends[i] - 2 * self._space_run:self._space_run] = True
        part = np.concatenate([[0], np.cumsum(apart)])
        done_symbol, done_place = [], []
        rank, into = self._look_up(symbol, part, np.arange(len(symbol)))
        while len(symbol):
            starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(symbol))))
            live = best != NO_PAIR
            done_symbol.append(symbol[~live]), done_place.append(place[~live])
            chosen = np.flatnonzero(live & (rank == best))
            if not len(chosen):
                break
            # Of pairs that overlap, the leftmost wins: every other one of a row of neighbours.
            count = np.arange(len(chosen))
            since = count - np.maximum.accumulate(np.where(np.diff(chosen, prepend=-2) != 1, count, 0))
            first = np.diff(part[chosen], prepend=-1) != 0
            lead = np.maximum.accumulate(np.where(first, count, 0))
            chosen = chosen[first | (~self._one_by_one[into[chosen[lead]]] & (since % 2 == 0))]
            symbol[chosen] = into[chosen]
            live[chosen + 1] = False
            stale = np.zeros(len(symbol), bool)
            stale[chosen] = stale[np.maximum(chosen - 1, 0)] = True
            symbol, place, part, rank, into, stale = (x[live] for x in (symbol, place, part, rank, into, stale))
            stale = np.flatnonzero(stale)
            rank[stale], into[stale] = self._look_up(symbol, part, stale)
        symbol, place = np.concatenate(done_symbol), np.concatenate(done_place)
        order = np.argsort(place)
        return self._with_bytes(symbol[order], owner[place[order]], len(words))

    def _look_up(self, symbol: np.ndarray, part: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and piece of the pairs that begin ``at`` these symbols."""
        rank, into = np.full(len(at), NO_PAIR, np.int32), np.zeros(len(at), np.int32)
        after = np.minimum(at + 1, len(symbol) - 1)
        pair = np.flatnonzero((after > at) & (part[at] == part[after]) & (symbol[at] >= 0) & (symbol[after] >= 0))
        key = symbol[at[pair]] << 32 | symbol[after[pair]]
        found = np.minimum(np.searchsorted(self._pair_keys, key), len(self._pair_keys) - 1)
        hit = self._pair_keys[found] == key
        into[pair[hit]] = self._pair_into[found[hit]]
        rank[pair[hit]] = self._rank[into[pair[hit]]]
        return rank, into

    def _with_bytes(self, symbol: np.ndarray, owner: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
        """Write characters that have no piece as their UTF-8 bytes."""
        lost = np.flatnonzero(symbol < 0)
        if len(lost):
            code = -1 - symbol[lost]
            width = 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)
            raw = np.frombuffer("".join(map(chr, code.tolist())).encode(), np.uint8)
            times = np.ones(len(symbol), np.int64)
            times[lost] = width
            symbol, owner, from_bytes = np.repeat(symbol, times), np.repeat(owner, times), np.repeat(symbol < 0, times)
            symbol[from_bytes] = self._byte_ids[raw]
        return symbol.astype(np.int32), np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=words))])

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """The text of each run of ids between two offsets."""
        sizes = self._surface_size[ids]
        raw = self._surface[_spans(self._surface_at[ids], sizes)].tobytes()
        cuts = np.concatenate([[0], np.cumsum(sizes)])[offsets].tolist()
        return [_text(raw[a:b]) for a, b in zip(cuts, cuts[1:])]


def _text(raw: bytes) -> str:
    """Without the space that encoding put in front; each byte that is no UTF-8 becomes U+FFFD."""
    raw = raw[1:] if raw[:1] == b" " else raw
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", raw.decode(errors="surrogateescape"))


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indexes of all elements of the given runs, one run after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def _within(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _codec(content: bytes) -> PieceCodec:
    """One codec for each Python worker and model."""
    if content not in _CODECS:
        _CODECS.clear()
        _CODECS[content] = PieceCodec(content)
    return _CODECS[content]


_CODECS: dict[bytes, PieceCodec] = {}
#: Characters of text that are encoded at a time.
CHUNK_CHARS = 1_000_000


def model_file(tokenizer_dir: str | None = None, name: str = "piece_bpe_32k.model") -> str:
    """Path of a model in ``tokenizer_dir``, by default the folder named by TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _chunks(column: pa.Array, most: int) -> Iterator[pa.Array]:
    """Slices of a column of texts or lists of about ``most`` elements each."""
    sizes = pc.fill_null(
        pc.binary_length(column) if pa.types.is_string(column.type) else pc.list_value_length(column), 0)
    block = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64)) // most
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(column)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield a, column.slice(a, b - a)


def encode_texts(df: DataFrame, model: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the ids of the whole ``text`` as an array column; NULL and empty texts have none.

    ``model`` is read on the driver and travels with the tasks. A column named
    ``ids`` is replaced; all others are kept.
    """
    with open(model, "rb") as file:
        content = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(content)
        for batch in batches:
            for at, part in _chunks(batch.column(text), CHUNK_CHARS):
                flat, offsets = codec.encode(part.to_pylist())
                rows = batch.slice(at, len(part))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat, pa.int32()))],
                    [*rows.schema.names, ids])

    kept = df.drop(ids)
    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType()))]))


def decode_ids(df: DataFrame, model: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text that the array column ``ids`` stands for; NULL decodes to an empty text."""
    with open(model, "rb") as file:
        content = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(content)
        for batch in batches:
            for at, part in _chunks(batch.column(ids), CHUNK_CHARS):
                sizes = pc.fill_null(pc.list_value_length(part), 0).to_numpy(zero_copy_only=False)
                flat = part.flatten().to_numpy(zero_copy_only=False)
                texts = codec.decode(flat, np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64))
                rows = batch.slice(at, len(part))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())], [*rows.schema.names, text])

    kept = df.drop(text)
    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField(text, T.StringType())]))
