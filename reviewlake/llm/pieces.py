"""SentencePiece encoding and decoding with merge-type vocabularies.

A text starts as single characters. An agenda holds the score of every pair of
neighbouring symbols that together are a piece of the vocabulary. The best pair is
merged, the leftmost among equals, and its new neighbours join the agenda, until no
pair is left. Characters without a piece become one id for each UTF-8 byte.

No piece of such a vocabulary runs on into the next word, so texts are cut before
every word, and the agendas of all new words of a run of texts are worked off side by
side, as rows of a matrix. In every batch the sentencepiece library encodes the new words
and decodes the texts as well, and ``checked`` tells whether it agrees.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructType

SPACE = "\u2581"  # stands for a space within pieces
# A new word begins where a space follows another character.
_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
# Texts are encoded in runs of about this many characters, which bounds the memory.
RUN_CHARACTERS = 1 << 20
# Words of up to so many characters share a matrix; longer ones have an agenda each.
MATRIX_WIDTH = 48
# So many words are kept with their ids from one run to the next.
KEPT_WORDS = 1 << 19


def _each_byte(error: UnicodeError) -> tuple[str, int]:
    return "\ufffd", error.start + 1


codecs.register_error("reviewlake.each-byte", _each_byte)


@dataclass
class Vocabulary:
    """The pieces of a model file.

    ``texts`` has the text of every id, with bytes from 0x80 on escaped as surrogates.
    Symbols are numbered: pieces by their ids, then the other characters that occur
    in pieces, then one number for all the rest. ``pairs`` lists the pairs that form a
    piece, as left * n_symbols + right in ascending order, and ``merged`` that piece.
    """

    model: bytes
    texts: list[str]
    scores: np.ndarray
    byte_ids: list[int]
    symbols: dict[str, int]
    n_symbols: int
    pairs: np.ndarray
    merged: np.ndarray

    @cached_property
    def piece_of(self) -> dict[int, int]:
        """``merged`` by ``pairs``."""
        return dict(zip(self.pairs.tolist(), self.merged.tolist()))


def read_vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a sentencepiece model file that Spark's driver can read.

    Refuses models of another type and those that change texts before encoding.
    """
    from sentencepiece import sentencepiece_model_pb2 as formats

    with open(path, "rb") as file:
        raw = file.read()
    model = formats.ModelProto()
    model.ParseFromString(raw)
    kind, rules, piece = model.trainer_spec, model.normalizer_spec, formats.ModelProto.SentencePiece
    normal = {p.piece: i for i, p in enumerate(model.pieces) if p.type == piece.NORMAL}
    if (kind.model_type != formats.TrainerSpec.BPE or not kind.byte_fallback
            or {p.type for p in model.pieces} & {piece.USER_DEFINED, piece.UNUSED}
            or rules.precompiled_charsmap or rules.remove_extra_whitespaces
            or not (rules.add_dummy_prefix and rules.escape_whitespaces)
            or any(re.search(f"[^{SPACE}]{SPACE}", p) for p in normal)):
        raise ValueError(f"{path}: not a merge-type vocabulary of single words with byte pieces and unchanged texts")

    texts, values = [], {}
    for i, p in enumerate(model.pieces):
        if p.type == piece.BYTE:
            value = int(p.piece[3:5], 16)
            values[value] = i
            texts.append(bytes([value]).decode("ascii", "surrogateescape"))
        else:
            texts.append({piece.NORMAL: p.piece, piece.UNKNOWN: kind.unk_surface}.get(p.type, ""))
    others = sorted({c for p in normal for c in p} - set(normal))
    symbols = normal | {c: len(texts) + i for i, c in enumerate(others)}
    n = len(texts) + len(others) + 1
    pairs = {symbols[p[:i]] * n + symbols[p[i:]]: at for p, at in normal.items() for i in range(1, len(p))
             if p[:i] in symbols and p[i:] in symbols}
    keys = np.array(sorted(pairs), np.int64)
    return Vocabulary(raw, texts, np.array([p.score for p in model.pieces], np.float32), [values[b] for b in range(256)],
                      symbols, n, keys, np.array([pairs[k] for k in keys.tolist()], np.int64))


def _agenda(left: np.ndarray, right: np.ndarray, v: Vocabulary) -> np.ndarray:
    """The score of each pair of symbols, -inf where they form no piece or one of
    them is missing (-1)."""
    keys = left * v.n_symbols + right
    at = np.minimum(np.searchsorted(v.pairs, keys), len(v.pairs) - 1)
    found = (v.pairs[at] == keys) & (left >= 0) & (right >= 0)
    return np.where(found, v.scores[v.merged[at]], np.float32(-np.inf))


def _merge_side_by_side(words: list[str], v: Vocabulary) -> np.ndarray:
    """The symbols left of each word, one word a row, -1 in unused places."""
    sizes = np.array([len(w) for w in words])
    width = int(sizes.max()) + 1
    points, codes = np.unique(np.frombuffer("".join(words).encode("utf-32-le"), np.uint32), return_inverse=True)
    numbers = np.array([v.symbols.get(chr(p), v.n_symbols - 1) for p in points.tolist()], np.int64)
    symbols = np.full((len(words), width), -1, np.int64)
    symbols[np.arange(width) < sizes[:, None]] = numbers[codes]
    scores = np.full(symbols.shape, -np.inf, np.float32)
    scores[:, :-1] = _agenda(symbols[:, :-1], symbols[:, 1:], v)
    places = np.arange(width)
    done = np.empty_like(symbols)
    rows = np.arange(len(words))
    while len(rows):
        best = scores.argmax(axis=1)
        each = np.arange(len(rows))
        open_ = scores[each, best] > -np.inf
        if not open_.all():
            done[rows[~open_]] = symbols[~open_]
            rows, symbols, scores, best = rows[open_], symbols[open_], scores[open_], best[open_]
            each = each[:len(rows)]
            if not len(rows):
                break
        keys = symbols[each, best] * v.n_symbols + symbols[each, best + 1]
        # Close the gap that the right one of the two leaves.
        moved = np.minimum(places + (places > best[:, None]), width - 1)
        symbols = np.take_along_axis(symbols, moved, axis=1)
        scores = np.take_along_axis(scores, moved, axis=1)
        symbols[each, best] = v.merged[np.searchsorted(v.pairs, keys)]
        scores[each, best] = _agenda(symbols[each, best], symbols[each, best + 1], v)
        later = best > 0
        each, before = each[later], best[later] - 1
        scores[each, before] = _agenda(symbols[each, before], symbols[each, before + 1], v)
    return done


def _merge_long(word: str, v: Vocabulary) -> list[int]:
    """The symbols left of one word of any length, its agenda kept as a heap."""
    symbols = [v.symbols.get(c, v.n_symbols - 1) for c in word]
    before, after = list(range(-1, len(word) - 1)), list(range(1, len(word) + 1))
    agenda = []

    def offer(left: int, right: int) -> None:
        piece = v.piece_of.get(symbols[left] * v.n_symbols + symbols[right])
        if piece is not None:
            agenda.append((-float(v.scores[piece]), left, right, symbols[left], symbols[right], piece))

    for i in range(len(word) - 1):
        offer(i, i + 1)
    heapify(agenda)
    while agenda:
        _, left, right, first, second, piece = heappop(agenda)
        if symbols[left] != first or symbols[right] != second:
            continue  # one of the two was merged with another neighbour since
        symbols[left], symbols[right] = piece, -1
        after[left] = after[right]
        fresh = len(agenda)
        if after[left] < len(word):
            before[after[left]] = left
            offer(left, after[left])
        if before[left] >= 0:
            offer(before[left], left)
        added = agenda[fresh:]
        del agenda[fresh:]
        for pair in added:
            heappush(agenda, pair)
    return symbols


class _Words(dict):
    """Word -> number, given out as words are first asked for. The ids of word ``i``
    are ``ids[starts[i]:starts[i] + sizes[i]]``; ``disputed`` are words that the
    library encodes in another way."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []
        self.ids = np.zeros(0, np.int32)
        self.starts = self.sizes = np.zeros(0, np.int64)
        self.disputed: list[int] = []

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number


def _merge_all(words: list[str], v: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """(ids of all words in a row, how many of each)."""
    if len(words[-1]) > MATRIX_WIDTH:
        rows = [[s for s in _merge_long(word, v) if s >= 0] for word in words]
        symbols, sizes = np.array([s for row in rows for s in row], np.int64), np.array([len(row) for row in rows])
    else:
        merged = _merge_side_by_side(words, v)
        symbols, sizes = merged[merged >= 0], (merged >= 0).sum(axis=1)
    if not len(symbols) or symbols.max() < len(v.texts):
        return symbols, sizes
    # Some characters have no piece: put their bytes in their places.
    parts, ends = [], np.cumsum(sizes)
    for i in np.unique(np.searchsorted(ends, np.flatnonzero(symbols >= len(v.texts)), side="right")).tolist():
        start = ends[i] - sizes[i]
        parts.append((i, start, _with_bytes(words[i], symbols[start:ends[i]].tolist(), v)))
    out, at = [], 0
    for i, start, ids in parts:
        out += [symbols[at:start], np.array(ids, np.int64)]
        at = ends[i]
    new_sizes = sizes.copy()
    new_sizes[[i for i, _, _ in parts]] = [len(ids) for _, _, ids in parts]
    return np.concatenate([*out, symbols[at:]]), new_sizes


def _with_bytes(word: str, symbols: list[int], v: Vocabulary) -> list[int]:
    """The ids of a word's symbols, with bytes for the characters without a piece."""
    ids, at = [], 0
    for symbol in symbols:
        if symbol < len(v.texts):
            ids.append(symbol)
            at += len(v.texts[symbol])
        else:
            ids += [v.byte_ids[b] for b in word[at].encode()]
            at += 1
    return ids


def _learn(known: _Words, v: Vocabulary, library) -> None:
    """Encode the new words, and check them against the library."""
    first, words = len(known.starts), known.new
    if not words:
        return
    lengths = np.array([len(w) for w in words])
    order = np.argsort(lengths, kind="stable")
    lengths, by_length = lengths[order], [words[i] for i in order.tolist()]
    ids, sizes, at = [], [], 0
    while at < len(order):
        # Words of like length, so that few places of the matrix stay unused.
        short = lengths[at] <= MATRIX_WIDTH
        to = int(np.searchsorted(lengths, min(MATRIX_WIDTH, lengths[at] * 5 // 4 + 1), side="right")) if short else len(order)
        part = _merge_all(by_length[at:to], v)
        ids.append(part[0].astype(np.int32))
        sizes.append(part[1])
        at = to
    ids, sizes = np.concatenate(ids), np.concatenate(sizes)
    starts = np.cumsum(sizes) - sizes
    theirs = library.encode([w[1:].replace(SPACE, " ") if len(w) > 1 else "" for w in by_length], num_threads=1)
    own = np.array([i for row in theirs for i in row], np.int32)
    # A space alone can't be asked for: the library gives no ids for an empty text.
    alone = lengths == 1
    if [len(row) for row in theirs] != np.where(alone, 0, sizes).tolist() or not np.array_equal(own, ids[np.repeat(~alone, sizes)]):
        known.disputed += [first + int(order[i]) for i, row in enumerate(theirs)
                           if not alone[i] and row != ids[starts[i]:starts[i] + sizes[i]].tolist()]
    back = np.argsort(order)
    known.starts = np.concatenate([known.starts, len(known.ids) + starts[back]])
    known.sizes = np.concatenate([known.sizes, sizes[back]])
    known.ids = np.concatenate([known.ids, ids])
    known.new = []


def encode_run(texts: list[str], v: Vocabulary, known: _Words, library) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(ids of all texts in a row, where each text's begin and end, whether the library
    agrees on all words of a text)."""
    if len(known) > KEPT_WORDS:
        known.clear()
        known.__init__()
    words = [_WORDS.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
    bounds = np.cumsum([0, *map(len, words)])
    numbers = np.fromiter(map(known.__getitem__, chain.from_iterable(words)), np.int64, int(bounds[-1]))
    _learn(known, v, library)
    sizes = known.sizes[numbers]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    places = np.arange(ends[-1]) + np.repeat(known.starts[numbers] - ends[:-1], sizes)
    agrees = np.ones(len(texts), bool)
    if known.disputed:
        agrees[np.searchsorted(bounds, np.flatnonzero(np.isin(numbers, known.disputed)), side="right") - 1] = False
    return known.ids[places], ends[bounds], agrees


def decode_ids(ids: list[int], v: Vocabulary) -> str:
    """The text of one list of ids. Bytes that form no UTF-8 character become one
    U+FFFD each."""
    text = "".join(map(v.texts.__getitem__, ids))
    if text.startswith(SPACE):
        text = text[1:]
    return text.replace(SPACE, " ").encode("utf-8", "surrogateescape").decode("utf-8", "reviewlake.each-byte")


def _runs(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """(start, length) of runs of rows that hold about ``RUN_CHARACTERS`` together."""
    ends = np.cumsum(sizes)
    at = 0
    while at < len(sizes):
        to = int(np.searchsorted(ends, (ends[at - 1] if at else 0) + RUN_CHARACTERS, side="right"))
        to = max(to, at + 1)
        yield at, to - at
        at = to


def _processor(v: Vocabulary):
    from sentencepiece import SentencePieceProcessor
    return SentencePieceProcessor(model_proto=v.model)


def _extended(df: DataFrame, **types) -> StructType:
    """The schema of ``df`` without the columns named, which come last anew."""
    schema = StructType([f for f in df.schema.fields if f.name not in types])
    for name, kind in types.items():
        schema = schema.add(name, kind)
    return schema


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``docs`` with ``ids`` (array of int), the encoding of ``text``, and ``checked``
    (boolean), whether the library gives the same; columns of these names are replaced.

    No begin or end ids are added. A null text is encoded as an empty one, without
    ids. Repeated rows are all returned; an empty table gives an empty frame.
    """
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)
    docs = docs.drop("ids", "checked")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v, library, known = sent.value, _processor(sent.value), _Words()
        for batch in batches:
            sizes = pc.fill_null(pc.utf8_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
            for start, length in _runs(sizes):
                run = batch.slice(start, length)
                ids, bounds, agrees = encode_run(pc.fill_null(run["text"], "").to_pylist(), v, known, library)
                yield pa.RecordBatch.from_arrays(
                    [*run.columns, pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids)), pa.array(agrees)],
                    [*run.schema.names, "ids", "checked"])

    return docs.mapInArrow(encode, _extended(docs, ids=ArrayType(IntegerType()), checked=BooleanType()))


def decode_texts(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encoded`` with ``decoded``, the text of its ``ids``, and ``checked`` left true
    only where the library gives the same text.

    Null ids are decoded as an empty list, to an empty text.
    """
    sent = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    if "checked" not in encoded.columns:
        encoded = encoded.withColumn("checked", F.lit(True))
    encoded = encoded.drop("decoded")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v, library = sent.value, _processor(sent.value)
        for batch in batches:
            sizes = pc.fill_null(pc.list_value_length(batch["ids"]), 0).to_numpy(zero_copy_only=False)
            for start, length in _runs(sizes * 4):
                run = batch.slice(start, length)
                ids = [i or [] for i in run["ids"].to_pylist()]
                texts = [decode_ids(i, v) for i in ids]
                agrees = [bool(a) and b == c for a, b, c in zip(run["checked"].to_pylist(), texts, library.decode(ids))]
                kept = [n for n in run.schema.names if n != "checked"]
                yield pa.RecordBatch.from_arrays(
                    [*[run[n] for n in kept], pa.array(agrees, pa.bool_()), pa.array(texts, pa.string())],
                    [*kept, "checked", "decoded"])

    return encoded.mapInArrow(decode, _extended(encoded, checked=BooleanType(), decoded=StringType()))
