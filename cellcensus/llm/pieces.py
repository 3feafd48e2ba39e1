"""SentencePiece BPE encoding and decoding of whole columns of text.

The texts of a batch are cut into words, and each distinct word is encoded once.
All distinct words are merged together in rounds over flat numpy arrays: a round
finds the best-ranked pair of each word by a segmented minimum, merges its leftmost
occurrence in every word at the same time, and compacts the arrays; words without
a known pair leave. The ids are those of the sentencepiece library for the same
model. Tokenizer models are only read here, never trained.
"""

from __future__ import annotations

import codecs
import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

from cellcensus.llm import flat
from cellcensus.llm.tables import extended, only_column

SPACE = "▁"
NO_PAIR = np.iinfo(np.int32).max
#: Longer unbroken runs are merged by a heap: rounds over them would take quadratic time.
LONG_RUN = 400
SLICE_BYTES = 4 << 20

codecs.register_error("one_byte", lambda e: ("�", e.start + 1))


@dataclass
class Vocabulary:
    """Lookup tables of one BPE model. Symbols are piece ids, then characters that only occur inside pieces, then all others."""

    surface: list[bytes]
    dropped: np.ndarray
    leading_space: np.ndarray
    n_pieces: int
    first_byte: int
    end_id: int
    char_symbol: np.ndarray
    n_symbols: int
    pair_keys: np.ndarray
    pair_rank: np.ndarray
    pair_merged: np.ndarray
    bigrams: np.ndarray


def load_vocabulary(model: str | Path | bytes) -> Vocabulary:
    """Read a BPE model with byte fallback, no text normalisation and a space put before each text."""
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(model if isinstance(model, bytes) else Path(model).read_bytes())
    rules, trainer = proto.normalizer_spec, proto.trainer_spec
    kinds = np.array([p.type for p in proto.pieces])
    plain = trainer.model_type == trainer.BPE and trainer.byte_fallback and rules.add_dummy_prefix
    if not plain or rules.remove_extra_whitespaces or rules.precompiled_charsmap or np.isin(kinds, (4, 5)).any():
        raise ValueError("only BPE models with byte fallback, a leading space and no normalisation or own symbols are supported")
    normal = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == 1}
    if any(SPACE in p.lstrip(SPACE) for p in normal):
        raise ValueError("pieces that span words are not supported")

    symbols = dict(normal)
    n = len(proto.pieces)
    for piece in normal:
        for char in piece:
            symbols.setdefault(char, n + len(symbols) - len(normal))
    n_symbols = n + len(symbols) - len(normal)
    char_symbol = np.arange(0x110000, dtype=np.int32) + n_symbols
    for piece, i in symbols.items():
        if len(piece) == 1:
            char_symbol[ord(piece)] = i

    scores = np.array([p.score for p in proto.pieces])
    rank = np.unique(-scores, return_inverse=True)[1]
    pairs = {}
    for piece, i in normal.items():
        for cut in range(1, len(piece)):
            left, right = symbols.get(piece[:cut]), symbols.get(piece[cut:])
            if left is not None and right is not None:
                pairs[left * n_symbols + right] = (rank[i], i)
    keys = np.array(sorted(pairs), np.int64)
    values = np.array([pairs[k] for k in keys.tolist()], np.int32).reshape(-1, 2)
    bigrams = {ord(a) << 21 | ord(b) for piece in normal for a, b in zip(piece, piece[1:], strict=False)}

    first_byte = int(np.flatnonzero(kinds == 6)[0])
    surface = [p.piece.replace(SPACE, " ").encode() for p in proto.pieces]
    for i in np.flatnonzero(kinds == 6):
        surface[i] = bytes([i - first_byte])
    surface[trainer.unk_id] = trainer.unk_surface.encode()
    return Vocabulary(
        surface, kinds == 3, np.array([p.piece.startswith(SPACE) for p in proto.pieces]), n, first_byte, trainer.eos_id,
        char_symbol, n_symbols, keys, values[:, 0].copy(), values[:, 1].copy(), np.array(sorted(bigrams), np.int64),
    )


def _pair_index(vocabulary: Vocabulary, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    n = vocabulary.n_symbols
    keys = np.where((left < n) & (right < n), left.astype(np.int64) * n + right, -1)
    at = np.minimum(np.searchsorted(vocabulary.pair_keys, keys), len(vocabulary.pair_keys) - 1)
    return at, vocabulary.pair_keys[at] == keys


def _ranks(vocabulary: Vocabulary, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    at, known = _pair_index(vocabulary, left, right)
    return np.where(known, vocabulary.pair_rank[at], NO_PAIR)


def _merge_rounds(vocabulary: Vocabulary, symbols: np.ndarray, segment: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge every segment to its end; returns the symbols left and the segment of each, in order."""
    done_symbols, done_segments = [], []
    rank = np.full(len(symbols), NO_PAIR, np.int32)
    inner = np.flatnonzero(segment[1:] == segment[:-1])
    rank[inner] = _ranks(vocabulary, symbols[inner], symbols[inner + 1])
    while len(symbols):
        heads = np.flatnonzero(np.append(True, segment[1:] != segment[:-1]))
        sizes = np.diff(np.append(heads, len(symbols)))
        best = np.minimum.reduceat(rank, heads)
        active = np.repeat(best != NO_PAIR, sizes)
        if not active.all():
            done_symbols.append(symbols[~active])
            done_segments.append(segment[~active])
            best = np.repeat(best, sizes)[active]
            symbols, segment, rank = symbols[active], segment[active], rank[active]
        else:
            best = np.repeat(best, sizes)
        if not len(symbols):
            break
        at = np.flatnonzero(rank == best)
        at = at[np.append(True, segment[at[1:]] != segment[at[:-1]])]
        pair, _ = _pair_index(vocabulary, symbols[at], symbols[at + 1])
        symbols[at] = vocabulary.pair_merged[pair]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        at -= np.arange(len(at))
        symbols, segment, rank = symbols[keep], segment[keep], rank[keep]
        # Only the pairs on both sides of a merged symbol are new.
        near = np.concatenate([at, at[at > 0] - 1])
        near = near[near + 1 < len(symbols)]
        near = near[segment[near] == segment[near + 1]]
        rank[at] = NO_PAIR
        rank[near] = _ranks(vocabulary, symbols[near], symbols[near + 1])
    if not done_symbols:
        return symbols, segment
    symbols, segment = np.concatenate(done_symbols), np.concatenate(done_segments)
    order = np.argsort(segment, kind="stable")
    return symbols[order], segment[order]


def _merge_long(vocabulary: Vocabulary, symbols: np.ndarray) -> np.ndarray:
    """The same merges for one long run: best rank first, then leftmost, from a heap."""
    value = symbols.tolist()
    following, before = list(range(1, len(value) + 1)), list(range(-1, len(value) - 1))
    ranks = _ranks(vocabulary, symbols[:-1], symbols[1:])
    heap = [(int(ranks[i]), i, value[i], value[i + 1]) for i in np.flatnonzero(ranks != NO_PAIR).tolist()]
    heapq.heapify(heap)
    table = {}

    def pair(i: int) -> None:
        if i < 0 or following[i] >= len(value):
            return
        key = (value[i], value[following[i]])
        if key not in table:
            at, known = _pair_index(vocabulary, np.array(key[:1]), np.array(key[1:]))
            table[key] = (int(vocabulary.pair_rank[at[0]]), int(vocabulary.pair_merged[at[0]])) if known[0] else None
        if table[key]:
            heapq.heappush(heap, (table[key][0], i, *key))

    while heap:
        _, i, left, right = heapq.heappop(heap)
        j = following[i]
        if value[i] != left or j >= len(value) or value[j] != right:
            continue
        at, _ = _pair_index(vocabulary, np.array([left]), np.array([right]))
        value[i], value[j] = int(vocabulary.pair_merged[at[0]]), -1
        following[i] = following[j]
        if following[j] < len(value):
            before[following[j]] = i
        pair(before[i])
        pair(i)
    merged = np.array(value)
    return merged[merged >= 0]


def _encode_words(vocabulary: Vocabulary, words: pa.Array) -> pa.ListArray:
    """Ids of each distinct word, its spaces included."""
    text = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), pa.scalar(b"", words.type))[0].as_py().decode()
    chars = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
    chars[chars == 0x20] = ord(SPACE)
    sizes = pc.utf8_length(words.cast(pa.large_string())).to_numpy()
    word = np.repeat(np.arange(len(words)), sizes)
    # No piece holds these two characters side by side, so no merge can cross here.
    pairs = chars[:-1] << 21 | chars[1:]
    at = np.minimum(np.searchsorted(vocabulary.bigrams, pairs), len(vocabulary.bigrams) - 1)
    segment = np.cumsum(np.append(0, (word[1:] != word[:-1]) | (vocabulary.bigrams[at] != pairs)))
    symbols = vocabulary.char_symbol[chars]

    long = np.bincount(segment) > LONG_RUN
    rest = ~long[segment]
    parts = [_merge_rounds(vocabulary, symbols[rest], segment[rest])]
    bounds = np.searchsorted(segment, np.arange(len(long) + 1))
    for s in np.flatnonzero(long):
        merged = _merge_long(vocabulary, symbols[bounds[s] : bounds[s + 1]])
        parts.append((merged, np.full(len(merged), s)))
    symbols, segment = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(segment, kind="stable")
    symbols, word = symbols[order], word[bounds[segment[order]]]
    symbols, word = _bytes_for_unknown(vocabulary, symbols, word)
    offsets = np.searchsorted(word, np.arange(len(words) + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(symbols, pa.int32()))


def _bytes_for_unknown(vocabulary: Vocabulary, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Characters that are no pieces become the ids of their UTF-8 bytes."""
    unknown = np.flatnonzero(symbols >= vocabulary.n_pieces)
    if not len(unknown):
        return symbols, word
    distinct, which = np.unique(symbols[unknown], return_inverse=True)
    inside = {int(s): int(c) for c, s in enumerate(vocabulary.char_symbol) if s in distinct} if (distinct < vocabulary.n_symbols).any() else {}
    spelled = [chr(inside.get(s, s - vocabulary.n_symbols)).encode() for s in distinct.tolist()]
    sizes = np.ones(len(symbols), np.int64)
    sizes[unknown] = np.array([len(b) for b in spelled])[which]
    symbols = np.repeat(symbols, sizes)
    places = np.repeat(sizes > 0, sizes)
    places[:] = False
    starts = np.cumsum(sizes) - sizes
    for k, spelling in enumerate(spelled):
        at = starts[unknown[which == k]]
        for i, byte in enumerate(spelling):
            symbols[at + i] = vocabulary.first_byte + byte
    return symbols, np.repeat(word, sizes)


def encode(vocabulary: Vocabulary, texts: pa.Array, end: bool = True) -> pa.ListArray:
    """Ids of each text, with the end id last if asked for; null texts count as empty."""
    texts = pc.replace_substring(texts.cast(pa.large_string()).fill_null(""), SPACE, " ")
    texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(pa.scalar(" ", texts.type), texts, pa.scalar("", texts.type)))
    texts = pa.concat_arrays([texts])
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    cuts = np.append(data == 0x20, False)
    cuts[1:-1] &= ~(data[:-1] == 0x20)
    cuts[offsets] = True
    cuts = np.flatnonzero(cuts)
    counts = np.diff(np.searchsorted(cuts, offsets))
    if len(cuts) > 1:
        words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)])
        words = words.dictionary_encode()
        ids = _encode_words(vocabulary, words.dictionary).take(words.indices)
        sizes = np.concatenate([np.zeros(1, np.int64), np.cumsum(pc.list_value_length(ids).to_numpy())])
        values = ids.flatten().to_numpy()
    else:
        sizes, values = np.zeros(1, np.int64), np.zeros(0, np.int32)
    bounds = sizes[np.concatenate([np.zeros(1, np.int64), np.cumsum(counts)])]
    if end:
        values = np.insert(values, bounds[1:], vocabulary.end_id)
        bounds = bounds + np.arange(len(bounds))
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, pa.int32()))


def decode(vocabulary: Vocabulary, ids: pa.ListArray) -> pa.Array:
    """Text of each list of ids; control ids say nothing, and broken byte sequences read as U+FFFD."""
    counts = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
    values = ids.flatten().to_numpy()
    said = ~vocabulary.dropped[values]
    text = np.repeat(np.arange(len(counts)), counts)[said]
    values = values[said]
    bounds = np.searchsorted(text, np.arange(len(counts) + 1))
    # The space that encoding puts before a text goes again: first pieces come from the second half of the table.
    first = bounds[:-1][bounds[1:] > bounds[:-1]]
    values[first] += vocabulary.n_pieces * vocabulary.leading_space[values[first]]
    without_space = [x.removeprefix(b" ") for x in vocabulary.surface]
    surface = pa.array(vocabulary.surface + without_space, pa.binary()).take(pa.array(values))
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), surface), b"")
    try:
        return joined.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([x.decode("utf-8", "one_byte") for x in joined.to_pylist()], pa.string())


def with_pieces(docs: DataFrame, model: str | Path | bytes, text: str = "text", end: bool = True) -> DataFrame:
    """Add ``piece_ids`` (the encoded text) and ``decoded`` (the text that these ids decode to).

    Null texts are encoded as empty ones. The model file is read once where the job is
    planned and travels with it (half a megabyte). Columns of the two names are replaced.
    """
    only_column(docs, text)
    docs = docs.drop("piece_ids", "decoded")
    content = model if isinstance(model, bytes) else Path(model).read_bytes()
    load_vocabulary(content)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(content)
        for batch in batches:
            for part in flat.batches(batch, text, SLICE_BYTES):
                ids = encode(vocabulary, part.column(text), end)
                yield pa.RecordBatch.from_arrays([*part.columns, ids, decode(vocabulary, ids)], [*part.schema.names, "piece_ids", "decoded"])

    return docs.mapInArrow(run, extended(docs, "piece_ids array<int>, decoded string"))
