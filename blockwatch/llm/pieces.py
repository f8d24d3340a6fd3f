"""SentencePiece BPE encoding and decoding in numpy, many words at a time.

The model file gives the pieces and their scores. A text starts as one symbol per character; the pair of neighbours
that makes the best-scored piece is merged, the leftmost first, until no pair makes a piece. Merges
never cross two characters that stand next to each other in no piece, so a text falls apart into short words, and
all different words of a batch are merged together in rounds.
"""

from __future__ import annotations

import codecs
import heapq
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
WORD = re.compile(" *[^ ]+| +")
# Characters encoded together, but for single longer texts.
BATCH_CHARS = 500_000
# Longer words are merged pair by pair: their rounds could be as many as they have symbols.
LONG_WORD = 256
NO_PAIR = np.int64(1 << 40)

# Each byte that is not part of a character becomes one replacement character.
codecs.register_error("replace-each", lambda error: ("�", error.start + 1))


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of runs of ``sizes`` from ``starts``, end to end."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def found_in(ordered: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A place in ``ordered`` for each key, and whether the key is there."""
    at = np.minimum(np.searchsorted(ordered, keys), len(ordered) - 1)
    return at, ordered[at] == keys


class PieceModel:
    """The pieces of a BPE model with byte fallback, and which pairs of symbols merge.

    Symbols are numbered like pieces; a character that is no piece of its own has the
    number of pieces plus its code point.
    """

    def __init__(self, model: bytes):
        loaded = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.size = loaded.vocab_size()
        if loaded.normalize("ﬁ  x ") != f"{SPACE}ﬁ{SPACE}{SPACE}x{SPACE}" or not loaded.is_byte(loaded.piece_to_id("<0x00>")):
            raise ValueError("only BPE models with byte fallback that leave the text unchanged are supported")
        self.begin, self.end, self.first_byte = loaded.bos_id(), loaded.eos_id(), loaded.piece_to_id("<0x00>")
        names = [loaded.id_to_piece(i) for i in range(size)]
        plain = [not (loaded.is_byte(i) or loaded.is_control(i) or loaded.is_unknown(i)) for i in range(size)]
        self.surface = np.array([n.replace(SPACE, " ").encode() if p else b"" for n, p in zip(names, plain)], object)
        self.surface[loaded.unk_id()] = " ⁇ ".encode()
        self.surface[self.first_byte : self.first_byte + 256] = [bytes([b]) for b in range(256)]

        symbols = {n: i for i, n in enumerate(names) if plain[i]}
        scores = np.array([loaded.get_score(i) for i in range(size)])
        rank = np.unique(-scores, return_inverse=True)[1]
        self.symbol_of = np.arange(size, size + 0x110000, dtype=np.int64)
        for name, i in symbols.items():
            if len(name) == 1:
                self.symbol_of[ord(name)] = i
        self.symbol_of[ord(" ")] = self.symbol_of[ord(SPACE)]
        pairs, neighbours, self.unruly = [], set(), np.zeros(len(rank) + 1, bool)
        for name, i in symbols.items():
            neighbours.update(zip(name, name[1:]))
            for cut in range(1, len(name)):
                parts = [symbols.get(p, int(self.symbol_of[ord(p)]) if len(p) == 1 else -1) for p in (name[:cut], name[cut:])]
                if min(parts) >= 0:
                    pairs.append((*parts, i))
                    # A merge that can lead to a better or equal one must be alone in its round.
                    for part, text in zip(parts, (name[:cut], name[cut:])):
                        self.unruly[rank[part] if len(text) > 1 and rank[i] <= rank[part] else -1] = True
        left, right, merged = np.array(pairs, np.int64).reshape(-1, 3).T
        order = np.argsort(self.pair_key(left, right))
        self.keys, self.merged = self.pair_key(left, right)[order], merged[order]
        self.ranks = rank[self.merged].astype(np.int64)
        self.unruly[-1] = False
        met = np.array([(self.symbol_of[ord(a)], self.symbol_of[ord(b)]) for a, b in neighbours], np.int64).reshape(-1, 2)
        self.neighbours = np.unique(self.pair_key(*met.T))
        # Texts are cut into words before spaces; this needs that no piece has a space after something else.
        self.cuts_at_spaces = not any(a != SPACE and b == SPACE for a, b in neighbours)

    @staticmethod
    def pair_key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left << 32 | right

    def pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank (the smaller the better) and piece of each pair of symbols; ``NO_PAIR`` where there is none."""
        at, found = found_in(self.keys, self.pair_key(left, right))
        return np.where(found, self.ranks[at], NO_PAIR), self.merged[at]

    def merge_rounds(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of many words after all merges, and the word of each; ``word`` numbers rise along the array."""
        if not len(symbols):
            return symbols, word
        done = []
        rank, piece = self.pairs(symbols, np.append(symbols[1:], 0))
        rank[np.append(word[1:] != word[:-1], True)] = NO_PAIR
        while len(symbols):
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(first, len(word)))
            best = np.repeat(np.minimum.reduceat(rank, first), sizes)
            open_word = best < NO_PAIR
            if not open_word.all():
                done.append((symbols[~open_word], word[~open_word]))
                symbols, word, rank, piece, best = (a[open_word] for a in (symbols, word, rank, piece, best))
                if not len(symbols):
                    break
            hits = np.flatnonzero(rank == best)
            # Of pairs that overlap in a row, every other one merges.
            breaks = np.append(True, np.diff(hits) > 1)
            run = np.flatnonzero(breaks)[np.cumsum(breaks) - 1]
            alone = self.unruly[rank[hits]] & np.append(False, word[hits[1:]] == word[hits[:-1]])
            hits = hits[((np.arange(len(hits)) - run) % 2 == 0) & ~alone]
            symbols[hits] = piece[hits]
            keep = np.ones(len(symbols), bool)
            keep[hits + 1] = False
            symbols, word, rank, piece = (a[keep] for a in (symbols, word, rank, piece))
            hits -= np.arange(len(hits))
            near = np.zeros(len(symbols), bool)
            near[hits] = near[np.maximum(hits - 1, 0)] = True
            changed = np.flatnonzero(near)
            following = np.minimum(changed + 1, len(symbols) - 1)
            rank[changed], piece[changed] = self.pairs(symbols[changed], symbols[following])
            rank[changed[(word[following] != word[changed]) | (following == changed)]] = NO_PAIR
        symbols, word = (np.concatenate(parts) for parts in zip(*done))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def merge_pairs(self, symbols: np.ndarray) -> np.ndarray:
        """Symbols of one long word after all merges, taken from a heap."""
        chain, after = symbols.tolist(), list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))
        rank, piece = (a.tolist() for a in self.pairs(symbols[:-1], symbols[1:]))
        heap = [(r, i, chain[i], chain[i + 1], p) for i, (r, p) in enumerate(zip(rank, piece)) if r < NO_PAIR]
        heapq.heapify(heap)
        known: dict[tuple[int, int], tuple[int, int]] = {}
        while heap:
            _, i, left, right, made = heapq.heappop(heap)
            j = after[i]
            if chain[i] != left or j >= len(chain) or chain[j] != right:
                continue
            chain[i], chain[j], after[i] = made, -1, after[j]
            if after[j] < len(chain):
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(chain):
                    pair = chain[a], chain[b]
                    if pair not in known:
                        known[pair] = tuple(int(x[0]) for x in self.pairs(*np.array(pair, np.int64).reshape(2, 1)))
                    if known[pair][0] < NO_PAIR:
                        heapq.heappush(heap, (known[pair][0], a, *pair, known[pair][1]))
        return np.array([s for s in chain if s >= 0], np.int64)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of different words end to end, and how many each has."""
        symbols = self.symbol_of[np.frombuffer("".join(words).encode("utf-32-le", "replace"), np.uint32)]
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        met = found_in(self.neighbours, self.pair_key(symbols[:-1], symbols[1:]))[1]
        part = np.cumsum(np.append(True, (owner[1:] != owner[:-1]) | ~met)[: len(symbols)])
        long = np.bincount(part, minlength=1)[part] > LONG_WORD
        found = [self.merge_rounds(symbols[~long], part[~long])]
        for p in np.unique(part[long]):
            merged = self.merge_pairs(symbols[part == p])
            found.append((merged, np.full(len(merged), p)))
        merged, of_part = (np.concatenate(parts) for parts in zip(*found))
        order = np.argsort(of_part, kind="stable")
        merged, of_part = merged[order], of_part[order]
        word = owner[np.searchsorted(part, of_part)]
        # Characters that are no piece become their bytes.
        codes = merged - self.size
        unknown = codes >= 0
        sizes = np.where(unknown, 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF), 1)
        ids = np.repeat(merged, sizes)
        data = codes[unknown].astype("<u4").tobytes().decode("utf-32-le", "replace").encode()
        ids[np.repeat(unknown, sizes)] = np.frombuffer(data, np.uint8) + np.int64(self.first_byte)
        return ids, np.bincount(np.repeat(word, sizes), minlength=len(words))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, each between the begin and the end id, and how many each has."""
        places: dict[str, int] = {}
        used, counts = [], []
        for text in texts:
            text = " " + text.replace(SPACE, " ") if text else ""
            words = WORD.findall(text) if self.cuts_at_spaces else [text] * bool(text)
            used += [places.setdefault(w, len(places)) for w in words]
            counts.append(len(words))
        ids, sizes = self.encode_words(list(places))
        # The begin and the end id are two more words.
        ids, sizes = np.append(ids, [self.begin, self.end]), np.append(sizes, [1, 1])
        ends = np.cumsum(counts, dtype=np.int64)
        bounds = np.column_stack([ends - counts, ends]).ravel() if texts else ends
        order = np.insert(np.array(used, np.int64), bounds, np.tile([len(places), len(places) + 1], len(texts)))
        first = ends - counts + 2 * np.arange(len(texts))
        per_text = np.add.reduceat(sizes[order], first) if texts else sizes[:0]
        return ids[ragged((np.cumsum(sizes) - sizes)[order], sizes[order])].astype(np.int32), per_text

    def decode(self, ids: np.ndarray) -> str:
        """The text of one row of ids, without the space that encoding puts in front."""
        return b"".join(self.surface[ids].tolist()).removeprefix(b" ").decode("utf-8", "replace-each")


@lru_cache(maxsize=2)
def piece_model(model: bytes) -> PieceModel:
    return PieceModel(model)


def text_batches(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in order, null as empty, in lists of bounded length."""
    batch, chars = [], 0
    for value in texts:
        text = value.as_py() or ""
        if batch and chars + len(text) > BATCH_CHARS:
            yield batch
            batch, chars = [], 0
        batch.append(text)
        chars += len(text)
    if batch:
        yield batch


def piece_ids(text: Column, model: bytes) -> Column:
    """``array<int>``: the ids of the whole text with begin and end id; null counts as the empty text.

    ``model`` is the content of a model file; it travels to the executors with the function.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        found = [piece_model(model).encode(batch) for batch in text_batches(texts)]
        ids = np.concatenate([np.zeros(0, np.int32), *[i for i, _ in found]])
        ends = np.cumsum(np.concatenate([[0], *[n for _, n in found]]))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))

    # Declared so that Spark keeps the result instead of encoding again for each use of it.
    return encode.asNondeterministic()(text)


def piece_text(ids: Column, model: bytes) -> Column:
    """The text that ``array<int>`` ids stand for; null for null."""

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        values, ends = rows.values.to_numpy(), rows.offsets.to_numpy()
        texts = [piece_model(model).decode(values[a:b]) for a, b in zip(ends[:-1], ends[1:])]
        return pa.array(texts, pa.string(), mask=rows.is_null().to_numpy(zero_copy_only=False))

    return decode(ids)
