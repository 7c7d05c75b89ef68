"""Byte-pair encoding and decoding of whole columns.

Texts are cut into pre-tokens with array operations on character classes.
Each distinct pre-token is encoded once: the symbols of many pre-tokens lie in
one flat array, and every round finds the lowest-ranked pair of each of them by
binary search over the sorted pair keys, then merges it everywhere.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm import flat

LETTER, NUMBER, OTHER, SPACE = range(4)
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
CACHED_WORDS = 400_000
LONG_WORD = 400
RECENT_BITS = 20
_NONE = np.int64(2**62)


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """Class of every Unicode code point: letter, number, white space or other."""
    every = "".join(map(chr, range(0xD800))) + "\0" * 0x800 + "".join(map(chr, range(0xE000, 0x110000)))
    table = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for m in regex.finditer(pattern, every):
            table[m.start():m.end()] = kind
    return table


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level
    vocabulary: itself if printable, else the next free one from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


def _contractions(codes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the contractions that begin at an apostrophe in ``first``."""
    at = first[codes[first] == ord("'")]
    follow = np.zeros((2, len(at)), codes.dtype)
    for k in (0, 1):
        inside = at + k + 1 < len(codes)
        follow[k, inside] = codes[at[inside] + k + 1]
    ends = np.zeros(len(at), np.int64)
    for word in CONTRACTIONS:
        match = follow[0] == ord(word[1])
        if len(word) == 3:
            match &= follow[1] == ord(word[2])
        ends[match & (ends == 0)] = len(word)
    hit = ends > 0
    return at[hit], at[hit] + ends[hit]


class Codec:
    """One byte-level BPE vocabulary file of the tokenizers library.

    Two layouts are known: the one that keeps white space in front of words, and
    the one that lower-cases, drops white space and marks the ends of words.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        vocab: dict[str, int] = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self.word_ends = bool(suffix)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        chars = byte_characters()
        self.symbol = np.array([vocab[c] for c in chars], np.int64)
        self.last_symbol = np.array([vocab[c + suffix] for c in chars], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocab[a] << 20 | vocab[b] for a, b in pairs], np.int64)
        merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.pair_keys, self.pair_ranks, self.pair_merged = keys[order], order.astype(np.int64), merged[order]
        self._set_pieces(vocab, chars, suffix)
        self._special_split = regex.compile("|".join(regex.escape(s) for s in self.special) or "(?!)")
        self._forget()

    def _set_pieces(self, vocab: dict[str, int], chars: list[str], suffix: str) -> None:
        to_byte = {c: b for b, c in enumerate(chars)}
        size = max([*vocab.values(), *self.special.values()]) + 1
        pieces = [b""] * size
        for piece, k in vocab.items():
            ended = suffix and piece.endswith(suffix)
            pieces[k] = bytes(to_byte[c] for c in (piece[:-len(suffix)] if ended else piece)) + b" " * bool(ended)
        for piece, k in self.special.items():
            pieces[k] = piece.encode()
        self.piece_length = np.array([len(p) for p in pieces], np.int64)
        self.piece_start = np.cumsum(self.piece_length) - self.piece_length
        self.piece_bytes = np.frombuffer(b"".join(pieces), np.uint8)

    def _forget(self) -> None:
        """Start the cache of encoded words anew; it only saves time."""
        self.slots: dict[int, int] = {}
        self.starts, self.lengths = np.zeros(1024, np.int64), np.zeros(1024, np.int64)
        self.ids, self.used = np.zeros(4096, np.int32), 0
        # The last word seen for each value of a hash's first bits, and its slot.
        self.recent = np.zeros(1 << RECENT_BITS, np.uint64)
        self.recent_slots = np.zeros(1 << RECENT_BITS, np.int64)
        if self.special:
            codes = [np.frombuffer(s.encode("utf-32-le"), np.uint32) for s in self.special]
            ends = np.cumsum([len(c) for c in codes])
            hashes = flat.span_hashes(np.concatenate(codes), np.concatenate(([0], ends[:-1])), ends)
            self._keep(hashes, np.array([*self.special.values()], np.int32), np.ones(len(codes), np.int64))

    def _keep(self, hashes: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> None:
        have = len(self.slots)
        self.slots.update(zip(hashes.tolist(), range(have, have + len(hashes))))
        if len(self.slots) > len(self.starts):
            more = np.zeros(2 * len(self.slots), np.int64)
            self.starts, self.lengths = (np.concatenate((a[:have], more)) for a in (self.starts, self.lengths))
        if self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate((self.ids[:self.used], np.zeros(self.used + 2 * len(ids), np.int32)))
        self.starts[have:len(self.slots)] = self.used + np.cumsum(lengths) - lengths
        self.lengths[have:len(self.slots)] = lengths
        self.ids[self.used:self.used + len(ids)] = ids
        self.used += len(ids)

    def _segments(self, chunk: flat.Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Code points of all texts; bounds of segments (texts cut around special
        tokens); the segments that are special tokens; the text of each segment."""
        raw = chunk.data.tobytes()
        marked = any(s.encode() in raw for s in self.special)
        if not self.word_ends and not marked:
            codes = np.frombuffer(raw.decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
            begins = np.concatenate(([0], np.cumsum((chunk.data & 0xC0) != 0x80)))
            return codes, begins[chunk.offsets], np.zeros(len(chunk), bool), np.arange(len(chunk))
        parts, special, text_of = [], [], []
        for k in range(len(chunk)):
            text, at = chunk.text(k), 0
            for m in self._special_split.finditer(text) if marked else ():
                parts += [self._normal(text[at:m.start()]), m[0]]
                special += [False, True]
                at = m.end()
            parts.append(self._normal(text[at:]))
            special.append(False)
            text_of += [k] * (len(special) - len(text_of))
        codes = np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32)
        bounds = np.concatenate(([0], np.cumsum([len(p) for p in parts])))
        return codes, bounds, np.array(special, bool), np.array(text_of)

    def _normal(self, text: str) -> str:
        # Letters are lower-cased one by one, so a final sigma is not special.
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower() if self.word_ends else text

    def pre_tokens(self, chunk: flat.Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Code points, starts and ends of the pre-tokens, and their texts."""
        codes, bounds, special, text_of = self._segments(chunk)
        n = len(codes)
        if not n:
            none = np.zeros(0, np.int64)
            return codes, none, none, none
        kind = character_classes()[codes]
        begin = np.zeros(n + 1, bool)
        begin[bounds] = True
        first, last = begin[:-1], begin[1:]
        previous = np.concatenate(([SPACE], kind[:-1]))
        following = np.concatenate((kind[1:], [SPACE]))
        changed = first | (kind != previous)
        if self.word_ends:
            start = (kind != SPACE) & (changed | (kind == NUMBER))
            fresh = start & (kind == OTHER)
        else:
            # A space goes with the word behind it; other white space stands alone.
            joined = ~first & (np.concatenate(([0], codes[:-1])) == 32)
            fresh = (kind != SPACE) & changed & ~joined
            start = fresh | ((kind == SPACE) & (changed | (~last & (following != SPACE))))
            fresh &= kind == OTHER
        # A text's last apostrophe must not reach into the next text.
        short, end = _contractions(codes, np.flatnonzero(fresh & ~last))
        limit = bounds[np.searchsorted(bounds, short, "right")]
        cut = end > limit
        if cut.any():
            kept = [(s, s + 2) if codes[s + 1] in map(ord, "stmd") else None for s in short[cut]]
            short, end = short[~cut], end[~cut]
            short = np.concatenate((short, [k[0] for k in kept if k])).astype(np.int64)
            end = np.concatenate((end, [k[1] for k in kept if k])).astype(np.int64)
        start[short + 1] = False
        inner = end[end < n]
        start[inner[kind[inner] != SPACE]] = True
        if special.any():
            inside = flat.ragged(bounds[:-1][special], np.diff(bounds)[special])
            start[inside] = False
            start[bounds[:-1][special]] = True
        starts = np.flatnonzero(start)
        ends = np.append(starts[1:], n)
        if self.word_ends:  # white space between words belongs to none
            gap = np.flatnonzero((kind == SPACE) & changed)
            if len(gap) and len(starts):
                at = np.searchsorted(gap, starts, "right")
                ends = np.minimum(ends, np.where(at < len(gap), gap[np.minimum(at, len(gap) - 1)], n))
        return codes, starts, ends, text_of[np.searchsorted(bounds, starts, "right") - 1]

    def look_up(self, chunk: flat.Chunk) -> tuple[np.ndarray, np.ndarray]:
        """Cache slot and text of every pre-token, after encoding the new ones."""
        if len(self.slots) > CACHED_WORDS:
            self._forget()
        codes, starts, ends, texts = self.pre_tokens(chunk)
        hashes = flat.span_hashes(codes, starts, ends)
        place = (hashes >> np.uint64(64 - RECENT_BITS)).astype(np.int64)
        slots = self.recent_slots[place]
        missed = np.flatnonzero(self.recent[place] != hashes)
        if len(missed):
            fresh, where, inverse = np.unique(hashes[missed], return_index=True, return_inverse=True)
            keys = fresh.tolist()
            new = np.array([k for k, h in enumerate(keys) if h not in self.slots], np.int64)
            if len(new):
                at = missed[where[new]]
                words = codes[flat.ragged(starts[at], ends[at] - starts[at])]
                size = np.array([1, 2, 3, 4])[np.searchsorted([0x80, 0x800, 0x10000], words, "right")]
                total = np.concatenate(([0], np.cumsum(size)))[np.concatenate(([0], np.cumsum(ends[at] - starts[at])))]
                self._keep(fresh[new], *self.merge(np.frombuffer(words.tobytes().decode("utf-32-le").encode(), np.uint8), np.diff(total)))
            found = np.fromiter(map(self.slots.__getitem__, keys), np.int64, len(keys))
            slots[missed] = found[inverse]
            # Of words with the same place the last one stays, with its own slot.
            self.recent[place[missed]] = hashes[missed]
            self.recent_slots[place[missed]] = slots[missed]
        return slots, texts

    def merge(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode words given as bytes laid end to end: all ids, and ids per word."""
        symbols = self.symbol[data]
        last = np.cumsum(lengths) - 1
        symbols[last] = self.last_symbol[data[last]]
        word = np.repeat(np.arange(len(lengths)), lengths)
        done_word, done = [], []
        for k in np.flatnonzero(lengths > LONG_WORD):
            ids = self._merge_long(symbols[word == k].tolist())
            done_word.append(np.full(len(ids), k))
            done.append(np.array(ids, np.int64))
        if done:
            short = lengths[word] <= LONG_WORD
            symbols, word = symbols[short], word[short]
        rank = np.full(len(symbols), _NONE)
        target = np.zeros(len(symbols), np.int64)
        changed = np.ones(len(symbols), bool)
        while len(symbols):
            same = np.append(word[1:] == word[:-1], False)
            rank[~same] = _NONE
            # Only pairs with a new symbol need another search.
            look = np.flatnonzero(same & (changed | np.append(changed[1:], False)))
            keys = symbols[look] << 20 | symbols[look + 1]
            at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
            rank[look] = np.where(self.pair_keys[at] == keys, self.pair_ranks[at], _NONE)
            target[look] = self.pair_merged[at]
            begin = np.flatnonzero(np.append(True, ~same[:-1]))
            size = np.diff(np.append(begin, len(symbols)))
            least = np.repeat(np.minimum.reduceat(rank, begin), size)
            keep = least < _NONE
            done_word.append(word[~keep])
            done.append(symbols[~keep])
            # Of overlapping equal pairs (aaa) every second one merges, from the left.
            hit = (rank == least) & keep
            run = np.flatnonzero(hit & ~np.append(False, hit[:-1]))
            hits = np.flatnonzero(hit)
            hits = hits[(hits - run[np.searchsorted(run, hits, "right") - 1]) % 2 == 0]
            symbols[hits] = target[hits]
            changed = np.zeros(len(symbols), bool)
            changed[hits] = True
            keep[hits + 1] = False
            symbols, word, rank, target, changed = (a[keep] for a in (symbols, word, rank, target, changed))
        if not done:
            return np.zeros(0, np.int32), np.zeros(len(lengths), np.int64)
        of, ids = np.concatenate(done_word), np.concatenate(done)
        return ids[np.argsort(of, kind="stable")].astype(np.int32), np.bincount(of, minlength=len(lengths))

    def _rank(self, a: int, b: int) -> tuple[int, int] | None:
        key = a << 20 | b
        at = int(np.searchsorted(self.pair_keys, key))
        if at < len(self.pair_keys) and self.pair_keys[at] == key:
            return int(self.pair_ranks[at]), int(self.pair_merged[at])
        return None

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """One very long word, with a queue of pairs: rounds over the whole word
        would take time that grows with the square of its length."""
        n = len(symbols)
        after, before = [*range(1, n), -1], [*range(-1, n - 1)]
        queue = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] >= 0 and (found := self._rank(symbols[i], symbols[after[i]])):
                heapq.heappush(queue, (found[0], i, symbols[i], symbols[after[i]], found[1]))

        for i in range(n - 1):
            offer(i)
        while queue:
            _, i, a, b, merged = heapq.heappop(queue)
            j = after[i]
            if symbols[i] != a or j < 0 or symbols[j] != b:
                continue
            symbols[i], symbols[j], after[i] = merged, -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            offer(before[i])
            offer(i)
        return [s for s in symbols if s >= 0]

    def encode(self, chunk: flat.Chunk) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts laid end to end, and the number of ids of each text."""
        slots, texts = self.look_up(chunk)
        lengths = self.lengths[slots]
        ids = self.ids[flat.ragged(self.starts[slots], lengths)]
        return ids, np.bincount(texts, lengths, len(chunk)).astype(np.int64)

    def count(self, chunk: flat.Chunk) -> np.ndarray:
        """Number of ids of each text, from the piece count of each pre-token."""
        slots, texts = self.look_up(chunk)
        return np.bincount(texts, self.lengths[slots], len(chunk)).astype(np.int64)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all texts laid end to end, and their offsets."""
        lengths = self.piece_length[ids]
        data = self.piece_bytes[flat.ragged(self.piece_start[ids], lengths)]
        total = np.concatenate(([0], np.cumsum(lengths)))
        return data, total[np.concatenate(([0], np.cumsum(counts)))]


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """The vocabulary at ``path``, read once per Python worker."""
    return Codec(path)


def with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, values], names=[*batch.schema.names, name])


def encode_texts(df: DataFrame, tokenizer: str, text: str = "text", into: str = "ids") -> DataFrame:
    """Add the token ids of a text column as little-endian unsigned 32-bit integers.

    ``tokenizer`` is the path of the vocabulary file, which every worker can
    read.  Ids equal those of the tokenizers library without added special
    tokens; special strings inside a text become their own ids.  A null or empty
    text has no ids (an empty value).  Other columns, repeated rows and the
    number of rows stay as they are; ``into`` must not name a column of ``df``.
    """
    if into in df.columns:
        raise ValueError(f"column {into} exists already")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(text))
            parts = []
            for chunk in flat.chunks(column):
                ids, counts = codec(tokenizer).encode(chunk)
                parts.append(flat.binary_array(ids.astype("<u4").view(np.uint8), 4 * np.concatenate(([0], np.cumsum(counts)))))
            yield with_column(batch, into, pa.concat_arrays(parts) if parts else pa.array([], pa.binary()))

    return df.mapInArrow(run, df.withColumn(into, F.lit(b"").cast("binary")).schema)


def decode_ids(df: DataFrame, tokenizer: str, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """Add the text that a column of ids (as ``encode_texts`` writes it) stands for.

    Special tokens are written out.  Bytes that are no valid UTF-8, which only
    ids from elsewhere can give, become U+FFFD.  Null or empty ids give "".
    """
    if into in df.columns:
        raise ValueError(f"column {into} exists already")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(ids))
            parts = []
            for chunk in flat.chunks(column):
                data, offsets = codec(tokenizer).decode(chunk.data.view("<u4"), np.diff(chunk.offsets) // 4)
                try:
                    data.tobytes().decode()
                    parts.append(flat.binary_array(data, offsets, pa.string()))
                except UnicodeDecodeError:
                    decoded = flat.Chunk(0, data, offsets)
                    parts.append(pa.array([decoded.text(k) for k in range(len(decoded))], pa.string()))
            yield with_column(batch, into, pa.concat_arrays(parts) if parts else pa.array([], pa.string()))

    return df.mapInArrow(run, df.withColumn(into, F.lit("")).schema)
