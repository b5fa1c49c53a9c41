"""SentencePiece encoding and decoding of whole tables by suffix-array matching.

The model is a byte-pair encoding with byte fallback.  No piece reaches from
one word into the next, so each distinct word is encoded once per batch:

1. The batch's new words are joined to one text and its suffixes sorted.
2. Every piece of the vocabulary is looked up by binary search.  Its range in
   suffix order holds all its occurrences, each an edge from where the piece
   starts to where it ends.
3. The edges are sorted by their end and relaxed from left to right.  An edge
   extends the encoding before it only if merging would really leave these two
   pieces next to each other; exactly one edge into every place does, and the
   last edge of a word leads back through its encoding.

Very long words, as in texts without blanks, are first cut between characters
that no piece holds side by side; merging never crosses such a place.

Characters without a piece become byte tokens.  Null and empty texts have no
tokens; rows without a ``doc_id`` are left out.  Decoding joins the pieces and bytes; it gives the text back, but for
U+2581, which the model uses for blanks.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
import zlib
from array import array
from collections import ChainMap
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.llm.corpus import mix, read_documents

BLANK = "▁"
#: Words remembered by a task, places for remembered pairs of pieces, and characters in one suffix array.
MEMORY, PAIRS, ARRAY = 500_000, 1 << 20, 1 << 17
#: Words of more characters are cut and not remembered, into parts of about ``PART`` characters.
LONG, PART = 256, 64
#: Parts that can't be cut and have more characters are merged step by step.
UNCUT = 1 << 13
#: Documents encoded and handed on at a time.
DOCUMENTS = 500
SEGMENT = re.compile(" +[^ ]*")


class PieceEncoder:
    """Encodes and decodes with the pieces of one model."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_proto=model)
        size = library.get_piece_size()
        if size >= 1 << 16:
            raise ValueError("piece ids must fit in 16 bits")
        names = [library.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i) or library.is_unused(i))]
        self.ids = {names[i]: i for i in plain}
        self.cost = {names[i]: -library.get_score(i) for i in plain}
        self.byte = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.text = [b"" if library.is_control(i) else names[i].replace(BLANK, " ").encode() for i in range(size)]
        for b, i in enumerate(self.byte):
            self.text[i] = bytes([b])
        #: Stands for a character without a piece.
        self.none = size
        self.names = names
        self.length = np.array([len(n) for n in names] + [1])
        self.plain = np.array(sorted(plain, key=names.__getitem__))
        longest = max(len(names[i]) for i in plain)
        self.letters = np.array([[*map(ord, names[i])] + [-1] * (longest - len(names[i])) for i in self.plain])
        self.beside = np.unique((self.letters[:, :-1] << 21 | self.letters[:, 1:])[self.letters[:, 1:] >= 0])
        self.words: dict[str, bytes] = {}
        self.pairs, self.apart = np.full(PAIRS, -1), np.zeros(PAIRS, bool)
        #: What lies at a piece's right and left edge while it is being merged, with the cost of the next merge there.
        self.edges: tuple[dict[int, list], dict[int, list]] = ({}, {})

    def merged(self, text: str) -> list[int]:
        """Pieces of a short text, found by merging."""
        return [self.ids.get(p, self.none) for p in self.merged_parts(text)]

    def merged_parts(self, text: str) -> list[str]:
        """Merge the best neighbours first, the leftmost if equal."""
        parts: list[str | None] = list(text)
        before, after = list(range(-1, len(text) - 1)), list(range(1, len(text) + 1))
        heap: list[tuple[float, int, str]] = []

        def offer(a: int) -> None:
            if a >= 0 and after[a] < len(parts):
                joined = parts[a] + parts[after[a]]
                if joined in self.cost:
                    heapq.heappush(heap, (self.cost[joined], a, joined))

        for i in range(len(parts)):
            offer(i)
        while heap:
            _, a, joined = heapq.heappop(heap)
            b = after[a]
            if parts[a] is None or b >= len(parts) or parts[a] + parts[b] != joined:
                continue
            parts[a], parts[b], after[a] = joined, None, after[b]
            if after[b] < len(parts):
                before[after[b]] = a
            offer(before[a])
            offer(a)
        return [p for p in parts if p is not None]

    def _edge(self, piece: int, left: bool) -> list[tuple[str, float]]:
        edges = self.edges[left]
        if piece not in edges:
            name, found = self.names[piece], []
            # The halves that a piece is merged from last are what merging gives when the piece itself is left out.
            while len(name) > 1:
                cost = self.cost.pop(name)
                halves = self.merged_parts(name)
                self.cost[name] = cost
                name = halves[0] if left else halves[-1]
                found.append((name, cost))
            edges[piece] = [*found[::-1], (self.names[piece], float("inf"))]
        return edges[piece]

    def _apart(self, a: int, b: int) -> bool:
        """Follow both edges of the border as they grow; a merge across it that comes first would join the pieces.

        Of equally good merges the leftmost comes first.
        """
        one, two, i, j = self._edge(a, False), self._edge(b, True), 0, 0
        while True:
            (x, next_x), (y, next_y) = one[i], two[j]
            across = self.cost.get(x + y)
            if across is not None and across < next_x and across <= next_y:
                return False
            if next_x == next_y == float("inf"):
                return True
            if next_x <= next_y:
                i += 1
            else:
                j += 1

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging the text of two pieces gives these two pieces."""
        keys = left.astype(np.int64) << 16 | right
        slots = (mix(keys.view(np.uint64)) >> np.uint64(20)).astype(np.int64) % PAIRS
        found, new = self.apart[slots], np.flatnonzero(self.pairs[slots] != keys)
        if len(new):
            unknown, first, again = np.unique(keys[new], return_index=True, return_inverse=True)
            known = [self.none in (k >> 16, k & 0xFFFF) or self._apart(k >> 16, k & 0xFFFF) for k in unknown.tolist()]
            found[new] = np.array(known)[again]
            # A pair takes the place of an older one with the same slot.
            last = dict(zip(slots[new[first]].tolist(), zip(unknown.tolist(), known)))
            places = np.array([*last])
            self.pairs[places], self.apart[places] = map(np.array, zip(*last.values()))
        return found

    def _occurrences(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and piece of every occurrence of every piece."""
        rank, width, longest = text, 1, self.letters.shape[1]
        while width < longest:
            then = np.concatenate([rank[width:], np.full(min(width, len(rank)), -1)])
            rank = np.unique((rank + 1) * (0x110000 + len(text)) + then + 1, return_inverse=True)[1]
            width *= 2
        order = np.argsort(rank, kind="stable")
        padded = np.append(text, np.full(longest, -1))
        low, high = np.zeros(len(self.plain), np.int64), np.full(len(self.plain), len(text))
        for depth in range(longest):
            open_ = np.flatnonzero((self.letters[:, depth] >= 0) & (low < high))
            letter = self.letters[open_, depth]
            limits = []
            for wanted in (letter, letter + 1):
                # First suffix in the piece's range whose next letter is not below the wanted one.
                a, b = low[open_], high[open_]
                while (a < b).any():
                    middle = (a + b) // 2
                    below = (a < b) & (padded[order[np.minimum(middle, len(text) - 1)] + depth] < wanted)
                    b = np.where(below, b, np.minimum(b, middle))
                    a = np.where(below, middle + 1, a)
                limits.append(a)
            low[open_], high[open_] = limits
        count = np.maximum(high - low, 0)
        inside = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return order[np.repeat(low, count) + inside], np.repeat(self.plain, count)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Token ids of words, each with the blank that leads it, or of parts of words."""
        joined = "".join(words)
        text = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        length = np.array([len(w) for w in words])
        begin = np.cumsum(length) - length
        start, piece = self._occurrences(text)
        bare = np.ones(len(text), bool)
        bare[start[self.length[piece] == 1]] = False
        start, piece = np.append(start, np.flatnonzero(bare)), np.append(piece, np.full(bare.sum(), self.none))
        end = start + self.length[piece]
        word = np.repeat(np.arange(len(words)), length)
        depth = end - begin[word[start]]
        order = np.argsort(depth, kind="stable")
        start, piece, end = start[order], piece[order], end[order]
        # The piece that ends at each place in the encoding of the word up to there.
        last = np.full(len(text) + 1, -1)
        first = np.zeros(len(text) + 1, bool)
        first[begin] = True
        steps = np.append(0, np.cumsum(np.bincount(depth)))
        ends = np.full(len(text) + 1, -1)
        for a, b in zip(steps, steps[1:]):
            if a < b:
                s, p = start[a:b], piece[a:b]
                fits = first[s].copy()
                inner = np.flatnonzero(~fits)
                if len(inner):
                    fits[inner] = self._stay_apart(last[s[inner]], p[inner])
                # A word's last place is the next one's first, so ends are kept one place before.
                ends[end[a:b][fits] - 1] = p[fits]
                last[end[a:b][fits]] = p[fits]
        out: list[bytes] = []
        ends, size = ends.tolist(), self.length.tolist()
        for a, n in zip(begin.tolist(), length.tolist()):
            at, tokens = a + n, []
            while at > a:
                token = ends[at - 1]
                at -= size[token]
                tokens += [token] if token != self.none else [self.byte[b] for b in joined[at].encode("utf-8", "replace")[::-1]]
            out.append(array("H", tokens[::-1]).tobytes())
        return out

    def _learn(self, words: set[str]) -> None:
        batch: list[str] = []
        for word in words:
            if word.startswith(" ") or not word:
                text = BLANK + word.replace(" ", BLANK)
                self.words[word] = np.array([*self._with_bytes(text)], np.uint16).tobytes()
                continue
            batch.append(word)
        self.words.update(zip(batch, self._encode_in_batches([BLANK + word for word in batch])))

    def _encode_in_batches(self, words: list[str]) -> Iterator[bytes]:
        """As ``_encode_words``, with a bounded number of characters in each suffix array."""
        batch: list[str] = []
        size = 0
        for word in words:
            batch.append(word)
            size += len(word)
            if size >= ARRAY:
                yield from self._encode_words(batch)
                batch, size = [], 0
        if batch:
            yield from self._encode_words(batch)

    def _encode_long(self, word: str) -> bytes:
        text = BLANK + word.replace(" ", BLANK)
        letters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        cuts = np.flatnonzero(~np.isin(letters[:-1] << 21 | letters[1:], self.beside)) + 1
        cuts = cuts[np.unique(cuts // PART, return_index=True)[1]].tolist()
        parts = [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)])]
        distinct = dict.fromkeys(parts)
        whole = [p for p in distinct if len(p) <= UNCUT]
        distinct.update(zip(whole, self._encode_in_batches(whole)))
        return b"".join(distinct[p] or np.array([*self._with_bytes(p)], np.uint16).tobytes() for p in parts)

    def _with_bytes(self, text: str):
        at = 0
        for token in self.merged(text):
            if token == self.none:
                yield from (self.byte[b] for b in text[at].encode("utf-8", "replace"))
            else:
                yield token
            at += int(self.length[token])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, 16 bits each."""
        out: list[bytes] = []
        for at in range(0, len(texts), DOCUMENTS):
            split = []
            for text in texts[at : at + DOCUMENTS]:
                text = text.replace(BLANK, " ")
                if "  " in text or text[:1] == " " or text[-1:] == " ":
                    split.append([s[1:] for s in SEGMENT.findall(" " + text)])
                else:
                    split.append(text.split(" ") if text else [])
            new = set().union(*split)
            unseen = new - self.words.keys()
            if unseen and len(self.words) > MEMORY:
                self.words.clear()
                unseen = new
            long = {word: self._encode_long(word) for word in unseen if len(word) > LONG}
            unseen.difference_update(long)
            self._learn(unseen)
            known = ChainMap(self.words, long).__getitem__ if long else self.words.__getitem__
            out += [b"".join(map(known, words)) for words in split]
        return out

    def decode(self, ids: bytes) -> str:
        """The text of 16-bit token ids."""
        return b"".join(map(self.text.__getitem__, np.frombuffer(ids, np.uint16).tolist()))[1:].decode("utf-8", "replace")


_encoders: dict[int, PieceEncoder] = {}


def piece_encoder(model: bytes) -> PieceEncoder:
    """One encoder per Python process and model."""
    key = zlib.crc32(model)
    if key not in _encoders:
        _encoders[key] = PieceEncoder(model)
    return _encoders[key]


def encode_documents(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """``doc_id, ids, decoded_sha256``: token ids, and the SHA-256 digest of the text decoded from them.

    ``model_file`` is a SentencePiece model, by default ``piece_bpe_32k.model``
    in ``$TOKENIZER_DIR``.
    """
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches) -> Iterator:
        import pandas as pd

        encoder = piece_encoder(shared.value)
        for batch in batches:
            for at in range(0, len(batch), DOCUMENTS):
                part = batch.iloc[at : at + DOCUMENTS]
                ids = encoder.encode([t or "" for t in part["text"]])
                digests = [hashlib.sha256(encoder.decode(i).encode()).hexdigest() for i in ids]
                arrays = [np.frombuffer(i, np.uint16).astype(np.int32) for i in ids]
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "ids": arrays, "decoded_sha256": digests})

    known = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return known.mapInPandas(encode, "doc_id long, ids array<int>, decoded_sha256 string")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, and the digest of the text that they decode to."""
    return encode_documents(read_documents(spark, folder))
