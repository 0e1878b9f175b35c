"""Byte-level BPE encoding and decoding by batched merge rounds.

A batch of texts is cut into words, each distinct word is encoded once, and all
words are merged together: their symbols lie in one flat array, and every round
finds the lowest-ranked neighbouring pair of each word by binary search over the
sorted pair keys of the tokenizer file and merges it.
"""

from __future__ import annotations

import functools
import json
import re

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tipoff.llm.texts import map_texts, row_positions, row_starts

OTHER, LETTER, NUMBER, SPACE, EDGE = range(5)
NO_RANK = np.iinfo(np.int64).max


@functools.cache
def character_classes() -> np.ndarray:
    """The class of every code point that the word rule tells apart."""
    everything = "".join(map(chr, range(0x110000)))
    classes = np.zeros(0x110000, dtype=np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for run in regex.finditer(pattern, everything):
            classes[run.start():run.end()] = kind
    return classes


def byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in byte order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return [chr(b) if b in printable else chr(256 + others.index(b)) for b in range(256)]


def word_starts(codes: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Flags of the code points that begin a word; ``edges`` are the separators between texts.

    A word is a run of letters, of digits or of other visible characters with
    one space before it if there is one, an English contraction ('s 't 're 've
    'm 'll 'd), or white space that no word takes.
    """
    kind = character_classes()[codes]
    kind[edges] = EDGE
    starts = np.ones(len(codes), dtype=bool)
    starts[1:] = kind[1:] != kind[:-1]
    after = np.append(kind[1:], EDGE)
    last_space = np.flatnonzero((kind == SPACE) & (after != SPACE) & (after != EDGE))
    starts[last_space] = True
    starts[last_space + 1] = codes[last_space] != ord(" ")

    quotes = np.flatnonzero((codes == ord("'")) & starts)
    quotes = quotes[kind[quotes] != EDGE]
    ahead = np.concatenate([codes, [0, 0]])
    first, second = ahead[quotes + 1], ahead[quotes + 2]
    one = np.isin(first, [ord(c) for c in "stmd"])
    two = np.zeros(len(quotes), dtype=bool)
    for a, b in ("re", "ve", "ll"):
        two |= (first == ord(a)) & (second == ord(b))
    for found, length in ((quotes[one], 2), (quotes[two], 3)):
        starts[found + 1] = False
        starts[found + length] = True
    return starts


class BytePairCodec:
    """Encodes and decodes as the ``tokenizers`` library does with a byte-level BPE file.

    Added tokens inside a text become their own ids, and no begin or end token
    is added.  Truncation and padding settings are ignored.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model, before = spec["model"], spec["pre_tokenizer"] or {}
        if (model["type"], before.get("type"), spec["normalizer"]) != ("BPE", "ByteLevel", None) or before["add_prefix_space"]:
            raise ValueError("only byte-level BPE files without normalizer and prefix space are supported")
        vocabulary = dict(model["vocab"])
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        pieces = {**vocabulary, **self.added}
        self.size = max(pieces.values()) + 1
        characters = byte_characters()
        self.byte_ids = np.array([vocabulary[c] for c in characters], dtype=np.int64)

        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        left, right, merged = (np.array([vocabulary[p] for p in part], dtype=np.int64) for part in (
            [m[0] for m in merges], [m[1] for m in merges], [m[0] + m[1] for m in merges]))
        keys = left * self.size + right
        order = np.argsort(keys, kind="stable")
        self.pair_keys, self.pair_ranks, self.pair_merged = keys[order], order, merged[order]

        to_byte = {c: b for b, c in enumerate(characters)}
        content = [b""] * self.size
        for piece, number in pieces.items():
            content[number] = bytes(to_byte[c] for c in piece) if all(c in to_byte for c in piece) else piece.encode()
        self.piece_lengths = np.array([len(x) for x in content], dtype=np.int64)
        self.piece_starts = row_starts(self.piece_lengths)[:-1]
        self.piece_bytes = np.frombuffer(b"".join(content), dtype=np.uint8)
        self.split_added = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None

    def merge(self, symbols: np.ndarray, words: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words end to end, and their count per word."""
        finished = []
        while len(symbols):
            same = np.append(words[1:] == words[:-1], False)
            keys = symbols * self.size + np.append(symbols[1:], 0)
            at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
            ranks = np.where(same & (self.pair_keys[at] == keys), self.pair_ranks[at], NO_RANK)
            heads = np.flatnonzero(np.append(True, ~same[:-1]))
            lowest = np.repeat(np.minimum.reduceat(ranks, heads), np.diff(np.append(heads, len(symbols))))
            done = lowest == NO_RANK
            finished.append((words[done], symbols[done]))
            chosen = np.flatnonzero((ranks == lowest) & ~done)
            # Of overlapping equal pairs (a a a) every other one merges, from the left.
            run_heads = np.append(True, np.diff(chosen) != 1) if len(chosen) else np.zeros(0, dtype=bool)
            offsets = chosen - chosen[run_heads][np.cumsum(run_heads) - 1]
            chosen = chosen[offsets % 2 == 0]
            symbols[chosen] = self.pair_merged[at[chosen]]
            left = ~done
            left[chosen + 1] = False
            symbols, words = symbols[left], words[left]
        words = np.concatenate([w for w, _ in finished]) if finished else np.zeros(0, dtype=np.int64)
        symbols = np.concatenate([s for _, s in finished]) if finished else words
        return symbols[np.argsort(words, kind="stable")], np.bincount(words, minlength=n_words)

    def encode_plain(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of texts without added tokens, end to end, and their count per text."""
        joined = "\n".join(texts) + "\n"
        codes = np.frombuffer(joined.encode("utf-32-le"), dtype="<u4")
        edges = row_starts(np.array([len(t) + 1 for t in texts]))[1:] - 1
        heads = np.flatnonzero(word_starts(codes, edges))
        raw = np.frombuffer(joined.encode() + bytes(8), dtype=np.uint8)
        widths = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
        at = row_starts(widths)
        begins, ends = at[heads], at[np.append(heads[1:], len(codes))]
        text_of = np.searchsorted(edges, heads)
        real = heads != edges[text_of]
        begins, lengths, text_of = begins[real], (ends - begins)[real], text_of[real]

        # Distinct words: up to seven bytes by value in one integer, longer ones by their bytes.
        word_of = np.empty(len(begins), dtype=np.int64)
        short = lengths <= 7
        eight = np.ndarray((len(raw) - 7,), dtype="<u8", buffer=raw, strides=(1,))
        size = lengths[short].astype(np.uint64)
        packed = eight[begins[short]] & ((np.uint64(1) << (size * np.uint64(8))) - np.uint64(1)) | size << np.uint64(56)
        _, first, word_of[short] = np.unique(packed, return_index=True, return_inverse=True)
        sources = begins[short][first]
        source_lengths = lengths[short][first]
        data, seen, extra = joined.encode(), {}, []
        numbers = []
        for b, n in zip(begins[~short].tolist(), lengths[~short].tolist()):
            number = seen.setdefault(data[b:b + n], len(seen))
            if number == len(extra):
                extra.append((b, n))
            numbers.append(number + len(sources))
        word_of[~short] = numbers
        if extra:
            sources, source_lengths = np.concatenate([[sources, source_lengths], np.array(extra).T], axis=1)

        symbols = self.byte_ids[raw[row_positions(sources, source_lengths)]]
        ids, counts = self.merge(symbols, np.repeat(np.arange(len(sources)), source_lengths), len(sources))
        per_word = counts[word_of]
        flat = ids[row_positions(row_starts(counts)[:-1][word_of], per_word)]
        return flat, np.bincount(text_of, weights=per_word, minlength=len(texts)).astype(np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts end to end as unsigned 32-bit integers, and their count per text."""
        parts = [self.split_added.split(t) if self.split_added else [t] for t in texts]
        pieces = [p for part in parts for p in part]
        is_added = np.array([i % 2 == 1 for part in parts for i in range(len(part))], dtype=bool)
        flat, counts = self.encode_plain(["" if a else p for p, a in zip(pieces, is_added)])
        if is_added.any():
            special = np.flatnonzero(is_added)
            flat = np.insert(flat, row_starts(counts)[special], [self.added[pieces[i]] for i in special])
            counts[special] = 1
        text_of = np.repeat(np.arange(len(texts)), [len(part) for part in parts])
        return flat.astype("<u4"), np.bincount(text_of, weights=counts, minlength=len(texts)).astype(np.int64)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The text of each row of ids; bytes that are no UTF-8 become U+FFFD."""
        lengths = self.piece_lengths[ids]
        data = self.piece_bytes[row_positions(self.piece_starts[ids], lengths)].tobytes()
        ends = row_starts(lengths)[row_starts(counts)].tolist()
        return [data[a:b].decode("utf-8", errors="replace") for a, b in zip(ends, ends[1:])]


def rows_of_ids(flat: np.ndarray, counts: np.ndarray) -> list[bytes]:
    data, ends = flat.tobytes(), (4 * row_starts(counts)).tolist()
    return [data[a:b] for a, b in zip(ends, ends[1:])]


def encode_texts(docs: DataFrame, tokenizer_json: str, text: str = "text") -> DataFrame:
    """Replace ``text`` by ``n_tokens``, ``token_ids`` and ``decoded``.

    ``token_ids`` holds little-endian unsigned 32-bit ids and ``decoded`` the
    text that they decode to.  A null text counts as empty: no ids and an empty
    ``decoded``.  Other columns pass through.  No shuffle takes place.
    """
    source = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def make():
        codec = BytePairCodec(source.value)

        def run(texts: list) -> list:
            flat, counts = codec.encode([t or "" for t in texts])
            return [counts, rows_of_ids(flat, counts), codec.decode(flat, counts)]

        return run

    return map_texts(docs, text, make, [
        T.StructField("n_tokens", T.LongType()), T.StructField("token_ids", T.BinaryType()), T.StructField("decoded", T.StringType())], limit=4 << 20)
