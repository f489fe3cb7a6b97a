"""Byte-level BPE by rank-synchronous merging of ragged numpy arrays.

A batch of texts is cut into pre-tokens, equal pre-tokens are merged once, and all of them advance
together: in each step every sequence applies its own lowest-ranked pair, wherever that pair
stands, until no sequence has a pair left.  What survives are the tokens.
"""

from __future__ import annotations

import json
import unicodedata
from functools import lru_cache

import numpy as np
import pandas as pd

from loanbook.llm.ragged import ranges, span_hashes, sums_per_row

_OTHER, _LETTER, _NUMBER, _SPACE, _NONE = 0, 1, 2, 3, 9
_WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_NO_PAIR = np.int32(2**31 - 1)
#: Pre-tokens whose tokens a worker remembers between batches.
REMEMBERED = 600_000


@lru_cache(maxsize=1)
def _character_classes() -> np.ndarray:
    kinds = {"L": _LETTER, "N": _NUMBER}
    classes = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], _OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    classes[_WHITE_SPACE] = _SPACE
    return classes


def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files of byte-level BPE."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class ByteBPE:
    """Encoder for a ``tokenizer.json`` with a byte-level BPE model and its usual split pattern."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        before, model = spec["pre_tokenizer"] or {}, spec["model"]
        if model["type"] != "BPE" or before.get("type") != "ByteLevel" or before["add_prefix_space"] or spec["normalizer"]:
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab = model["vocab"]
        self.byte_ids = np.zeros(256, np.int32)
        for symbol, byte in _byte_symbols().items():
            self.byte_ids[byte] = vocab[symbol]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self._keys, self._ranks = keys[order], order.astype(np.int32)
        self._merged = np.array([vocab[a + b] for a, b in pairs], np.int32)
        self.n_ids = max(*vocab.values(), *(t["id"] for t in spec["added_tokens"])) + 1
        self.special = {}
        for token in spec["added_tokens"]:
            if token["single_word"] or token["lstrip"] or token["rstrip"]:
                raise ValueError(f"{path}: added tokens that take in their surroundings are not supported")
            self.special[token["content"].encode()] = token["id"]
        # Remembered pre-tokens: sorted hashes, and where each one's tokens lie in the pool.
        self._known = np.zeros(0, np.uint64)
        self._at = self._length = np.zeros(0, np.int64)
        self._pool = np.zeros(0, np.int32)
        for content, token_id in self.special.items():
            raw = np.frombuffer(content, np.uint8)
            self._remember(span_hashes(raw, np.array([0]), np.array([len(raw)])), np.array([1]), np.array([token_id], np.int32))

    # -- pre-tokens ------------------------------------------------------------------------------

    def _special_spans(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int]]:
        spans, raw = [], None
        for content in self.special:
            if raw is None:
                raw = data.tobytes()
            at = raw.find(content)
            while at >= 0:
                row = np.searchsorted(offsets, at, "right")
                if at + len(content) <= offsets[row]:
                    spans.append((at, at + len(content)))
                    at += len(content) - 1
                at = raw.find(content, at + 1)
        return spans

    def pretoken_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """First byte of every pre-token; pre-tokens follow each other without gaps."""
        if not len(data):
            return np.zeros(0, np.int64)
        spans = self._special_spans(data, offsets)
        cuts = np.unique(np.concatenate([offsets[:-1], np.array(spans, np.int64).reshape(-1)]))
        cuts = cuts[cuts < len(data)]
        lead = None
        if data.max() < 0x80:
            code = data
        else:
            lead = np.flatnonzero((data & 0xC0) != 0x80)
            code = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
            cuts = np.searchsorted(lead, cuts)
        kind = _character_classes()[code]
        n = len(kind)
        previous = np.empty(n, np.uint8)
        previous[1:] = kind[:-1]
        previous[cuts] = _NONE
        after_blank = np.zeros(n, bool)
        after_blank[1:] = code[:-1] == 0x20
        after_blank[cuts] = False
        space = kind == _SPACE
        # A word, number or run of signs takes one blank before it; the last white character of a
        # longer run before such a token stands apart from the run.
        start = (kind != previous) & (space | ~after_blank)
        start[:-1] |= space[:-1] & (previous[:-1] == _SPACE) & ~space[1:] & (previous[1:] != _NONE)
        self._split_contractions(code, start, previous)
        at = np.flatnonzero(start)
        at = lead[at] if lead is not None else at
        for begin, end in spans:
            at = at[(at <= begin) | (at >= end)]
        return at

    @staticmethod
    def _split_contractions(code: np.ndarray, start: np.ndarray, previous: np.ndarray) -> None:
        """'s 't 'm 'd 're 've 'll are tokens of their own where an apostrophe begins a token."""
        marks = np.flatnonzero((code == ord("'")) & start)
        marks = marks[marks + 1 < len(code)]
        marks = marks[previous[marks + 1] != _NONE]
        first = code[marks + 1]
        short = marks[np.isin(first, [ord(c) for c in "stmd"])]
        pairs = marks[marks + 2 < len(code)]
        pairs = pairs[previous[pairs + 2] != _NONE]
        a, b = code[pairs + 1], code[pairs + 2]
        long = pairs[((a == ord("r")) & (b == ord("e"))) | ((a == ord("v")) & (b == ord("e"))) | ((a == ord("l")) & (b == ord("l")))]
        for found, length in ((short, 2), (long, 3)):
            start[found + 1] = False
            after = found + length
            start[after[after < len(code)]] = True

    # -- merging ---------------------------------------------------------------------------------

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._ranks[at], _NO_PAIR)

    def merge(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of each byte span, one span after the other, and their number per span."""
        ids = self.byte_ids[data[ranges(starts, lengths)]]
        owner = np.repeat(np.arange(len(starts)), lengths)
        rank = np.full(len(ids), _NO_PAIR, np.int32)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        rank[inner] = self._pair_ranks(ids[inner], ids[inner + 1])
        done_ids, done_owner = [], []
        while len(ids):
            first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            size = np.diff(np.append(first, len(ids)))
            lowest = np.repeat(np.minimum.reduceat(rank, first), size)
            open_ = lowest != _NO_PAIR
            if not open_.all():
                done_ids.append(ids[~open_])
                done_owner.append(owner[~open_])
                ids, owner, rank, lowest = ids[open_], owner[open_], rank[open_], lowest[open_]
                if not len(ids):
                    break
            hit = np.flatnonzero(rank == lowest)
            # In a run such as "aaaa" the pair overlaps itself: take every other one from the left.
            run = np.concatenate([[True], (np.diff(hit) != 1) | (owner[hit[1:]] != owner[hit[:-1]])])
            place = np.arange(len(hit))
            hit = hit[(place - np.maximum.accumulate(np.where(run, place, 0))) % 2 == 0]
            ids[hit] = self._merged[rank[hit]]
            rank[hit] = rank[hit + 1]
            keep = np.ones(len(ids), bool)
            keep[hit + 1] = False
            moved = hit - np.arange(len(hit))
            ids, owner, rank = ids[keep], owner[keep], rank[keep]
            near = np.zeros(len(ids) + 1, bool)
            near[moved] = near[moved - 1] = True  # -1 falls on the spare last place
            changed = np.flatnonzero(near[: len(ids) - 1])
            same = owner[changed] == owner[changed + 1]
            rank[changed[~same]] = _NO_PAIR
            changed = changed[same]
            rank[changed] = self._pair_ranks(ids[changed], ids[changed + 1])
        if not done_ids:
            return np.zeros(0, np.int32), np.zeros(len(starts), np.int64)
        ids, owner = np.concatenate(done_ids), np.concatenate(done_owner)
        return ids[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(starts))

    def _remember(self, hashes: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> None:
        at = np.cumsum(lengths) - lengths + len(self._pool)
        known = np.concatenate([self._known, hashes])
        order = np.argsort(known, kind="stable")
        self._known = known[order]
        self._at = np.concatenate([self._at, at])[order]
        self._length = np.concatenate([self._length, lengths])[order]
        self._pool = np.concatenate([self._pool, ids])

    def _tokens(self, data: np.ndarray, offsets: np.ndarray):
        """Per pre-token its distinct form; per distinct form where its tokens lie in a pool."""
        starts = self.pretoken_starts(data, offsets)
        ends = np.append(starts[1:], len(data)) if len(starts) else starts
        form, hashes = pd.factorize(span_hashes(data, starts, ends))
        at = np.minimum(np.searchsorted(self._known, hashes), len(self._known) - 1)
        new = np.flatnonzero(self._known[at] != hashes) if len(self._known) else np.arange(len(hashes))
        where, length, pool = self._at[at], self._length[at], self._pool
        if len(new):
            sample = np.zeros(len(hashes), np.int64)
            sample[form] = np.arange(len(form))
            example = sample[new]
            ids, count = self.merge(data, starts[example], (ends - starts)[example])
            where[new], length[new] = np.cumsum(count) - count + len(pool), count
            pool = np.concatenate([pool, ids])
            if len(self._known) + len(new) <= REMEMBERED:
                self._remember(hashes[new], count, ids)
        return np.searchsorted(starts, offsets), form, where, length, pool

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Number of tokens of each text."""
        if not len(data):
            return np.zeros(len(offsets) - 1, np.int64)
        rows, form, _, length, _ = self._tokens(data, offsets)
        return sums_per_row(length[form], rows)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one array, and the number per text."""
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets) - 1, np.int64)
        rows, form, where, length, pool = self._tokens(data, offsets)
        size = length[form]
        return pool[ranges(where[form], size)], sums_per_row(size, rows)


@lru_cache(maxsize=2)
def load(path: str) -> ByteBPE:
    """The encoder for a file, built once per Python worker."""
    return ByteBPE(path)
