"""Benchmark passages in documents, found by shared q-grams and checked by alignment."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

#: Bytes of a q-gram, which is read as one 64-bit number.
Q = 8
#: Bytes of benchmark text indexed at once; a larger benchmark is searched in several such blocks.
INDEX_BYTES = 8_000_000
FILTER_BITS = 22
#: Words that make a passage, however short they are, down to ``SHORTEST`` bytes.
WORDS = 13
SHORTEST = 40
#: Bytes between the starts of windows in text without spaces.
STRIDE = 16
#: Shared q-grams of a text and the benchmark that are held at once.
POSTINGS = 1 << 21
PUNCTUATION = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
_BYTES = bytes(32 if chr(c) in PUNCTUATION else c for c in range(256))
RUN = re.compile(f"[^{re.escape(PUNCTUATION)}]+")


def plain(text: str | None) -> bytes:
    """Lower-case words of a text with one space between them; ASCII punctuation and controls separate words."""
    return b" ".join((text or "").lower().encode("utf-8", "replace").translate(_BYTES).split())


def grams(text: bytes) -> np.ndarray:
    """The q-gram that starts at each byte."""
    count = len(text) - Q + 1
    out = np.empty(max(count, 0), np.uint64)
    for shift in range(min(Q, max(count, 0))):
        some = np.frombuffer(text, np.uint64, (len(text) - shift) // Q, shift)
        out[shift::Q] = some
    return out


def edits(passage: bytes, region: bytes, budget: int) -> tuple[int, int] | None:
    """Fewest edits that turn ``passage`` into some part of ``region``, and where that part ends.

    None if it takes more than ``budget``. Both ends of the region are free.
    """
    if (at := region.find(passage)) >= 0:
        return 0, at + len(passage)
    # one column of the alignment table at a time, as the bits of its steps up and down
    places: dict[int, int] = {}
    for i, char in enumerate(passage):
        places[char] = places.get(char, 0) | 1 << i
    size = len(passage)
    full, last = (1 << size) - 1, 1 << size >> 1
    up, down, cost = full, 0, size
    least, end = size, 0
    for j, char in enumerate(region, 1):
        same = places.get(char, 0)
        across = (((same & up) + up) ^ up) | same
        more, fewer = down | (full & ~(across | up)), up & across
        cost += bool(more & last) - bool(fewer & last)
        more, fewer, same = more << 1 & full, fewer << 1 & full, same | down
        up, down = fewer | (full & ~(same | more)), more & same
        if cost < least:
            least, end = cost, j
    return (least, end) if least <= budget else None


def _hash(keys: np.ndarray) -> np.ndarray:
    return (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FILTER_BITS)


@dataclass
class Passages:
    """Overlapping windows of the benchmark items, and one index of the items' q-grams that all windows share."""

    items: list[int]
    texts: list[bytes]
    windows: list[np.ndarray]
    budgets: list[np.ndarray]
    least: np.ndarray
    reach: int
    widest: int
    keys: np.ndarray
    item: np.ndarray
    offset: np.ndarray
    filter: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple[int, str]], length: int, error: float) -> Passages:
        """Cut items into windows that start at each word and every ``STRIDE`` bytes.

        A window ends after ``length`` bytes, or after ``WORDS`` words if they
        are shorter. A second one of one and a half times ``length`` allows
        more edits close together. A window with ``e`` allowed edits keeps at
        least its number of q-grams less ``Q * e`` of them, which is the count
        a region must reach.
        """
        shortest = min(length, SHORTEST)
        items, texts, windows, budgets, least = [], [], [], [], []
        for item, text in rows:
            whole = plain(text)
            if len(whole) < max(shortest, Q):
                continue
            words = np.flatnonzero(np.frombuffer(b" " + whole, np.uint8) == 32)
            starts = np.union1d(words, np.arange(0, len(whole), STRIDE))
            # the last words of an item have no others after them, so only their bytes count
            after = np.concatenate((words[1:] - 1, [len(whole)], np.full(WORDS, len(whole) + length)))
            spoken = after[np.searchsorted(words, starts) + WORDS - 1] - starts
            cuts = set()
            for size, sizes in ((length, np.clip(spoken, shortest, length)), (length * 3 // 2, length * 3 // 2)):
                cuts |= {(max(len(whole) - size, 0), len(whole)), *zip(starts.tolist(), (starts + sizes).tolist())}
            cut = np.array(sorted(c for c in cuts if c[1] <= len(whole)), np.int64)
            sizes = cut[:, 1] - cut[:, 0]
            items.append(item)
            texts.append(whole)
            windows.append(cut)
            budgets.append(np.minimum((sizes * error).astype(np.int64), (sizes - Q) // Q))
            least.append(int(np.maximum(sizes - Q + 1 - Q * budgets[-1], 1).min()))
        each = [grams(t) for t in texts]
        keys = np.concatenate([*each, np.empty(0, np.uint64)])
        order = np.argsort(keys, kind="stable")
        known = np.zeros(1 << FILTER_BITS, bool)
        known[_hash(keys)] = True
        source = np.repeat(np.arange(len(texts)), [len(g) for g in each])
        offset = np.concatenate([*(np.arange(len(g)) for g in each), np.empty(0, np.int64)])
        widest = max((int(b.max()) for b in budgets), default=0)
        reach = max((int((w[:, 1] - w[:, 0]).max()) for w in windows), default=0) + widest
        return cls(items, texts, windows, budgets, np.array(least, np.int64), reach, widest, keys[order], source[order], offset[order], known)

    def search(self, text: bytes) -> list[tuple[int, int, int, int, int]]:
        """Matched windows of a plain text: number of the item, window, start, end and edits."""
        if not self.texts or len(text) < Q:
            return []
        found = grams(text)
        at = np.flatnonzero(self.filter[_hash(found)])
        # only where enough known q-grams lie within the reach of one window
        need = int(self.least.min())
        if len(at) < need:
            return []
        close = np.flatnonzero(at[need - 1 :] - at[: len(at) - need + 1] <= self.reach)
        if not len(close):
            return []
        dense = np.zeros(len(at) + 1, np.int64)
        np.add.at(dense, close, 1)
        np.add.at(dense, close + need, -1)
        at = at[np.cumsum(dense[:-1]) > 0]
        low, high = np.searchsorted(self.keys, found[at], "left"), np.searchsorted(self.keys, found[at], "right")
        upto = np.cumsum(high - low)
        out, start = [], 0
        # a repetitive text shares each q-gram with many places, so it is read in parts that overlap by more than a window
        while start < len(at):
            stop = int(np.searchsorted(upto, (upto[start - 1] if start else 0) + POSTINGS, "right"))
            stop = max(stop, int(np.searchsorted(at, at[start] + 4 * self.reach)))
            out += self._matches(text, at[start:stop], low[start:stop], high[start:stop])
            start = int(np.searchsorted(at, at[stop] - 2 * self.reach)) if stop < len(at) else stop
        return out

    def _matches(self, text: bytes, at: np.ndarray, low: np.ndarray, high: np.ndarray) -> list[tuple[int, int, int, int, int]]:
        """Matched windows near the places ``at``, whose q-grams have the index entries from ``low`` to ``high``."""
        many = high - low
        posting = np.repeat(low - np.concatenate(([0], np.cumsum(many)[:-1])), many) + np.arange(many.sum())
        item, offset = self.item[posting], self.offset[posting]
        # bands of twice the edit budget, each overlapping the next by half
        width = self.widest + 1
        cell = (np.repeat(at, many) - offset) // width
        order = np.lexsort((cell, item))
        item, cell, offset = item[order], cell[order], offset[order]
        heads = np.flatnonzero(np.append(True, (item[1:] != item[:-1]) | (cell[1:] != cell[:-1])) if len(item) else [])
        tails = np.append(heads[1:], len(item))
        i_of, c_of = item[heads], cell[heads]
        joined = np.append((i_of[1:] == i_of[:-1]) & (c_of[1:] == c_of[:-1] + 1), False)[: len(heads)]
        tails = np.where(joined, np.append(tails[1:], 0)[: len(heads)], tails)
        likely = np.flatnonzero(tails - heads >= self.least[i_of])
        found: dict[tuple[int, int], tuple | None] = {}
        # a window found without edits needn't be searched for between its first and its last place
        for places in (likely, likely[::-1]):
            exact: dict[int, set[int]] = {}
            for n in places.tolist():
                i, c = int(i_of[n]), int(c_of[n])
                known = exact.setdefault(i, set())
                if len(known) == len(self.windows[i]):
                    continue
                shared, cut, budgets = np.sort(offset[heads[n] : tails[n]]), self.windows[i], self.budgets[i]
                inside = np.searchsorted(shared, cut[:, 1] - Q, "right") - np.searchsorted(shared, cut[:, 0], "left")
                for w in np.flatnonzero(inside >= np.maximum(cut[:, 1] - cut[:, 0] - Q + 1 - Q * budgets, 1)).tolist():
                    if w in known:
                        continue
                    if (n, w) not in found:
                        (a, b), budget = cut[w].tolist(), int(budgets[w])
                        start = max(c * width + a - budget, 0)
                        match = edits(self.texts[i][a:b], text[start : max(start, (c + 2) * width + b + budget)], budget)
                        found[n, w] = match and (i, w, max(start + match[1] - (b - a), 0), start + match[1], match[0])
                    if found[n, w] and not found[n, w][4]:
                        known.add(w)
        return [f for f in found.values() if f]


def _spans(text: str, whole: bytes, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Character spans in the text as given, for byte spans of its plain form, grown to whole words."""
    words = [m.span() for m in RUN.finditer(text)]
    return [(words[whole.count(b" ", 0, i)][0], words[min(whole.count(b" ", 0, max(j - 1, i)), len(words) - 1)][1]) for i, j in spans]


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, length: int = 64, error: float = 1 / 16) -> DataFrame:
    """Find passages of benchmark items in documents, allowing some edits.

    Returns one row for each document and item that share a passage:
    ``doc_id``, ``item_id``, ``start`` and ``end`` (characters of the text, from
    its first to its last matched passage), ``passages`` (matched windows) and
    ``edits`` (of the best one).

    Letter case and ASCII punctuation don't count. Items are cut into windows of
    ``length`` bytes or 13 words, whichever is shorter, that start at each word
    and every 16 bytes. So any 13 words of an item are found, from 40 bytes on,
    and any ``length + 15`` bytes, also in scripts without spaces. A window
    matches a region with at most ``error`` edits a byte: the region must share
    enough q-grams with it on neighbouring diagonals, and an alignment confirms
    it. Windows of one and a half times ``length`` find passages whose edits
    are close together. Items of under 40 bytes are too short to tell from
    ordinary phrases and match nothing, as do null and empty texts. The
    benchmark is the query set: it is read in blocks of bounded size, each
    searched in all documents.
    """
    blocks: list[list[tuple[int, str]]] = [[]]
    size = 0
    for row in benchmark.where("text is not null").select("item_id", "text").distinct().toLocalIterator():
        if size > INDEX_BYTES:
            blocks.append([])
            size = 0
        blocks[-1].append((row["item_id"], row["text"]))
        size += len(row["text"])

    def searched(rows: list[tuple[int, str]]) -> DataFrame:
        passages = docs.sparkSession.sparkContext.broadcast(vars(Passages.of(sorted(rows, key=str), length, error)))

        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            index = Passages(**passages.value)
            for batch in batches:
                out = []
                for doc, text in zip(batch["doc_id"], batch["text"]):
                    whole = plain(text)
                    by_item: dict = {}
                    for i, w, start, end, cost in index.search(whole):
                        by_item.setdefault(index.items[i], []).append((start, end, cost, (i, w)))
                    for item, found in by_item.items():
                        span = min(f[0] for f in found), max(f[1] for f in found)
                        (start, end), = _spans(text, whole, [span])
                        out.append((doc, item, start, end, len({f[3] for f in found}), min(f[2] for f in found)))
                if out:
                    yield pd.DataFrame(out, columns=["doc_id", "item_id", "start", "end", "passages", "edits"])

        return docs.select("doc_id", "text").where("text is not null").mapInPandas(
            search, "doc_id long, item_id long, start int, end int, passages int, edits int"
        )

    found = searched(blocks[0])
    for rows in blocks[1:]:
        found = found.unionByName(searched(rows))
    return found
