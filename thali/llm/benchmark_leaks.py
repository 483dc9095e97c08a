"""Finding benchmark items inside training texts with suffix arrays.

Training texts are taken in shards of bounded size. A shard's suffix array
lists its word positions by the words that follow, so a binary search finds
every place that continues as a benchmark item does, and for how many words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thali.llm.shared import shared_table

WINDOW = 10
# Benchmarks are searched in blocks of this much text, so that tasks never hold a large one whole.
BLOCK_BYTES = 1 << 24
SHARD_BYTES = 1 << 22
_MOST_PLACES = 1 << 21
# Digits, letters and all that isn't ASCII make words; A-Z are lowered.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
_BORDER = b"|"

Item = tuple[str, bytes]


def plain_words(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text: runs of digits, letters (A-Z lowered) and characters beyond ASCII."""
    return text.translate(_PLAIN).split()


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``starts`` and hold ``sizes`` numbers, one after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class ItemSuffixes:
    """Every suffix of the items that is long enough to hold a window.

    Words are numbered from 1; 0 stands for a word that no item has and for the
    end of a text. An item shorter than a window is one window of its own length.
    """

    def __init__(self, items: list[Item], window: int = WINDOW):
        self.names = sorted({name for name, _ in items})
        number = {name: k for k, name in enumerate(self.names)}
        texts = [(number[name], ws) for name, text in items if (ws := plain_words(text))]
        self.numbers = {w: k for k, w in enumerate(sorted({w for _, ws in texts for w in ws}), 1)}
        self.bits = max(1, len(self.numbers).bit_length())
        lengths = np.array([len(ws) for _, ws in texts], dtype=np.int64)
        self.longest = int(lengths.max(initial=0))
        windows = np.minimum(lengths, window)
        starts = np.cumsum(lengths + 1) - lengths - 1
        counts = lengths - windows + 1
        self.words = np.zeros(int((lengths + 1).sum()) + self.longest + 64, dtype=np.int64)
        self.words[_spread(starts, lengths)] = [self.numbers[w] for _, ws in texts for w in ws]
        self.numbers[_BORDER] = -1
        self.at = _spread(starts, counts)
        self.first_word = self.at - np.repeat(starts, counts)
        self.window = np.repeat(windows, counts)
        self.item = np.repeat(np.array([k for k, _ in texts], dtype=np.int64), counts)


class Shard:
    """The suffix array of some texts, as far as they share words with the items."""

    def __init__(self, texts: list[bytes], suffixes: ItemSuffixes):
        self.suffixes = suffixes
        words = (b" " + _BORDER + b" ").join([*(t.translate(_PLAIN) for t in texts), b""]).split()
        ids = np.fromiter(map(suffixes.numbers.get, words, repeat(0)), dtype=np.int64, count=len(words))
        self.ends = np.flatnonzero(ids < 0)
        self.n_words = np.diff(self.ends, prepend=-1) - 1
        self.bits, self.step = suffixes.bits, 62 // suffixes.bits
        self.ids = np.zeros(len(ids) + suffixes.longest + self.step, dtype=np.int64)
        np.maximum(ids, 0, out=self.ids[:len(ids)])
        self._sort()

    def _sort(self) -> None:
        """Order the places of known words by what follows up to the next unknown word, as far as the longest item reaches.

        Places are sorted by their first few words at once; those still equal are sorted by the rank
        of what comes after, which doubles the words compared each time.
        """
        key = self._keys(self.ids)
        places = np.flatnonzero(self.ids[:len(key)])
        places = places[np.argsort(key[places])]
        self.first_keys = sorted_keys = key[places]
        new = np.append(True, sorted_keys[1:] != sorted_keys[:-1])[:len(places)]
        rank = np.zeros(len(self.ids) + 1, dtype=np.int64)
        rank[places] = np.maximum.accumulate(np.where(new, np.arange(1, len(places) + 1), 0))
        depth = self.step
        while depth < self.suffixes.longest:
            tied = np.flatnonzero(~new | ~np.append(new[1:], True)[:len(new)])
            if not len(tied):
                break
            at = places[tied]
            after = rank[np.minimum(at + depth, len(self.ids))]
            order = np.lexsort((after, rank[at]))
            at, after, group = at[order], after[order], rank[at[order]]
            places[tied] = at
            new[tied] = np.append(True, (group[1:] != group[:-1]) | (after[1:] != after[:-1]))
            rank[at] = np.maximum.accumulate(np.where(new[tied], tied + 1, 0))
            depth *= 2
        self.places = places

    def _keys(self, ids: np.ndarray) -> np.ndarray:
        """The first ``step`` words from every place as one number."""
        n = max(0, len(ids) - self.step + 1)
        key = ids[:n].copy()
        for k in range(1, self.step):
            key <<= self.bits
            key |= ids[k:k + n]
        return key

    def _bound(self, low: np.ndarray, high: np.ndarray, depth: int, word: np.ndarray, after: bool) -> np.ndarray:
        """Binary search, in each range of the array, for the first place whose word at ``depth`` is ``word`` or above, or above it."""
        low, high = low.copy(), high.copy()
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            found = self.ids[self.places[middle] + depth]
            less = found <= word[open_] if after else found < word[open_]
            low[open_[less]] = middle[less] + 1
            high[open_[~less]] = middle[~less]
        return low

    def matches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ranges of the suffix array with the item suffix that matches there, and over how many words at most.

        Every place that holds a suffix's window is in one range of that suffix.
        """
        own = self.suffixes
        first = np.minimum(own.window, self.step)
        # Words after the first few of a short window may be any.
        free = (np.int64(1) << (self.bits * (self.step - first))) - 1
        key = self._keys(own.words)[own.at]
        low = np.searchsorted(self.first_keys, key & ~free)
        high = np.searchsorted(self.first_keys, key | free, side="right")
        suffix = np.flatnonzero(low < high)
        low, high = low[suffix], high[suffix]
        found = [np.zeros((4, 0), dtype=np.int64)]
        for depth in range(int(first.min(initial=1)), own.longest + 1):
            waiting = first[suffix] > depth
            word = own.words[own.at[suffix] + depth]
            # An item's end closes its ranges: no place has a word below 1 between the bounds.
            start = np.where(waiting, low, self._bound(low, high, depth, word, after=False))
            end = np.where(waiting, high, self._bound(start, high, depth, word, after=True))
            ended = word == 0
            end = np.where(ended & ~waiting, start, end)
            whole = ~waiting & (own.window[suffix] <= depth)
            for a, b in ((low, start), (end, high)):
                left = whole & (a < b)
                found.append(np.stack([suffix[left], a[left], b[left], np.full(left.sum(), depth)]))
            going = start < end
            suffix, low, high = suffix[going], start[going], end[going]
            if not len(suffix):
                break
        return tuple(np.concatenate(found, axis=1))

    def search(self) -> list[dict]:
        """For each text: its words, the stretches of words that windows cover, the items found, and the longest match."""
        own = self.suffixes
        suffix, low, high, length = self.matches()
        sizes = high - low
        cover = np.zeros(len(self.ids) + 1, dtype=np.int64)
        pairs, best = [np.zeros(0, dtype=np.int64)], [np.zeros((5, 0), dtype=np.int64)]
        # Ranges are opened some at a time: one passage may be in very many places.
        part = np.cumsum(sizes) // _MOST_PLACES
        for number in np.unique(part):
            chosen = part == number
            q = np.repeat(suffix[chosen], sizes[chosen])
            at = self.places[_spread(low[chosen], sizes[chosen])]
            words = np.repeat(length[chosen], sizes[chosen])
            np.add.at(cover, at, 1)
            np.add.at(cover, at + own.window[q], -1)
            doc = np.searchsorted(self.ends, at)
            pairs.append(np.unique(doc * len(own.names) + own.item[q]))
            rows = np.stack([doc, -words, at - self.ends[doc] + self.n_words[doc], own.item[q], own.first_word[q]])
            best.append(rows[:, _firsts(rows)])
        hit = np.append(0, (np.cumsum(cover) > 0).astype(np.int8))
        starts, ends = np.flatnonzero(np.diff(hit) > 0), np.flatnonzero(np.diff(np.append(hit, 0)) < 0)
        base = self.ends - self.n_words
        docs = [{"n_words": int(n), "spans": [], "items": [], "longest": None} for n in self.n_words]
        for doc, a, b in zip(np.searchsorted(self.ends, starts).tolist(), starts.tolist(), ends.tolist()):
            docs[doc]["spans"].append({"first_word": a - int(base[doc]), "end_word": b - int(base[doc])})
        for pair in np.unique(np.concatenate(pairs)).tolist():
            docs[pair // len(own.names)]["items"].append(own.names[pair % len(own.names)])
        best = np.concatenate(best, axis=1)
        for doc, words, word, item, item_word in best[:, _firsts(best)].T.tolist():
            docs[doc]["longest"] = {"n_words": -words, "first_word": word, "item_id": own.names[item], "item_word": item_word}
        return docs


def _firsts(rows: np.ndarray) -> np.ndarray:
    """The column that sorts first for each value of the first row."""
    order = np.lexsort(rows[::-1])
    return order[np.append(True, np.diff(rows[0][order]) > 0)[:len(order)]]


def _shards(texts: pa.Array) -> Iterator[list[bytes]]:
    """Whole texts in shards of about SHARD_BYTES; a missing text counts as empty."""
    shard, size = [], 0
    for text in texts:
        shard.append(text.as_py() or b"")
        size += len(shard[-1])
        if size >= SHARD_BYTES:
            yield shard
            shard, size = [], 0
    if shard:
        yield shard


def _item_blocks(benchmark: DataFrame) -> Iterator[list[Item]]:
    """The items in blocks of bounded size, at least one block; texts without words are in none."""
    rows = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), F.col("text").cast("string").cast("binary"))
    block, size = [], 0
    for name, text in rows.where("text is not null").toLocalIterator():
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append((name, bytes(text)))
        size += len(text)
    yield block


_FOUND = ("n_words long, spans array<struct<first_word:long,end_word:long>>, items array<string>, "
          "longest struct<n_words:long,first_word:long,item_id:string,item_word:long>")


def _searching(items: list[Item], window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        suffixes = ItemSuffixes(items, window)
        span = pa.struct([("first_word", pa.int64()), ("end_word", pa.int64())])
        match = pa.struct([("n_words", pa.int64()), ("first_word", pa.int64()), ("item_id", pa.string()), ("item_word", pa.int64())])
        kinds = {"n_words": pa.int64(), "spans": pa.list_(span), "items": pa.list_(pa.string()), "longest": match}
        for batch in batches:
            found = [doc for shard in _shards(batch.column(2)) for doc in Shard(shard, suffixes).search()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *(
                pa.array([doc[c] for doc in found], kind) for c, kind in kinds.items())], ["row", "doc_id", *kinds])

    return run


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per row of ``docs``: what its whole text shares with the items of ``benchmark``.

    An item's windows are its runs of ``window`` words, or the whole item if it
    is shorter. ``n_hit`` counts the text's words inside an occurrence of any
    window, ``spans`` has their stretches, ``items`` the ids of the items with
    one, sorted as strings, and ``longest`` the longest verbatim match and where
    it begins in text and item (ties: first in the text). Missing and empty
    texts have no words and items without words match nothing. Items with the
    same id are one item; a missing ``item_id`` reads as an empty string.
    Repeated rows and rows without a ``doc_id`` keep a row each.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                        F.col("text").cast("string").cast("binary").alias("text"))
    schema = f"row long, doc_id long, {_FOUND}"
    blocks = _item_blocks(benchmark)
    items, following = next(blocks), next(blocks, None)
    if following is None:
        found = texts.mapInArrow(_searching(items, window), schema)
    else:
        texts = shared_table(texts, "texts")  # row numbers have to stay the same from block to block
        found = shared_table(texts.mapInArrow(_searching(items, window), schema), "leaks")
        while following is not None:
            found = found.union(shared_table(texts.mapInArrow(_searching(following, window), schema), "leaks"))
            following = next(blocks, None)
        found = found.groupBy("row").agg(
            F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
            F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
            F.min_by("longest", F.when(F.col("longest").isNotNull(), F.struct(
                -F.col("longest.n_words"), F.col("longest.first_word"), F.col("longest.item_id")))).alias("longest"))
    # Stretches found in different blocks may overlap.
    covered = F.aggregate("spans", F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("n")), lambda s, x: F.struct(
        F.greatest(s["at"], x["end_word"]).alias("at"),
        (s["n"] + F.greatest(x["end_word"] - F.greatest(x["first_word"], s["at"]), F.lit(0))).alias("n")), lambda s: s["n"])
    return found.select("doc_id", "n_words", covered.alias("n_hit"), "items", "spans", "longest")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text holds no window of any benchmark item."""
    at = docs.columns.index("text")

    def keeping(items: list[Item]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            suffixes = ItemSuffixes(items, window)
            for batch in batches:
                found = [doc for shard in _shards(batch.column(at).cast(pa.binary())) for doc in Shard(shard, suffixes).search()]
                yield batch.filter(pa.array([not doc["items"] for doc in found], pa.bool_()))

        return run

    for number, items in enumerate(_item_blocks(benchmark)):
        docs = (shared_table(docs, "kept") if number else docs).mapInArrow(keeping(items), docs.schema)
    return docs
