"""Find benchmark items in texts, also with other numbers, names and units.

Numbers, names and units become typed placeholders. Windows of the resulting
template are looked up by hash, and a match counts only if each value of the
item stands for one value in the text throughout. Items that consist of little
but values are looked up with their real values.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftwise.llm.arrays import bounded_slices, mixed, text_buffer
from draftwise.llm.text_features import LOWER, POWERS
from draftwise.sources.tables import read_table

WINDOW = 5  # words
SHARE = 0.8  # of the windows of an item, or of a long stretch of it, that a text must hold
STRETCH = 13  # words of an item in a row that count whatever their share of it
CHARACTER = 0.5  # what a character of a script without spaces counts as a word
BLOCK_WORDS = 1_000_000  # benchmark words that are looked up in one pass over the texts
SLICE_BYTES = 2 << 20

UNITS = (
    "mm cm m km in inch inches ft feet foot yard yards mile miles mg g kg lb lbs oz ounce ounces pound pounds "
    "ton tons ml l liter liters litre litres gallon gallons s sec second seconds min minute minutes h hr hour "
    "hours day days week weeks month months year years percent dollar dollars cent cents euro euros mph kmh "
    "meter meters metre metres gram grams kilogram kilograms kilometer kilometers degree degrees watt watts volt volts"
).split()

_NUMBER, _NAME, _UNIT = (np.uint64(x) for x in (11, 12, 13))
_WORD = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])

# First and next code points of scripts that put no spaces between words (Thai to
# Burmese, Khmer, Chinese and Japanese), and of signs beyond ASCII.
_UNSPACED = np.array([
    0x0E00, 0x10A0, 0x1780, 0x1800, 0x2E80, 0x3000, 0x3005, 0x3008, 0x3021, 0x3030, 0x3031, 0x3130, 0x31A0, 0x3200,
    0x3400, 0x4DC0, 0x4E00, 0xA000, 0xF900, 0xFB00, 0xFF66, 0xFFA0, 0x20000, 0x40000,
])
_SIGNS = np.array([
    0x2000, 0x2070, 0x3000, 0x3005, 0x3008, 0x3021, 0x3030, 0x3031, 0xFF01, 0xFF10, 0xFF1A, 0xFF21, 0xFF3B, 0xFF41, 0xFF5B, 0xFF66,
])


def _words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which bytes belong to words, which begin one, and which begin a character of a script without spaces, a word by itself."""
    inside = _WORD[data]
    lead = np.flatnonzero(data >= 0xE0)
    size = np.where(data[lead] >= 0xF0, 4, 3)
    code = data[lead].astype(np.int64) & np.where(size == 4, 7, 15)
    for i in (1, 2, 3):
        code = np.where(i < size, code << 6 | data[np.minimum(lead + i, len(data) - 1)] & 63, code)
    within = lambda edges: np.searchsorted(edges, code, side="right") % 2 == 1
    sign, alone = within(_SIGNS), within(_UNSPACED)
    for i in range(3):
        inside[lead[sign] + i] = False
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[lead[alone]] = True
    after = (lead + size)[alone]
    after = after[after < len(data)]
    begins[after] = inside[after]
    return inside, begins, lead[alone]


class Template(NamedTuple):
    """Words of texts: hash in the template and of the word itself, and where each text begins and ends.

    The two hashes differ for values. ``openers`` are words with a capital that
    open a sentence and may as well be names. ``weights`` are lengths in words.
    """

    signs: np.ndarray
    words: np.ndarray
    openers: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray


def template(texts: pa.Array) -> Template:
    """The words of all texts.

    A word is a run of letters and digits, or one character of a script without
    spaces. It is a number if it begins with a digit, and a name if it begins
    with a capital other than at the start of a sentence. Letter case counts for
    names only.
    """
    data, offsets = text_buffer(texts)
    inside, begins, characters = _words(data)
    first = offsets[:-1][np.diff(offsets) > 0]
    begins[first] = inside[first]
    starts = np.flatnonzero(begins)
    text_offsets = np.searchsorted(starts, offsets)
    if not len(starts):
        return Template(np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, bool), np.zeros(0), text_offsets)
    at = np.flatnonzero(inside)
    edges = np.searchsorted(at, starts)
    lengths = np.diff(np.append(edges, len(at)))
    place = np.arange(len(at)) - np.repeat(edges, lengths)
    value = mixed(np.add.reduceat(LOWER[data[at]].astype(np.uint64) * POWERS[place & 63], edges))

    # A sentence ends where one of its marks or a line end stands between two words.
    stops = np.append(0, np.cumsum(np.isin(data, np.frombuffer(b".!?:\n", np.uint8))))
    ends = at[edges + lengths - 1]
    opens = np.ones(len(starts), bool)
    opens[1:] = stops[starts[1:]] > stops[ends[:-1]]
    opens[text_offsets[:-1][np.diff(text_offsets) > 0]] = True

    head, second = data[starts], data[np.minimum(starts + 1, len(data) - 1)]
    capital = (head >= 65) & (head <= 90) | (head == 0xC3) & (second >= 0x80) & (second <= 0x9E)
    number = (head >= 48) & (head <= 57)
    slot = np.select([number, np.isin(value, _UNIT_VALUES), capital & ~opens], [_NUMBER, _UNIT, _NAME], np.uint64(0))
    weights = np.ones(len(starts))
    weights[np.searchsorted(starts, characters)] = CHARACTER
    return Template(np.where(slot > 0, slot, value), value, capital & opens & (slot == 0), weights, text_offsets)


def _hash_word(word: str) -> int:
    data = np.frombuffer(word.encode(), np.uint8).astype(np.uint64)
    return int(mixed(np.array([(data * POWERS[np.arange(len(data)) & 63]).sum()], np.uint64))[0])


_UNIT_VALUES = np.array([_hash_word(w) for w in UNITS], np.uint64)


def _joined(words: list[np.ndarray]) -> np.ndarray:
    """Hashes of runs of words, given as an array for each place in the run."""
    gram = np.zeros(len(words[0]), np.uint64)
    for i, word in enumerate(words):
        gram = mixed(gram + word * POWERS[i])
    return gram


def _whole(offsets: np.ndarray, count: int) -> np.ndarray:
    """First words of all runs of ``count`` words that lie in one text."""
    return np.flatnonzero(np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1]) >= count)


def windows(texts: Template) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, bool]]:
    """Hashes and first words of all windows, whether values outnumber plain words, and whether these are real values.

    Each sentence opener is read both as a plain word and as a name, in all
    combinations. A window without any plain word says nothing as a template.
    Windows with more values than plain words also come with their real values.
    """
    at = _whole(texts.offsets, WINDOW)
    marks = lambda flags: sum((flags[at + i].astype(np.uint8) << i for i in range(WINDOW)), np.zeros(len(at), np.uint8))
    slots, openers = marks(texts.signs != texts.words), marks(texts.openers)
    rich = 2 * np.bitwise_count(slots) > WINDOW
    yield _joined([texts.words[at[rich] + i] for i in range(WINDOW)]), at[rich], rich[rich], True
    for names in range(1 << WINDOW):
        if names == 1:  # from here on, windows with openers only
            at, slots, openers, rich = (x[openers > 0] for x in (at, slots, openers, rich))
        read = (openers & names == names) & (slots | names != (1 << WINDOW) - 1)
        if read.any():
            here = at[read]
            signs = [np.full(len(here), _NAME) if names >> i & 1 else texts.signs[here + i] for i in range(WINDOW)]
            yield _joined(signs), here, rich[read], False


class BenchmarkIndex:
    """Windows of a bounded block of benchmark items.

    Templates stand for an item if it has any, else windows with real values.
    Items shorter than a window are kept whole.
    """

    def __init__(self, item_ids: list[int], texts: list[str]):
        self.item_ids = item_ids
        own = template(pa.array(texts, pa.string()))
        self.openers, offsets = own.openers, own.offsets
        self.values = np.where((own.signs != own.words) | own.openers, own.words, np.uint64(0))
        self.length = np.append(0, np.cumsum(own.weights))
        item_of = np.repeat(np.arange(len(item_ids)), np.diff(offsets))
        found = list(windows(own))
        general = np.zeros(len(item_ids), bool)
        for _, at, rich, _ in found:
            general[item_of[at[~rich]]] = True
        used = [~rich | (real & ~general[item_of[at]]) for _, at, rich, real in found]
        grams, at = (np.concatenate([x[i][keep] for x, keep in zip(found, used)]) for i in (0, 1))
        order = np.argsort(grams, kind="stable")
        self.grams, self.at = grams[order], at[order]
        self.items = item_of[self.at]
        self.sizes = np.bincount(item_of[np.unique(at)], minlength=len(item_ids))
        self.maybe = np.zeros(1 << 24, bool)
        self.maybe[self.grams >> np.uint64(40)] = True
        self.short: dict[int, dict[int, list[int]]] = {}
        for item in np.flatnonzero((np.diff(offsets) > 0) & (np.diff(offsets) < WINDOW)).tolist():
            words = own.words[offsets[item] : offsets[item + 1]]
            self.short.setdefault(len(words), {}).setdefault(int(_joined(list(words[:, None]))[0]), []).append(item)

    def find(self, texts: pa.Array) -> list[tuple[int, int, float, bool]]:
        """Row, item id, share of the item's windows and whether the item is shorter than a window.

        Covers all items that a text holds whole or a long stretch of.
        """
        read = template(texts)
        words, offsets = read.words, read.offsets
        groups = defaultdict(set)
        for grams, at, _, _ in windows(read):
            near = self.maybe[grams >> np.uint64(40)]
            grams, at = grams[near], at[near]
            low, high = np.searchsorted(self.grams, grams), np.searchsorted(self.grams, grams, side="right")
            rows = np.searchsorted(offsets, at, side="right") - 1
            for a, b, here, row in zip(low.tolist(), high.tolist(), at.tolist(), rows.tolist()):
                for k in range(a, b):
                    groups[row, int(self.items[k])].add((here, int(self.at[k])))
        found = self._find_short(words, offsets)
        for (row, item), pairs in groups.items():
            size, most = int(self.sizes[item]), 0
            if len({there for _, there in pairs}) >= SHARE * size:
                most = self._best_copy(pairs, words, size)
            if most < SHARE * size:
                most = self._best_stretch(pairs, words)
            if most:
                found.append((row, self.item_ids[item], most / size, False))
        return found

    def _find_short(self, words: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, float, bool]]:
        """Exact copies of the items that are shorter than a window."""
        found = []
        for count, items in self.short.items():
            at = _whole(offsets, count)
            grams = _joined([words[at + i] for i in range(count)])
            held = np.isin(grams, np.array(list(items), np.uint64))
            rows = np.searchsorted(offsets, at[held], side="right") - 1
            for row, gram in set(zip(rows.tolist(), grams[held].tolist())):
                found += [(row, self.item_ids[item], 1.0, True) for item in items[gram]]
        return found

    def _best_copy(self, pairs: set[tuple[int, int]], words: np.ndarray, size: int) -> int:
        """The most windows of an item that match together, in the whole text or around one place.

        Windows of one copy lie about as far apart in the text as in the item,
        so copies with different values are told apart by that shift.
        """
        best = self._consistent(sorted(pairs), words)
        pairs = sorted(pairs, key=lambda p: p[0] - p[1])
        shifts = [here - there for here, there in pairs]
        reach = max(there for _, there in pairs) - min(there for _, there in pairs) + WINDOW
        for shift in sorted(set(shifts)):
            if best == size:
                break
            near = pairs[bisect_left(shifts, shift - reach) : bisect_right(shifts, shift + reach)]
            if len({there for _, there in near}) > best:
                best = max(best, self._consistent(sorted(near, key=lambda p: (abs(p[0] - p[1] - shift), p)), words))
        return best

    def _best_stretch(self, pairs: set[tuple[int, int]], words: np.ndarray) -> int:
        """The most windows that match together in a long stretch of an item, which the text follows word by word.

        Values must agree over a whole stretch as they must over a whole item.
        """
        stretches: list[list[tuple[int, int]]] = []
        for here, there in sorted(pairs, key=lambda p: (p[0] - p[1], p)):
            step = there - stretches[-1][-1][1] if stretches else 0
            if 0 < step <= WINDOW and here - stretches[-1][-1][0] == step:
                stretches[-1].append((here, there))
            else:
                stretches.append([(here, there)])
        best = 0
        for stretch in stretches:
            if self.length[stretch[-1][1] + WINDOW] - self.length[stretch[0][1]] >= STRETCH and len(stretch) > best:
                most = self._consistent(stretch, words)
                best = max(best, most if most >= SHARE * len(stretch) else 0)
        return best

    def _consistent(self, pairs: list[tuple[int, int]], words: np.ndarray) -> int:
        """How many of an item's windows match, in this order, with each of its values always standing for the same one.

        A sentence opener that is the same in the text may be a plain word, and binds nothing.
        """
        stands: dict[int, int] = {}
        kept = set()
        for here, there in pairs:
            own = slice(there, there + WINDOW)
            mine, theirs, openers = (x.tolist() for x in (self.values[own], words[here : here + WINDOW], self.openers[own]))
            bound = [(a, b) for a, b, opener in zip(mine, theirs, openers) if a and not (opener and a == b)]
            new = dict(bound)
            if all(new[a] == b == stands.get(a, b) for a, b in bound):
                stands.update(new)
                kept.add(there)
        return len(kept)


def benchmark_blocks(benchmark: DataFrame, most_words: int = BLOCK_WORDS):
    """Indexes over all benchmark items, each of about ``most_words`` words at most."""
    items = benchmark.where(F.col("text").isNotNull()).select("item_id", "text")
    beyond_ascii = F.octet_length("text") - F.length("text")  # two for a character that is a word
    total = items.agg(F.sum(F.size(F.split("text", " ")) + beyond_ascii / 2)).first()[0] or 0
    blocks = int(total // most_words) + 1
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        if part:
            yield BenchmarkIndex([r.item_id for r in part], [r.text for r in part])


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id`` and ``share`` for each text that holds a benchmark item or a long stretch of one.

    Items under five words match wherever all their words stand in a row. Such
    a match says little, since clean texts hold the words, too, and is marked by
    ``short``. Items and texts without words, null texts included, match
    nothing. Texts of any length are searched whole, and repeated rows each.
    """
    kinds = "doc_id bigint, item_id bigint, share double, short boolean"
    spark = docs.sparkSession
    found = spark.createDataFrame([], kinds)
    for index in benchmark_blocks(benchmark):
        shared = spark.sparkContext.broadcast(index)

        def search(batches, shared=shared):
            for batch in batches:
                for part in bounded_slices(batch, "text", SLICE_BYTES):
                    rows = shared.value.find(part.column("text"))
                    ids = part.column("doc_id").take(pa.array([r[0] for r in rows], pa.int64()))
                    columns = [pa.array([r[i] for r in rows], k) for i, k in ((1, pa.int64()), (2, pa.float64()), (3, pa.bool_()))]
                    yield pa.record_batch([ids, *columns], ["doc_id", "item_id", "share", "short"])

        found = found.unionByName(docs.select("doc_id", "text").mapInArrow(search, kinds))
    return found


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text holds no benchmark item or long stretch of one.

    Items under five words do not count.
    """
    for index in benchmark_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def clean(batches, shared=shared):
            for batch in batches:
                for part in bounded_slices(batch, "text", SLICE_BYTES):
                    keep = np.ones(part.num_rows, bool)
                    keep[[row for row, _, _, short in shared.value.find(part.column("text")) if not short]] = False
                    yield part.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item of five words or more, with the items."""
    found = contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.where("NOT short").drop("short")
