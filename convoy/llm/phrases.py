"""Phrases whose words occur together far more often than chance: collocations of each language.

Candidates grow word by word: a phrase can only be frequent if the phrases
without its first and without its last word are.  The runs of words that may
hold candidates are then dealt by their first two words, together with the
candidates that begin so.  Each share becomes a double-array trie, through which
numpy moves all runs at once, one word at a time.
"""

from __future__ import annotations

import dataclasses
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from convoy.llm.arrow_text import LOWER, mixed, word_runs
from convoy.session import write_scratch

NO_LANGUAGE = "und"
_ENDS = np.zeros(256, bool)
_ENDS[[*b".,;:!?\n\v\f\r"]] = True
_GAPS = _ENDS.copy()
_GAPS[[*b" \t"]] = True
_STEP = np.uint64(0xD6E8FEB86659FD93)
_BLOCK, _GROUP = 1 << 18, 1 << 22
_FILTER_BITS = 26


@dataclasses.dataclass
class Words:
    """The words of some texts in order: where each starts, its text, its piece and its hash, which tells languages apart."""

    data: np.ndarray
    start: np.ndarray
    text: np.ndarray
    piece: np.ndarray
    hash: np.ndarray
    text_ends: np.ndarray


def _language_code(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")


def read_words(langs: pa.Array, texts: pa.Array) -> Words:
    """Words of texts without nulls.  A word is a run without white space or ``.,;:!?``; a piece ends at any of those but space and tab."""
    texts = texts.cast(pa.large_binary())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    ends = ends[1:] - ends[0]
    starts, hashes, broken, at, breaks = [], [], [], 0, 0
    while at < len(data):
        stop = min(len(data), at + _BLOCK)
        while stop < len(data) and not len(gap := np.flatnonzero(_GAPS[data[stop:stop + _BLOCK]])):
            stop = min(len(data), stop + _BLOCK)
        stop += int(gap[0]) if stop < len(data) else 0
        part = data[at:stop]
        cuts = ends[np.searchsorted(ends, at):np.searchsorted(ends, stop)] - at
        start, h = word_runs(part, cuts, _GAPS, True)
        seen = np.cumsum(_ENDS[part])
        starts.append(start + at)
        hashes.append(h)
        broken.append(seen[start] + breaks)
        at, breaks = stop, breaks + int(seen[-1])
    start, h, piece = (np.concatenate(x) if x else np.zeros(0, t) for x, t in ((starts, np.int64), (hashes, np.uint64), (broken, np.int64)))
    text = np.searchsorted(ends, start, "right")
    langs = langs.dictionary_encode()
    codes = np.array([_language_code(x) for x in langs.dictionary.to_pylist()] or [0], np.uint64)
    return Words(data, start, text, piece + text, mixed(h + codes[langs.indices.to_numpy()[text]]) if len(h) else h, ends)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, Words]]:
    """Words of each batch of (language, text), in groups that hold about 4 MB of text or one longer text."""
    for batch in batches:
        size = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False))
        first = 0
        while first < len(size):
            before = size[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(size, before + _GROUP, "right")))
            part = batch.slice(first, last - first)
            yield part.column(0), read_words(part.column(0), part.column(1))
            first = last


def _longer(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The hash of a phrase from that of all its words but the last, and the last word's."""
    return mixed(before * _STEP + word)


def _passes(bits: np.ndarray, h: np.ndarray) -> np.ndarray:
    slot = h >> np.uint64(64 - _FILTER_BITS)
    return (bits[(slot >> np.uint64(3)).astype(np.int64)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 > 0


def promising(words: Words, filters: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Every occurrence of a phrase one word longer than ``filters`` are many, whose shorter parts all pass them.

    Returns the hash of its words but the last, and that of the last word.
    """
    h, fine = words.hash.copy(), _passes(filters[0], words.hash)
    for size in range(2, len(filters) + 2):
        reach = size - 1
        if len(h) <= reach:
            return h[:0], h[:0]
        at = np.flatnonzero(fine[:-reach] & fine[1:len(fine) - reach + 1] & (words.piece[:-reach] == words.piece[reach:]))
        if size == len(filters) + 1:
            return h[at], words.hash[at + reach]
        h[at] = _longer(h[at], words.hash[at + reach])
        fine = np.zeros(len(h), bool)
        fine[at] = _passes(filters[size - 1], h[at])
    raise AssertionError


def candidate_runs(words: Words, filters: list[np.ndarray]) -> np.ndarray:
    """From each place, the longest phrase of two or more words that passes its filter, as do all its parts.

    One row for each such phrase: the hash of its first two words, that of each
    further word, zeros up to ``len(filters) - 1`` columns, and how often it occurs.
    """
    h, fine = words.hash.copy(), _passes(filters[0], words.hash)
    pair, size = np.zeros_like(h), np.zeros(len(h), np.int64)
    for reach in range(1, min(len(filters), len(h))):
        at = np.flatnonzero(fine[:-reach] & fine[1:len(fine) - reach + 1] & (words.piece[:-reach] == words.piece[reach:]))
        longer = _longer(h[at], words.hash[at + reach])
        passed = _passes(filters[reach], longer)
        at = at[passed]
        h[at], size[at] = longer[passed], reach
        if reach == 1:
            pair[at] = h[at]
        fine = np.zeros(len(h), bool)
        fine[at] = True
    at = np.flatnonzero(size)
    _, first, times = np.unique(h[at], return_index=True, return_counts=True)
    at, runs = at[first], np.zeros((len(first), len(filters)), np.uint64)
    for step in range(1, len(filters) - 1):
        more = size[at] > step
        runs[more, step] = words.hash[at[more] + step + 1]
    runs[:, 0], runs[:, -1] = pair[at], times
    return runs


class Trie:
    """A double array: from the node in slot s, word code c leads to slot ``base[s] + c`` if ``check`` of that slot is s."""

    def __init__(self, phrase: np.ndarray, before: np.ndarray, last: np.ndarray):
        """``phrase``: hashes of all phrases; ``before``: those without their last word, 0 for single words; ``last``: last words."""
        self.words, code, uses = np.unique(last, return_inverse=True, return_counts=True)
        # The commonest words get the smallest codes, so that children lie close together.
        self.codes = np.empty(len(self.words), np.int64)
        self.codes[np.argsort(-uses, kind="stable")] = np.arange(1, len(self.words) + 1)
        code = self.codes[code]
        order = np.argsort(phrase)
        parent = np.where(before == 0, len(phrase), order[np.searchsorted(phrase, before, sorter=order).clip(max=len(phrase) - 1)])
        by_parent = np.lexsort((code, parent))
        families, first, children = np.unique(parent[by_parent], return_index=True, return_counts=True)
        top = len(self.words) + 1
        start = np.zeros(len(phrase) + 1, np.int64)  # base of each phrase, the root's last
        self.slot = np.zeros(len(phrase) + 1, np.int64)
        used = np.zeros(4 * (len(phrase) + top) + 64, bool)
        used[0] = True
        low = 1
        for k in np.lexsort((-children, families < len(phrase))):  # the root first, then the largest families
            if children[k] == 1:
                continue
            family = by_parent[first[k]:first[k] + children[k]]
            codes, base = code[family], 0
            if families[k] < len(phrase):
                free = low + np.flatnonzero(~used[low:low + 256])
                tried = free[free >= codes[0]][:48] - codes[0]
                fits = ~used[tried[:, None] + codes].any(1) if len(tried) and top + codes[-1] < len(used) and tried[-1] + codes[-1] < len(used) else np.zeros(0, bool)
                base = int(tried[int(fits.argmax())]) if fits.any() else max(top - int(codes[0]), 0)
                low += 64 if not fits.any() and len(free) < 64 else 0
            if base + codes[-1] >= len(used):
                used = np.r_[used, np.zeros(len(used) + int(codes[-1]), bool)]
            used[base + codes] = True
            self.slot[family] = base + codes
            start[families[k]] = base
            top = max(top, base + int(codes[-1]) + 1)
        single = by_parent[first[children == 1]]
        self.slot[single] = top + np.arange(len(single))
        start[parent[single]] = self.slot[single] - code[single]
        self.size = top + len(single) + len(self.words) + 1
        self.base, self.check = np.zeros(self.size, np.int32), np.full(self.size, -1, np.int32)
        self.base[self.slot] = start
        self.check[self.slot[:-1]] = self.slot[parent]
        self.slot = self.slot[:-1]

    def count(self, words: Words, longest: int, total: np.ndarray, times: np.ndarray | None = None) -> None:
        """Add to each phrase's slot in ``total`` how often it occurs: all positions take one step at a time.

        With ``times``, what starts at a position counts that often.
        """
        if not len(words.hash):
            return
        place = np.searchsorted(self.words, words.hash).clip(max=len(self.words) - 1)
        code = np.where(self.words[place] == words.hash, self.codes[place], 0)
        at, state = np.flatnonzero(code), 0
        for step in range(longest):
            if step:
                inside = at + step < len(code)
                inside[inside] = words.piece[at[inside] + step] == words.piece[at[inside]]
                at, state = at[inside], state[inside]
            there = self.base[state] + code[at + step]
            going = self.check[there] == state
            at, state = at[going], there[going]
            total += np.bincount(state, None if times is None else times[at], self.size)


def _filter(phrases: DataFrame) -> np.ndarray:
    """A bit array of fixed size in which the bit of every phrase's ``h`` is set."""
    slot = F.shiftrightunsigned("h", 64 - _FILTER_BITS) + 1
    rows = phrases.select(slot.alias("s")).groupBy(F.bitmap_bucket_number("s").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("s")).alias("bits")).collect()
    bits = np.zeros((max(1, (1 << _FILTER_BITS) >> 15), 4096), np.uint8)
    for r in rows:
        bits[r.part - 1] = np.frombuffer(r.bits, np.uint8)
    return bits.reshape(-1)


def _word_counts(docs: DataFrame, min_count: int) -> DataFrame:
    """Frequent words as (lang, word, h, n), and each language's number of all words with a null word."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, words in _groups(batches):
            found, first, n = np.unique(words.hash, return_index=True, return_counts=True)
            start, text = words.start[first], words.text[first]
            gaps = np.r_[np.flatnonzero(_GAPS[words.data]), len(words.data)]
            end = np.minimum(gaps[np.searchsorted(gaps, start)], words.text_ends[text])
            lower = LOWER[words.data].tobytes()
            spelled = pa.array([lower[i:j] for i, j in zip(start.tolist(), end.tolist())], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([langs.take(pa.array(text)), spelled, pa.array(found.view(np.int64)), pa.array(n)], ["lang", "word", "h", "n"])
            # A language's total comes with a null word.
            per_text = np.bincount(words.text, minlength=len(langs))
            yield pa.RecordBatch.from_arrays([langs, pa.nulls(len(langs), pa.string()), pa.nulls(len(langs), pa.int64()), pa.array(per_text)], ["lang", "word", "h", "n"])

    found = docs.mapInArrow(tally, "lang string, word string, h long, n long").groupBy("lang", "word", "h").agg(F.sum("n").alias("n"))
    return found.where(F.col("word").isNull() | (F.col("n") >= min_count))


def _grown(docs: DataFrame, filters: list[Broadcast], min_count: int) -> DataFrame:
    """Candidates one word longer than those in ``filters``, as (prefix, last, h)."""
    from pyspark.sql.pandas.functions import arrow_udf

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words in _groups(batches):
            before, last = promising(words, [f.value for f in filters])
            _, first, n = np.unique(_longer(before, last), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(before[first].view(np.int64)), pa.array(last[first].view(np.int64)), pa.array(n)], ["prefix", "last", "n"])

    @arrow_udf("long")
    def joined(before: pa.Array, last: pa.Array) -> pa.Array:
        return pa.array(_longer(before.to_numpy().view(np.uint64), last.to_numpy().view(np.uint64)).view(np.int64))

    found = docs.mapInArrow(tally, "prefix long, last long, n long").groupBy("prefix", "last").agg(F.sum("n").alias("n"))
    return found.where(F.col("n") >= min_count).select("prefix", "last", joined("prefix", "last").alias("h"))


def phrase_counts(docs: DataFrame, min_count: int = 100, longest: int = 5, part_size: int = 20_000,
                  text_col: str = "text", lang_col: str = "lang") -> tuple[DataFrame, DataFrame]:
    """How often each phrase of up to ``longest`` words occurs, if ``min_count`` times or more, and each language's number of words.

    Returns (lang, phrase, size, a) and (lang, n).  ASCII letters count as
    lower case, a null language as ``und`` and a null text as empty.  A trie
    holds at most about ``part_size`` phrases; more phrases make more tries,
    each built and used in one task.
    """
    docs = docs.select(F.coalesce(lang_col, F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    words, _ = write_scratch(_word_counts(docs, min_count), "words")
    totals = words.where("word IS NULL").select("lang", "n")
    words = words.where("word IS NOT NULL")
    level = words.select("lang", F.col("word").alias("phrase"), "h", F.lit(0).cast("long").alias("pair"))
    share = docs.sparkSession.sparkContext.broadcast
    filters, candidates = [share(_filter(level))], None
    for size in range(2, longest + 1):
        grown = _grown(docs, filters, min_count)
        known = level.select(F.col("h").alias("prefix"), "lang", "phrase", "pair")
        level, _ = write_scratch(grown.join(known, "prefix").join(words.select(F.col("h").alias("last"), "word"), "last").select(
            "lang", F.concat_ws(" ", "phrase", "word").alias("phrase"), F.lit(size).alias("size"), "h", "prefix", "last",
            (F.col("h") if size == 2 else F.col("pair")).alias("pair")), "phrases")
        if level.isEmpty():
            break
        filters.append(share(_filter(level)))
        candidates = level if candidates is None else candidates.unionByName(level)
    single = words.select("lang", F.col("word").alias("phrase"), F.lit(1).alias("size"), F.col("n").alias("a"))
    if candidates is None:
        return single, totals
    counted, _ = write_scratch(_counted(docs, candidates, filters, max(64, -(-candidates.count() // part_size))), "phrase-counts")
    return single.unionByName(candidates.join(counted.where(F.col("a") >= min_count), "h").select("lang", "phrase", "size", "a")), totals


def _counted(docs: DataFrame, phrases: DataFrame, filters: list[Broadcast], tries: int) -> DataFrame:
    """Occurrences ``a`` of each phrase ``h`` of two or more words, counted by as many tries."""

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words in _groups(batches):
            runs = candidate_runs(words, [f.value for f in filters])
            trie = runs[:, 0] % np.uint64(tries)
            order = np.argsort(trie, kind="stable")
            numbers, first = np.unique(trie[order], return_index=True)
            ends = np.r_[first, len(runs)].astype(np.int32) * np.int32(8 * len(filters))
            packed = pa.Array.from_buffers(pa.binary(), len(numbers), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(runs[order]))])
            yield pa.RecordBatch.from_arrays([pa.array(numbers.astype(np.int64)), packed], ["trie", "runs"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, known, trie, total = None, [], None, None

        def counts() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(known[:, 0].view(np.int64)), pa.array(total[trie.slot].astype(np.int64))], ["h", "a"])

        # A trie's phrases, which have no runs, come before its runs.
        for batch in batches:
            numbers, packed = batch.column("trie").to_numpy(), batch.column("runs")
            phrase = np.stack([batch.column(c).fill_null(0).to_numpy() for c in ("h", "prefix", "last")], 1).view(np.uint64)
            is_phrase = packed.is_null().to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(np.diff(numbers)) + 1).tolist(), len(numbers)]
            for first, last in zip(cuts[:-1], cuts[1:]):
                if first == last:
                    continue
                if numbers[first] != now:
                    if trie:
                        yield counts()
                    now, known, trie = numbers[first], [], None
                middle = first + int(is_phrase[first:last].sum())
                if middle > first:
                    known.append(phrase[first:middle])
                for i in range(middle, last):
                    if not trie:
                        if not known:
                            break
                        known = np.concatenate(known)
                        trie = Trie(*known.T)
                        total = np.zeros(trie.size)
                    runs = np.frombuffer(packed[i].as_buffer(), np.uint64).reshape(-1, len(filters))
                    row, words = np.repeat(np.arange(len(runs)), len(filters) - 1), runs[:, :-1].reshape(-1)
                    trie.count(Words(words, row, row, row, words, row), len(filters) - 1, total, runs[row, -1].astype(np.int64))
        if trie:
            yield counts()

    # Unsigned remainders, as numpy takes them.
    half = F.shiftrightunsigned("pair", 1)
    number = F.pmod(F.pmod(half, F.lit(tries)) * 2 + F.col("pair").bitwiseAND(F.lit(1)), F.lit(tries)).cast("long")
    is_pair = F.col("size") == 2
    known = phrases.select(number.alias("trie"), F.lit(None).cast("binary").alias("runs"), "h", F.when(is_pair, 0).otherwise(F.col("prefix")).alias("prefix"),
                           F.when(is_pair, F.col("h")).otherwise(F.col("last")).alias("last"))
    rows = known.unionByName(docs.mapInArrow(dealt, "trie long, runs binary"), allowMissingColumns=True)
    return rows.repartition("trie").sortWithinPartitions("trie", F.col("runs").isNotNull()).mapInArrow(count, "h long, a long")


def _run(words: Column, first: Column, size: Column) -> Column:
    return F.array_join(F.slice(words, first, size), " ")


def collocations(docs: DataFrame, min_count: int = 100, longest: int = 5, top: int = 2000, covered_percent: int = 100,
                 text_col: str = "text", lang_col: str = "lang", part_size: int = 20_000) -> DataFrame:
    """The ``top`` phrases of each language whose parts occur together most unexpectedly.

    A phrase of two or more words that occurs ``a`` times is cut after its
    first k words into parts that occur ``l`` and ``r`` times.  It scores
    ``floor(1000 * a * n / (l * r))``, ``n`` being the language's number of
    words, at the cut where that is least (then the earliest).  Phrases within
    a longer one that occurs at least ``covered_percent`` of their times are
    left out.  Ranked by score, then ``a``, then the phrase's bytes.  Empty
    tables and languages without frequent phrases give no rows.
    """
    counts, totals = phrase_counts(docs, min_count, longest, part_size, text_col, lang_col)
    counts, _ = write_scratch(counts, "phrase-counts")
    words = F.split("phrase", " ")
    phrases = counts.where("size > 1")
    cut = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).withColumns(
        {"left": _run(words, F.lit(1), F.col("k")), "right": _run(words, F.col("k") + 1, F.col("size") - F.col("k"))})
    left, right = (counts.select("lang", F.col("phrase").alias(side), F.col("a").alias(n)) for side, n in (("left", "l"), ("right", "r")))
    # Products pass 64 bits; decimals hold them exactly.
    score = F.expr("(CAST(a AS decimal(15,0)) * 1000 * CAST(n AS decimal(18,0))) DIV (CAST(l AS decimal(18,0)) * CAST(r AS decimal(18,0)))")
    scored = cut.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(totals, "lang").withColumn("score", score)
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = phrases.where("size > 2").select("lang", "a", "size", words.alias("w")).select(
        "lang", "a", "w", "size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("m")).select(
        "lang", "a", "w", "m", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("m") + 1)).alias("i")).select(
        "lang", _run(F.col("w"), F.col("i"), F.col("m")).alias("phrase"), "a")
    within = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = best.join(within, ["lang", "phrase"], "left").where(F.coalesce(F.col("longer"), F.lit(0)) * 100 < F.col("a") * covered_percent)
    # Ranked in 64 shares first, so that the last ranking gets a bounded number of rows whatever a language holds.
    by_rank = [F.desc("cut.score"), F.desc("a"), F.col("phrase")]
    shares = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*by_rank)
    best = kept.withColumn("rank", F.row_number().over(shares)).where(F.col("rank") <= top)
    order = Window.partitionBy("lang").orderBy(*by_rank)
    return best.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").alias("score"))
