"""Token counts by byte-pair merging, without building token ids.

Each word's symbols form a linked list; a heap hands out the adjacent pair of
lowest rank until none is left.  The count is the number of symbols at the
start minus the merges.  Words repeat, so a worker remembers the counts of words
and of the runs between spaces, which no token spans.
"""

from __future__ import annotations

import functools
import heapq
import json
import unicodedata
from collections.abc import Callable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How many runs and words a task remembers, and how long they may be: well under 200 MB together.
_REMEMBERED, _LONGEST_REMEMBERED = 400_000, 40


def read_vocabulary(path: str) -> dict:
    """Merge ranks, split pattern and special strings of a ``tokenizers`` BPE file with word ends.

    The file must describe what ``counter`` follows: NFC, white space to a
    space, lower case; pieces by a pattern; byte symbols with a word end.
    """
    with open(path, encoding="utf-8") as f:
        data = json.load(f)
    steps = [x["type"] for x in (data["normalizer"] or {}).get("normalizers", [])]
    split = data["pre_tokenizer"].get("pretokenizers", [{}])
    if steps != ["NFC", "Replace", "Lowercase"] or [x.get("type") for x in split] != ["Split", "ByteLevel"]:
        raise ValueError(f"{path}: only lower-casing word-end BPE files are supported")
    return {"merges": [tuple(x) if isinstance(x, list) else tuple(x.split(" ")) for x in data["model"]["merges"]],
            "end": data["model"]["end_of_word_suffix"] or "", "pattern": split[0]["pattern"]["Regex"],
            "special": [x["content"] for x in data["added_tokens"]]}


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


def merged_length(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many symbols are left once no adjacent pair has a rank; equal ranks merge from the left."""
    size = len(symbols)
    right, left = list(range(1, size + 1)), list(range(-1, size - 1))
    heap = [(rank, i) for i in range(size - 1) if (rank := ranks.get((symbols[i], symbols[i + 1]))) is not None]
    heapq.heapify(heap)
    count = size
    while heap:
        rank, i = heapq.heappop(heap)
        j = right[i]
        if symbols[i] is None or j >= size or ranks.get((symbols[i], symbols[j])) != rank:
            continue  # one of the two has merged with another neighbour since
        symbols[i] += symbols[j]
        symbols[j] = None
        count -= 1
        right[i] = after = right[j]
        if after < size:
            left[after] = i
            if (rank := ranks.get((symbols[i], symbols[after]))) is not None:
                heapq.heappush(heap, (rank, i))
        before = left[i]
        if before >= 0 and (rank := ranks.get((symbols[before], symbols[i]))) is not None:
            heapq.heappush(heap, (rank, before))
    return count


def counter(vocabulary: dict) -> Callable[[str], int]:
    """A function from a text to its number of tokens."""
    ranks: dict[tuple[str, str], int] = {}
    for rank, pair in enumerate(vocabulary["merges"]):
        ranks.setdefault(pair, rank)
    symbols, end = byte_symbols(), vocabulary["end"]

    class Counts(dict):
        def __missing__(self, word: str) -> int:
            parts = [symbols[b] for b in word.encode()]
            parts[-1] += end
            count = merged_length(parts, ranks)
            if len(word) <= _LONGEST_REMEMBERED:
                self[word] = count
            return count

    class RunCounts(dict):
        def __missing__(self, run: str) -> int:
            count = sum(map(counts.__getitem__, pieces(run)))
            if len(run) <= _LONGEST_REMEMBERED:
                self[run] = count
            return count

    counts, runs = Counts(), RunCounts()
    pieces = regex.compile(vocabulary["pattern"]).findall
    special = regex.compile("|".join(map(regex.escape, vocabulary["special"]))) if vocabulary["special"] else None

    def count(text: str) -> int:
        parts = special.split(text) if special else [text]
        total = len(parts) - 1
        for part in parts:
            # Lower case letter by letter: a capital sigma never takes its word-final form.
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            total += sum(map(runs.__getitem__, part.replace("\n", " ").replace("\t", " ").split(" ")))
        for seen in (counts, runs):
            if len(seen) > _REMEMBERED:
                seen.clear()
        return total

    return count


@functools.lru_cache(maxsize=1)
def _counter_of(handle) -> Callable[[str], int]:
    return counter(handle.value)


def count_tokens(docs: DataFrame, vocabulary_path: str, limit: int = 2048, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit``).

    A null or empty text has no bytes and no tokens.  Repeated rows, null ids
    and further columns of any name don't matter; an empty table gives none.
    The merge table is broadcast: its size is the vocabulary's, not the data's.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    id_type = docs.schema[id_col].dataType.simpleString()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter_of(shared)
        for batch in batches:
            n = pa.array([count(x.as_py() or "") for x in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), n], ["id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"))
    return rows.mapInArrow(counted, f"id {id_type}, n_bytes long, n_tokens long").select(
        F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
