"""Packing tokenized documents into as few fixed-length sequences as possible.

What can be packed together depends on lengths alone, and there are no more
different lengths than a sequence has tokens.  So the documents are counted by
length, the counts are packed, and the result is dealt to the documents by
their rank among those of the same length.  Neither the counts nor the packing
grow with the number of documents.

The packing first applies the reduction of Martello and Toth ("Lower bounds
and reduction procedures for the bin packing problem", 1990): where one set of
documents is at least as good as every other that a document could share a
sequence with, it is fixed for good.  Best fit packs the remainder, the
longest documents first.
"""

from __future__ import annotations

import bisect
import functools
import os
import zlib
from array import array
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_library
from ..sources.tables import read_table
from .order import running_totals

CAPACITY = 4096
#: Follows the ids of each document.
END = 1
#: Most words whose ids a Python worker remembers; about 100 MB.
REMEMBERED = 500_000

PIECES = "array<struct<piece: int, start: long, length: int, ids_crc32: long>>"


class WordTokenizer:
    """Token ids of whole texts, word by word.

    For tokenizers that never join characters across white space; a text's
    ids are then those of its words, and each word is tokenized once.
    """

    def __init__(self, definition: str):
        # The task has one core; threads of the tokenizer's own would take those of other tasks.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_str(definition)
        self.known: dict[bytes, bytes] = {}
        # Most words are ASCII letters with a full stop or comma.  If the tokenizer takes these apart and in lower
        # case, its vocabulary can be asked for the parts at once.
        example = self.whole.encode("Thus., ended", add_special_tokens=False).ids
        self.splits = example == [i for part in ("thus", ".,", "ended") for i in self._part(part)]

    def _part(self, part: str) -> list[int]:
        return [token.id for token in self.whole.model.tokenize(part)]

    def _learn(self, words: list[bytes]) -> None:
        rest = []
        for word in words:
            letters = word.rstrip(b".,")
            if self.splits and letters.isalpha():
                ids = self._part(letters.lower().decode()) + self._part(word[len(letters) :].decode())
                self.known[word] = array("I", ids).tobytes()
            else:
                rest.append(word)
        encoded = self.whole.encode_batch_fast([w.decode() for w in rest], add_special_tokens=False)
        self.known.update((w, array("I", e.ids).tobytes()) for w, e in zip(rest, encoded, strict=True))

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit numbers."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        words = [text.encode().split() for text in texts]
        self._learn(list({word for found in words for word in found if word not in self.known}))
        return [b"".join(map(self.known.__getitem__, found)) for found in words]


@functools.lru_cache(maxsize=1)
def tokenizer_of(definition: str) -> WordTokenizer:
    """The tokenizer of this Python worker, so that later tasks know the words of earlier ones."""
    return WordTokenizer(definition)


def tokenize(docs: DataFrame, definition: str, capacity: int = CAPACITY) -> DataFrame:
    """The documents as pieces of at most ``capacity`` tokens: doc_id, piece, start, length, ids_crc32.

    ``END`` follows the ids of each document, so an empty or NULL text is one
    piece of length 1.  Only documents longer than a sequence are cut.
    """
    ship_library(docs.sparkSession)

    @F.pandas_udf(PIECES)
    def pieces(texts: pd.Series) -> pd.Series:
        tokenizer, cut = tokenizer_of(definition), []
        for at in range(0, len(texts), 100):
            for ids in tokenizer([t or "" for t in texts.iloc[at : at + 100]]):
                ids += array("I", [END]).tobytes()
                parts = [(start, ids[4 * start : 4 * (start + capacity)]) for start in range(0, len(ids) // 4, capacity)]
                cut.append([(i, start, len(own) // 4, zlib.crc32(own)) for i, (start, own) in enumerate(parts)])
        return pd.Series(cut, dtype=object)

    # Each document has a piece. The plain inline would test for that first, and tokenize every text twice.
    return docs.select("doc_id", pieces("text").alias("pieces")).select("doc_id", F.inline_outer("pieces"))


def reduce_instance(counts: np.ndarray) -> list[tuple[int, list[int]]]:
    """Fix sets of lengths that dominate all others, taking them out of ``counts``.

    ``counts[n]`` is the number of documents of length n; the last index is
    the capacity.  Returns (how often, lengths of the set).
    """
    capacity, fixed = len(counts) - 1, []

    def smallest(above: int, number: int) -> list[int]:
        """The shortest documents longer than ``above``, at most ``number``."""
        found = []
        for n in present[bisect.bisect_right(present, above) :]:
            found += [n] * int(min(counts[n] - (n == longest), number - len(found)))
            if len(found) == number:
                break
        return found

    def fitting(room: int, *taken: int) -> int:
        """The longest document of at most ``room``, besides those taken; 0 if there is none."""
        for n in reversed(present[: bisect.bisect_right(present, room)]):
            if counts[n] > (n == longest) + taken.count(n):
                return n
        return 0

    def best_pair(room: int) -> int:
        """The most that two documents fill of ``room``."""
        most = 0
        for n in present[: bisect.bisect_right(present, room)]:
            if counts[n] > (n == longest) and (other := fitting(room - n, n)):
                most = max(most, n + other)
        return most

    for longest in range(capacity, 0, -1):
        while counts[longest]:
            present = np.flatnonzero(counts).tolist()
            room = capacity - longest
            partner = fitting(room)
            few = smallest(0, 3)
            if not partner:
                chosen = [longest]
            elif partner == room or sum(few[:2]) > room or len(few) < 2:
                chosen = [longest, partner]  # fills the sequence, or nothing fits beside it
            elif len(few) == 3 and sum(few) <= room:
                break  # three or more could share the sequence: no set is sure to be best
            elif best_pair(room) <= partner:
                chosen = [longest, partner]
            else:
                third = fitting(room - partner, partner)
                larger = smallest(third, 2)
                if not third or len(larger) == 2 and sum(larger) <= room:
                    break
                chosen = [longest, partner, third]
            times = min(int(counts[n]) // chosen.count(n) for n in chosen)
            for n in chosen:
                counts[n] -= times
            fixed.append((times, chosen))
    return fixed


def best_fit(counts: np.ndarray) -> list[tuple[int, list[int]]]:
    """Pack all documents of ``counts``, longest first, each where it leaves the least room."""
    capacity = len(counts) - 1
    # Sequences filled alike are kept as one entry: by room left, lists of (how many, lengths).
    open_by_room: dict[int, list[tuple[int, tuple]]] = {capacity: []}
    rooms: list[int] = []

    def put(times: int, lengths: tuple, room: int) -> None:
        if room not in open_by_room or not open_by_room[room]:
            bisect.insort(rooms, room)
        open_by_room.setdefault(room, []).append((times, lengths))

    for n in range(capacity, 0, -1):
        left = int(counts[n])
        while left:
            at = bisect.bisect_left(rooms, n)
            if at < len(rooms):
                room = rooms[at]
                times, lengths = open_by_room[room].pop()
                if not open_by_room[room]:
                    rooms.pop(at)
            else:
                room, times, lengths = capacity, left, ()
            # A sequence that got one of them has the least room for the next, as long as that fits.
            each = min(room // n, left)
            used = min(times, left // each)
            put(used, (*lengths, (n, each)), room - each * n)
            if lengths and times > used:
                put(times - used, lengths, room)
            left -= used * each
    return [
        (times, [n for n, each in lengths for _ in range(each)]) for found in open_by_room.values() for times, lengths in found
    ]


def plan(counts: np.ndarray) -> pd.DataFrame:
    """Where documents go by their rank among all, shortest first.

    Rows (first, sequence, each, offset, length): from rank ``first`` on, each
    sequence from ``sequence`` on takes ``each`` documents, from ``offset`` on.
    """
    rest = counts.copy()
    packed = reduce_instance(rest) + best_fit(rest)
    following = np.concatenate([[0], np.cumsum(counts)[:-1]])
    rows, sequence = [], 0
    for times, lengths in packed:
        offset = 0
        for n in sorted(set(lengths), reverse=True):
            each = lengths.count(n)
            rows.append((int(following[n]), sequence, each, offset, n))
            following[n] += times * each
            offset += n * each
        sequence += times
    return pd.DataFrame(rows, columns=["first", "sequence", "each", "offset", "length"]).sort_values("first")


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (doc_id, piece, length, ...) with sequence_id and offset.

    Offsets leave no gaps.  Rows that share doc_id and piece are packed each
    on its own.  An empty table gives an empty result.
    """
    ranked = running_totals(pieces, ["length", "doc_id", "piece"])
    counts = np.zeros(capacity + 1, np.int64)
    # One row per length, at most `capacity` of them.
    for row in ranked.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    steps = {name: column.to_numpy() for name, column in plan(counts).items()}

    @F.pandas_udf("sequence_id long, offset long")
    def place(positions: pd.Series) -> pd.DataFrame:
        position = positions.to_numpy()
        step = np.searchsorted(steps["first"], position, side="right") - 1
        turn = position - steps["first"][step]
        each = steps["each"][step]
        offset = steps["offset"][step] + turn % each * steps["length"][step]
        return pd.DataFrame({"sequence_id": steps["sequence"][step] + turn // each, "offset": offset})

    return ranked.select(*pieces.columns, place("position").alias("place")).select(*pieces.columns, "place.*")


def read_definition(path: str | None = None) -> str:
    """The tokenizer's definition; by default the word-level one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Tokenize and pack ``docs``: doc_id, piece, start, length, ids_crc32, sequence_id, offset."""
    packed = pack(tokenize(docs, read_definition(tokenizer)))
    return packed.withColumn("length", F.col("length").cast("long"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents of a folder, packed into sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"))
