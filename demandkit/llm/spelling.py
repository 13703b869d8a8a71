"""Group the spelling variants of a corpus: words one edit apart, tied to the form that is far more frequent.

Two words differ by one inserted, deleted or replaced character exactly if their common prefix and common
suffix together reach the longer word's length less one. One of the two is then at least half as long
as the longer word, so all such pairs meet in cells of words that share half of their letters at the
start or at the end. Cells are cut into tiles of bounded size. A tile compares two blocks of words at once,
as matrices of code points.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.llm.frames import mapped, stored
from demandkit.llm.words import pieces

#: Letters of a word, once A-Z are lower-cased. They all have one byte in Latin-1.
LETTERS = "a-zÀ-ÿ"
#: Different words that a task counts before it passes them on.
HELD_WORDS = 200_000
#: Pairs of words that are compared at once.
PAIRS = 2_000_000


def lowered(text: str) -> bytes:
    """One byte for each character: Latin-1 with A-Z lower-cased, and ``?`` for characters beyond."""
    return text.encode("latin-1", "replace").lower()


def _counting(text: str, least_length: int):
    words = re.compile(f"[{LETTERS}]{{{least_length},}}".encode("latin-1"))

    def rows(counts: Counter) -> pa.RecordBatch:
        names = pa.array([w.decode("latin-1") for w in counts], pa.string())
        return pa.RecordBatch.from_arrays([names, pa.array(counts.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for piece in pieces(batch, text):
                for value in piece.column(text).to_pylist():
                    if value:
                        counts.update(words.findall(lowered(value)))
                if len(counts) > HELD_WORDS:
                    yield rows(counts)
                    counts = Counter()
        yield rows(counts)

    return count


def word_counts(docs: DataFrame, text: str = "text", least_length: int = 1) -> DataFrame:
    """How often each word occurs in all texts: word, n.

    Words are maximal runs of A-Z, a-z and U+00C0 to U+00FF with A-Z lower-cased; words under
    ``least_length`` characters are left out. A null text has no words.
    """
    counted = mapped(docs.select(F.col(f"`{text}`").alias("text")), _counting("text", least_length), "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def shared_ends(first: np.ndarray, second: np.ndarray, known: int = 0) -> np.ndarray:
    """Length of the common prefix of each row of ``first`` with each row of ``second``; ``known`` is sure."""
    alive = np.ones((len(first), len(second)), bool)
    shared = np.full(alive.shape, known, np.uint16 if first.shape[1] < 1 << 16 else np.int64)
    for place in range(known, first.shape[1]):
        alive &= first[:, place, None] == second[None, :, place]
        if not alive.any():
            break
        shared += alive
    return shared


def near_in_tile(words: list[str], longer: int, at_end: bool, block: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of places in ``words`` that are one edit apart, in both directions.

    Words have ``longer`` characters or one less, and share half of ``longer`` at the start, or at the end.
    At least one word of a pair has ``longer``. Pairs that also share half at the start are left to the cell of that
    start. ``block`` restricts pairs to words of different blocks.
    """
    left = np.array(words, f"U{longer}").view(np.uint32).reshape(len(words), longer)
    short = left[:, -1] == 0
    right = np.where(short[:, None], np.roll(left, 1, axis=1), left)[:, ::-1]
    whole, half = np.flatnonzero(~short), longer // 2
    found = []
    step = max(1, PAIRS // len(words))
    for rows in (whole[i : i + step] for i in range(0, len(whole), step)):
        prefix = shared_ends(left[rows], left, 0 if at_end else half)
        near = (prefix < half) if at_end else (prefix < longer)
        near &= prefix + shared_ends(right[rows], right, half if at_end else 0) >= longer - 1
        if block is not None:
            near &= block[rows][:, None] != block[None, :]
        a, b = np.nonzero(near)
        found.append((rows[a], b))
    a, b = (np.concatenate([f[i] for f in found] or [np.zeros(0, np.int64)]) for i in (0, 1))
    mirrored = short[b]
    return np.concatenate([a, b[mirrored]]), np.concatenate([b, a[mirrored]])


_NEAR = {"word": pa.string(), "n_near": pa.int64(), "form": pa.string(), "form_n": pa.int64()}


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of a tile: its near words there, and the most frequent of them."""
    for batch in batches:
        out: dict[str, list] = {name: [] for name in _NEAR}
        members = batch.column("members")
        ends = members.offsets.to_pylist()
        values = members.values
        for i, (longer, at_end, mixed) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("longer", "at_end", "mixed")))):
            own = values.slice(ends[i], ends[i + 1] - ends[i])
            words = own.field("word").to_pylist()
            n = own.field("n").to_numpy(zero_copy_only=False)
            who, other = near_in_tile(words, longer, at_end, own.field("block").to_numpy(zero_copy_only=False) if mixed else None)
            if not len(who):
                continue
            rank = np.empty(len(words), np.int64)
            rank[np.argsort(np.array(words))] = np.arange(len(words))
            order = np.lexsort((rank[other], -n[other], who))
            which, first, counts = np.unique(who[order], return_index=True, return_counts=True)
            best = other[order][first]
            out["word"] += [words[k] for k in which.tolist()]
            out["n_near"] += counts.tolist()
            out["form"] += [words[k] for k in best.tolist()]
            out["form_n"] += n[best].tolist()
        yield pa.RecordBatch.from_pydict(out, pa.schema(_NEAR))


def near_words(words: DataFrame, block: int = 2_000) -> DataFrame:
    """Words of ``words`` (word, n; each word once) that have near words: word, n_near, form, form_n.

    ``form`` is the near word with the largest n, ties to the first in code-point order. A cell of more than
    ``block`` words is cut into blocks, and every pair of its blocks is a tile of its own, so no task depends
    on how many words share their start or end.
    """
    cell = ["longer", "at_end", "shared"]
    half = F.floor(F.col("longer") / 2).cast("int")
    sides = F.array(
        F.struct(F.lit(False).alias("at_end"), F.left("word", half).alias("shared")),
        F.struct(F.lit(True).alias("at_end"), F.right("word", half).alias("shared")),
    )
    length = F.length("word")
    cells = words.select("word", "n", F.explode(F.array(length, length + 1)).alias("longer")).select("word", "n", "longer", F.inline(sides))
    sizes = stored(cells.groupBy(*cell).agg(F.count(F.lit(1)).alias("size")).filter(F.col("size") > block), "large-cells")
    blocks = F.ceil(F.coalesce("size", F.lit(1)) / block).cast("int")
    placed = (
        cells.join(sizes, cell, "left")
        .withColumn("block", F.pmod(F.xxhash64("word"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    )
    tiles = (
        placed.groupBy(*cell, F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))
        .agg(F.collect_list(F.struct("word", "n", "block")).alias("members"))
        .filter((F.size("members") > 1) & F.exists("members", lambda m: F.length(m.word) == F.col("longer")))
        .select("longer", "at_end", (F.col("one") != F.col("two")).alias("mixed"), "members")
    )
    found = mapped(tiles, _tiles, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), F.col("form").alias("form")))
    return (
        found.groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), best.alias("best"))
        .select("word", "n_near", "best.form", (-F.col("best.n")).alias("form_n"))
    )


def followed(forms: DataFrame) -> DataFrame:
    """Where each chain of forms ends: word, root. ``forms`` (word, form) must have no circles.

    Each round doubles the steps that a word has gone.
    """
    links = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        beyond = links.select(F.col("word").alias("at"), F.col("root").alias("beyond"))
        further = links.join(beyond, F.col("root") == F.col("at"), "left")
        links = stored(further.select("word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")), "word-roots")
        if links.filter("moved").isEmpty():
            return links.select("word", "root")


def spelling_variants(
    docs: DataFrame, text: str = "text", least_length: int = 6, least_count: int = 5, ratio: int = 5, block: int = 2_000
) -> DataFrame:
    """Every frequent word with the form it is probably a variant of: word, form, root, n, n_near, form_n.

    Words (see :func:`word_counts`) have ``least_length`` characters and occur ``least_count`` times in all texts
    together. ``n_near`` counts the words one edit away. ``form`` is the most frequent of them if it occurs at
    least ``ratio`` times as often as the word, else null, and ``root`` is where following forms ends: the word
    itself if it has none. Other columns of ``docs`` are ignored; an empty table or null texts give no words.
    """
    if ratio < 2:
        raise ValueError("forms must be more frequent than their variants, or chains of forms could run in circles")
    words = stored(word_counts(docs, text, least_length).filter(F.col("n") >= least_count), "word-counts")
    near = words.join(near_words(words, block), "word", "left").withColumn("varies", F.col("form_n") >= ratio * F.col("n"))
    near = stored(near, "near-words")
    roots = followed(near.filter("varies"))
    return near.join(roots, "word", "left").select(
        "word",
        F.when(F.col("varies"), F.col("form")).alias("form"),
        F.coalesce("root", "word").alias("root"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(F.col("varies"), F.col("form_n")).alias("form_n"),
    )
