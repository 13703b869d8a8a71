"""Language of a text, from the characters that it uses side by side.

Texts are described by hashed runs of one to three characters, weighted by TF-IDF. Sparse multinomial
logistic regression learns the languages, trained by follow-the-regularised-leader with an elastic-net
penalty, and a temperature fitted on texts set aside makes its probabilities honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from demandkit.llm.counters import counted
from demandkit.llm.frames import beside, documents, mapped, stored
from demandkit.llm.words import pieces

FEATURES = 1 << 15
_LONGEST = 3
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
#: Bytes of text that are looked at together; each takes about 60 bytes of memory.
PIECE_BYTES = 250_000
#: Brings TF-IDF weights, which shrink with a text's variety, near one.
_GAIN = 100.0


def _runs(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all character runs, a row for each length, and where each text begins and ends."""
    gap = "\0" * _LONGEST
    codes = np.frombuffer((gap.join(t.lower() for t in texts) + gap).encode("utf-32-le", "surrogatepass"), "<u4")
    sizes = np.array([len(t.lower()) for t in texts], np.int64)
    first = np.cumsum(sizes + _LONGEST) - sizes - _LONGEST
    hashes, total = [], np.zeros(len(codes) - _LONGEST + 1, np.uint32)
    for i in range(_LONGEST):
        total = (total ^ codes[i : i + len(total)]) * _FACTORS[i]
        hashes.append((total ^ (total >> np.uint32(15))) * _FACTORS[i - 1] >> np.uint32(17))
    return np.stack(hashes), np.stack([first, first + sizes], axis=1)


def _count_texts(batch: pa.RecordBatch, counters: np.ndarray) -> None:
    """Add one to each feature that a text has."""
    for piece in pieces(batch, "text", PIECE_BYTES):
        runs, places = _runs(piece.column("text").to_pylist())
        for start, end in places.tolist():
            own = np.zeros(FEATURES, bool)
            own[runs[:, start:end].ravel()] = True
            counters += own


@dataclass
class LanguageModel:
    """Weights of each feature (TF-IDF included) and a bias for every language, divided by the temperature."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: list[str]) -> np.ndarray:
        runs, places = _runs(texts)
        scores = np.zeros((runs.shape[1] + 1, len(self.languages)), np.float32)
        for own in runs:
            scores[:-1] += self.weights[own]
        sums = np.add.reduceat(scores, places.ravel(), axis=0)[::2].astype(float)
        sizes = places[:, 1] - places[:, 0]
        sums[sizes == 0] = 0
        return _softmax(sums / np.maximum(1, _LONGEST * sizes)[:, None] + self.bias)


def _softmax(scores: np.ndarray) -> np.ndarray:
    odds = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return odds / odds.sum(axis=-1, keepdims=True)


def fit_leader(
    rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int, passes: int = 4, rate: float = 0.5, l1: float = 0.02, l2: float = 0.01
) -> np.ndarray:
    """Weights (features and a last row for the bias, by class) of sparse examples (features, values, class).

    Each weight follows the regularised leader: it stays zero until its gradients add up to more than l1.
    """
    pull, squares = np.zeros((FEATURES + 1, classes)), np.zeros((FEATURES + 1, classes))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        z = pull[at]
        shrunk = np.sign(z) * np.maximum(0, np.abs(z) - l1)
        return -shrunk / ((1 + np.sqrt(squares[at])) / rate + l2)

    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            at, values, own = rows[i]
            w = weights(at)
            error = _softmax(values @ w)
            error[own] -= 1
            gradient = values[:, None] * error
            step = (np.sqrt(squares[at] + gradient**2) - np.sqrt(squares[at])) / rate
            pull[at] += gradient - step * w
            squares[at] += gradient**2
    return weights(slice(None))


def _temperature(scores: np.ndarray, own: np.ndarray) -> float:
    """The divisor of scores under which the true classes are most likely.

    The true class counts a little under one, as if one more text had been wrong; without that, texts that
    are all told apart would ask for full certainty.
    """
    count, classes = scores.shape
    if not count or classes < 2:
        return 1.0
    doubt = 1 / (count + 2)
    targets = np.full(scores.shape, doubt / (classes - 1))
    targets[np.arange(count), own] = 1 - doubt
    choices = np.logspace(-2, 2, 161)
    losses = [-(targets * np.log(np.maximum(1e-300, _softmax(scores / t)))).sum() for t in choices]
    return float(choices[int(np.argmin(losses))])


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "text", PIECE_BYTES):
            runs, places = _runs(piece.column("text").to_pylist())
            found = [np.unique(runs[:, a:b], return_counts=True) for a, b in places.tolist()]
            yield pa.RecordBatch.from_arrays(
                [piece.column("lang"), pa.array([x.astype(np.int32) for x, _ in found], pa.list_(pa.int32())), pa.array([n.astype(np.float32) for _, n in found], pa.list_(pa.float32()))],
                ["lang", "features", "counts"],
            )


def train_languages(labelled: DataFrame, per_language: int = 1000) -> LanguageModel:
    """Learn from columns id, text and lang (no nulls).

    Document frequencies are those of all rows. The regression sees at most ``per_language`` texts of each
    language, those with the lowest hashes of their ids; a fifth of them sets the temperature.
    """
    texts = labelled.select("text")
    having = counted(texts, _count_texts, FEATURES)
    total = int(having.max(initial=0))
    rarity = np.log((1 + total) / (1 + having)) + 1

    # Only ids with hashes so low that about 1.3 * per_language of a language are left go to the exact ranking.
    ids = stored(labelled.select("id", "lang", F.xxhash64("id").alias("mix")), "labelled-ids")
    share = (1.3 * per_language + 50) / F.count(F.lit(1))
    highest = stored(ids.groupBy("lang").agg((F.least(share, F.lit(1.0)) * 2.0**64 - 2.0**63).alias("highest")), "hash-limits")
    low = ids.join(highest, "lang").filter(F.col("mix") <= F.col("highest"))
    ranked = low.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("mix", "id")))
    chosen = ranked.filter(F.col("rank") <= per_language).select("id").distinct()
    sample = labelled.join(beside(chosen), "id").select("lang", "text")
    found = mapped(sample, _described, "lang string, features array<int>, counts array<float>").toArrow()
    languages = sorted(set(found.column("lang").to_pylist()))
    rows = []
    for lang, at, counts in zip(found.column("lang").to_pylist(), found.column("features"), found.column("counts")):
        at, counts = at.values.to_numpy(), counts.values.to_numpy().astype(float)
        if len(at):
            values = _GAIN * counts / counts.sum() * rarity[at]
            rows.append((np.append(at, FEATURES), np.append(values, 1.0), languages.index(lang)))
    rows.sort(key=lambda row: (row[2], len(row[0]), row[1].tolist()))
    fitted = fit_leader([row for i, row in enumerate(rows) if i % 5], len(languages))
    aside = rows[::5]
    scores = np.array([values @ fitted[at] for at, values, _ in aside]).reshape(len(aside), len(languages))
    warmth = _temperature(scores, np.array([own for *_, own in aside], int))
    weights = (_GAIN * rarity[:, None] * fitted[:-1] / warmth).astype(np.float32)
    return LanguageModel(languages, weights, fitted[-1] / warmth)


def _predicted(text: str, model: Broadcast):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = np.array(model.value.languages, object)
        for batch in batches:
            for piece in pieces(batch, text, PIECE_BYTES):
                chances = model.value.probabilities(piece.column(text).fill_null("").to_pylist())
                piece = piece.append_column("lang_pred", pa.array(languages[chances.argmax(axis=1)], pa.string()))
                yield piece.append_column("score", pa.array(chances.max(axis=1)))

    return predict


def predict_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add lang_pred and score (the prediction's probability); input columns of these names are replaced.

    Texts that are null or have no letter get ``und`` and 0, and so do all if no language was learned.
    """
    docs = docs.drop("lang_pred", "score")
    spoken = F.coalesce(F.col(text).rlike("\\p{L}"), F.lit(False))
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0)})
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), "spoken boolean, lang_pred string, score double"])
    asked = docs.select("*", spoken.alias("spoken"))
    found = mapped(asked, _predicted(text, docs.sparkSession.sparkContext.broadcast(model)), schema)
    return found.withColumns(
        {"lang_pred": F.when(F.col("spoken"), F.col("lang_pred")).otherwise("und"), "score": F.when(F.col("spoken"), F.col("score")).otherwise(0.0)}
    ).drop("spoken")


def held_out(doc_id: str = "doc_id") -> Column:
    """The third of all documents that training leaves out, by checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def corpus_model(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from the texts with a known language that aren't held out."""
    known = docs.filter(~held_out(doc_id) & F.col(lang).isNotNull() & F.coalesce(F.col(text).rlike("\\p{L}"), F.lit(False)))
    return train_languages(known.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    docs = documents(spark, folder)
    asked = docs.select("doc_id", held_out().alias("held_out"), "text")
    return predict_languages(asked, corpus_model(docs)).drop("text")
