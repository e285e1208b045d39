"""Document quality by ordinal regression on graded ratings.

Ratings are ordered grades (0 worst). One weight per hashed text feature is shared by all
grades, and ordered thresholds cut the score into grades (a cumulative-link model with a
logistic link)::

    P(grade > k) = sigmoid(score(text) - threshold[k])

so the model gives an expected grade and, for selection, the tail probability of reaching
a wanted grade.

Features of a text are its distinct lower-cased words, each worth 1, and the share of its
words that have a certain shape (capitals, symbol endings, bare symbols, repeats of the
word before), which tells running text from shouting, tables and filler. Only words whose
texts are graded clearly unlike the rest get a weight: a long text has hundreds of other
words, and their chance weights together would outweigh the few that matter, such as insults
in well-written text.

The model is fitted on at most ``max_rows`` rated documents, chosen by a hash of their id,
and is the size of its hashed weight table whatever the corpus. Scoring reads every
document once, whole, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from podium.llm.pieces import list_array, text_slices

SHAPES = ("capitals", "symbol_end", "no_letter", "repeat")
PUNCTUATION = ".,;:!?\"'()[]"
SLOTS = 1 << 20
WORD_LIMIT = 100_000


@dataclass(frozen=True)
class QualityModel:
    """Hashed feature weights and ascending grade thresholds."""

    weights: np.ndarray
    thresholds: np.ndarray
    grades: tuple[int, ...]


class _WordSlots(dict):
    """Word -> its hashed slot and shape flags in one number, computed when first seen."""

    def __missing__(self, word: str) -> int:
        bare = word.strip(PUNCTUATION)
        if not any(c.isalpha() for c in bare):
            shape = 4
        else:
            shape = (1 if len(bare) > 1 and bare.isupper() else 0) | (
                2 if word.endswith("!!") or not bare[-1].isalnum() else 0
            )
        slot = len(SHAPES) + xxh3_64_intdigest(bare.lower().encode()) % (SLOTS - len(SHAPES))
        value = self[word] = slot << 3 | shape
        return value


_slots = _WordSlots()


def text_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """(distinct word slots, shape shares) of one text; a null text has no words."""
    if len(_slots) > WORD_LIMIT:
        _slots.clear()
    words = (text or "").split()
    if not words:
        return np.zeros(0, np.int32), np.zeros(len(SHAPES), np.float32)
    codes = np.fromiter(map(_slots.__getitem__, words), np.int32, len(words))
    slots = codes >> 3
    counts = [np.count_nonzero(codes & flag) for flag in (1, 2, 4)] + [np.count_nonzero(slots[1:] == slots[:-1])]
    return np.unique(slots), np.array(counts, np.float32) / np.float32(len(words))


def fit_ordinal(
    rows: list[np.ndarray],
    shares: np.ndarray,
    grades: np.ndarray,
    l2: float = 1.0,
    min_texts: int = 5,
    min_gap: float = 4.0,
    steps: int = 150,
) -> QualityModel:
    """Fit shared weights and ordered thresholds by full-batch Adam on the log likelihood.

    A word gets a weight if ``min_texts`` texts or more hold it and, at one threshold or
    more, the share of them graded above it lies ``min_gap`` standard errors or more from the
    share of all texts. Grades are the distinct values
    present; one grade only gives a model that always answers it.
    """
    levels, y = np.unique(grades, return_inverse=True)
    weights = np.zeros(SLOTS, np.float32)
    if len(levels) < 2:
        return QualityModel(weights, np.zeros(0), tuple(map(int, levels)))
    sizes = np.array([len(r) for r in rows])
    flat = np.concatenate(rows)
    n, cuts = len(rows), len(levels) - 1
    above = (y[:, None] > np.arange(cuts)[None, :]).astype(np.float64)
    texts_with = np.bincount(flat, minlength=SLOTS)
    telling = np.zeros(SLOTS, bool)
    for graded_above in above.T:
        rate = graded_above.mean()
        gap = np.abs(np.bincount(flat, np.repeat(graded_above, sizes), SLOTS) - rate * texts_with)
        telling |= gap >= min_gap * np.sqrt(rate * (1 - rate) * texts_with)
    used = np.flatnonzero((texts_with >= min_texts) & telling)
    column = np.full(SLOTS, -1, np.int32)
    column[used] = np.arange(len(used))
    row = np.repeat(np.arange(len(rows), dtype=np.int32), sizes)
    keep = column[flat] >= 0
    row, col = row[keep], column[flat[keep]]
    share = np.clip(above.mean(0), 1e-3, 1 - 1e-3)
    params = np.concatenate([np.zeros(len(used) + len(SHAPES)), -np.log(share / (1 - share))])
    first, second = np.zeros_like(params), np.zeros_like(params)
    k = len(used)
    for step in range(1, steps + 1):
        score = np.bincount(row, params[col], n) + shares @ (10 * params[k : k + len(SHAPES)])
        cut = params[k + len(SHAPES) :]
        tail = np.hstack([np.ones((n, 1)), 1 / (1 + np.exp(-(score[:, None] - cut))), np.zeros((n, 1))])
        here, at = tail[np.arange(n), y], tail[np.arange(n), y + 1]
        # d log(here - at) / d score, and per threshold
        chance = np.maximum(here - at, 1e-9)
        slope_here, slope_at = here * (1 - here), at * (1 - at)
        by_score = (slope_here - slope_at) / chance
        by_cut = np.zeros((n, cuts + 2))
        by_cut[np.arange(n), y] -= slope_here / chance
        by_cut[np.arange(n), y + 1] += slope_at / chance
        grad = np.concatenate(
            [np.bincount(col, by_score[row], k), 10 * (by_score @ shares), by_cut[:, 1:-1].sum(0)]
        )
        grad[:k] -= l2 * params[:k]
        grad /= n
        first = 0.9 * first + 0.1 * grad
        second = 0.99 * second + 0.01 * grad**2
        params += 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        params[k + len(SHAPES) :] = np.sort(params[k + len(SHAPES) :])
    weights[used] = params[:k]
    weights[: len(SHAPES)] = 10 * params[k : k + len(SHAPES)]
    return QualityModel(weights, params[k + len(SHAPES) :], tuple(map(int, levels)))


def fit_quality_model(
    docs: DataFrame, ratings: DataFrame, max_rows: int = 10_000, id_col: str = "doc_id", text_col: str = "text"
) -> QualityModel:
    """Fit on the texts of at most ``max_rows`` rated documents.

    ``ratings`` has (``id_col``, grade). Rows are drawn by a hash of the id, so reruns use the
    same ones; null ids and grades are left out. The driver receives the features of those
    rows only.
    """
    rated = ratings.select(ratings[id_col].alias("id"), ratings["grade"].cast("int").alias("grade")).dropna()
    drawn = rated.orderBy(F.xxhash64("id"), "id", "grade").limit(max_rows)
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).join(drawn, "id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            found = [text_features(t) for t in batch.column("text").to_pylist()]
            slots, shares = (np.concatenate(x) for x in zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").cast(pa.string()), batch.column("grade"),
                    list_array(slots, np.array([len(x) for x, _ in found]), pa.int32()),
                    list_array(shares, np.full(len(found), len(SHAPES)), pa.float32()),
                ],
                names=["id", "grade", "slots", "shares"],
            )

    table = texts.mapInArrow(features, "id string, grade int, slots array<int>, shares array<float>").toArrow()
    table = table.sort_by([("id", "ascending"), ("grade", "ascending")]).combine_chunks()
    if not table.num_rows:
        return QualityModel(np.zeros(SLOTS, np.float32), np.zeros(0), ())
    rows = [np.asarray(x.values) for x in table.column("slots")]
    shares = np.array(table.column("shares").to_pylist(), np.float32)
    return fit_ordinal(rows, shares, np.asarray(table.column("grade")))


def quality_of(text: Column, model: QualityModel) -> Column:
    """Struct of expected_grade and top_chance, the probability of the best grade.

    A null or empty text is scored as a text without features. A model fitted on one grade
    gives every text that grade with certainty; one fitted on no rows gives null.
    """
    levels = np.array(model.grades, float)

    @F.pandas_udf("expected_grade double, top_chance double")
    def score(texts: pd.Series) -> pd.DataFrame:
        found = map(text_features, texts)
        total = np.array([model.weights[s].sum() + h @ model.weights[: len(SHAPES)] for s, h in found], float)
        tails = np.column_stack([np.ones(len(total)), 1 / (1 + np.exp(model.thresholds - total[:, None]))])
        if not len(levels):
            return pd.DataFrame({"expected_grade": [None] * len(total), "top_chance": [None] * len(total)}, dtype=float)
        expected = levels[0] + tails[:, 1:] @ np.diff(levels)
        return pd.DataFrame({"expected_grade": expected, "top_chance": tails[:, -1]})

    return score(text)


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, expected_grade, top_chance): one row per input row, in one pass."""
    scored = docs.select(docs[id_col].alias("id"), quality_of(docs[text_col], model).alias("q"))
    return scored.select(F.col("id").alias(id_col), "q.expected_grade", "q.top_chance")


def keep_good(docs: DataFrame, model: QualityModel, chance: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose chance of the best grade reaches ``chance``, with all columns.
    A model without grades rejects nothing."""
    return docs.where(F.coalesce(quality_of(docs[text_col], model)["top_chance"] >= chance, F.lit(True)))
