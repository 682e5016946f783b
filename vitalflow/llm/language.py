"""Language identification in two steps: first the family, then the language within it.

Texts are vectors of byte trigrams. A linear support vector machine for every pair of
families votes on the family; machines for every pair of its languages, which only ever
saw those two close relatives, vote on the language.

The machines are fitted on a bounded sample, ``per_language`` texts of each language
chosen by a hash of their id. Each pair of classes is one group that fits in one task.
Predictions read whole texts. A text that is null or has no letter is ``und``, with
score 0, as is every text if there is nothing to learn from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from vitalflow.llm.columns import column, free_name, uniform
from vitalflow.llm.textbytes import chunks

# Languages of a family; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af lb yi",
    "romance": "fr es it pt ro ca gl oc",
    "slavic": "ru uk be pl cs sk bg sr hr bs sl mk",
    "baltic": "lt lv",
    "uralic": "fi et hu",
    "turkic": "tr az kk uz ky tk",
    "indic": "hi ur bn mr ne pa gu",
}
UNKNOWN = "und"
SIZE = 4096  # trigrams are hashed to so many features
PER_LANGUAGE = 400

# Letters and bytes beyond ASCII keep their value; all else separates words.
_LETTERS = np.full(256, 0x20, np.uint32)
_LETTERS[[*range(97, 123), *range(128, 256)]] = [*range(97, 123), *range(128, 256)]


def family_of(language: str) -> str:
    return next((f for f, members in FAMILIES.items() if language in members.split()), language)


def features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Rows of unit length: square roots of the trigram counts of each text."""
    for first, data, offsets in chunks(pc.utf8_lower(texts.cast(pa.large_string())), 1 << 18):
        codes = _LETTERS[data]
        # A trigram ends at every byte but a space after a space, and begins in its own text.
        blank = codes == 0x20
        one = np.concatenate([[np.uint32(0x20)], codes[:-1]])
        two = np.concatenate([[np.uint32(0x20)] * 2, codes[:-2]])[: len(codes)]
        begins = offsets[:-1][offsets[:-1] < len(codes)]
        one[begins] = two[begins] = 0x20
        second = begins + 1
        two[second[second < len(codes)]] = 0x20
        grams = (codes | one << np.uint32(8) | two << np.uint32(16)) * np.uint32(2654435761) >> np.uint32(20)
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        told = ~(blank & (one == 0x20))
        counts = np.bincount(text[told] * SIZE + grams[told], minlength=(len(offsets) - 1) * SIZE)
        rows = np.sqrt(counts.reshape(-1, SIZE).astype(np.float32))
        yield rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def fit_machine(rows: np.ndarray, side: np.ndarray, penalty: float = 1e-3, steps: int = 400) -> np.ndarray:
    """Weights and bias of a linear support vector machine with squared hinge loss. ``side``
    is 1 or -1; both sides count alike, however many rows they have."""
    rows = np.hstack([rows, np.ones((len(rows), 1), np.float32)])
    worth = np.where(side > 0, 0.5 / max((side > 0).sum(), 1), 0.5 / max((side < 0).sum(), 1)).astype(np.float32)
    weights = ahead = np.zeros(rows.shape[1], np.float32)
    pace = 1 / (penalty + 2 * float((worth * (rows**2).sum(1)).sum()))
    for step in range(steps):
        short = np.maximum(0, 1 - side * (rows @ ahead))
        slope = penalty * ahead - 2 * rows.T @ (worth * side * short)
        new = ahead - pace * slope
        ahead = new + step / (step + 3) * (new - weights)
        weights = new
    return weights.astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """``pairs`` has two classes for each column of ``weights``."""

    families: dict[str, list[str]]
    pairs: list[tuple[str, str]]
    weights: np.ndarray

    def vote(self, margins: np.ndarray, classes: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The class with most pairs won, ties to the larger sum of margins; and how sure the
        closest of its pairs is."""
        if len(classes) == 1:
            return np.zeros(len(margins), np.int64), np.ones(len(margins))
        won = np.zeros((len(margins), len(classes)))
        least = np.full((len(margins), len(classes)), np.inf)
        for i, pair in enumerate(self.pairs):
            if pair[0] in classes and pair[1] in classes:
                for name, m in ((pair[0], margins[:, i]), (pair[1], -margins[:, i])):
                    k = classes.index(name)
                    won[:, k] += (m > 0) + np.tanh(m) / (4 * len(classes))
                    least[:, k] = np.minimum(least[:, k], m)
        best = won.argmax(1)
        return best, 1 / (1 + np.exp(-4 * least[np.arange(len(best)), best]))

    def predict(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        margins = rows @ self.weights[:-1] + self.weights[-1]
        names = sorted(self.families)
        family, sure = self.vote(margins, [f"family {n}" for n in names])
        language = np.empty(len(rows), object)
        for i, name in enumerate(names):
            own = np.flatnonzero(family == i)
            members = self.families[name]
            best, within = self.vote(margins[own], members)
            language[own] = np.array(members, object)[best]
            sure[own] = sure[own] * within
        return language, sure


def _sample(labelled: DataFrame, per_language: int) -> DataFrame:
    """At most ``per_language`` rows of each language of ``(id, text, lang)``, by a hash of the id.
    Most others are passed over before anything is sorted."""
    counts = labelled.groupBy("lang").count().select(F.col("lang").alias("of"), F.col("count").alias("rows"))
    draw = labelled.withColumn("draw", uniform(F.lit(1), F.col("id"))).join(
        F.broadcast(counts), F.col("lang") == F.col("of")
    ).drop("of")
    likely = draw.where(F.col("draw") * F.col("rows") < 2 * per_language + 50)
    order = Window.partitionBy("lang").orderBy("draw", "id")
    return likely.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language)


def fit_languages(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", per_language: int = PER_LANGUAGE
) -> LanguageModel:
    """Learns from the rows of ``docs`` that have a text with a letter and a language; ``und`` is none."""
    labelled = docs.select(column(docs, doc_id).alias("id"), column(docs, text).alias("text"), column(docs, lang).alias("lang"))
    labelled = labelled.where((F.col("lang") != UNKNOWN) & F.col("text").rlike(r"\p{L}"))
    languages = sorted(r["lang"] for r in labelled.select("lang").distinct().collect())
    families: dict[str, list[str]] = {}
    for name in languages:
        families.setdefault(family_of(name), []).append(name)
    pairs = [(f"family {a}", f"family {b}") for a, b in combinations(sorted(families), 2)]
    pairs += [p for members in families.values() for p in combinations(members, 2)]
    if not pairs:
        return LanguageModel(families, [], np.zeros((SIZE + 1, 0), np.float32))

    roles = [
        (name, number, 1 if k == 0 else -1)
        for number, pair in enumerate(pairs)
        for k, side in enumerate(pair)
        for name in languages
        if side in (name, f"family {family_of(name)}")
    ]
    roles = labelled.sparkSession.createDataFrame(roles, "of string, pair int, side int")

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["lang", "place"])  # rows arrive in any order; sums must not depend on it
        rows = np.vstack(list(features(pa.array(group["text"]))))
        weights = fit_machine(rows, group["side"].to_numpy(np.float32))
        return pd.DataFrame({"pair": group["pair"].iloc[:1], "weights": [weights.tobytes()]})

    sample = _sample(labelled, per_language).join(F.broadcast(roles), F.col("lang") == roles["of"])
    fitted = sample.select("pair", "side", "lang", "place", "text").groupBy("pair").applyInPandas(fit, "pair int, weights binary")
    weights = {r["pair"]: np.frombuffer(r["weights"], np.float32) for r in fitted.collect()}
    return LanguageModel(families, pairs, np.stack([weights[i] for i in range(len(pairs))], 1))


def identify_languages(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``lang_pred`` and ``score`` (0 to 1)."""
    asked = docs.select(column(docs, doc_id).alias("doc_id"), column(docs, text).alias("text"))
    return _labelled(asked, model, "text", ["doc_id"], ["lang_pred", "score"])


def drop_unidentified(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` without the texts that have no language: null, or without a letter. If there was
    nothing to learn from, all others stay, though their language is not known."""
    if not model.families:
        return docs.where(column(docs, text).rlike(r"\p{L}"))
    name, score = free_name(docs, "lang_pred"), free_name(docs, "lang_score")
    found = _labelled(docs, model, text, docs.columns, [name, score])
    return found.where(F.col(name) != UNKNOWN).drop(name, score)


def _labelled(docs: DataFrame, model: LanguageModel, text: str, kept: list[str], names: list[str]) -> DataFrame:
    """The ``kept`` columns of ``docs``, and the language and score under ``names``."""
    silent = free_name(docs, "silent")
    asked = docs.withColumn(silent, ~F.coalesce(column(docs, text).rlike(r"\p{L}"), F.lit(False)))
    schema = StructType([*(docs.schema[c] for c in kept), StructField(names[0], StringType()), StructField(names[1], DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, scores = [np.zeros(0, object)], [np.zeros(0)]
            for rows in features(batch[text]) if model.families else ():
                language, score = model.predict(rows)
                languages.append(language)
                scores.append(score)
            none = batch[silent].to_numpy(zero_copy_only=False) | (not model.families)
            language, score = np.full(len(none), UNKNOWN, object), np.zeros(len(none))
            if model.families:
                language = np.where(none, UNKNOWN, np.concatenate(languages))
                score = np.where(none, 0.0, np.concatenate(scores))
            columns = [*(batch[c] for c in kept), pa.array(language, pa.string()), pa.array(score, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return asked.mapInArrow(run, schema)
