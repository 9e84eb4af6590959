"""Language identification in two steps: the language family first, then the language within it.

A text is described by how often each hashed three-byte sequence of its letters
occurs. One linear support vector machine per pair of families picks the
family, and one per pair of languages within it separates its closely related
members. Spark trains the machines from labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
import regex
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from pawlytics.operators.lineage import materialize

UNDETERMINED = "und"
#: Language codes by family. A language that is not listed is a family of its own.
FAMILIES = {
    "Germanic": "en de nl af sv da no nb nn is fy lb",
    "Romance": "fr es it pt ro ca gl oc",
    "Slavic": "ru uk be pl cs sk bg mk sr hr bs sl",
    "Baltic": "lt lv",
    "Uralic": "fi et hu",
    "Turkic": "tr az kk uz ky tt",
    "Indo-Aryan": "hi bn ur pa mr gu ne si",
    "Dravidian": "ta te kn ml",
    "Semitic": "ar he mt am",
    "Sinitic": "zh yue wuu",
}
FAMILY_OF = {language: family for family, languages in FAMILIES.items() for language in languages.split()}
BUCKETS = 4096
DRAWS = 1 << 52
LETTER = regex.compile(r"\p{L}")
#: ASCII characters other than letters count as a space.
PLAIN = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def describe(text: str) -> np.ndarray:
    """Frequencies of the hashed three-byte sequences of the whole lower-cased text, as a unit vector."""
    data = np.frombuffer(text.lower().encode().translate(PLAIN), np.uint8).astype(np.uint32)
    if len(data) < 3:
        data = np.pad(data, (1, 2 - min(2, len(data))), constant_values=32)
    codes = ((data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761)) >> np.uint32(20)
    counts = np.bincount(codes, minlength=BUCKETS).astype(np.float32)
    return counts / np.linalg.norm(counts)


@F.pandas_udf(ArrayType(FloatType()))
def _described(texts: pd.Series) -> pd.Series:
    return texts.map(describe)


@dataclass
class PairwiseMachines:
    """Linear machines for every pair of ``classes``; the class that wins most pairs is the answer."""

    classes: list[str]
    weights: np.ndarray = field(default_factory=lambda: np.zeros((0, BUCKETS)))
    biases: np.ndarray = field(default_factory=lambda: np.zeros(0))

    @classmethod
    def fit(cls, examples: DataFrame, label: Column, classes: Sequence[str]) -> PairwiseMachines:
        machine = LinearSVC(maxIter=40, regParam=1e-4, standardization=False)
        fitted = [
            machine.fit(examples.where(label.isin(a, b)).select("features", (label == a).cast("double").alias("label")))
            for a, b in combinations(classes, 2)
        ]
        if not fitted:
            return cls(list(classes))
        weights = np.stack([m.coefficients.toArray() for m in fitted])
        return cls(list(classes), weights, np.array([m.intercept for m in fitted]))

    def choose(self, features: np.ndarray) -> tuple[str, float]:
        """The winning class, and how surely it beats its closest rival (0 to 1)."""
        margins = self.weights @ features + self.biases
        wins: dict[str, list[float]] = {c: [] for c in self.classes}
        for (a, b), margin in zip(combinations(self.classes, 2), margins, strict=True):
            wins[a].append(margin)
            wins[b].append(-margin)
        best = max(self.classes, key=lambda c: (sum(m > 0 for m in wins[c]), sum(wins[c])))
        return best, float(1 / (1 + np.exp(-4 * min(wins[best], default=np.inf))))


@dataclass
class LanguageModel:
    """A machine set for the families, and one for the languages of each family."""

    families: PairwiseMachines
    languages: dict[str, PairwiseMachines]

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not self.languages or not LETTER.search(text):
            return UNDETERMINED, 0.0
        features = describe(text)
        family, family_score = self.families.choose(features)
        language, score = self.languages[family].choose(features)
        return language, family_score * score


def draw_examples(labelled: DataFrame, per_language: int) -> DataFrame:
    """About ``per_language`` different texts (lang, text) of every language, and one at least.

    Texts are drawn by a hash, and copies count once. Rows where text or lang is null are left out.
    """
    known = labelled.select("lang", "text", F.pmod(F.xxhash64("text"), F.lit(DRAWS)).alias("draw"))
    known = known.where("text is not null and lang is not null")
    counts = known.select("lang", "draw").distinct().groupBy("lang").agg(F.count("*").alias("n"), F.min("draw").alias("least"))
    limits = {r["lang"]: float(max(r["least"], per_language / r["n"] * DRAWS)) for r in counts.collect()}
    if not limits:
        return known.select("lang", "text").limit(0)
    limit = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair])[F.col("lang")]
    return known.where(F.col("draw") <= limit).dropDuplicates(["lang", "draw"]).select("lang", "text")


def train(labelled: DataFrame, examples_per_language: int = 1500) -> LanguageModel:
    """Fits the machines on rows (text, lang); rows where either is null are left out.

    About ``examples_per_language`` different texts of each language are drawn,
    which bounds the training time whatever the size of the table.
    Without labelled rows the model calls every text undetermined.
    """
    drawn = draw_examples(labelled, examples_per_language)
    examples = materialize(drawn.select("lang", _described("text").alias("features")))
    languages = sorted(r["lang"] for r in examples.select("lang").distinct().collect())
    if not languages:
        return LanguageModel(PairwiseMachines([]), {})
    family_of = {language: FAMILY_OF.get(language, language) for language in languages}
    examples = examples.select("lang", array_to_vector("features").alias("features")).coalesce(4)
    family = F.create_map(*[F.lit(x) for pair in family_of.items() for x in pair])[F.col("lang")]
    names = sorted(set(family_of.values()))
    return LanguageModel(
        PairwiseMachines.fit(examples, family, names),
        {n: PairwiseMachines.fit(examples, F.col("lang"), [k for k, f in family_of.items() if f == n]) for n in names},
    )


def identify(model: LanguageModel, text: Column) -> Column:
    """A struct of lang_pred and score (0 to 1) for the whole of ``text``.

    A text that is null or has no letter is undetermined (``und``), with score 0.
    The column counts as nondeterministic, so that a filter on it stays above it
    and no text is judged twice.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

    return predict.asNondeterministic()(text)


def identify_documents(documents: DataFrame, folds: int = 4, held_out_fold: int = 2) -> DataFrame:
    """Predicts the language of every document after learning from part of the labelled ones.

    Documents whose crc32(doc_id as text) has the remainder ``held_out_fold``
    are never learned from, so that accuracy can be measured on them. Returns
    doc_id, held_out, lang_pred and score for each row, repeated rows included.
    A document without an id is never learned from, nor does it count as held out.
    """
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds)) == held_out_fold
    model = train(documents.where(~held_out))
    found = documents.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), identify(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.*")
