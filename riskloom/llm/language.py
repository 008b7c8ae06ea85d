"""Two-stage language identification: predict the language family, then the language within it.

Every classifier is a linear SVM, trained with MLlib on hashed byte n-grams of the whole text. Families are classified
one-vs-rest. Languages within a family are classified one-vs-one, so each classifier can focus on the few features
that distinguish closely related languages.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LinearSVC
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    create_map,
    lit,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from riskloom.functions.draws import uniform
from riskloom.llm.frames import unique_column_name, working_tables
from riskloom.llm.text import LOWERCASE_ALNUM_TABLE, slice_text_batches, to_utf8_bytes
from riskloom.session import run_in_parallel
from riskloom.sources.files import Folder

UNDETERMINED = "und"

# Groups of closely related languages, by ISO 639-1 code.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "finnic": ("et", "fi"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indo-aryan": ("bn", "hi", "mr", "ne", "ur"),
    "malayic": ("id", "ms"),
}

MAX_LANGUAGES = 1000

_LETTER_PATTERN = r"\p{L}"
_FEATURE_BITS = 12
_NGRAM_MASKS = np.array([[0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)
_NGRAM_HASH_MULTIPLIERS = np.array(
    [[0x9E3779B1], [0x85EBCA77], [0xC2B2AE3D]], np.uint32
)
_EXCERPT_WORDS = (3, 12)
_EXAMPLES_PER_TASK = 6000
_MODEL_FILE = "language_model.json"

ClassSplit = tuple[tuple[str, ...], tuple[str, ...]]


@dataclass(frozen=True)
class LanguageModel:
    """Trained languages by family, and one SVM per class split in `sides`; positive margins favour the first class."""

    families: Mapping[str, tuple[str, ...]]
    sides: tuple[ClassSplit, ...]
    weights: np.ndarray
    intercepts: np.ndarray

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add `family_pred`, `lang_pred` and `score` based only on `text`, replacing input columns with these names.

        The score ranges from 0 to 1 and increases with the smallest margin of the predicted family and language.
        Ties are broken alphabetically. Text that is null or contains no letters is labelled `und` with score 0,
        as is all text if the model has no trained languages.
        """

        @arrow_udf("family_pred string, lang_pred string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            has_letters = pc.match_substring_regex(texts, _LETTER_PATTERN).to_pylist()
            predictions = [
                (
                    self._decide(
                        _extract_features(_split_words(texts[row : row + 1])[0])
                    )
                    if has_letter and self.families
                    else (UNDETERMINED, UNDETERMINED, 0.0)
                )
                for row, has_letter in enumerate(has_letters)
            ]
            fields = {
                "family_pred": pa.string(),
                "lang_pred": pa.string(),
                "score": pa.float64(),
            }
            return pa.array(predictions, pa.struct(fields))

        prediction_col = unique_column_name(docs, "verdict")
        columns = {
            name: col(prediction_col)[name]
            for name in ("family_pred", "lang_pred", "score")
        }
        return (
            docs.withColumn(prediction_col, predict_language("text"))
            .withColumns(columns)
            .drop(prediction_col)
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the model to `model_dir`, raising `FileExistsError` if it already contains one."""
        folder = Folder(spark, model_dir)
        if folder.exists(_MODEL_FILE):
            raise FileExistsError(f"{model_dir} already holds a model.")
        classifiers = {
            "sides": self.sides,
            "weights": self.weights.tolist(),
            "intercepts": self.intercepts.tolist(),
        }
        folder.write_json(_MODEL_FILE, {"families": self.families, **classifiers})

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "LanguageModel":
        saved = Folder(spark, model_dir).read_json(_MODEL_FILE)
        return cls(
            {name: tuple(members) for name, members in saved["families"].items()},
            tuple(
                (tuple(positive), tuple(negative))
                for positive, negative in saved["sides"]
            ),
            np.array(saved["weights"], np.float32).reshape(-1, 2**_FEATURE_BITS),
            np.array(saved["intercepts"]),
        )

    def _decide(self, features: np.ndarray) -> tuple[str, str, float]:
        """Predict the family with the largest margin, then its language with the most one-vs-one votes."""
        margins = dict(
            zip(
                self.sides,
                (self.weights @ features + self.intercepts).tolist(),
                strict=True,
            )
        )

        def get_margin(target: tuple[str, ...], other: tuple[str, ...]) -> float:
            return (
                margins[target, other]
                if (target, other) in margins
                else -margins.get((other, target), -math.inf)
            )

        family_margins = {
            name: get_margin(*_one_vs_rest(self.families, name))
            for name in self.families
        }
        family = max(family_margins, key=family_margins.get)
        members = self.families[family]
        pair_margins = {
            lang: [get_margin((lang,), (other,)) for other in members if other != lang]
            for lang in members
        }
        language = max(
            members,
            key=lambda lang: (
                sum(margin > 0 for margin in pair_margins[lang]),
                sum(pair_margins[lang]),
            ),
        )
        min_margin = min([family_margins[family], *pair_margins[language]])
        return family, language, (1 + math.tanh(min_margin)) / 2


def train_language_model(
    labelled_docs: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    docs_per_language: int = 1000,
) -> LanguageModel:
    """Train on the `text` and `lang` of at most `docs_per_language` distinct texts per language, sampled by hash.

    Each text is augmented with two short excerpts so the classifiers can handle texts of only a few words. Rows
    with a null language or no letters are dropped. A language missing from `families` is treated as its own
    family. Empty input produces a model with no languages.
    """
    spark = labelled_docs.sparkSession
    with working_tables(spark, "language") as materialize_temp:
        sample = _sample_per_language(
            labelled_docs.where(
                col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN)
            ),
            docs_per_language,
        )
        schema = StructType.fromDDL("lang string, draw double, excerpt int").add(
            "features", VectorUDT()
        )
        examples = materialize_temp(sample.mapInArrow(_generate_examples, schema))
        counts = dict(examples.groupBy("lang").count().collect())
        family_by_language = {
            language: name for name, members in families.items() for language in members
        }
        trained_families = {}
        for family, language in sorted(
            (family_by_language.get(language, language), language)
            for language in counts
        ):
            trained_families[family] = (*trained_families.get(family, ()), language)
        splits = _build_class_splits(trained_families)
        classifiers = run_in_parallel(
            spark,
            [
                partial(_fit_binary_classifier, examples, counts, split)
                for split in splits
            ],
            width=4,
        )
    weights = np.array([weight for weight, _ in classifiers], np.float32).reshape(
        len(splits), 2**_FEATURE_BITS
    )
    return LanguageModel(
        trained_families,
        splits,
        weights,
        np.array([intercept for _, intercept in classifiers]),
    )


def _sample_per_language(labelled_docs: DataFrame, docs_per_language: int) -> DataFrame:
    """Return each language's distinct texts with the smallest hashes, pre-filtering by approximate distinct count."""
    hashed = labelled_docs.select(
        "lang", "text", uniform("language", 0, "text").alias("draw")
    )
    counts = (
        hashed.groupBy("lang")
        .agg(approx_count_distinct("draw"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
    rates = create_map(
        *[
            lit(entry)
            for name, count in counts
            for entry in (name, 1.5 * docs_per_language / count)
        ]
    )
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    candidates = hashed.where(
        col("draw") < rates.cast("map<string, double>")[col("lang")]
    ).distinct()
    return candidates.withColumn("place", row_number).where(
        col("place") <= docs_per_language
    )


def _build_class_splits(
    families: Mapping[str, tuple[str, ...]],
) -> tuple[ClassSplit, ...]:
    """Build one-vs-rest splits across families and one-vs-one splits within each family.

    Two families need only one one-vs-rest split, and a single family needs none.
    """
    target_families = list(families) if len(families) > 2 else list(families)[1:]
    pair_splits = [
        ((lang,), (other,))
        for members in families.values()
        for lang, other in combinations(members, 2)
    ]
    return *[_one_vs_rest(families, name) for name in target_families], *pair_splits


def _one_vs_rest(families: Mapping[str, tuple[str, ...]], family: str) -> ClassSplit:
    return families[family], tuple(
        language for name in families if name != family for language in families[name]
    )


def _fit_binary_classifier(
    examples: DataFrame, counts: Mapping[str, int], sides: ClassSplit
) -> tuple[np.ndarray, float]:
    """Fit one SVM with balanced class weights. Partitioning and row order depend on the data, not on the cluster."""
    positive_count, negative_count = (
        sum(counts[language] for language in languages) for languages in sides
    )
    is_positive = col("lang").isin(*sides[0])
    train_df = (
        examples.where(col("lang").isin(*sides[0], *sides[1]))
        .repartition(
            math.ceil((positive_count + negative_count) / _EXAMPLES_PER_TASK), "draw"
        )
        .sortWithinPartitions("draw", "lang", "excerpt")
        .select(
            is_positive.cast("double").alias("label"),
            when(is_positive, negative_count / positive_count)
            .otherwise(1.0)
            .alias("weight"),
            "features",
        )
    )
    model = LinearSVC(
        maxIter=30, regParam=1e-4, tol=1e-4, standardization=False, weightCol="weight"
    ).fit(train_df)
    return model.coefficients.toArray(), model.intercept


def _generate_examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        texts = _split_words(batch["text"])
        for length in (0, *_EXCERPT_WORDS):
            excerpts = (
                [words[len(words) // 2 :][:length] for words in texts]
                if length
                else texts
            )
            features = pa.array(
                [_to_sparse_vector(_extract_features(words)) for words in excerpts],
                to_arrow_type(VectorUDT.sqlType()),
            )
            excerpt_lengths = np.full(len(texts), length, np.int32)
            yield pa.record_batch(
                {
                    "lang": batch["lang"],
                    "draw": batch["draw"],
                    "excerpt": excerpt_lengths,
                    "features": features,
                }
            )


def _to_sparse_vector(features: np.ndarray) -> dict:
    """Convert a dense array to MLlib's serialized sparse vector format."""
    indices = np.flatnonzero(features).astype(np.int32)
    return {
        "type": 0,
        "size": len(features),
        "indices": indices,
        "values": features[indices].astype(float),
    }


def _split_words(texts: pa.Array) -> list[list[bytes]]:
    return [
        text.translate(LOWERCASE_ALNUM_TABLE).split()
        for text in to_utf8_bytes(pc.utf8_lower(texts))
    ]


def _extract_features(words: list[bytes]) -> np.ndarray:
    """Return the square roots of the relative frequencies of hashed byte 2-, 3- and 4-grams, a unit vector."""
    padded = b" ".join([b"", *words, b"  "])
    four_grams = np.ndarray(len(padded) - 3, "<u4", padded, strides=(1,)).copy()
    buckets = (four_grams & _NGRAM_MASKS) * _NGRAM_HASH_MULTIPLIERS >> np.uint32(
        32 - _FEATURE_BITS
    )
    counts = np.bincount(buckets.ravel(), minlength=2**_FEATURE_BITS).astype(np.float32)
    return np.sqrt(counts / max(buckets.size, 1))
