"""The language identification model correctly classifies texts it was not trained on."""

import random
import zlib

from riskloom.llm.language import train_language_model
from riskloom.llm.queries import document_languages
from tests.llm.corpus import (
    are_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import column, to_indexed_pandas, records, read_arrow_table

# Synthetic languages; those in the same family share most syllables.
SYLLABLES = {
    "es": "ba de lo mi ña",
    "pt": "ba de lo mi ão",
    "it": "ba de lo mi zz",
    "ru": "ка ти ро мы же",
    "unlisted": "qu xo wy kh vv",
}


def made_up(lang: str, seed: int, num_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(num_words)
    ]


def test_held_out_accuracy_on_sample_documents(spark, data_dir):
    rows = to_indexed_pandas(document_languages(spark, data_dir), "doc_id").join(
        to_indexed_pandas(read_arrow_table(data_dir, "documents"), "doc_id")
    )
    assert list(rows["held_out"]) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in rows.index
    ]
    assert (rows["lang_pred"] == rows["lang"])[rows["held_out"]].mean() >= 0.98
    assert rows["score"].between(0, 1).all()


def test_distinguishes_languages_in_same_family(spark):
    langs = list(SYLLABLES) * 30
    train_df = documents(
        spark, [made_up(lang, seed, 40) for seed, lang in enumerate(langs)], langs=langs
    )
    model = train_language_model(
        with_conflicting_columns(train_df.union(train_df)), docs_per_language=20
    )
    assert model.families == {
        "romance": ("es", "it", "pt"),
        "slavic": ("ru",),
        "unlisted": ("unlisted",),
    }
    assert len(model.sides) == 3 + 3

    mostly_russian = made_up("es", 1, 2000) + made_up("ru", 2, 60_000)
    test_df = documents(
        spark, [*(made_up(lang, 1000, 30) for lang in SYLLABLES), mostly_russian]
    )
    assert column(model.identify(test_df), "lang_pred", "doc_id") == [*SYLLABLES, "ru"]


def test_texts_without_letters_are_undetermined(spark):
    docs = documents(
        spark,
        [None, "", "12 ½ !? 😀", "é", "word", "word"],
        langs=["de", "de", "de", None, "en", "en"],
    )
    rows = records(
        train_language_model(docs).identify(with_conflicting_columns(docs, "score")),
        "doc_id",
    )
    assert [(row["lang_pred"], row["score"]) for row in rows] == [("und", 0)] * 3 + [
        ("en", 1)
    ] * 3
    assert are_conflicting_columns_preserved(rows)


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    model = train_language_model(documents(spark, []))
    assert column(
        model.identify(documents(spark, ["word"])), "lang_pred", "doc_id"
    ) == ["und"]
    assert model.identify(documents(spark, [])).collect() == []
