"""Test language identification for held-out accuracy and against a per-word reference scorer."""

import zlib
from collections import Counter
from math import exp, log, sqrt
from statistics import fmean

import pytest
import regex

from shelfpick.llm import jobs
from shelfpick.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.llm.corpora import (
    assert_columns_untouched,
    documents,
    make_edge_case_rows,
    generate_text,
    sample_dir,
    read_sample_rows,
    tally,
)

# Two synthetic languages for these tests.
SYLLABLES = {"ka": "ka lo mi ne ru sa ti vo", "zu": "zü bre chot ne gül sa wex"}
TRAINING_ROWS = [
    (n, generate_text(n, 60 if lang == "ka" else 40, syllables), lang)
    for lang, syllables in SYLLABLES.items()
    for n in range(5)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(90, None, "xx"), (91, "123", "yy"), (92, "unlabelled words", None)]
    return train_language_model(
        documents(spark, [*TRAINING_ROWS, TRAINING_ROWS[0], *invalid_rows])
    )


def split_words(text: str | None) -> list[str]:
    tokens = regex.findall(
        r"[\p{L}\p{M}]+", "".join(char.lower()[0] for char in text or "")
    )
    return [token for token in tokens if regex.search(r"\p{L}", token)]


def features(word: str, order: int) -> list[str]:
    return (
        [f" {word} "[n : n + order] for n in range(len(word) + 3 - order)]
        if order
        else [word]
    )


def build_reference_predictor():
    counts = {(lang, order): Counter() for lang in SYLLABLES for order in range(5)}
    for _, text, lang in TRAINING_ROWS:
        for order in range(5):
            counts[lang, order].update(
                f for word in split_words(text) for f in features(word, order)
            )
    floors = {
        key: counter.total() * (2 * 5 / 4_000_000) / 10
        for key, counter in counts.items()
    }

    def score_word(word: str, lang: str) -> float | None:
        for order in (0, 4, 3, 2, 1):
            counters = [counts[language, order] for language in SYLLABLES]
            if known_features := [
                f
                for f in features(word, order)
                if any(counter[f] for counter in counters)
            ]:
                lang_counts, floor = counts[lang, order], floors[lang, order]
                return fmean(
                    log(max(lang_counts[feature] / floor, 1))
                    for feature in known_features
                )
        return None

    def predict(text: str | None) -> tuple[str, float]:
        if not (word_counts := Counter(split_words(text))):
            return "und", 0
        known_words = {
            word: n
            for word, n in word_counts.items()
            if score_word(word, "ka") is not None
        }
        scores = {
            lang: sum(n * score_word(word, lang) for word, n in known_words.items())
            for lang in SYLLABLES
        }
        best_lang = max(scores, key=scores.get)
        probability = 1 / sum(
            exp((score - scores[best_lang]) / sqrt(word_counts.total()))
            for score in scores.values()
        )
        return best_lang, probability * sum(known_words.values()) / word_counts.total()

    return predict


def test_edge_case_scores_match_reference_backoff_model(spark, model):
    unseen_texts = [
        "kalomineru vovotisaka",
        "Chotgülwexzübre!",
        "ne sa",
        "qqq ü",
        "́",
        "kalo 漢字",
    ]
    rows = make_edge_case_rows(*unseen_texts)
    predict = build_reference_predictor()
    predictions = identify_languages(documents(spark, rows), model).collect()
    assert model.languages == ["ka", "zu"]
    assert [row.lang_pred for row in predictions[:2]] == ["ka", "zu"]
    for row, (doc_id, text) in zip(predictions, rows, strict=True):
        lang, score = predict(text)
        assert row == (doc_id, lang, pytest.approx(score))


def test_filter_keeps_only_confident_predictions_in_requested_languages(spark, model):
    texts = [
        generate_text(7, 30),
        generate_text(7, 30, SYLLABLES["zu"]),
        "漢字 仮名",
        "123 !",
        "",
        None,
    ]
    docs = documents(spark, [*enumerate(texts), (0, texts[0]), (None, texts[0])])
    result = filter_by_language(docs, model)
    assert tally(result, "doc_id") == {(0,): 2, (1,): 1, (None,): 1}
    assert tally(filter_by_language(docs, model, languages=["zu"]), "doc_id") == {
        (1,): 1
    }
    assert_columns_untouched(result, docs)


def test_empty_model_predicts_undetermined_and_drops_only_texts_without_letters(
    spark, model
):
    empty_docs = documents(spark, [])
    docs = documents(spark, [(1, "words"), (2, "42"), (3, None)])
    empty_model = train_language_model(empty_docs)
    assert tally(identify_languages(docs, empty_model), "lang_pred", "score") == {
        ("und", 0): 3
    }
    assert tally(filter_by_language(docs, empty_model), "doc_id") == {(1,): 1}
    assert identify_languages(empty_docs, model).isEmpty()


def test_held_out_accuracy_on_sample(spark):
    labels = {row["doc_id"]: row["lang"] for row in read_sample_rows("documents")}
    predictions = jobs.document_languages(spark, sample_dir()).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in labels
    }
    assert (
        fmean(
            row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
        )
        > 0.98
    )
    assert fmean(0.65 <= row.score <= 1 for row in predictions) > 0.99
