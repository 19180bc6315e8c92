"""Language identification by word frequencies, backing off to character n-grams.

This is the HeLI method (Jauhiainen, Lindén and Jauhiainen, 2016). A word in any language's
vocabulary is scored by its log frequency in each language. An out-of-vocabulary word gets the mean
score of its longest n-grams that appear in the model.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from functools import cache, partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpick.llm.rows import sanitize_text, deterministic_uniform
from shelfpick.llm.texts import (
    TextBatch,
    group_into_lists,
    map_texts,
    slice_by_bytes,
    to_struct_array,
)
from shelfpick.operators.joins import lookup_join
from shelfpick.sizing import spread
from shelfpick.sources.scratch import materialize

UNDETERMINED = "und"
_WHOLE_WORD_ORDER = 0
# A feature missing from a language is treated as this many times rarer than the frequency cutoff.
_UNSEEN_DISCOUNT = 10
_FEATURE_COUNTS_SCHEMA = "lang string, order long, feature string, count long"


class LanguageModel:
    """Per-language gains: the log frequency of a word or n-gram minus that of an unseen feature."""

    def __init__(
        self,
        languages: Sequence[str],
        features: pa.Table,
        max_order: int,
        letters: np.ndarray,
    ):
        """``features`` has columns ``order`` (0 for a word), ``feature``, ``lang`` and ``gain``."""
        self.languages = list(languages)
        self._letters = letters
        lang_idx = pc.index_in(features["lang"], pa.array(self.languages, pa.string()))
        features = features.append_column("number", lang_idx)
        self._tables = {
            order: _GainTable(features.filter(pc.field("order") == order))
            for order in (_WHOLE_WORD_ORDER, *range(max_order, 0, -1))
        }

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the most likely language, ``lang_pred``, and a ``score`` from 0 to 1.

        The score is that language's softmax probability, with the square root of the word count as
        temperature, times the fraction of words with a known feature. Ties go to the language with
        the most training text. The result is ``und`` and 0 if the text is null or has no letters,
        or if the model has no languages. Texts are never truncated.
        """
        return map_texts(text, self._predict, "lang_pred string, score double")

    def _predict(self, strings: pa.Array) -> pa.Array:
        n_texts = len(strings)
        if not self.languages:
            return to_struct_array(
                lang_pred=pa.repeat(UNDETERMINED, n_texts), score=np.zeros(n_texts)
            )
        words, text_idx = _words(self._letters, strings)
        encoded = words.dictionary_encode()
        codes = encoded.indices.to_numpy()
        gains = self._gains(encoded.dictionary)
        n_words = np.bincount(text_idx, minlength=n_texts)
        n_known = np.bincount(text_idx, gains.any(axis=1)[codes], n_texts)
        totals = np.column_stack(
            [np.bincount(text_idx, gain[codes], n_texts) for gain in gains.T]
        )
        logits = totals / np.sqrt(np.maximum(n_words, 1))[:, None]
        best_prob = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
        best_idx = np.where(n_words > 0, logits.argmax(axis=1), len(self.languages))
        return to_struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(best_idx),
            score=best_prob * n_known / np.maximum(n_words, 1),
        )

    def _gains(self, words: pa.Array) -> np.ndarray:
        """Return a row of gains per word, from the first matching table in backoff order."""
        gains = np.zeros((len(words), len(self.languages)))
        unseen = np.arange(len(words))
        for order, table in self._tables.items():
            if not len(unseen):
                break
            features, word_idx = _features(words.take(unseen), order)
            gains[unseen] = table.mean_gains(
                features, word_idx, len(unseen), len(self.languages)
            )
            unseen = unseen[~gains[unseen].any(axis=1)]
        return gains


class _GainTable:
    """Lookup table from words, or n-grams of one order, to their per-language gains."""

    def __init__(self, features: pa.Table):
        features = features.sort_by([("feature", "ascending"), ("number", "ascending")])
        encoded = (
            features["feature"]
            .combine_chunks()
            .cast(pa.large_string())
            .dictionary_encode()
        )
        entries = to_struct_array(
            number=features["number"].to_numpy(), gain=features["gain"].to_numpy()
        )
        self._features = encoded.dictionary
        self._entries = group_into_lists(
            entries, encoded.indices.to_numpy(), len(encoded.dictionary)
        )

    def mean_gains(
        self, features: pa.Array, word_idx: np.ndarray, n_words: int, languages: int
    ) -> np.ndarray:
        """Return the mean gain per word and language, ignoring features not in the table."""
        feature_idx = pc.index_in(features, self._features)
        word_idx = word_idx[feature_idx.is_valid().to_numpy(zero_copy_only=False)]
        entries = self._entries.take(feature_idx.drop_null())
        lang_idx, gain = (field.to_numpy() for field in entries.flatten().flatten())
        flat_idx = (
            word_idx[entries.value_parent_indices().to_numpy()] * languages + lang_idx
        )
        sums = np.bincount(flat_idx, gain, n_words * languages).reshape(
            n_words, languages
        )
        return sums / np.maximum(np.bincount(word_idx, minlength=n_words), 1)[:, None]


def train_language_model(
    docs: DataFrame,
    docs_per_language: int = 10_000,
    max_order: int = 4,
    max_features: int = 4_000_000,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Train a model on a sample of up to roughly ``docs_per_language`` documents per language.

    Rows with a null text or language are skipped. Texts are sampled by hash and deduplicated. Rare
    words and n-grams are pruned so that the model cannot exceed ``max_features`` entries, which
    bounds what is sent to the executors. Raise it for more than a few dozen languages.
    """
    labelled = docs.select(
        docs[lang_col].alias("lang"), docs[text_col].alias("text")
    ).dropna()
    doc_counts = materialize(docs.groupBy(docs[lang_col].alias("lang")).count())
    word_counts = materialize(
        lookup_join(labelled, doc_counts, "lang")
        .filter(deterministic_uniform(0, "text") * F.col("count") < docs_per_language)
        .select("lang", sanitize_text("text").alias("text"))
        .distinct()
        .mapInArrow(
            partial(_count_words, _build_letter_table()),
            "lang string, word string, count long",
        )
        .groupBy("lang", "word")
        .agg(F.sum("count").alias("count"))
    )
    feature_counts = materialize(
        spread(word_counts, "word")
        .mapInArrow(partial(_count_features, max_order), _FEATURE_COUNTS_SCHEMA)
        .groupBy("lang", "order", "feature")
        .agg(F.sum("count").alias("count"))
    )
    totals = materialize(
        feature_counts.groupBy("lang", "order").agg(F.sum("count").alias("total"))
    )
    sort_keys = totals.filter(F.col("order") == _WHOLE_WORD_ORDER).select(
        -F.col("total"), "lang"
    )
    languages = [lang for _, lang in sorted(sort_keys.collect())]
    min_frequency = max(len(languages), 1) * (max_order + 1) / max_features
    freq_ratio = F.col("count") / F.col("total") / min_frequency
    features = (
        lookup_join(feature_counts, totals, ["lang", "order"])
        .filter(freq_ratio >= 1)
        .select(
            "order",
            "feature",
            "lang",
            F.log(freq_ratio * _UNSEEN_DISCOUNT).alias("gain"),
        )
    )
    return LanguageModel(
        languages, features.toArrow(), max_order, _build_letter_table()
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` per row, including duplicates and null ids.

    Predictions depend only on the text; see ``LanguageModel.predict`` for edge cases.
    """
    predictions = docs.select(
        docs[id_col].alias("doc_id"), model.predict(docs[text_col]).alias("found")
    )
    return predictions.select("doc_id", "found.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    languages: Sequence[str] | None = None,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: any) with at least ``min_score``.

    Null texts and texts without letters are always dropped. If the model has no languages, all
    other rows are kept.
    """
    if not model.languages:
        return docs.filter(docs[text_col].rlike(r"\p{L}"))
    prediction = model.predict(docs[text_col])
    allowed = [lang for lang in languages or model.languages if lang != UNDETERMINED]
    return docs.filter(
        prediction["lang_pred"].isin(allowed) & (prediction["score"] >= min_score)
    )


@cache
def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table: 2 for a letter, 1 for a combining mark and 0 otherwise."""
    categories = (unicodedata.category(chr(code))[0] for code in range(0x110000))
    return np.fromiter(("ML".find(category) + 1 for category in categories), np.uint8)


def _words(letters: np.ndarray, strings: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the lowercased runs of letters and marks containing a letter, with text indices."""
    texts = TextBatch(pc.utf8_lower(strings))
    code_points, offsets = texts.characters()
    categories = np.repeat(
        letters[code_points], np.diff(offsets, append=len(texts.data))
    )
    starts, ends = texts.runs(categories > 0)
    has_letter = np.maximum.reduceat(categories, starts) == 2
    starts = starts[has_letter]
    ends = ends[has_letter]
    return texts.between(starts, ends), texts.owners(starts)


def _features(words: pa.Array, order: int) -> tuple[pa.Array, np.ndarray]:
    """Return whole words (order 0) or n-grams of the space-padded words, with word indices."""
    if order == _WHOLE_WORD_ORDER:
        return words, np.arange(len(words))
    texts = TextBatch(pc.binary_join_element_wise("", words.cast(pa.string()), "", " "))
    offsets = texts.characters()[1]
    word_idx = texts.owners(offsets)
    boundaries = np.append(offsets, len(texts.data))
    # Every n-th n-gram starts where the previous one ended, so n shifted splits cover them all.
    splits = [
        np.arange(shift, len(boundaries), order)
        for shift in range(min(order, len(boundaries)))
    ]
    ngrams = pa.concat_arrays([texts.cut_at(boundaries[split]) for split in splits])
    starts = np.concatenate([split[:-1] for split in splits])
    within_word = np.flatnonzero(word_idx[starts] == word_idx[starts + order - 1])
    # Restore text order so that a word's summed gains are bit-identical in any batch.
    sorted_idx = within_word[np.argsort(starts[within_word], kind="stable")]
    return ngrams.take(sorted_idx), word_idx[starts[sorted_idx]]


def _count_words(
    letters: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"]):
            words, text_idx = _words(letters, batch["text"][chunk])
            langs = batch["lang"][chunk].take(text_idx)
            counts = np.ones(len(words), np.int64)
            yield from _sum_counts(counts, lang=langs, word=words.cast(pa.string()))


def _count_features(
    longest: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count features by extracting them once per distinct word and weighting by the word count."""
    for batch in batches:
        for chunk, order in product(slice_by_bytes(batch["word"]), range(longest + 1)):
            features, word_idx = _features(batch["word"][chunk], order)
            langs, counts = (
                batch[name][chunk].take(word_idx) for name in ("lang", "count")
            )
            orders = pa.repeat(order, len(features))
            yield from _sum_counts(
                counts, lang=langs, order=orders, feature=features.cast(pa.string())
            )


def _sum_counts(
    counts: np.ndarray | pa.Array, **keys: pa.Array
) -> list[pa.RecordBatch]:
    groups = pa.table(keys | {"count": counts}).group_by(list(keys), use_threads=False)
    return (
        groups.aggregate([("count", "sum")])
        .rename_columns([*keys, "count"])
        .to_batches()
    )
