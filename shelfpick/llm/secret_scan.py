"""Detect credentials in text using regex patterns and a randomness score.

Two character-level Markov models, one for random strings and one for ordinary identifiers, are
trained on labelled samples. A long run of key characters is flagged as a secret if it is much more
likely under the first model.
"""

import re
from collections.abc import Iterator
from functools import partial
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpick.llm.rows import sanitize_text, deterministic_uniform
from shelfpick.llm.texts import buffers, map_texts
from shelfpick.sizing import spread
from shelfpick.sources.scratch import materialize

# Secret kind -> (regex, capture group to check, minimum length of that group).
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
RANDOM_KIND = "random"

_CHAR_CLASSES = (ascii_lowercase, ascii_uppercase, digits, "+/_-", "^")
# The characters allowed in keys, followed by the start-of-string marker.
_ALPHABET = "".join(_CHAR_CLASSES)
_KEY_CHARACTER = "[A-Za-z0-9+/_-]"
_BYTE_TO_CODE = np.array([_ALPHABET.find(chr(byte)) for byte in range(256)]) % len(
    _ALPHABET
)
_CODE_TO_CLASS = np.repeat(
    np.arange(len(_CHAR_CLASSES)), [len(chars) for chars in _CHAR_CLASSES]
)
# Pseudo-count given to the lower-order model when smoothing.
_PRIOR_WEIGHT = 30
# Mixture weight of the character-class model, which limits false positives on unseen languages.
_CLASS_SHARE = 0.3
# Longer training samples are split into chunks.
_MAX_SAMPLE_LENGTH = 256
_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"


class RandomnessModel:
    """Character trigram model of the log-likelihood ratio of secrets to ordinary strings."""

    def __init__(self, secret_counts: np.ndarray, ordinary_counts: np.ndarray):
        self._log_ratios = np.log(
            _smoothed_probabilities(secret_counts)
            / _smoothed_probabilities(ordinary_counts)
        )
        if not (secret_counts.any() and ordinary_counts.any()):
            self._log_ratios[:] = 0

    def log_likelihood_ratios(self, strings: list[str]) -> np.ndarray:
        """Score each string of key characters in nats. Higher means more likely to be a secret."""
        data, offsets = buffers(
            pa.array([f"^^{string}" for string in strings], pa.large_string())
        )
        codes = _BYTE_TO_CODE[data]
        string_indices = np.repeat(np.arange(len(strings)), np.diff(offsets))[2:]
        trigram_scores = self._log_ratios[codes[:-2], codes[1:-1], codes[2:]]
        return np.bincount(
            string_indices, trigram_scores * (data[2:] != ord("^")), len(strings)
        )


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Train both Markov models on the trigram counts of ``samples`` (``value``, ``is_secret``).

    Rows with a null are skipped. The alphabet bounds the number of trigrams, so the counts are safe
    to collect. If either class has no samples, the model scores every string as zero.
    """
    runs = F.regexp_extract_all(
        "value", F.lit(f"{_KEY_CHARACTER}{{1,{_MAX_SAMPLE_LENGTH}}}"), 0
    )
    trigrams = (
        samples.filter(F.isnotnull("is_secret"))
        .select(
            F.col("is_secret").cast("boolean").cast("int"), F.explode(runs).alias("run")
        )
        .select(
            "is_secret",
            "run",
            F.explode(F.sequence(F.lit(1), F.length("run"))).alias("place"),
        )
        .groupBy(
            "is_secret", F.expr("substring('^^' || run, place, 3)").alias("trigram")
        )
        .count()
        .toArrow()
    )
    counts = np.zeros((2, *[len(_ALPHABET)] * 3))
    codes = _BYTE_TO_CODE[buffers(trigrams["trigram"].combine_chunks())[0]].reshape(
        -1, 3
    )
    counts[trigrams["is_secret"].to_numpy(), *codes.T] = trigrams["count"].to_numpy()
    return RandomnessModel(secret_counts=counts[1], ordinary_counts=counts[0])


def generate_training_samples(
    docs: DataFrame, sample_size: int = 300, text_col: str = "text"
) -> DataFrame:
    """Generate synthetic training samples from up to roughly ``sample_size`` unlabelled texts.

    Negative samples are placeholders and words from the texts, both alone and joined in common
    identifier styles. Positive samples are digests of those words in common key encodings.
    """
    texts = docs.select(sanitize_text(docs[text_col]).alias("text"))
    sample = materialize(
        texts.filter(
            deterministic_uniform(0, "text") * docs.count() < sample_size
        ).distinct()
    )
    word, separator = r"\b[A-Za-z]+\b", r"\W+"
    phrases = F.regexp_extract_all(
        "text", F.lit(word + separator + word + separator + word), 0
    )
    ordinary_expr = """concat(words, array(
        lower(words[0]) || initcap(words[1]) || initcap(words[2]),
        array_join(words, ''),
        repeat(substring('xX0-_', 1 + number % 40, 1), 12),
        upper(array_join(words, '_')),
        lower(array_join(words, substring('_-/', 1 + number % 3, 1))),
        initcap(words[0]) || words[1] || substring('_-', 1 + number % 3, 1) || number % 100000))"""
    secret_expr = """array(
        left(hex(digest), 20), lower(right(hex(digest), 20)),
        left(base64(digest), 42), translate(left(base64(unhex(sha1(digest))), 26), '+/', '-_'),
        translate(upper(left(base64(digest), 20)), '+/', ''))"""
    phrases = spread(sample, "text").select(F.explode(phrases).alias("phrase"))
    return (
        phrases.select(
            F.split("phrase", separator).alias("words"),
            F.crc32("phrase").alias("number"),
            F.unhex(F.sha2("phrase", 256)).alias("digest"),
        )
        .selectExpr(
            f"stack(2, false, {ordinary_expr}, true, {secret_expr}) AS (is_secret, strings)"
        )
        .select(F.explode("strings").alias("value"), "is_secret")
    )


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    least_length: int = 16,
    least_ratio: float = 10.0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id`` and detected secret ``spans``, sorted by start and then kind.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Each of ``PATTERNS``
    is matched independently. The model adds a ``random`` span for each run of at least
    ``least_length`` key characters with a log-likelihood ratio of at least ``least_ratio``, unless
    the run is covered by a pattern match or contains only digits.

    Null and empty texts have no spans, and long texts are not truncated. Duplicate rows and rows
    with null or duplicate ids are preserved. No shuffle is needed, and other columns are not read.
    """
    spans = map_texts(
        docs[text_col],
        partial(_scan_texts, model, least_length, least_ratio),
        _SPANS_SCHEMA,
    )
    return docs.select(docs[id_col].alias("doc_id"), spans.alias("spans"))


def _scan_texts(
    model: RandomnessModel, least_length: int, least_ratio: float, strings: pa.Array
) -> pa.Array:
    texts = strings.to_pylist()
    pattern = re.compile(f"(?<!{_KEY_CHARACTER}){_KEY_CHARACTER}{{{least_length},}}")
    candidates = [
        (row, match)
        for row, text in enumerate(texts)
        for match in pattern.finditer(text)
    ]
    ratios = model.log_likelihood_ratios([match[0] for _, match in candidates])
    spans = [list(_find_pattern_spans(text)) for text in texts]
    for row, match in (candidates[i] for i in np.flatnonzero(ratios >= least_ratio)):
        if not match[0].isdigit():
            spans[row].append((RANDOM_KIND, *match.span()))
    span_type = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
    return pa.array(
        [list(_drop_covered_spans(row_spans)) for row_spans in spans],
        pa.list_(span_type),
    )


def _find_pattern_spans(text: str) -> Iterator[tuple[str, int, int]]:
    for kind, (pattern, group, min_length) in PATTERNS.items():
        for match in re.finditer(pattern, text):
            if len(match[group]) >= min_length:
                yield kind, *match.span()


def _drop_covered_spans(
    spans: list[tuple[str, int, int]],
) -> Iterator[tuple[str, int, int]]:
    max_end = 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if kind != RANDOM_KIND or end > max_end:
            yield kind, start, end
        max_end = max(max_end, end)


def _smoothed_probabilities(trigrams: np.ndarray) -> np.ndarray:
    """Return P(character | previous two), smoothed with bigram and character-class models."""

    def smooth(counts: np.ndarray, prior: np.ndarray | float) -> np.ndarray:
        return (counts + _PRIOR_WEIGHT * prior) / (
            counts.sum(-1, keepdims=True) + _PRIOR_WEIGHT
        )

    bigrams = trigrams.sum(axis=0)
    membership = np.eye(len(_CHAR_CLASSES))[_CODE_TO_CLASS]
    class_transitions = smooth(
        membership.T @ bigrams @ membership, 1 / len(_CHAR_CLASSES)
    )
    class_probs = (
        membership @ (class_transitions / membership.sum(axis=0)) @ membership.T
    )
    trigram_probs = smooth(trigrams, smooth(bigrams, class_probs))
    return _CLASS_SHARE * class_probs + (1 - _CLASS_SHARE) * trigram_probs
