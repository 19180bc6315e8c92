"""Test secret scanning against reference regexes and held-out data. All credentials are fake."""

import hashlib
import random
import re
from statistics import fmean
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pytest

from shelfpick.llm import jobs
from shelfpick.llm.secret_scan import (
    find_secrets,
    generate_training_samples,
    train_randomness_model,
)
from shelfpick.llm.tables import read_table
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    sample_dir,
    read_sample_rows,
)

HEX = "0123456789abcdef" * 2
KEY = "q7ZkP2xW9vLb4TnC8sYd"
IDENTIFIERS = """getUserAccountByName MAX_RETRY_COUNT_LIMIT parse_http_response_v2
    AbstractBeanFactory src/main/resources/config internationalization background-color-dark
    XMLHttpRequestUpload DEFAULT_BUFFER_SIZE quarterly_report_2024 Donaudampfschifffahrt
    onSubmitButtonClicked test_empty_tables_work node_modules/left-pad""".split()


@pytest.fixture(scope="module")
def model(spark):
    docs = read_table(spark, sample_dir("sf0.001"), "documents")
    return train_randomness_model(generate_training_samples(docs))


def test_patterns_and_model_detect_secret_spans_in_edge_case_rows(spark, model):
    cases = {
        f'🙂 Token = "{HEX}"': [("assign", 2, 43), ("hex", 11, 43)],
        "passwd:short API_KEY='long.one' apikey=  abcdef": [
            ("assign", 13, 30),
            ("assign", 32, 47),
        ],
        "ſecret=abcdefg toKen=abcdefg secret\t=abcdefg": [],
        "secret=token=abcdef": [("assign", 0, 19)],
        f"AKIA{'A1' * 8} AKIA{'A' * 3}": [("access", 0, 20)],
        f"{HEX[:24]}.{HEX[:12]}": [("hex", 0, 24)],
        f"use {KEY} or password={KEY}": [("random", 4, 24), ("assign", 28, 57)],
        "card 1234567890123456 of getUserAccountByName": [],
        "word " * 500_000 + KEY: [("random", 2_500_000, 2_500_020)],
    }
    rows = make_edge_case_rows(*cases)
    findings = find_secrets(documents(spark, rows), model).collect()
    assert findings == [(doc_id, cases.get(text, [])) for doc_id, text in rows]


@pytest.mark.parametrize(
    "alphabet",
    [
        ascii_letters + digits,
        ascii_letters + digits + "+/",
        ascii_uppercase + digits,
        HEX[:16],
    ]
    + [ascii_lowercase + digits, ascii_letters],
)
def test_model_distinguishes_unseen_random_strings_from_identifiers(model, alphabet):
    rng = random.Random(alphabet)
    keys = ["".join(rng.choices(alphabet, k=rng.randrange(20, 45))) for _ in range(500)]
    assert fmean(model.log_likelihood_ratios(keys) >= 10) > 0.95
    assert model.log_likelihood_ratios(IDENTIFIERS).max() < 10


def test_learns_custom_labels_and_uses_only_patterns_without_training_data(spark):
    samples = [("zq" * 20, True), ("ab" * 20, False)] * 20
    samples += [(None, True), ("", False), ("a", None)]
    custom_model = train_randomness_model(
        spark.createDataFrame(samples, "value string, is_secret boolean")
    )
    assert (custom_model.log_likelihood_ratios(["qz" * 9, "ba" * 9]) > 0).tolist() == [
        True,
        False,
    ]

    empty_df = documents(spark, [])
    empty_model = train_randomness_model(generate_training_samples(empty_df))
    assert find_secrets(empty_df, empty_model).isEmpty()
    findings = find_secrets(documents(spark, [(1, f"{HEX} {KEY}")]), empty_model)
    assert findings.collect() == [(1, [("hex", 0, 32)])]


def test_report_on_sample_data_has_all_matches_and_no_false_positives(spark):
    assign_regex = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    report = {
        row.doc_id: row for row in jobs.secret_report(spark, sample_dir()).collect()
    }
    assert sum(row.n_assign for row in report.values()) > 5
    for doc in read_sample_rows("documents"):
        matches = {
            "assign": [
                m for m in re.finditer(assign_regex, doc["text"]) if len(m[2]) >= 6
            ],
            "access": [
                m for m in re.finditer("AKIA[A-Z0-9]+", doc["text"]) if len(m[0]) >= 20
            ],
            "hex": [
                m for m in re.finditer("[0-9a-f]+", doc["text"]) if len(m[0]) >= 24
            ],
        }
        spans = [
            (m.start(), f"{k}:{m.start()}:{m.end()}")
            for k in matches
            for m in matches[k]
        ]
        spans_text = ",".join(entry for _, entry in sorted(spans))
        digest = hashlib.sha256(spans_text.encode()).hexdigest()
        assert report.pop(doc["doc_id"])[1:] == (
            *map(len, matches.values()),
            digest,
            spans_text,
            0,
        )
    assert not report
