"""The secret model as the queries train it: ordinary long strings pass, random keys do not. All strings are made up."""

from __future__ import annotations

import os

import pytest

from reelrank.llm import queries, secrets

ORDINARY = """12345678901234567890
123e4567-e89b-12d3-a456-426614174000
2024-01-01/2024-12-31
2023-11-05_10-32-17_backup
https/example/2024/05/17/archive-page-1234
com/example/project/module/handler
src/main/java/org/example/App2
user_profile_image_1024x768""".splitlines()


@pytest.fixture(scope="module")
def model(spark):
    return queries.secret_model(spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")))


def test_ordinary_long_strings_are_no_secrets(model):
    assert [s for s in ORDINARY if secrets.find_secrets(f"see {s} there", model, 2.0)] == []


def test_random_keys_are_found(model):
    keys = [s for k, (s, _) in enumerate(secrets.random_samples(2000, seed=77)) if k % 4]  # every fourth is hexadecimal
    missed = [s for s in keys if not secrets.find_secrets(f"see {s} there", model, 2.0)]
    assert len(missed) <= len(keys) // 100


def test_redaction_of_overlapping_and_adjacent_spans(spark):
    spans = [("hex", 1, 4), ("random", 2, 5), ("hex", 5, 6), ("access", 8, 9)]
    rows = [("aé日cdefghi", spans), (None, spans), ("plain", []), ("", [])]
    table = spark.createDataFrame(rows, f"text string, spans {secrets.SPANS}")
    assert [r[0] for r in table.select(secrets.redact("text", "spans", "*")).collect()] == ["a**fg*i", None, "plain", ""]
