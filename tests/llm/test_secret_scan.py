"""Secrets that no pattern names. All keys here are random strings made up for the test."""

import random
import string

from viewlytics.llm import secret_scan


def test_letters_only_keys_go(spark):
    rng = random.Random(5)
    keys = ["".join(rng.choices(string.ascii_letters, k=40)) for _ in range(200)]
    docs = spark.createDataFrame([(i, f"see {k} there") for i, k in enumerate(keys)], "doc_id long, text string")
    assert {r.text for r in secret_scan.redact(docs).collect()} == {"see [secret] there"}


def test_no_half_of_a_key_stays(spark):
    hexed, rest = "0123456789abcdef01234567", "GhJkLmNpQrStUvWxYz98Tq"
    texts = [f"{hexed}{rest} end", f"{rest}{hexed} end", f"token={hexed}{rest} end", f"{hexed} end"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    assert [r.text for r in secret_scan.redact(docs).orderBy("doc_id").collect()] == [
        "[secret] end", "[secret] end", "token=[secret] end", "[secret] end"]


def test_names_and_words_stay(spark):
    texts = ["TheQuickBrownFoxJumpsOverTheLazyDog", "donaudampfschifffahrtsgesellschaft", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
             "some_long_Name_with_parts_And_more"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    assert [r.text for r in secret_scan.redact(docs).orderBy("doc_id").collect()] == texts
