"""Personal data beyond the fixed formats.  All credentials and numbers here are made up."""

from __future__ import annotations

import time

import numpy as np

from meshwork.llm import pii


def _value(random) -> str:
    return "".join(random.choice(list("abcdefghkmnpqrstuvwxyzABCDEFGHKLMNPQRSTUVWXYZ23456789"), 24))


def test_trees_find_values_that_no_rule_knows(spark):
    random = np.random.default_rng(3)
    named = [f"set password={_value(random)} now" for _ in range(300)]
    clean = [f"see page=chapter-{i}-of-the-book and file=report_{i}_final_version" for i in range(300)]
    model = pii.train_span_model(spark.createDataFrame(list(enumerate(named + clean)), "doc_id long, text string"))
    values = [_value(random) for _ in range(100)]
    unseen = [f"then session={v} again" for v in values] + [f"read page=part-{i}-of-a-story" for i in range(100)]
    table = spark.createDataFrame(list(enumerate(unseen)), "doc_id long, text string")

    def found(model):
        rows = pii.find_pii(table, model).collect()
        return {r["doc_id"]: [r["text"][s["start"] : s["end"]] for s in r["pii"]] for r in rows if r["pii"]}

    assert found(pii.SpanModel()) == {}
    by_trees = found(model)
    assert len(by_trees) >= 90 and all(by_trees[i] == [values[i]] for i in by_trees)


def test_trees_learn_from_every_candidate(spark, monkeypatch):
    # The passwords are invented.
    texts = [" ".join(f"part-{i}-{k}-of-many" for k in range(100)) + " password=correct7horse" for i in range(210)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    fitted = []
    fit = pii.GBTClassifier.fit
    monkeypatch.setattr(pii.GBTClassifier, "fit", lambda self, rows: fitted.append(rows.count()) or fit(self, rows))
    pii.train_span_model(table)
    # A fifth is held out.
    assert abs(fitted[0] - 0.8 * 210 * 101) < 0.02 * 210 * 101


def test_redacted_text_is_the_rest_of_the_text(spark):
    texts = [
        "﻿a@b.cd﻿\U0001f600 x@y.zz,10.0.0.1﻿",
        "password=abcdefgh@mail.org token: 4111111111111111 é",
        "nothing here",
        "",
        None,
    ]
    # An input column may bear any name, and rows may repeat.
    rows = [(1, t, "kept") for t in texts + texts[:1]]
    table = spark.createDataFrame(rows, "doc_id long, text string, _candidates string").coalesce(1)
    spans = [r["pii"] for r in pii.find_pii(table, pii.SpanModel()).collect()]
    for (_, text, _), found, row in zip(rows, spans, pii.redact(table, pii.SpanModel()).collect()):
        expected, at = "", 0
        for s in found:
            if s["start"] >= at:
                expected += text[at : s["start"]] + f"<{s['kind']}>"
            at = max(at, s["end"])
        assert row["text"] == (None if text is None else expected + text[at:])
        assert row["_candidates"] == "kept"
    assert [len(s) for s in spans] == [3, 2, 0, 0, 0, 3]
    assert pii.redact(table.limit(0), pii.train_span_model(table.limit(0))).count() == 0


def test_cost_follows_the_number_of_matches(spark):
    def seconds(n: int) -> float:
        text = " ".join(f"user{i}@mail.example.org token={i}abcDEF4{i}x" for i in range(n))
        table = spark.createDataFrame([(1, text)], "doc_id long, text string")
        times = []
        for _ in range(2):
            begin = time.perf_counter()
            assert len(pii.find_pii(table, pii.SpanModel()).first()["pii"]) == 2 * n
            times.append(time.perf_counter() - begin)
        return min(times)

    seconds(100)
    assert seconds(16_000) < 6 * seconds(4_000) + 1
