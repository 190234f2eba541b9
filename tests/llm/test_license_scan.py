"""Tests for license scan accuracy on held-out wording. The notices and copyright holders here are fictional."""

import random

import numpy as np
import pytest

from shoptrail.llm import queries
from shoptrail.llm.license_model import (
    UNKNOWN,
    generate_training_examples,
    fit_license_model,
    sigmoid,
)
from shoptrail.llm.license_scan import scan_licenses
from shoptrail.llm.license_templates import LICENSE_FAMILIES
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    read_sample_rows,
)

SAMPLE_NOTICES = {
    "GNU General Public License": "GPL",
    "All rights reserved": "Proprietary",
    "CC BY-NC": "CC-BY-NC",
    "MIT License": "MIT",
    "Apache License": "Apache",
}
HELD_OUT_NOTICES = {
    "This project is made available under the MIT licence.": ["MIT"],
    '# Licensed to you under the Apache License,\n# Version 2.0 (the "License"); you may not use this file': [
        "Apache"
    ],
    "// it under the terms of the GNU Lesser General\n// Public License as published by the foundation": [
        "LGPL"
    ],
    "Everything here is covered by the GNU General Public License v3.": ["GPL"],
    "SPDX-License-Identifier: AGPL-3.0-or-later": ["AGPL"],
    "Photos by Example Person, shared under CC BY-SA 3.0": ["CC-BY-SA"],
    "Figures are provided under CC BY 4.0.": ["CC-BY"],
    "(c) 2020 Example Corp. ALL RIGHTS RESERVED. Offered under the BSD-3-Clause license": [
        "BSD",
        "Proprietary",
    ],
    "Choose either the MIT License or the Mozilla Public License 2.0.": ["MIT", "MPL"],
    "Licensed under the Quillfeather Community License, Version 2.0.": [UNKNOWN],
    "Distributed under the Harbour Research License.": [UNKNOWN],
    "He left MIT in the spring and moved to the coast.": [],
    "The Apache helicopter was shown to the general public.": [],
    "A table was reserved for all of us.": [],
}


def load_excerpts(scale: str) -> list[str]:
    return [text[:400] for (text,) in read_sample_rows(scale, "documents", "text")]


@pytest.fixture(scope="module")
def model():
    return fit_license_model(load_excerpts("0.01"), LICENSE_FAMILIES)


def test_classifies_held_out_notices(spark, model):
    scanned_df = scan_licenses(documents(spark, enumerate(HELD_OUT_NOTICES)), model)
    assert dict(collect_rows(scanned_df.select("text", "licenses"))) == HELD_OUT_NOTICES


def test_model_is_accurate_and_calibrated_on_unseen_examples(model):
    examples = generate_training_examples(
        load_excerpts("0.001"), LICENSE_FAMILIES, random.Random(99)
    )
    probabilities = sigmoid(model.logits([words for words, _ in examples]))
    y_true = np.array(
        [[name in labels for name in model.classes] for _, labels in examples]
    )
    assert ((probabilities >= 0.5) == y_true).all(axis=1).mean() > 0.98
    assert probabilities.sum(axis=0) == pytest.approx(y_true.sum(axis=0), rel=0.03)
    is_uncertain = (probabilities > 0.1) & (probabilities < 0.9)
    assert (
        abs(probabilities[is_uncertain].sum() - y_true[is_uncertain].sum())
        <= 3 + 0.15 * is_uncertain.sum()
    )


def test_detects_notice_in_long_paragraph_and_none_in_edge_case_rows(spark, model):
    rng = random.Random(8)
    long_text = f"First.\nSecond.\n\n{make_random_text(rng, 200_000)} released under the MIT License {make_random_text(rng, 500)}"
    scanned_df = scan_licenses(
        documents(
            spark, [*enumerate(EDGE_CASE_TEXTS), (None, long_text), (None, long_text)]
        ),
        model,
    )
    result_df = scanned_df.select(
        "doc_id",
        "has_license",
        "licenses",
        "findings.paragraph",
        "findings.similarity",
        "row",
    )
    no_license_rows = [
        (doc_id, False, [], [], [], "row") for doc_id in range(len(EDGE_CASE_TEXTS))
    ]
    assert_rows_equal(
        result_df, no_license_rows + [(None, True, ["MIT"], [2], [1.0], "row")] * 2
    )


def test_license_scan_query_finds_sample_notices_without_false_positives(
    spark, sample_dir
):
    expected = [
        (
            doc_id,
            sorted(
                family for notice, family in SAMPLE_NOTICES.items() if notice in text
            ),
        )
        for doc_id, text in read_sample_rows("0.01", "documents", "doc_id", "text")
    ]
    assert sum(bool(families) for _, families in expected) > 20
    assert_rows_equal(
        queries.license_scan(spark, sample_dir("0.01")).select("doc_id", "licenses"),
        expected,
    )
