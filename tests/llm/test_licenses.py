"""Test the license classifier, including on notices held out from training."""

import pytest

from keytide.llm import queries
from keytide.llm.license_notices import NOTICES, NEGATIVE_EXAMPLES
from keytide.llm.licenses import (
    UNKNOWN,
    fit_license_model,
    find_license_paragraphs,
    scan_licenses,
)
from tests.compare import assert_rows_equal
from tests.llm.made_up_corpus import EDGE_CASE_TEXTS, documents, prose, load_texts_by_id

# Synthetic license notices and hard negatives.
HELD_OUT_CASES = {
    "The code in this repository is distributed under the MIT license, see LICENSE.": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining\na copy of this software and associated "
    "documentation files, to deal\nin the Software without restriction, including the rights to use it.": "mit",
    "Example is licensed under the Apache License 2.0": "apache",
    "// SPDX-License-Identifier: BSD-2-Clause": "bsd",
    "Available under the Mozilla Public License version 2.0.": "mpl",
    "You may copy it under the terms of the GNU General Public License v2.": "gpl",
    "This module is licensed under the GNU Lesser General Public License.": "lgpl",
    "The server is licensed under the GNU Affero General Public License v3.": "agpl",
    "These photos are licensed under CC BY 4.0": "cc-by",
    "All articles are licensed under CC BY-SA 3.0.": "cc-by-sa",
    "Licensed under a Creative Commons Attribution-NonCommercial 3.0 License.": "cc-by-nc",
    "The author has dedicated this work to the public domain.": "public-domain",
    "Copyright 2020 Example Ltd. ALL RIGHTS RESERVED.": "proprietary",
    "He lost his fishing license under the bridge.": UNKNOWN,
    "The public library is free and open to all.": UNKNOWN,
    "Version 2.0 of this project was released in May.": UNKNOWN,
    "Human rights are not reserved for the few.": UNKNOWN,
    "The terms of the sum are distributed evenly.": UNKNOWN,
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_license_model(documents(spark, map(prose, range(50))))


def test_classifies_held_out_examples(spark, model):
    licenses_df = scan_licenses(documents(spark, list(HELD_OUT_CASES)), model)
    assert_rows_equal(
        licenses_df.select("doc_id", "family"), enumerate(HELD_OUT_CASES.values())
    )


def test_classifies_every_template_embedded_in_prose(spark, model):
    examples = [
        (family, text)
        for family, texts in {**NOTICES, UNKNOWN: NEGATIVE_EXAMPLES}.items()
        for text in texts
    ]
    docs = documents(
        spark,
        [f"{prose(1)}\n{prose(2, 20)} {text}\n{prose(3)}" for _, text in examples],
    )
    assert_rows_equal(
        scan_licenses(docs, model).select("doc_id", "family"),
        enumerate(family for family, _ in examples),
    )


def test_handles_multiple_notices_and_edge_case_texts(spark, model):
    multi_license_text = f"All rights reserved.\n{prose(1, 100_000)}\nLicensed under the MIT License.\n\nAll rights reserved."
    licenses_df = scan_licenses(
        documents(spark, [multi_license_text, *EDGE_CASE_TEXTS]), model
    ).select("families", "n_notices")
    assert_rows_equal(
        licenses_df, [("mit,proprietary", 3)] + [("", 0)] * len(EDGE_CASE_TEXTS)
    )


def test_license_keyword_list_is_classified_but_not_confirmed(spark, model):
    keywords = "BSD, BSD-style, clause, redistribution, governed, modification, permitted, provided, forms"
    assert_rows_equal(
        find_license_paragraphs(documents(spark, [keywords]), model).select(
            "family", "is_confirmed"
        ),
        [("bsd", False)],
    )


def test_license_families_on_sample_data(spark, medium_dir):
    family_by_phrase = {
        "Apache License": "apache",
        "CC BY-NC": "cc-by-nc",
        "GNU General": "gpl",
        "MIT License": "mit",
        "rights reserved": "proprietary",
    }
    texts = load_texts_by_id(medium_dir)
    expected = [
        (
            doc_id,
            ",".join(
                family_by_phrase[phrase]
                for phrase in family_by_phrase
                if phrase in text
            ),
        )
        for doc_id, text in texts.items()
    ]
    assert_rows_equal(
        queries.license_families(spark, medium_dir).select("doc_id", "families"),
        expected,
    )
