import random

import pyarrow as pa
import pytest

from roamledger.llm.license_scan import (
    CLASSES,
    fit_license_model,
    split_paragraphs,
    scan_licenses,
)
from roamledger.llm.license_templates import FAMILIES, templates
from tests.llm.corpus import make_documents_df, make_edge_case_rows, prose
from tests.support.compare import collect_rows, values

# Synthetic notices whose wording and formatting do not appear in the templates.
HELD_OUT_EXAMPLES = {
    "This project is licensed under the MIT license - see the LICENSE file.": "MIT",
    "Copyright 2021 Example Ltd. ALL RIGHTS RESERVED": "proprietary",
    "// SPDX-License-Identifier: Apache-2.0": "Apache",
    "Photos are released under CC BY-SA 3.0 unless noted.": "CC-BY-SA",
    "Photos are released under CC BY-NC 4.0 unless noted.": "CC-BY-NC",
    "Photos are released under CC BY 4.0 unless noted.": "CC-BY",
    " * Widget is free software; you can redistribute it and/or\r\n * modify it under the terms of the GNU Lesser\r\n"
    " * General Public License as published by the Free\r\n * Software Foundation.": "LGPL",
    "# Widget is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public"
    " License as published by\n# the Free Software Foundation, either version 3.": "GPL",
    "The bar is licensed under local law to sell wine.": "unknown",
    "Researchers at MIT released a study of the Apache language.": "unknown",
    "We reserved all the seats on the right.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, f"{prose(random.Random(doc_id), 80)}.\nAll rights reserved.")
        for doc_id in range(200)
    ]
    return fit_license_model(
        make_documents_df(spark, rows + make_edge_case_rows(long_words=2_000))
    )


def test_classifies_each_template_as_its_license_family(model):
    for family in FAMILIES:
        assert {
            CLASSES[class_index]
            for class_index in model.classify(pa.array(templates(family)))[0]
        } == {family}


def test_classifies_held_out_notices_embedded_in_text(spark, model):
    rng = random.Random(1)
    rows = [
        (doc_id, f"{prose(rng, 50)}.\n{notice}\n\n{prose(rng, 50)}")
        for doc_id, notice in enumerate(HELD_OUT_EXAMPLES)
    ]
    result = values(
        scan_licenses(make_documents_df(spark, rows), model), "doc_id", "families"
    )
    assert [families for _, families in result] == [
        [family] for family in HELD_OUT_EXAMPLES.values()
    ]


def test_reports_paragraph_offsets_at_end_of_long_text(spark, model):
    notices = ["Released under the MIT License.\n", "All rights reserved."]
    text = f"😀 {prose(random.Random(2), 60_000)}.\n{''.join(notices)}"
    _, row = sorted(
        collect_rows(
            scan_licenses(
                make_documents_df(spark, [(0, "é."), (1, text)]).coalesce(1), model
            )
        ),
        key=str,
    )
    assert [
        text[finding["start"] : finding["end"]] for finding in row["findings"]
    ] == notices
    assert row["families"] == ["MIT", "proprietary"]


def test_unconfirmed_prediction_yields_unknown_family(spark, model):
    (row,) = collect_rows(
        scan_licenses(
            make_documents_df(
                spark, [(1, "Mozilla Public License or MPL, the Mozilla one")]
            ),
            model,
        )
    )
    assert [
        (finding["family"], finding["confirmed"]) for finding in row["findings"]
    ] == [("MPL", False)]
    assert row["families"] == ["unknown"]


def test_split_paragraphs_preserves_wrapped_sentences():
    paragraphs, offsets = split_paragraphs(
        pa.array(["one\nline wraps\non.\r\nNext one\n\nlast", "", "x" * 120 + "\nend"])
    )
    assert paragraphs.to_pylist() == [
        "one\n",
        "line wraps\non.\r\n",
        "Next one\n\n",
        "last",
        "x" * 120 + "\n",
        "end",
    ]
    assert offsets.tolist() == [0, 4, 4, 6]


@pytest.mark.parametrize("rows", [make_edge_case_rows(), [(1, None)]])
def test_classifies_edge_case_rows_as_unknown(spark, model, rows):
    assert values(
        scan_licenses(make_documents_df(spark, rows), model), "findings", "families"
    ) == [([], ["unknown"])] * len(rows)


def test_handles_empty_input(spark):
    docs_df = make_documents_df(spark, [])
    assert collect_rows(scan_licenses(docs_df, fit_license_model(docs_df))) == []
