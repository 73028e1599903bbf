"""Tests for licence detection, using synthetic notices whose wording does not appear in the templates."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_sorted_tuples
from wearwatch.llm.licenses import (
    LicenseModel,
    find_notices,
    scan_licenses,
    train_license_model,
)

NOTICES = {
    "Copyright 2020 Example Ltd. This library is licensed under the Apache License, Version 2.0; see NOTICE.": "Apache",
    "# The project is RELEASED UNDER THE MIT LICENSE, have fun": "MIT",
    " * This tool is free software; you can redistribute it and/or\n * modify it under the terms of the GNU General "
    "Public License as\n * published by the Free Software Foundation.": "GPL",
    "Our code is available under the GNU Lesser General Public License, version 2.1 or later.": "LGPL",
    "The server is licensed under the GNU Affero General Public License, version 3.": "AGPL",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "Copyright 2011 The Authors. All rights reserved. This file is governed by a BSD-style license.": "BSD",
    "Photo by A. Nobody, licensed under CC BY-SA 4.0.": "CC-BY-SA",
    "All articles are licensed under CC BY-NC 4.0 unless noted.": "CC-BY-NC",
    "The data set is released under CC BY 4.0, so please cite us.": "CC-BY",
    "MIT License": "MIT",
    "Apache License 2.0": "Apache",
    "Licensed under GPLv3.": "GPL",
    "Licensed under CC BY-NC 2.0.": "CC-BY-NC",
    "SPDX-License-Identifier: BSD-2-Clause": "BSD",
    "Everything here is offered under version 1.1 of the Mozilla Public Licence.": "MPL",
    "It isn't released under the GPL but under the MIT licence.": "MIT",
    "This work is not licensed under the MIT License.": "none",
    "© 2019 Example Corp. All Rights Reserved.": "proprietary",
    "This work is licensed under the Frobnicator Community License.": "unknown",
    "Distributed under the terms of the Eclipse Public License, version 2.0.": "unknown",
    "He lost his license after the general told the public about it.": "none",
    "Wir fahren mit dem Rad.": "none",
    "The software was released in May, and this version is free.": "none",
}
# Debian and its derivatives store full licence texts in this directory.
SYSTEM_LICENSES = Path("/usr/share/common-licenses")
FULL_LICENSE_FAMILIES = {
    **{
        name: name.split("-")[0]
        for name in "Apache-2.0 GPL-2 GPL-3 LGPL-2 LGPL-2.1 LGPL-3 MPL-1.1 MPL-2.0".split()
    },
    "BSD": "BSD",
    "CC0-1.0": "public-domain",
    "GFDL-1.3": "unknown",
    "Artistic": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{generate_text(seed, 120)}\n{'All rights reserved.' * (seed % 3 == 0)}"
        for seed in range(60)
    ]
    return train_license_model(documents(spark, [*texts, *EDGE_CASE_TEXTS]))


def test_classifies_known_families_unknown_licenses_and_non_notices(spark, model):
    texts = [
        f"{generate_text(seed, 36)}\n{notice}\n\n{generate_text(-seed, 20)}"
        for seed, notice in enumerate(NOTICES)
    ]
    assert (
        dict(
            zip(
                NOTICES,
                (
                    row.license
                    for row in collect_sorted_by_id(
                        scan_licenses(documents(spark, texts), model)
                    )
                ),
            )
        )
        == NOTICES
    )


@pytest.mark.skipif(
    not all((SYSTEM_LICENSES / name).exists() for name in FULL_LICENSE_FAMILIES),
    reason="no licence texts here",
)
def test_full_license_text_is_not_classified_as_a_license_it_references(spark, model):
    rows = collect_sorted_by_id(
        scan_licenses(
            documents(
                spark,
                [
                    (SYSTEM_LICENSES / name).read_text()
                    for name in FULL_LICENSE_FAMILIES
                ],
            ),
            model,
        )
    )
    assert (
        dict(zip(FULL_LICENSE_FAMILIES, (row.license for row in rows)))
        == FULL_LICENSE_FAMILIES
    )
    assert not any(
        "proprietary" in row.families for row in rows if row.license != "unknown"
    )


def test_probabilities_are_calibrated_on_held_out_notices(model):
    assert (
        model.held_out_accuracy > 0.9
        and abs(model.held_out_confidence - model.held_out_accuracy) < 0.05
    )


def test_paragraph_prefilter_misses_no_notices(spark, model, monkeypatch):
    docs = documents(
        spark,
        [
            *NOTICES,
            *EDGE_CASE_TEXTS,
            generate_text(1, 2000),
            "to be or not to be",
            "by the by",
        ],
    )
    with_prefilter = to_sorted_tuples(find_notices(docs, model))
    monkeypatch.setattr(LicenseModel, "may_be_notice", lambda *_: lit(True))
    assert to_sorted_tuples(find_notices(docs, model)) == with_prefilter


def test_prediction_without_matching_template_is_unknown(spark, model):
    docs = documents(
        spark, ["Apache helicopters, an Apache license plate and version 2.0 of it."]
    )
    assert to_sorted_tuples(
        find_notices(docs, replace(model, min_similarity=0)), "family"
    ) == [("Apache",)]
    assert to_sorted_tuples(find_notices(docs, model), "family") == [("unknown",)]


def test_finds_all_notices_in_long_text_without_python_udfs(spark, model, capsys):
    text = f"Licensed under the Artistic License.\n{LONG_TEXT}.\nReleased under the MIT License."
    notices = find_notices(documents(spark, [text]), model)
    assert to_sorted_tuples(notices, "paragraph_no", "family") == [
        (0, "unknown"),
        (text.count("\n"), "MIT"),
    ]
    notices.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "UDF" not in plan
    scanned = scan_licenses(documents(spark, [text]), model).first()
    assert (scanned.license, scanned.families, scanned.n_notices) == (
        "MIT",
        ["MIT", "unknown"],
        2,
    )


def test_handles_edge_case_texts_and_duplicate_or_null_ids(spark, model):
    texts = [*EDGE_CASE_TEXTS, *["All rights reserved."] * 3]
    ids = [*range(len(EDGE_CASE_TEXTS)), 99, 99, None]
    scanned = scan_licenses(
        with_conflicting_columns(documents(spark, texts, ids)), model
    )
    assert to_sorted_tuples(scanned, "doc_id", "license") == list(
        zip(ids, ["none"] * len(EDGE_CASE_TEXTS) + ["proprietary"] * 3)
    )


def test_training_on_empty_corpus_returns_sparse_model(spark):
    model = train_license_model(documents(spark, []))
    assert (
        0
        < sum(weight != 0 for row in model.weights.values() for weight in row)
        < 5 * len(model.weights)
    )
    assert max(model.intercepts) == model.intercepts[0]
    assert scan_licenses(documents(spark, []), model).count() == 0
