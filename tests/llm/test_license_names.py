"""Every license gets its own name, and relatives without a notice get none."""

import pytest

from tillsight.llm.license_scan import NOTICES, scan_licenses

# Made up for the test, from the wording that projects use.
TEXTS = {
    "This work is licensed under a Creative Commons Attribution 4.0 International License.": "CC-BY-4.0",
    "this work is licensed under a creative commons attribution-sharealike 4.0 international license": "CC-BY-SA-4.0",
    "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.":
        "CC-BY-NC-4.0 in full",
    "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.": None,
    "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "This work is licensed under the GNU Lesser General Public License, version 3.": "LGPL-3.0",
    "This work is licensed under the GNU Lesser General Public License, version 2.1.": "LGPL-2.1",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy": "MPL-2.0",
    "Licensed under the BSD 3-Clause License.": "BSD-3-Clause",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under CC BY-SA 4.0.": "CC-BY-SA short",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under the Apache License, Version 1.1.": None,
    "Released under the MIT License.": "MIT",
    "Released under the new license of the town, which nobody has read.": None,
}


def test_relatives_are_told_apart(spark):
    docs = spark.createDataFrame([(k, f"Some words before it. {t} And some after.") for k, t in enumerate(TEXTS)],
                                 "doc_id long, text string")
    got = {r.doc_id: r.license for r in scan_licenses(docs).collect()}
    assert {t: got.get(k) for k, t in enumerate(TEXTS)} == TEXTS


@pytest.mark.parametrize("changed", [0, 2])
def test_notices_are_found_whole_and_with_changes(spark, changed):
    """Long notices may differ in a few of the words that no similar one lacks."""
    docs = []
    for name, notice in NOTICES.items():
        words = notice.split()
        if changed and len(words) < 30:
            continue
        if changed:
            words[8:8 + changed] = ["changed"] * changed
        docs.append((name, f"before {' '.join(words)} after"))
    table = spark.createDataFrame([(k, t) for k, (_, t) in enumerate(docs)], "doc_id long, text string")
    got = {r.doc_id: (r.license, r.coverage) for r in scan_licenses(table).collect()}
    for k, (name, _) in enumerate(docs):
        assert got[k][0] == name and got[k][1] == (1 if not changed else pytest.approx(1 - changed / len(NOTICES[name].split())))
