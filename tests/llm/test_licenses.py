"""Licence texts and notices in different spellings. All texts are made up around public licences."""

import os

import pyspark

from barcast.llm.licenses import TEXTS, find_licenses

SCHEMA = "doc_id bigint, text string, license string, digest string"


def test_found_in_any_spelling(spark):
    mit = TEXTS["MIT"]
    rows = [
        (1, f"The MIT License\n\nCopyright (c) 2020 Some One\nAll rights reserved.\n\n{mit.replace('sublicense', 'sub-license')}"),
        (2, mit.upper().replace(" ", "\n  ")),
        (3, mit + " Extra words."),
        (4, "Some prose.\nLicensed under CC BY-NC 4.0.\nRELEASED!! UNDER!! THE!! MIT!! LICENCE.!!\nMore."),
        (5, "He was under the impression that a license is MIT."),
        (6, None),
        (7, ""),
        (8, "x " * 60000),
        (4, "Again 4"),
        (None, "Licensed under CC0"),
    ]
    got = find_licenses(spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA)).collect()
    assert len(got) == len(rows)
    found = {r.doc_id: (r.text_license, r.notices) for r in got}
    assert found[1] == ("MIT", ["MIT"]) and found[2] == ("MIT", []) and found[3] == found[5] == found[6] == found[7] == found[8] == (None, [])
    assert found[4] == (None, ["CC-BY-NC-4.0", "MIT"]) and found[None] == ("CC0-1.0", [])
    assert {r.doc_id for r in got if r.digest is None} == {6}
    assert find_licenses(spark.createDataFrame([], SCHEMA)).count() == 0


def test_only_dataframe_operations(spark):
    plan = find_licenses(spark.createDataFrame([], SCHEMA))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_licence_files_of_installed_software(spark):
    folder = os.path.join(os.path.dirname(pyspark.__file__), "licenses")
    with open(os.path.join(folder, "LICENSE-CC0.txt")) as file:
        cc0 = file.read()
    bullets = TEXTS["BSD-3-Clause"].replace(" 1.", "\n*").replace(" 2.", "\n*").replace(" 3.", "\n*")
    rows = [
        (1, cc0),
        (2, f"BSD 3-Clause License\n\nCopyright (c) 2019, Some One\n\n{bullets}"),
        (3, TEXTS["BSD-2-Clause"]),
        (4, f"The MIT License (MIT)\n\n{TEXTS['MIT']}"),
        (5, '# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file except ...'),
        (6, "House rules:\nshare and be kind."),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = lambda got: {r.doc_id: r.text_license or r.notices for r in got.collect()}
    want = {1: "CC0-1.0", 2: "BSD-3-Clause", 3: "BSD-2-Clause", 4: "MIT", 5: ["Apache-2.0"], 6: []}
    assert found(find_licenses(docs)) == want
    more = spark.createDataFrame([("House", "HOUSE RULES: share, and be kind"), ("Other", TEXTS["MIT"]), ("None", None)], "license string, text string")
    assert found(find_licenses(docs, more)) == want | {6: "House"}
