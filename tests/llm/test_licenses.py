from streamfold.llm.license_texts import LICENSE_TEXTS, LONG_TEXTS
from streamfold.llm.licenses import known_licenses, scan_licenses

from .rows import TEXTS, documents, empty


def test_variants_are_named_and_others_are_not(spark):
    mit = LICENSE_TEXTS["MIT"]
    files = [
        (21, "Copyright (c) 2020 Someone\n\n" + mit),
        (22, mit.upper().replace("\n", "\r\n   ")),
        (23, mit.replace("sublicense", "sub-license").replace('"', "''") + "\n\n© 2001 Someone Else. All rights reserved."),
        (24, mit + "\nNot on Sundays."),
        (25, mit[:-20]),
        (26, LICENSE_TEXTS["BSD-3-Clause"].replace("copyright holder nor", "copyright owner nor")),
    ]
    docs = documents(spark, [*TEXTS, *files])
    found = {r.doc_id: r.license_id for r in scan_licenses(docs, known_licenses(spark)).collect()}
    assert [found[i] for i in range(21, 27)] == ["MIT", "MIT", "MIT", None, None, "BSD-3-Clause"]
    assert not any(found[i] for i, _ in TEXTS)


def test_notices_and_holders_in_any_form(spark):
    body, bsd = LICENSE_TEXTS["MIT"].split("\n\n", 1)[1], LICENSE_TEXTS["BSD-3-Clause"]
    # Made-up holders.
    notices = ["Copyright Jane Doe 2020", "Copyright: 2020 Jane", "Copyright (c) 2020 Jane Doe,\n  John Doe\n  and others", "COPYRIGHT JANE DOE 2020.\r"]
    files = [f"MIT License\n\n{n}\n\n{body}" for n in notices] + [f"Copyright (c) 2020 Jane\n{body}", f"{body}\nCopyright (c) 2020\nJane Doe\n"]
    files += [bsd.replace("the copyright holder nor", f"{n} nor") for n in ("Jane Doe", "the University of Nowhere, Inc.,")]
    files += [bsd.replace("nor the names of its contributors\n   may", "may")]
    found = {r.doc_id: r.license_id for r in scan_licenses(documents(spark, list(enumerate(files))), known_licenses(spark)).collect()}
    assert [found[i] for i in range(len(files))] == ["MIT"] * 6 + ["BSD-3-Clause"] * 2 + [None]


def test_usual_forms_are_named(spark):
    body = LICENSE_TEXTS["MIT"].split("\n\n", 1)[1]
    apache = LONG_TEXTS["Apache-2.0"]
    files = [
        (1, "The MIT License (MIT)\n\nCopyright (c) 2020 Someone\n\n" + body),
        (2, body),
        (3, "BSD 3-Clause License\n\n" + LICENSE_TEXTS["BSD-3-Clause"]),
        (4, apache),
        (5, apache.split("APPENDIX")[0]),
        (6, LONG_TEXTS["GPL-3.0"]),
        (7, LONG_TEXTS["MPL-2.0"]),
    ]
    found = {r.doc_id: r.license_id for r in scan_licenses(documents(spark, files), known_licenses(spark)).collect()}
    assert [found[i] for i in range(1, 8)] == ["MIT", "MIT", "BSD-3-Clause", "Apache-2.0", "Apache-2.0", "GPL-3.0", "MPL-2.0"]


def test_empty_and_ambiguous_tables(spark):
    licenses = spark.createDataFrame([("B", "Do as you like."), ("A", "do as you like"), ("C", None), ("D", "...")], "license_id string, text string")
    docs = documents(spark, [(1, "DO AS YOU LIKE!"), (2, None), (3, "!!!"), (3, "!!!")])
    rows = scan_licenses(docs, licenses).collect()
    assert sorted((r.doc_id, r.license_id) for r in rows if r.license_id) == [(1, "A")] and len(rows) == 4
    assert scan_licenses(docs, licenses.limit(0)).count() == 4
    assert scan_licenses(empty(spark), licenses).count() == 0
