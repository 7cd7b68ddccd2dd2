"""Licences are found whatever their form, and nothing else is."""

import os

from tests.llm.rows import documents
from tidymail.llm import licences as lc
from tidymail.llm.licence_texts import LICENCES
from tidymail.llm.tables import load


def _found(spark, rows):
    got = lc.find_licences(documents(spark, rows), lc.known_licences(spark)).collect()
    return sorted(((r.doc_id, r.licence, r.whole, r.times) for r in got), key=str)


def test_whole_licences_in_other_forms(spark):
    mit, isc = LICENCES["MIT"], LICENCES["ISC"]
    rows = [(1, "Copyright (c) 2020 Some Body\n" + mit), (2, mit.replace("\n", " ").upper()),
            (3, "(c) 1999 X\nAll rights reserved.\n\n" + isc.replace(",", "")), (4, mit.replace("sublicense", "sub-licence")),
            (5, mit + "And one more condition."), (6, mit[:500]), (7, mit.replace('"', "“"))]
    assert _found(spark, rows) == [(1, "MIT", True, 1), (2, "MIT", True, 1), (3, "ISC", True, 1), (4, "MIT", True, 1),
                                  (7, "MIT", True, 1)]


def test_notices_in_lines(spark):
    rows = [(1, "Some text.\nReleased under the MIT licence!\nMore"), (2, "Released under the MIT License. And more"),
            (3, None), (4, ""), (None, "licensed under CC BY-NC 4.0"), (5, "A\n\nLicensed under CC BY 4.0.\nLICENSED UNDER CC-BY 4.0")]
    assert _found(spark, rows) == [(1, "MIT", False, 1), (5, "CC-BY-4.0", False, 2), (None, "CC-BY-NC-4.0", False, 1)]
    assert _found(spark, []) == []


def test_given_documents(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    texts = [r.text or "" for r in load(spark, tables, "documents").select("text").collect()]
    want = sum("Released under the MIT License." in t.split("\n") for t in texts)
    assert want == lc.document_licences(spark, tables).where("licence = 'MIT'").count()


def test_titles_headers_and_notices_after_a_copyright(spark):
    mit, apache, gpl = LICENCES["MIT"], LICENCES["Apache-2.0"], LICENCES["GPL-3.0"]
    rows = [(1, "MIT License\n\nCopyright (c) 2020 Some Body\n" + mit), (2, apache), (3, apache.split("APPENDIX")[0]), (4, gpl),
            (5, '# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file'),
            (6, "Copyright 2020 X. Released under the MIT License."),
            (7, "/*\n * This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU General "
                "Public License as published by\n * the Free Software Foundation, either version 3 of the License, or\n"
                " * (at your option) any later version.\n *\n * More\n */")]
    found = {(i, licence, whole) for i, licence, whole, _ in _found(spark, rows)}
    assert {(1, "MIT", True), (2, "Apache-2.0", True), (3, "Apache-2.0", True), (4, "GPL-3.0", True), (5, "Apache-2.0", False),
            (6, "MIT", False), (7, "GPL-3.0", False)} <= found
    assert {i: k for i, k, _ in found} == {1: "MIT", 2: "Apache-2.0", 3: "Apache-2.0", 4: "GPL-3.0", 5: "Apache-2.0", 6: "MIT", 7: "GPL-3.0"}
