import pytest

from blockwatch.llm.license_scan import notices, scan_licenses
from blockwatch.llm.license_texts import TEXTS

FILES = [
    ("a/LICENSE", "Released under the MIT License."),
    ("a/x.py", "print(1)"),
    ("a/b/y.py", None),
    ("a/b/c/z.py", "Intro\n# Licensed under the Apache License, Version 2.0.\ncode"),
    ("a/b/c/w.py", "no licence named here"),
    ("a/d/COPYING.txt", "This work is licensed under the GNU General Public License, version 3."),
    ("a/d/e/f.py", ""),
    ("ab/g.py", "text"),
    ("top.py", "Copyright: ask the kitchen staff about soup"),
    (None, "Licensed under CC BY-NC 4.0"),
    (None, "x"),
]


def test_own_and_inherited_licenses(spark):
    files = spark.createDataFrame([(p, t, "x", 1) for p, t in FILES], "path string, text string, license_id string, key int")
    got = {r.path: (r.license_id, r.found_in) for r in scan_licenses(files, notices(spark)).collect() if r.path}
    assert got == {
        "a/LICENSE": ("MIT", "a/LICENSE"),
        "a/x.py": ("MIT", "a"),
        "a/b/y.py": ("MIT", "a"),
        "a/b/c/z.py": ("Apache-2.0", "a/b/c/z.py"),
        "a/b/c/w.py": ("MIT", "a"),
        "a/d/COPYING.txt": ("GPL-3.0", "a/d/COPYING.txt"),
        "a/d/e/f.py": ("GPL-3.0", "a/d"),
        "ab/g.py": (None, None),
        "top.py": (None, None),
    }


def test_row_count_and_empty_table(spark):
    files = spark.createDataFrame(FILES * 2, "path string, text string")
    assert scan_licenses(files, notices(spark)).count() == 2 * len(FILES)
    assert scan_licenses(files.where("false"), notices(spark)).count() == 0


def commented(text, mark):
    return "\n".join(f"{mark} {line}".rstrip() for line in text.splitlines())


def test_headers_full_texts_and_identifier_lines(spark):
    code = "\n\nimport os\n\n\ndef run():\n    return os.getcwd()\n"
    files, want = [], {}
    for name, texts in TEXTS.items():
        owner = f"Copyright (c) 2019 The {name[::-1]} Authors. All rights reserved.\n\n"
        for kind, text in (("header.py", commented(owner + texts[0], "#") + code), ("LICENSE-OWN", owner + texts[0]),
                           ("tag.c", f"/* SPDX-License-Identifier: {name} */{code}")):
            files.append((f"{name}/{kind}", text))
            want[f"{name}/{kind}"] = name
        files.append((f"{name}/deep/er/plain.txt", "nothing here"))
        want[f"{name}/deep/er/plain.txt"] = name
    files.append(("other/tag.c", "// SPDX-License-Identifier: Homemade-1.0"))
    want["other/tag.c"] = None
    found = scan_licenses(spark.createDataFrame(files, "path string, text string"), notices(spark)).collect()
    assert {r.path: r.license_id for r in found} == want


@pytest.mark.parametrize("order", [1, -1])
def test_equal_similarities_go_to_the_first_name(spark, order):
    lines = ["SPDX-License-Identifier: MIT", "SPDX-License-Identifier: ISC"][::order]
    files = [("a/both.c", "\n".join(lines)), ("b/LICENSE-1", lines[0]), ("b/LICENSE-2", lines[1]), ("b/x.c", "")]
    found = {r.path: r.license_id for r in scan_licenses(spark.createDataFrame(files, "path string, text string"), notices(spark)).collect()}
    assert found["a/both.c"] == "ISC" and found["b/x.c"] == "ISC"
