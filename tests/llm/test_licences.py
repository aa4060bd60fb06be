from importlib.resources import files as packaged

import pytest

from tripyard.llm.licences import NOTICES, RESERVED, licences

# Made-up files of two projects.
FILES = [
    (1, "a/LICENSE", "Licensed under the Apache License, Version 2.0."),
    (2, "a/src/x.py", "<p>Released under the <b></b>\nReleased under the MIT License.</p>"),
    (3, "a/src/y.py", "no notice"),
    (4, "a/src/deep/er/z.py", None),
    (5, "a/readme", ""),
    (6, "a/one", "Released under the MIT License"),
    (7, "a/two", "released under the mit license"),
    (8, "b/readme", "The licence of this bus driver was lost"),
    (9, None, "This work is licensed under the GNU General Public License, version 3."),
    (10, None, "x" * 200_000),
    (11, "top", None),
]


def test_own_statements_and_nearest_directory(spark):
    files = spark.createDataFrame([(*f, "x") for f in FILES], "key long, path string, text string, licence string")
    got = {r.key: (r.licence, r.directory) for r in licences(files).collect()}
    assert got == {
        1: ("Apache-2.0", None), 2: ("MIT", None), 3: ("MIT", "a/src"), 4: ("MIT", "a/src"), 5: ("Apache-2.0", "a"),
        6: ("MIT", None), 7: ("MIT", None), 8: (None, None), 9: ("GPL-3.0", None), 10: (None, None), 11: (None, None),
    }
    assert licences(files.limit(0)).count() == 0


def test_reserved_rights_stop_inheritance(spark):
    # Made-up pages of one host.
    rows = [
        (1, "h/LICENSE", "Released under the MIT License"), (2, "h/a", "<p>© Someone. All rights\n<b>reserved</b>.</p>"),
        (3, "h/b", "no notice"), (4, "h/c", "All rights reserved.\nReleased under the MIT License"),
    ]
    got = {r.key: (r.licence, r.directory) for r in licences(spark.createDataFrame(rows, "key long, path string, text string")).collect()}
    assert got == {1: ("MIT", None), 2: (RESERVED, None), 3: ("MIT", "h"), 4: ("MIT", None)}


def commented(text: str, mark: str, width: int) -> str:
    """``text`` as a comment, wrapped after ``width`` words, above a line of code."""
    words = text.split()
    lines = [f"{mark} {' '.join(words[i : i + width])}" for i in range(0, len(words), width)]
    return "\n".join([f"{mark} Copyright 2020 Someone", mark, *lines, "", "import something", "x = 1"])


@pytest.fixture(scope="module")
def texts():
    folder = packaged("tripyard.llm").joinpath("licence_texts")
    return {t.name.removesuffix(".txt"): t.read_text() for t in folder.iterdir()}


def test_whole_licence_files_are_told_apart_and_inherited(spark, texts):
    # Made-up projects, each with one licence file whose holder is filled in, and a silent file below it.
    rows = []
    for i, (name, text) in enumerate(sorted(texts.items())):
        filled = text.replace("<year> <copyright holders>", "2020 Someone Else").replace("The Regents of the University of California", "Someone")
        rows += [(2 * i, f"{name}/LICENSE.txt", filled), (2 * i + 1, f"{name}/src/deep/x.py", "print(1)")]
    got = {r.key: r for r in licences(spark.createDataFrame(rows, "key long, path string, text string")).collect()}
    for i, name in enumerate(sorted(texts)):
        assert got[2 * i].licence == name and got[2 * i].cosine > 0.9
        assert (got[2 * i + 1].licence, got[2 * i + 1].directory) == (name, name)


def test_wrapped_headers_are_compared_whole(spark, texts):
    headers = [(name, text) for name, text in NOTICES if len(text) > 150] + [(n, texts[n]) for n in ("MIT", "BSD-3-Clause")]
    rows = [(i, f"p{i}/x", commented(text, ("#", "//")[i % 2], 7)) for i, (_, text) in enumerate(headers)]
    got = {r.key: r.licence for r in licences(spark.createDataFrame(rows, "key long, path string, text string")).collect()}
    assert got == {i: name for i, (name, _) in enumerate(headers)}
