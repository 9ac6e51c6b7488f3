"""Tests for license matching and inheritance on a synthetic file tree."""

import math
import re
from collections import Counter

import pytest

from fleetwake.llm import license_templates as wording
from fleetwake.llm.license_scan import (
    UNRECOGNISED,
    compute_cosine_similarities,
    scan_licenses,
)
from fleetwake.session import create_local_df
from tests.llm.corpus import create_docs_df, generate_text
from tests.support import assert_rows_equal

MIT = f"MIT License\n\nCopyright (c) 2020 Made Up Ltd\n\n{wording.MIT_TEXT}"
BSD = "Copyright 2001 Someone. All rights reserved.\n" + wording.BSD_TEXT
GPL_COMMENT = "".join(
    f"# {line}\n" for line in wording.GNU_HEADER.format("General", 2).split("\n")
)

# Each case is (path, text, expected license, path of the file that declares it).
FILE_TREE_CASES = [
    ("a/LICENSE", MIT, "MIT", "a/LICENSE"),
    ("a/b/c/deep.txt", generate_text(1, 50), "MIT", "a/LICENSE"),
    ("a/b/c/deep.txt", generate_text(1, 50), "MIT", "a/LICENSE"),
    ("/a//empty.txt", "", "MIT", "a/LICENSE"),
    ("a/license.py", None, "MIT", "a/LICENSE"),
    (
        "a/story.txt",
        "She lost her driving licence under the bridge.",
        "MIT",
        "a/LICENSE",
    ),
    (
        "a/gpl.py",
        f"{GPL_COMMENT}print(1)\n{generate_text(2, 300)}",
        "GPL-2.0",
        "a/gpl.py",
    ),
    (
        "a/x.c",
        f"/* {wording.APACHE_HEADER} */\n{generate_text(3, 300)}",
        "Apache-2.0",
        "a/x.c",
    ),
    (
        "a/tag.rs",
        "// SPDX-License-Identifier: MPL-2.0\nfn main() {}",
        "MPL-2.0",
        "a/tag.rs",
    ),
    (
        "a/end.txt",
        f"{generate_text(4, 50_000)}\nLicenced under CC BY-NC 4.0.",
        "CC-BY-NC-4.0",
        "a/end.txt",
    ),
    (
        "a/in.txt",
        f"{generate_text(5, 9)}. Released under CC0 1.0. {generate_text(6, 9)}",
        "CC0-1.0",
        "a/in.txt",
    ),
    (
        "a/mine.txt",
        "© 2020 Made Up Ltd. All rights reserved.",
        wording.ALL_RIGHTS_RESERVED,
        "a/mine.txt",
    ),
    ("a/two/COPYING", BSD.format(""), "BSD-2-Clause", "a/two/COPYING"),
    ("a/two/near.txt", "text", "BSD-2-Clause", "a/two/COPYING"),
    (
        "a/3/Licence.md",
        BSD.format(wording.BSD_THIRD_CLAUSE),
        "BSD-3-Clause",
        "a/3/Licence.md",
    ),
    ("a/odd/LICENSE", "Ask us first.", UNRECOGNISED, "a/odd/LICENSE"),
    ("a/odd/hidden.txt", "text", UNRECOGNISED, "a/odd/LICENSE"),
    ("tie/LICENSE-1", "Released under the MIT License.", "MIT", "tie/LICENSE-1"),
    ("tie/LICENSE-2", "Released under the ISC License.", "ISC", "tie/LICENSE-2"),
    ("tie/file.txt", "text", "ISC", "tie/LICENSE-2"),
    ("ab/outside.txt", "text", None, None),
    ("", "text", None, None),
    (None, "text", None, None),
    (None, "Released under the MIT License.", "MIT", None),
]


def test_files_declare_license_or_inherit_from_nearest_license_file(spark):
    files_df = create_docs_df(
        spark,
        [(None, text, path) for path, text, *_ in FILE_TREE_CASES],
        ", path string",
    )
    assert_rows_equal(
        scan_licenses(files_df).select("path", "license", "declared_in", "inherited"),
        [
            (path, license_id, declared_in, declared_in not in (None, path))
            for path, _, license_id, declared_in in FILE_TREE_CASES
        ],
    )


def test_custom_templates_match_and_root_license_is_inherited(spark):
    rows = [
        ("Ours", "use it as you please"),
        (None, "x"),
        ("Null", None),
        ("Empty", ""),
    ]
    templates_df = create_local_df(spark, rows, "license string, text string")
    files = [(1, "Use it as you please!", "LICENSE"), (2, "", "x/y.txt"), (3, "", None)]
    licenses_df = scan_licenses(
        create_docs_df(spark, files, ", path string"), templates_df
    )
    assert_rows_equal(
        licenses_df.select("doc_id", "license"), [(1, "Ours"), (2, "Ours"), (3, None)]
    )


def test_cosine_similarities_match_tfidf_reference(spark):
    templates = {
        "A": "free to use and free to share",
        "B": "not free to sell",
        "C": "ask",
    }
    passage = "you are free to share and to share again"

    def count_terms(text: str) -> Counter:
        words = re.findall(r"\w+", text)
        return Counter([*words, *zip(words, words[1:])])

    def compute_tfidf(text: str) -> dict:
        doc_frequencies = Counter(
            term for template in templates.values() for term in count_terms(template)
        )
        weights = {
            term: (1 + math.log(n)) * (1 + math.log(4 / (1 + doc_frequencies[term])))
            for term, n in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    similarities_df = compute_cosine_similarities(
        create_local_df(spark, [(1, passage)], "passage int, text string"),
        create_local_df(spark, templates.items(), "license string, text string"),
    )
    expected = {
        name: sum(
            w * compute_tfidf(passage).get(term, 0)
            for term, w in compute_tfidf(templates[name]).items()
        )
        for name in "AB"
    }
    assert dict(similarities_df.drop("passage").collect()) == pytest.approx(
        expected, abs=1e-6
    )
