"""License detection tests. The repositories and authors are fictional."""

import math
import textwrap

import pytest
from pyspark.sql.functions import lit

from marketmart.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from marketmart.llm.licenses import match_templates, scan_licenses
from marketmart.runtime import create_local_df
from tests.llm.corpus import generate_text
from tests.support import collect_sorted_rows

FILE_SCHEMA = {"doc_id": "bigint", "repo": "string", "path": "string", "text": "string"}
LICENSE_TEXTS = dict(reversed(TEMPLATES))
SAMPLE_CODE = "def add(a, b):\n    return a + b\n"


def make_code_with_license_header(spdx_id: str) -> str:
    notice = f"Copyright 2020 Made Up Ltd. All rights reserved.\n\n{LICENSE_TEXTS[spdx_id]}\n"
    return textwrap.indent(notice, "# ", lambda _: True) + "\n" + SAMPLE_CODE


def collect_license_scan(spark, files: list[tuple], *columns: str) -> list[tuple]:
    files_df = create_local_df(
        spark, [(doc_id, *file) for doc_id, file in enumerate(files)], FILE_SCHEMA
    )
    files_df = files_df.withColumns(
        dict.fromkeys(["license", "folder", "file", "notice"], lit("extra"))
    )
    return [
        row[1:]
        for row in collect_sorted_rows(scan_licenses(files_df), "doc_id", *columns)
    ]


def test_cosine_similarity_matches_manual_calculation(spark):
    templates = [("A", "red fox"), ("B", "red hen")]
    templates = create_local_df(
        spark, templates, {"license": "string", "text": "string"}
    )
    notices = create_local_df(
        spark, [(1, "Fox, red fox")], {"notice": "int", "text": "string"}
    )
    idf, tf = 1 + math.log(3 / 2), 1 + math.log(2)
    # The shared terms are "red", "fox" and "red fox". The notice also contains "fox red".
    dot_product = 1 + tf * idf**2 + idf**2
    expected_cosine = (
        dot_product / math.hypot(1, idf, idf) / math.hypot(1, tf * idf, idf, 1)
    )
    actual = collect_sorted_rows(
        match_templates(notices, templates), "license", "similarity"
    )
    assert actual == [("A", pytest.approx(expected_cosine))]


def test_identifies_license_notices_at_any_position(spark):
    expected = {
        make_code_with_license_header(spdx_id): spdx_id for spdx_id in LICENSE_TEXTS
    } | {
        f"{generate_text(1, 200_000)}\nReleased under the MIT Licence.": "MIT",
        f"{generate_text(2, 50)}. Licensed under CC BY-NC 4.0. {generate_text(3, 50)}": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "// SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
        "Copyright 2020 Made Up Ltd. All rights reserved.": ALL_RIGHTS_RESERVED,
        "Licensed under the Made Up License.": None,
        "She lost her driving licence and had no permission to park.": None,
        SAMPLE_CODE: None,
        "": None,
        None: None,
    }
    actual = collect_license_scan(
        spark, [("r", "file.py", text) for text in expected], "license"
    )
    assert [spdx_id for (spdx_id,) in actual] == list(expected.values())


def test_inherits_license_from_nearest_licensed_directory(spark):
    expected_by_file = {
        ("r", "LICENSE", LICENSE_TEXTS["MIT"]): ("MIT", "license_file", None),
        ("r", "src/deep/a.py", SAMPLE_CODE): ("MIT", "inherited", ""),
        ("r", "src/license.py", SAMPLE_CODE): ("MIT", "inherited", ""),
        ("r", "src/b.py", make_code_with_license_header("ISC")): (
            "ISC",
            "header",
            None,
        ),
        ("r", "lib/LICENSE-APACHE", LICENSE_TEXTS["Apache-2.0"]): (
            "Apache-2.0",
            "license_file",
            None,
        ),
        ("r", "lib/copying.txt", LICENSE_TEXTS["GPL-3.0"]): (
            "GPL-3.0",
            "license_file",
            None,
        ),
        ("r", "./lib//x/c.py", None): ("Apache-2.0 AND GPL-3.0", "inherited", "lib"),
        ("r", "library/d.py", SAMPLE_CODE): ("MIT", "inherited", ""),
        ("r", "odd/LICENSE.md", None): ("NOASSERTION", "license_file", None),
        ("r", "odd/e.py", SAMPLE_CODE): ("NOASSERTION", "inherited", "odd"),
        ("r", "", SAMPLE_CODE): ("MIT", "inherited", ""),
        ("r", None, SAMPLE_CODE): (None, "none", None),
        ("other", "src/a.py", SAMPLE_CODE): (None, "none", None),
        (None, "LICENSE", LICENSE_TEXTS["ISC"]): ("ISC", "license_file", None),
        (None, "f.py", SAMPLE_CODE): (None, "none", None),
    }
    actual = collect_license_scan(
        spark,
        [*expected_by_file, *expected_by_file],
        "license",
        "origin",
        "license_dir",
    )
    assert actual == [*expected_by_file.values()] * 2


@pytest.mark.parametrize("n_rows", [0, 2])
def test_returns_one_result_per_input_row(spark, n_rows):
    files_df = create_local_df(
        spark, [(None, "r", "LICENSE", LICENSE_TEXTS["MIT"])] * n_rows, FILE_SCHEMA
    )
    assert (
        collect_sorted_rows(scan_licenses(files_df), "doc_id", "license")
        == [(None, "MIT")] * n_rows
    )
