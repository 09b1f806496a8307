import hashlib
import re

import pytest
from pyspark.sql import functions as F

from auditloom.llm.exact_duplicates import (
    drop_exact_duplicates,
    find_exact_duplicates,
    md5_bytes,
)
from tests.llm.support import make_documents
from tests.support import capture_physical_plans, values


@pytest.mark.parametrize(
    "content_hash", [md5_bytes, F.length], ids=["md5", "colliding hash"]
)
def test_keeps_longest_duplicate_and_breaks_ties_by_smallest_id(spark, content_hash):
    docs = make_documents(
        spark, ["ab", "a b", "a\nb", "ba", "a\u00a0b", "AB", "b\x0ca"]
    )
    groups = (
        find_exact_duplicates(docs, content_hash=content_hash)
        .orderBy("doc_id")
        .toArrow()
        .to_pydict()
    )
    assert groups["keep_id"] == [1, 1, 1, 6, 4, 5, 6]
    assert groups["group_size"] == [3, 3, 3, 2, 1, 1, 2]
    assert groups["text_sha256"][2] == hashlib.sha256(b"ab").hexdigest()
    assert values(drop_exact_duplicates(docs, content_hash=content_hash), "doc_id") == [
        1,
        4,
        5,
        6,
    ]


def test_keeps_smallest_id_without_normalization(spark):
    docs = make_documents(spark, [(9, "a b"), (3, "a b"), (1, "ab")])
    assert values(
        drop_exact_duplicates(docs, normalize=lambda text: text), "doc_id"
    ) == [1, 3]


@pytest.mark.usefixtures("small_keys_are_hot")
def test_salts_hot_keys_and_uses_no_python_udfs(spark):
    docs = make_documents(spark, [str(i) if i % 3 else "copy" for i in range(300)])
    rows = []
    plans = capture_physical_plans(
        spark,
        lambda: rows.extend(
            values(find_exact_duplicates(docs), "group_size", "keep_id")
        ),
    )
    assert rows[200:] == [(100, 0)] * 100
    assert "_salt" in "".join(plans) and not re.search(
        "Python|Pandas|Arrow", "".join(plans)
    )


def test_handles_edge_cases(odd_docs, no_docs):
    groups = values(
        find_exact_duplicates(odd_docs), "doc_id", "keep_id", "group_size", "kept"
    )
    assert groups[:2] == [(None, None, 1, True), (-6, -6, 1, True)]
    assert groups[2:7] == [
        (1, 3, 3, False),
        (2, 3, 3, False),
        (3, 3, 3, True),
        (4, 4, 2, True),
        (4, 4, 2, True),
    ]
    deduplicated = drop_exact_duplicates(odd_docs)
    assert deduplicated.columns == odd_docs.columns
    assert values(deduplicated, "doc_id") == [None, -6, 3, 4, 5, 5, 2**62 + 1]
    assert (
        find_exact_duplicates(no_docs).isEmpty()
        and drop_exact_duplicates(no_docs).isEmpty()
    )
