import base64
import os
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from auditloom.llm.byte_bpe import (
    DEFAULT_RANK_FILE,
    SPLIT_PATTERN,
    ByteBpe,
    decode_documents,
    encode_documents,
)
from tests.support import make_df, collect_in_order, values

FRAGMENTS = st.sampled_from(
    [
        "'s",
        "'LL",
        " ",
        "  ",
        "\n",
        "\x1c",
        "\x85",
        "▁",
        "<unk>",
        "aaaaa",
        "=" * 70,
        "123456",
    ]
)
ASSIGNED_CHARACTERS = st.characters(exclude_categories=["Cs", "Cn"])


@pytest.fixture(
    scope="module", params=[DEFAULT_RANK_FILE, "byte_bpe_multi_50k.tiktoken"]
)
def tokenizers(request):
    path = Path(os.environ["TOKENIZER_DIR"], request.param)
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    reference = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return ByteBpe.from_rank_file(str(path)), reference


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(FRAGMENTS | st.text(ASSIGNED_CHARACTERS)).map("".join), max_size=4
    )
)
def test_encoding_matches_tiktoken_and_round_trips(tokenizers, texts):
    tokenizer, reference = tokenizers
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [reference.encode_ordinary(text) for text in texts]
    assert tokenizer.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_model_scores_pieces_by_negative_rank_and_merges_leftmost_first():
    tokenizer = ByteBpe(
        [*(bytes([byte]) for byte in range(256)), b"bc", b"ab", b"aa", b"xyz"]
    )
    model = sentencepiece.SentencePieceProcessor(model_proto=tokenizer.model)
    assert [model.get_score(rank) for rank in (1, 257)] == [-1, -257]
    encoded = tokenizer.encode(pa.array(["abc", "aaa", "xyz", "xyzx"])).to_pylist()
    assert encoded == [[97, 256], [258, 97], [259], list(b"xyzx")]
    with pytest.raises(ValueError):
        ByteBpe([b"a"])


def test_handles_edge_cases(spark, odd_docs, no_docs, tokenizers):
    tokenizer, reference = tokenizers
    round_trip = decode_documents(encode_documents(odd_docs, tokenizer), tokenizer)
    rows = values(round_trip, "text", "token_ids", "decoded")
    assert round_trip.columns == odd_docs.columns and len(rows) == 10
    assert all(
        (ids, data) == (reference.encode_ordinary(text or ""), (text or "").encode())
        for text, ids, data in rows
    )
    assert encode_documents(no_docs, tokenizer).isEmpty()
    id_lists = (None, [None], [-1], [10**6], [], [0])
    edge_case_df = make_df(
        spark, "token_ids array<int>", [{"token_ids": ids} for ids in id_lists]
    )
    assert collect_in_order(decode_documents(edge_case_df, tokenizer), "decoded") == [
        None
    ] * 4 + [b"", b"!"]
