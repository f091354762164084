import hashlib
import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketmart.llm.bpe import BytePairCodec, decode_ids, encode_texts
from marketmart.llm.queries import TOKENIZER_FILE, bpe_round_trip
from marketmart.llm.transducer import Transducer, compile_transducer
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text

EDGE_CASE_FRAGMENTS = [
    *"<|endoftext|> <|startoftext|> <|ENDOFTEXT|> 's 'LL '' the aaaaa !!!".split(),
    *" \n\t\x1c\x85\xa0\u2003\u3000\u0301eΣİ½7²<",
]


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def build_transducer(directory, lexicon: dict) -> Transducer:
    (directory / "lexicon").write_bytes(compile_transducer(lexicon))
    return Transducer(str(directory / "lexicon"))


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "byte_bpe_50k.json"])
def pair(request):
    path = tokenizer_path(request.param)
    return BytePairCodec(path), Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def agree(pair, tmp_path_factory):
    codec, hf_tokenizer = pair
    words = pa.array([b"the", b" the", b"then", b"'s", b"aaaaa", b"e"])
    ids_by_word = dict(zip(words.tolist(), codec.merger.encode(words).tolist()))
    lexicon = build_transducer(tmp_path_factory.mktemp("lexicon"), ids_by_word)

    def assert_matches_hf_tokenizer(texts: list[str]) -> None:
        expected = [
            hf_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids = encode_texts(pa.array(texts), codec.splitter, lexicon, codec.merger)
        assert ids.tolist() == expected
        decoded = decode_ids(ids, *codec.spellings)
        assert decoded.tolist() == [
            hf_tokenizer.decode(token_ids, False) for token_ids in expected
        ]

    return assert_matches_hf_tokenizer


def test_transducer_shares_states_for_common_suffixes(tmp_path):
    lexicon = {
        stem + suffix: [stem_id, suffix_id]
        for stem_id, stem in enumerate([b"walk", b"talk", b"balk"])
        for suffix_id, suffix in enumerate([b"ing", b"ed"], 7)
    }
    # The start state, one state after each of [wtb], a, l, k, i, n and e, and a shared final state.
    assert build_transducer(tmp_path, lexicon).n_states == 9


@given(
    st.dictionaries(
        st.text("abé", max_size=4).map(str.encode), st.lists(st.integers(0, 3))
    ),
    st.lists(st.text("abé", max_size=5).map(str.encode)),
)
@settings(deadline=None, database=None)
def test_transducer_lookup_matches_dict_lookup(tmp_path_factory, lexicon, extra_words):
    words = [*lexicon, *extra_words]
    transducer = build_transducer(tmp_path_factory.mktemp("lexicon"), lexicon)
    is_known, ids = transducer.look_up(pa.array(words, pa.binary()))
    assert is_known.tolist() == [word in lexicon for word in words]
    assert ids.tolist() == [lexicon.get(word, []) for word in words]


@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        min_size=1,
    )
)
@settings(deadline=None, database=None, max_examples=150)
def test_codec_matches_hf_tokenizer_on_arbitrary_text(agree, texts):
    agree(texts)


def test_codec_matches_hf_tokenizer_on_latin_characters_and_long_words(agree):
    agree([f"A{chr(code)}b {chr(code)} 1{chr(code) * 2}!" for code in range(0x400)])
    agree(
        [
            "",
            "ab" * 20_000,
            "x " + "!" * 999,
            generate_text(1, 40).replace(" ", ""),
            "é" * 33,
        ]
    )


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip(spark, pair, packed):
    codec, hf_tokenizer = pair
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(2, 30_000)]),
        (4, "one"),
        (None, "no id"),
    ]
    docs_df = make_documents_df(spark, rows)
    result = codec.decode(
        codec.encode(docs_df, codec.compile_lexicon(docs_df, 50), packed)
    ).collect()
    assert [row.doc_id for row in result] == [doc_id for doc_id, _ in rows]
    for row, (_, text) in zip(result, rows):
        ids = hf_tokenizer.encode(text or "", add_special_tokens=False).ids
        assert (np.frombuffer(row.ids, "<u4").tolist() if packed else row.ids) == ids
        assert (row.n_tokens, row.decoded) == (
            len(ids),
            hf_tokenizer.decode(ids, False),
        )


def test_decode_skips_null_and_unknown_ids(pair):
    codec, hf_tokenizer = pair
    ids = pa.array([None, [5, None, 10**6, -1, 6]], pa.list_(pa.int32()))
    assert decode_ids(ids, *codec.spellings).tolist() == [
        "",
        hf_tokenizer.decode([5, 6]),
    ]


def test_round_trip_hashes_match_hf_tokenizer_on_sample_data(spark, sample_data):
    hf_tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER_FILE))
    sample_dir = sample_data / "sf0.001"
    expected = []
    for doc in pq.read_table(sample_dir / "documents.parquet").to_pylist():
        ids = hf_tokenizer.encode(doc["text"], add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4").tobytes(),
            hf_tokenizer.decode(ids, False).encode(),
        )
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert sorted(
        map(tuple, bpe_round_trip(spark, str(sample_dir)).collect())
    ) == sorted(expected)
