import json
import os
import random
from hashlib import sha256
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from farelake.llm import bpe, queries
from farelake.llm.arrays import to_list_array, lengths_to_offsets
from farelake.llm.merges import Merges
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    collect_by_doc_id,
    make_docs_df,
    random_text,
    with_colliding_columns,
)

TRICKY_TEXTS = [
    "It's 12'000, we'LL see; don't'd 'tis",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext| é<|endoftext|>́",
    "a" * 1001 + " " + "!" * 300,
    random_text("unbroken", 3000).replace(" ", ""),
    "  two  spaces\n\n\tand more   ",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request) -> tuple[bpe.BpeTokenizer, Tokenizer]:
    path = Path(os.environ["TOKENIZER_DIR"], request.param)
    return bpe.BpeTokenizer(path), Tokenizer.from_file(str(path))


def assert_tokenizers_agree(tokenizer_pair, texts):
    tokenizer, reference = tokenizer_pair
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    encoded = tokenizer.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == expected
    assert tokenizer.decode(encoded).to_pylist() == reference.decode_batch(
        expected, False
    )


def apply_merges_sequentially(word, merges):
    ranks = {
        (left, right): (rank, merged)
        for rank, (left, right, merged) in enumerate(merges)
    }
    word = list(word)
    while candidates := [
        (*ranks[pair], pos) for pos, pair in enumerate(pairwise(word)) if pair in ranks
    ]:
        _, merged, pos = min(candidates)
        word[pos : pos + 2] = [merged]
    return word


def test_encode_and_decode_match_reference_on_edge_cases(both):
    assert_tokenizers_agree(
        both, [text or "" for text in EDGE_CASE_TEXTS] + TRICKY_TEXTS
    )


def test_tokenization_matches_reference_on_latin_characters(both):
    assert_tokenizers_agree(
        both, [f"{c} a{c}B{c}{c}1{c}. '{c}" for c in map(chr, range(0x250))]
    )


@settings(deadline=None, database=None)
@given(texts=st.lists(st.text() | st.text("aentsΣİ'1. \ń<|>")))
def test_encode_and_decode_match_reference_on_arbitrary_text(both, texts):
    assert_tokenizers_agree(both, texts)


@pytest.mark.parametrize("seed", range(20))
def test_proposals_are_remerged_iff_incorrect(seed):
    rng, merges = random.Random(seed), {}
    while len(merges) < 12:
        pair = tuple(rng.randrange(2 + len(merges) // 2) for _ in range(2))
        merges.setdefault(pair, 2 + len(merges))
    merges = [(*pair, merged) for pair, merged in merges.items()]
    words = [word for length in range(1, 9) for word in product([0, 1], repeat=length)]
    words += [rng.choices([0, 1], k=200), [0] * 131]
    symbols = np.concatenate(words).astype(np.int32)
    offsets = lengths_to_offsets([*map(len, words)])

    merge_table = Merges(merges, 14)
    tokens, token_offsets, verified = merge_table.encode(symbols, offsets)
    expected = [apply_merges_sequentially(word, merges) for word in words]
    assert to_list_array(tokens, token_offsets).to_pylist() == expected
    proposals = to_list_array(*merge_table._propose(symbols, offsets)).to_pylist()
    assert verified.tolist() == [
        proposed_ids == expected_ids
        for proposed_ids, expected_ids in zip(proposals, expected)
    ]


def test_rejects_unsupported_tokenizers(tmp_path):
    with pytest.raises(ValueError, match="follows those of its parts"):
        Merges([(2, 0, 3), (0, 1, 2)], 4)
    config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE).read_text()
    )
    config["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        bpe.BpeTokenizer(tmp_path / "random.json")


def test_handles_edge_case_and_duplicate_texts_and_preserves_columns(spark, both):
    tokenizer, reference = both
    texts = EDGE_CASE_TEXTS * 2
    encoded_df = bpe.encode(
        with_colliding_columns(make_docs_df(spark, texts), "token_ids"), tokenizer
    )
    expected = [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert collect_by_doc_id(encoded_df, "token_ids") == expected
    decoded_df = bpe.decode(encoded_df, tokenizer)
    assert collect_by_doc_id(decoded_df, "decoded_text") == reference.decode_batch(
        expected, False
    )
    assert_colliding_columns_preserved(decoded_df)
    assert (
        bpe.decode(bpe.encode(make_docs_df(spark, []), tokenizer), tokenizer).collect()
        == []
    )


def test_decode_skips_null_and_unknown_ids(both):
    tokenizer, reference = both
    token_ids = pa.array(
        [None, [], [None, -1, 10**6], [64, None, 65]], pa.list_(pa.int32())
    )
    assert tokenizer.decode(token_ids).to_pylist() == [
        "",
        "",
        "",
        reference.decode([64, 65]),
    ]


def test_token_round_trip_matches_reference_on_all_documents(spark, ordinary_folder):
    reference = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    texts = collect_by_doc_id(queries.read_texts(spark, ordinary_folder), "text")
    expected = []
    for encoding in reference.encode_batch(texts, add_special_tokens=False):
        hash_inputs = " ".join(map(str, encoding.ids)), reference.decode(
            encoding.ids, False
        )
        expected.append(
            (
                len(encoding.ids),
                *(sha256(value.encode()).hexdigest() for value in hash_inputs),
            )
        )
    result = queries.token_round_trip(spark, ordinary_folder)
    assert (
        collect_by_doc_id(result, "n_tokens", "ids_sha256", "decoded_sha256")
        == expected
    )
