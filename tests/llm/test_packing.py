"""Test token IDs against the reference tokenizer and verify that packing is lossless."""

import os
import random
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from hoopline.llm import packing
from hoopline.llm.jobs import packed_pieces
from hoopline.llm.packing import PackingSettings
from hoopline.llm.tokenizing import CachingEncoder, pack_ids, read_tokenizer_json
from tests.llm.corpus import random_text, read_rows, table, with_clashing_columns


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_tokenizer_json())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_encoder_matches_full_text_tokenization(file):
    tokenizer_json = read_tokenizer_json(f"{os.environ['TOKENIZER_DIR']}/{file}")
    rng = random.Random(0)
    parts = [
        *"  \n\t\r'.,!-1\x00\x1c\x7f\x85\xa0 　éíßЖω×語😀",
        "the",
        "The",
        "s",
        "'ll",
        "re",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(4000)]
    texts += ["a <|endoftext|> b", None]
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = CachingEncoder(tokenizer_json)
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    for _ in range(2):
        assert encoder.encode(pa.array(texts)) == list(map(pack_ids, expected))


def test_caching_encoder_handles_cross_word_merge_rules():
    tokenizer = Tokenizer(BPE({"a": 0, "b": 1, "Ġ": 2, "aĠ": 3}, [("a", "Ġ")]))
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False)
    assert CachingEncoder(tokenizer.to_str()).encode(pa.array([" a b"])) == [
        pack_ids([2, 0, 2, 1])
    ]


def test_fills_gaps_from_shorter_tiers_before_splitting_documents():
    assert list(packing.plan_pool([21, 3, 3, 2, 1, 2], [2, 4, 8])) == [
        (8, [(8, 0, 0)]),
        (8, [(8, 0, 8)]),
        (8, [(5, 0, 16), (3, 2, 0)]),
        (4, [(3, 1, 0), (1, 4, 0)]),
        (2, [(2, 5, 0)]),
        (2, [(2, 3, 0)]),
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 70)))
def test_packs_each_token_once_and_fills_all_but_last_sequence(lengths):
    plan = list(packing.plan_pool(lengths, [4, 8, 16, 32]))
    packed = [
        (doc, start + n)
        for _, pieces in plan
        for size, doc, start in pieces
        for n in range(size)
    ]
    assert sorted(packed) == [
        (doc, n) for doc, size in enumerate(lengths) for n in range(size)
    ]
    padding = [tier - sum(piece[0] for piece in pieces) for tier, pieces in plan]
    assert not any(padding[:-1]) and min(padding, default=0) >= 0


def test_report_accounts_for_every_token(spark, medium_data, ids_of):
    ids_by_doc = {
        row["doc_id"]: ids_of(row["text"])
        for row in read_rows(medium_data, "documents")
    }
    pieces = packed_pieces(spark, medium_data).toPandas()
    for piece in pieces.itertuples():
        token_ids = ids_by_doc[piece.doc_id]
        assert piece.ids_crc32 == zlib.crc32(
            pack_ids(token_ids[piece.start :][: piece.length])
        )
        assert piece.doc_tokens == len(token_ids)
    for group_col, offset_col in [("doc_id", "start"), ("sequence_id", "offset")]:
        ordered = pieces.sort_values([group_col, offset_col])
        assert (
            ordered.groupby(group_col).length.cumsum() - ordered.length
            == ordered[offset_col]
        ).all()
    assert pieces.groupby("doc_id").length.sum().to_dict() == {
        k: len(v) for k, v in ids_by_doc.items()
    }
    sequences = (
        pieces.groupby(["sequence_id", "tier", "step"]).length.sum().reset_index()
    )
    assert set(sequences.tier) == {256, 512, 1024, 2048} and all(
        sequences.length <= sequences.tier
    )
    assert sequences.length.sum() / sequences.tier.sum() > 0.999
    assert set(sequences.groupby("step").tier.sum()[:-1]) == {65_536}


def test_steps_group_sequences_by_tier_and_attention_cost(spark, many_partitions):
    rows = [(1, 4, 16), (2, 4, 4), (3, 2, 2), (4, 4, 16), (5, 4, 6), (6, 2, 4)]
    sequences = table(spark, rows, "sequence_id long, tier int, attention_cost long")
    steps = packing.balance_steps(
        sequences, PackingSettings(tiers=(2, 4), step_tokens=8)
    )
    assert dict(steps.collect()) == {1: 0, 4: 0, 5: 1, 2: 1, 6: 2, 3: 2}


def test_edge_case_rows_round_trip_across_small_pools(spark, ids_of):
    rows = [(None, "no id"), (1, None), (2, ""), (3, random_text(0, 200_000))]
    rows += [(4, "twice")] * 2 + [(doc_id, "equal length") for doc_id in range(10, 200)]
    docs = with_clashing_columns(table(spark, rows), "ids", "tier")
    sequences = packing.pack_sequences(
        docs, read_tokenizer_json(), PackingSettings(pool_tokens=100)
    )
    pieces = packing.explode_pieces(sequences).collect()
    restored = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        restored[piece.doc_id] += piece.ids
    assert restored == {
        doc_id: pack_ids(ids_of(text) * n)
        for (doc_id, text), n in Counter(rows).items()
    }
    assert len({piece.sequence_id for piece in pieces}) == sequences.count()


def test_empty_input_produces_no_steps(spark):
    sequences = packing.pack_sequences(table(spark, []), read_tokenizer_json())
    assert sequences.collect() == packing.balance_steps(sequences).collect() == []
