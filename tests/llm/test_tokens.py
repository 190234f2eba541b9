"""Test both encoders against their reference libraries. The edge-case and corrupted texts are synthetic."""

import base64
import json
import random
import sys
import unicodedata
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from shoptrail.llm import queries
from shoptrail.llm.byte_bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    RankPriorityQueue,
    Vocabulary,
)
from shoptrail.llm.tokens import Encoder, resolve_tokenizer_path
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, read_sample_rows

FRAGMENTS = [
    *"ab Z9.,!'\n\t<",
    "  ",
    "'s",
    "'ll",
    "the",
    "é",
    "数",
    "🙂",
    " ",
    " ",
    "\u0085",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=6,
)
RANKS_FILE = resolve_tokenizer_path(queries.MULTILINGUAL_RANKS)
hypothesis_settings = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


def make_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(RANKS_FILE)


@pytest.fixture(scope="module")
def library():
    lines = map(bytes.split, Path(RANKS_FILE).read_bytes().splitlines())
    return make_tiktoken_encoding(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


@pytest.fixture(
    scope="module",
    params=[queries.TOKENIZER, "word_bpe_49k.json", "with a prefix space"],
)
def encoders(request):
    if request.param.endswith(".json"):
        tokenizer_json = Path(resolve_tokenizer_path(request.param)).read_text(
            encoding="utf-8"
        )
    else:
        config = json.loads(
            Path(resolve_tokenizer_path(queries.TOKENIZER)).read_text(encoding="utf-8")
        )
        config["pre_tokenizer"]["add_prefix_space"] = True
        tokenizer_json = json.dumps(config)
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@hypothesis_settings
@given(texts=TEXTS | st.just([text or "" for text in EDGE_CASE_TEXTS]))
def test_encoder_matches_huggingface_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        encoder.encode(pa.array(["cut off", *texts]).cast(pa.binary())[1:]).to_pylist()
        == expected
    )


def test_priority_queue_pops_lowest_rank_first_and_deduplicates_positions():
    queue = RankPriorityQueue(300_000)
    ranks = [299_999, 0, 4096, 63, 64, 262_144]
    for rank in ranks * 2:
        queue.push(rank, np.array([rank + 1, rank]))
    popped = [queue.pop() for _ in ranks]
    assert [(rank, positions.tolist()) for rank, positions in popped] == [
        (r, [r, r + 1]) for r in sorted(ranks)
    ]
    assert not queue


@hypothesis_settings
@given(texts=TEXTS)
def test_bpe_encoding_matches_tiktoken_and_round_trips(vocabulary, library, texts):
    ids = vocabulary.encode(pa.array(texts), SPLIT_PATTERN)
    assert ids.to_pylist() == list(map(library.encode_ordinary, texts))
    assert vocabulary.decode(ids[1:]).to_pylist() == [
        text.encode() for text in texts[1:]
    ]


def test_pre_tokenization_matches_tiktoken_for_all_assigned_code_points(
    vocabulary, library
):
    characters = [
        chr(code)
        for code in range(sys.maxunicode)
        if unicodedata.category(chr(code)) not in "Cn Cs Co"
    ]
    texts = [
        "".join(f"a{char}'s {char}1 {char}  " for char in characters[offset::50])
        for offset in range(50)
    ]
    assert vocabulary.encode(pa.array(texts), SPLIT_PATTERN).to_pylist() == list(
        map(library.encode_ordinary, texts)
    )


@pytest.mark.parametrize("seed", range(12))
def test_bpe_encoding_matches_tiktoken_with_random_merge_ranks(seed):
    rng = random.Random(seed)
    tokens = sorted(
        {"".join(rng.choices("ab", k=rng.randint(2, 6))).encode() for _ in range(60)}
    )
    rng.shuffle(tokens)
    ranks = {
        token: rank
        for rank, token in enumerate([*(bytes([byte]) for byte in range(256)), *tokens])
    }
    texts = [
        "a" * 37,
        "ab" * 20,
        *("".join(rng.choices("aab ", k=rng.randrange(80))) for _ in range(60)),
    ]
    expected = list(map(make_tiktoken_encoding(ranks).encode_ordinary, texts))
    assert (
        Vocabulary(ranks).encode(pa.array(texts), SPLIT_PATTERN).to_pylist() == expected
    )


def test_very_long_pre_tokens_are_encoded_without_splitting(vocabulary, library):
    letters = "".join(random.Random(1).choices("etaoinshr", k=1_000_000))
    texts = [letters[:30_000], "the" * 10_000, "a" * 30_001, letters, "=" * 1_000_000]
    ids = vocabulary.encode(pa.array(texts), SPLIT_PATTERN)
    assert ids[:3].to_pylist() == list(map(library.encode_ordinary, texts[:3]))
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_edge_case_rows_round_trip_and_invalid_ids_decode_to_null(spark, library):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "twice"), (None, "twice")]
    codec = BytePairCodec(RANKS_FILE)
    encoded_df = codec.encode_documents(documents(spark, rows))
    assert_rows_equal(
        encoded_df.select("doc_id", "token_ids", codec.decode("token_ids"), "row"),
        [
            (doc_id, library.encode_ordinary(text or ""), (text or "").encode(), "row")
            for doc_id, text in rows
        ],
    )
    ids_df = spark.sql(
        "VALUES (array(64, -1)), (array(50256)), (array(64, NULL)), (NULL), (array(64)) AS t(ids)"
    )
    assert collect_rows(ids_df.coalesce(1).select(codec.decode(col("ids")))) == [
        (None,)
    ] * 4 + [(b"a",)]


def test_invalid_utf8_decodes_to_replacement_character(spark):
    corrupted_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert collect_rows(
        BytePairCodec(RANKS_FILE).round_trip(corrupted_df).select("decoded")
    ) == [("a\ufffdb".encode(),)]


def test_round_trip_query_matches_tiktoken(spark, sample_dir, library):
    expected = []
    for doc_id, text in read_sample_rows("0.01", "documents", "doc_id", "text"):
        ids = library.encode_ordinary(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    result_df = queries.byte_bpe_round_trip(spark, sample_dir("0.01"))
    assert (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("there_and_back(")
        == 1
    )
    assert_rows_equal(result_df, expected)
