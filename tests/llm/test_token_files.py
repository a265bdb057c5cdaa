"""Tests for word-by-word tokenization and lossless round trips through range coding and token files."""

import tracemalloc
import zlib
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer

from tallyhouse.llm import tokenization
from tallyhouse.llm.range_coder import (
    MAX_BLOCK_IDS,
    MAX_VOCABULARY,
    CorruptBlockError,
    decode_blocks,
    encode_blocks,
)
from tallyhouse.llm.token_files import read_token_files, write_token_files
from tallyhouse.llm.tokenization import WordEncoder, get_tokenizer_path
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, prose
from tests.support import to_multiset

TEXT_FRAGMENTS = [
    *" \n\t.,!#$'\"*aZé1ßİΣ×\xa0\u0301\u2003\x85日🎁\x00",
    "  ",
    "word",
    "'s",
    "<|endoftext|>",
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_encoder_matches_full_text_tokenization(name, monkeypatch):
    monkeypatch.setattr(tokenization, "_MAX_REMEMBERED_BYTES", 2_000)
    monkeypatch.setattr(tokenization, "_SLOT_BITS", 6)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = WordEncoder(tokenizer.to_str())

    @settings(max_examples=400, deadline=None, derandomize=True, database=None)
    @given(
        st.lists(
            st.none()
            | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
            min_size=1,
            max_size=5,
        )
    )
    def assert_matches_tokenizer(texts):
        expected = [
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
            for text in texts
        ]
        ids, lengths = encoder.encode(pa.array(["skipped", *texts])[1:], 1)
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])
        ] == expected

    assert_matches_tokenizer()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_accented_words_next_to_punctuation_hit_cache(name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = WordEncoder(tokenizer.to_str())
    encoder.encode(pa.array(["Été", " café", " weiß", ",", ".\n", " ×.", " ÷,"]), 1)
    encoder.tokenizer = Mock(wraps=tokenizer)

    text = "Été, café.\nÉté weiß, ×. ÷,"
    assert encoder.encode(pa.array([text]), 1)[0].tolist() == [
        *tokenizer.encode(text, add_special_tokens=False).ids,
        1,
    ]
    encoder.tokenizer.encode.assert_not_called()


def test_caches_all_words_despite_hash_collisions(monkeypatch):
    encoder = WordEncoder(
        Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json")).to_str()
    )
    monkeypatch.setattr(
        tokenization, "_slots", lambda words: np.zeros(len(words), np.int64)
    )
    encoder.tokenizer = Mock(wraps=encoder.tokenizer)
    for word in ("r2", "d2", "c3") * 3:
        encoder.encode(pa.array([word]), 1)
    assert encoder.tokenizer.encode.call_count == 3


@pytest.fixture(scope="module")
def blocks():
    rng = np.random.default_rng(0)
    return {
        "one id": np.array([0]),
        "at a refresh": rng.integers(0, 9, 24),
        "highest id": np.full(300, MAX_VOCABULARY - 1),
        "noise": rng.integers(0, MAX_VOCABULARY, MAX_BLOCK_IDS),
        "order 0": rng.integers(0, 16, MAX_BLOCK_IDS) * 999,
        "order 1": np.arange(MAX_BLOCK_IDS) % 50,
        "order 2": np.resize([1, 2, 1, 3, 1, 4, 1, 5], MAX_BLOCK_IDS),
        **{str(size): rng.zipf(1.3, size) % 50_000 for size in range(1, 4_000, 37)},
    }


@pytest.fixture(scope="module")
def coded(blocks):
    return dict(zip(blocks, encode_blocks(list(blocks.values()), MAX_VOCABULARY)))


def test_blocks_round_trip(blocks, coded):
    assert all(
        map(np.array_equal, decode_blocks(list(coded.values())), blocks.values())
    )


def test_each_context_order_improves_compression(coded):
    bit_rates = {name: 8 * len(block) / MAX_BLOCK_IDS for name, block in coded.items()}
    assert (
        bit_rates["noise"] < 18.2
        and bit_rates["order 0"] < 4.5
        and bit_rates["order 1"] < 0.4
        and bit_rates["order 2"] < 0.15
    )


def test_blocks_are_encoded_and_decoded_independently(blocks, coded):
    assert encode_blocks([blocks["112"]], MAX_VOCABULARY) == [coded["112"]]
    assert np.array_equal(decode_blocks([coded["112"]])[0], blocks["112"])


def test_storage_format_is_stable():
    shapes = (
        (1, 5),
        (25, 5),
        (385, 97),
        (MAX_BLOCK_IDS, 1_009),
        (MAX_BLOCK_IDS, 49_999),
    )
    blocks = [np.arange(size) ** 2 // 7 % modulus for size, modulus in shapes]
    encoded = encode_blocks(blocks, 50_000)
    assert list(map(zlib.crc32, encoded)) == [
        2693006378,
        530806373,
        1945565895,
        1645906188,
        3029785144,
    ]
    assert all(map(np.array_equal, decode_blocks(encoded), blocks))


def test_range_coder_peak_memory_per_token_is_bounded():
    blocks = [np.arange(MAX_BLOCK_IDS) ** 2 // i % 50_000 for i in range(1, 201)]
    tracemalloc.start()
    try:
        decode_blocks(encode_blocks(blocks, 50_000))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 25 * len(blocks) * MAX_BLOCK_IDS


def test_detects_corrupt_and_truncated_blocks(coded):
    # Corrupt the block on purpose. Don't flip the last two digits (8 bytes): they have more precision than decoding needs.
    block = coded["38"]
    flipped = [
        block[:i] + bytes([block[i] ^ 0x55]) + block[i + 1 :]
        for i in range(len(block) - 8)
    ]
    for corrupt_block in (*flipped, block[:-20], block[:-1], b""):
        with pytest.raises(CorruptBlockError):
            decode_blocks([coded["one id"], corrupt_block])


def test_rejects_out_of_vocabulary_ids():
    with pytest.raises(ValueError, match="vocabulary"):
        encode_blocks([np.array([10])], 10)


def test_token_files_store_all_rows_in_doc_id_order(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    rows = EDGE_CASE_ROWS + [(i * 7 % 60, prose(i, i)) for i in range(60)]
    path = get_tokenizer_path("word_bpe_49k.json")
    write_token_files(make_documents_df(spark, rows), f"{tmp_path}/ids", path, end_id=1)
    assert len(list(tmp_path.glob("ids/*.parquet"))) > 2

    stored_rows = sorted(
        read_token_files(spark, f"{tmp_path}/ids").collect(), key=lambda row: row.start
    )
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    expected = [
        (doc_id, np.array([*encoding.ids, 1], "<u4"))
        for (doc_id, _), encoding in zip(rows, encodings)
    ]
    assert to_multiset(
        (row.doc_id, row.n_tokens, zlib.crc32(row.ids)) for row in stored_rows
    ) == to_multiset((doc_id, len(ids), zlib.crc32(ids)) for doc_id, ids in expected)
    assert [row.doc_id for row in stored_rows] == [
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
        None,
        None,
    ]
    assert [row.start for row in stored_rows] == [
        0,
        *np.cumsum([row.n_tokens for row in stored_rows])[:-1],
    ]


def test_small_files_are_coalesced_on_read(spark, tmp_path, configure):
    cores = spark.sparkContext.defaultParallelism
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": 2 * cores,
        }
    )
    configure({"spark.sql.files.maxPartitionBytes": "1m"})
    rows = [(i, prose(i, 3)) for i in range(8 * cores)]
    write_token_files(
        make_documents_df(spark, rows),
        f"{tmp_path}/ids",
        get_tokenizer_path("word_bpe_49k.json"),
        end_id=1,
    )

    stored_rows = (
        read_token_files(spark, f"{tmp_path}/ids")
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert (
        len({row.task for row in stored_rows})
        == cores
        < len(list(tmp_path.glob("ids/*.parquet")))
    )
    stored_rows.sort(key=lambda row: row.start)
    assert [row.doc_id for row in stored_rows] == [doc_id for doc_id, _ in rows]
    assert [row.start for row in stored_rows] == [
        0,
        *np.cumsum([row.n_tokens for row in stored_rows])[:-1],
    ]


def test_empty_input_round_trips(spark, tmp_path):
    write_token_files(
        make_documents_df(spark, []),
        f"{tmp_path}/ids",
        get_tokenizer_path("word_bpe_49k.json"),
        end_id=1,
    )
    assert read_token_files(spark, f"{tmp_path}/ids").collect() == []
