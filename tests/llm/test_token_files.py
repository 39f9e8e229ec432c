"""Tests that token files store exactly the reference tokenizer's IDs, in order, and support random access."""

import json
import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from tokenizers import Tokenizer

from epitally.llm import queries, recipe, token_files
from epitally.llm.encoding import Encoding, read_tokenizer_file
from epitally.llm.token_files import (
    TokenSequences,
    read_token_documents,
    write_token_files,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    edge_case_documents,
    edge_case_rows,
    generate_text,
)


def reference_token_ids(texts, tokenizer_name=recipe.ID_TOKENIZER):
    tokenizer = Tokenizer.from_buffer(read_tokenizer_file(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [recipe.ID_TOKENIZER, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    rng = random.Random(0)
    fragments = [*"   \n\n\t\r'stab1.,!|<é…à\xa0\x85 　\x1c字", "'ll", "<|endoftext|>"]
    texts = [
        "".join(rng.choices(fragments, k=size % 30)) for size in range(3000)
    ] + EDGE_CASE_TEXTS[1:-2]
    encode = Encoding(name).start_task()
    for batch in (texts[:1000], texts):
        token_ids, offsets = encode(pa.array(batch))
        assert [
            row.tolist() for row in np.split(token_ids, offsets[1:-1])
        ] == reference_token_ids(batch, name)


def test_edge_case_rows_round_trip_in_order(spark, tmp_path, as_if_huge, monkeypatch):
    monkeypatch.setattr(token_files, "_BATCH_TOKENS", 4096)
    output_dir = str(tmp_path / "with space")
    write_token_files(
        edge_case_documents(spark),
        output_dir,
        recipe.ID_TOKENIZER,
        0,
        sequence_length=32,
    )
    stored_rows = read_token_documents(spark, output_dir).orderBy("start").collect()
    doc_ids, texts = zip(*(row[:2] for row in edge_case_rows()))
    expected = [
        (doc_id, *tokens, 0)
        for doc_id, tokens in zip(doc_ids, reference_token_ids(texts))
    ]
    assert to_multiset((row.doc_id, *row.ids) for row in stored_rows) == to_multiset(
        expected
    )
    assert [row.doc_id for row in stored_rows] == sorted(
        doc_ids, key=lambda n: (n is not None, n)
    )
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(len(row.ids) for row in stored_rows[:-1]),
    ]

    sequences = TokenSequences(output_dir)
    assert len(sequences.manifest["files"]) > 1
    unpadded = [token_ids[np.array(mask)] for token_ids, mask in sequences]
    assert np.concatenate(unpadded).tolist() == [
        token for row in stored_rows for token in row.ids
    ]


def test_sequences_are_fixed_size_zero_copy_views(spark, tmp_path):
    output_dir = tmp_path / "tokens"
    write_token_files(
        documents(spark, [generate_text(1, 900)]),
        str(output_dir),
        recipe.ID_TOKENIZER,
        0,
        64,
    )
    schema = pa.ipc.open_file(next(output_dir.glob("*.arrow"))).schema
    assert schema.types[:2] == [pa.list_(pa.uint16(), 64), pa.list_(pa.bool_(), 64)]
    sequences = TokenSequences(str(output_dir))
    baseline_bytes = pa.total_allocated_bytes()
    token_ids, mask = sequences[len(sequences) // 2]
    assert len(token_ids) == mask.true_count == 64
    assert not token_ids.flags.owndata and pa.total_allocated_bytes() <= baseline_bytes


def test_ignores_files_from_failed_task_attempts(spark, tmp_path, monkeypatch):
    original_write = token_files._SequencePacker.write

    def fail_first_attempt(packer, directory, batches):
        yield from original_write(packer, directory, batches)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    monkeypatch.setattr(token_files._SequencePacker, "write", fail_first_attempt)
    output_dir = tmp_path / "tokens"
    write_token_files(
        documents(spark, ["a", "b"]), str(output_dir), recipe.ID_TOKENIZER, 70_000
    )
    manifest_files = json.loads((output_dir / "manifest.json").read_text())["files"]
    assert len(list(output_dir.glob("*.arrow"))) == 2 * len(manifest_files)
    stored_rows = (
        read_token_documents(spark, str(output_dir)).orderBy("start").collect()
    )
    assert list(map(tuple, stored_rows)) == [(0, 0, [64, 70_000]), (1, 2, [65, 70_000])]


def test_query_computes_checksum_for_every_document(spark, tiny_tables):
    docs = (
        spark.read.parquet(f"{tiny_tables}/documents.parquet")
        .orderBy("doc_id")
        .collect()
    )
    token_ids = [
        np.array([*tokens, 0], "<u4")
        for tokens in reference_token_ids(row.text for row in docs)
    ]
    offsets = [0, *accumulate(map(len, token_ids))]
    expected = zip(
        (row.doc_id for row in docs),
        offsets,
        map(len, token_ids),
        map(zlib.crc32, token_ids),
    )
    assert to_multiset(queries.token_id_files(spark, tiny_tables)) == to_multiset(
        expected
    )


def test_handles_empty_input_and_rejects_existing_or_incomplete_directories(
    spark, tmp_path
):
    output_dir = str(tmp_path / "tokens")
    write_token_files(documents(spark, []), output_dir, recipe.ID_TOKENIZER, 0)
    assert (
        read_token_documents(spark, output_dir).count()
        == len(TokenSequences(output_dir))
        == 0
    )
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), output_dir, recipe.ID_TOKENIZER, 0)
    with pytest.raises(FileNotFoundError):
        read_token_documents(spark, str(tmp_path))
