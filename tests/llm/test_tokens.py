import os
from itertools import chain
from pathlib import Path
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from doorstep.llm.queries import TOKENIZER_FILE, token_counts
from doorstep.llm.tokens import count_tokens, load_vocabulary, encode_in_chunks
from tests.llm.corpus import (
    DOC_SCHEMA,
    generate_text,
    read_rows,
    table,
    with_conflicting_columns,
)
from tests.rows import unordered

TEXT_FRAGMENTS = [
    *(
        "word",
        " the",
        "'ll",
        "'",
        "s",
        "123",
        "...",
        "é",
        "e\u0301",
        "🚚",
        "漢字",
        "<|endoftext|>",
        "<|end",
        "<s>",
    ),
    *(
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\u00a0",
        "\x1c",
        "\x85",
        "a" * 90,
        " " * 70,
        "7" * 50,
    ),
]


def load_reference_encoder(name):
    path = str(Path(os.environ["TOKENIZER_DIR"], name))
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize(
    "name", [TOKENIZER_FILE, "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_chunked_and_cached_encodings_match_reference_tokenizer(name):
    rng = Random(1)
    reference_encode = load_reference_encoder(name)
    vocabulary = load_vocabulary(name)()
    for _ in range(300):
        text = "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(120)))
        token_chunks = encode_in_chunks(
            vocabulary, text, rng.randint(30, 80), rng.randint(1, 30)
        )
        assert list(chain.from_iterable(token_chunks)) == reference_encode(text)
        assert vocabulary.encode(text).ids == reference_encode(text)


def test_encoding_matches_reference_tokenizer_across_code_points():
    reference_encode = load_reference_encoder(TOKENIZER_FILE)
    vocabulary = load_vocabulary(TOKENIZER_FILE)()
    cjk_code_points = [
        *range(0x3500, 0x4D00),
        *range(0x4F00, 0x9F00),
        *range(0xAD00, 0xD700),
    ]
    for code_point in set(range(0x20000)).difference(
        cjk_code_points, range(0xD800, 0xE000)
    ):
        text = "a{0}'s  {0}1 {0}".format(chr(code_point))
        assert vocabulary.encode(text).ids == reference_encode(text), hex(code_point)


def test_chunk_size_is_bounded_and_grows_only_for_long_words(monkeypatch):
    vocabulary = load_vocabulary(TOKENIZER_FILE)()
    chunk_sizes = []
    original_encode = vocabulary.encode
    monkeypatch.setattr(
        vocabulary,
        "encode",
        lambda text: chunk_sizes.append(len(text)) or original_encode(text),
    )
    list(encode_in_chunks(vocabulary, generate_text(1, 5000), 1000, 100))
    assert max(chunk_sizes) == 1100
    list(
        encode_in_chunks(
            vocabulary,
            f"{generate_text(1, 5000)} {'x' * 3000} {generate_text(2, 5000)}",
            1000,
            100,
        )
    )
    assert 3000 < max(chunk_sizes) < 10_000


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "a <|endoftext|>"),
        (3, "a <|endoftext|>"),
        (4, "z" * 70_000),
    ]
    rows.append((None, generate_text(1, 100_000)))
    docs_df = with_conflicting_columns(table(spark, DOC_SCHEMA, rows), "n_tokens")
    reference_encode = load_reference_encoder(TOKENIZER_FILE)
    counts_df = count_tokens(docs_df, TOKENIZER_FILE).select("doc_id", "n_tokens")
    assert unordered(counts_df) == [
        (doc_id, len(reference_encode(text or ""))) for doc_id, text in rows
    ]
    assert count_tokens(docs_df.limit(0), TOKENIZER_FILE).count() == 0


def test_load_vocabulary_rejects_unsupported_file_type():
    with pytest.raises(ValueError, match="neither"):
        load_vocabulary("vocabulary.txt")


def test_token_counts_query_matches_reference_tokenizer(spark, sample_dir):
    reference_encode = load_reference_encoder(TOKENIZER_FILE)
    expected = {
        (
            row["doc_id"],
            len(row["text"].encode()),
            count := len(reference_encode(row["text"])),
            count > 512,
        )
        for row in read_rows(sample_dir, "documents")
    }
    assert set(unordered(token_counts(spark, sample_dir))) == expected
