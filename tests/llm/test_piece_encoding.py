import random
import struct
from functools import reduce
from itertools import product

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from stayfold.llm import max_plus
from stayfold.llm.corpus import resolve_tokenizer_path
from stayfold.llm.kernels import semiring
from stayfold.llm.piece_encoding import (
    MODEL,
    decode_pieces,
    encode_pieces,
    encoded_pieces,
)
from tests.llm.support import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    stored,
    table,
    collect_sorted_tuples,
)


def reference_token_ids(rows: list[tuple], model_path: str) -> list[tuple]:
    processor = SentencePieceProcessor(model_file=model_path)
    return sort_rows((doc_id, processor.encode(text or "")) for doc_id, text in rows)


def build_model_bytes(
    scores: dict[str, float], bpe: bool = False, fallback: bool = True
) -> bytes:
    """Serialize a minimal SentencePiece model: pieces, trainer spec and a basic normalizer spec."""
    pieces = [
        ("<unk>", 0, 2),
        *((f"<0x{byte:02X}>", 0, 6) for byte in range(256 * fallback)),
    ]
    pieces += [(piece, score, 1) for piece, score in scores.items()]
    entries = (
        b"\n%c%b\x15%b\x18%c"
        % (len(text.encode()), text.encode(), struct.pack("<f", score), piece_type)
        for text, score, piece_type in pieces
    )
    serialized_pieces = b"".join(b"\n%c%b" % (len(entry), entry) for entry in entries)
    return (
        serialized_pieces
        + b"\x12\x05\x18%c\x98\x02%c" % (1 + bpe, fallback)
        + b"\x1a\x02\x20\x00"
    )


def test_token_ids_match_sentencepiece_and_round_trip(spark, medium_data):
    rows = [(doc["doc_id"], doc["text"]) for doc in stored(medium_data, "documents")]
    actual = collect_sorted_tuples(
        encoded_pieces(spark, medium_data).filter("round_trip"), "doc_id", "ids"
    )
    assert actual == reference_token_ids(rows, resolve_tokenizer_path(MODEL))


@pytest.mark.parametrize("chunk_bytes", [257, 32_768])
def test_chunk_boundaries_inside_words_and_runs_preserve_token_ids(
    spark, small_data, chunk_bytes
):
    rng = random.Random(0)
    model_path = resolve_tokenizer_path(MODEL)
    fragments = [
        " ",
        "    ",
        "the",
        "inter",
        "a",
        "-",
        "=",
        "é",
        "ня",
        "漢",
        "🙂",
        "𒀀",
        "\n",
        "1",
    ]
    rows = make_edge_case_rows() + [
        (doc["doc_id"], doc["text"]) for doc in stored(small_data, "documents")[:40]
    ]
    rows += [(-10 - n, "".join(rng.choices(fragments, k=40 * n))) for n in range(20)]
    rows += [
        (-50, " " * 601),
        (-51, "-" * 777),
        (-52, "the" * 333),
        (-53, "<s> <0x41> <unk>"),
    ]
    rows += [
        (-60, "".join(rng.choices("aeinrst", k=70_000))),
        (-61, "=" * 2001 + "ab" * 20_000),
    ]
    encoded_df = encode_pieces(
        make_documents_df(spark, rows), model_path, chunk_bytes=chunk_bytes, fan_in=9
    ).cache()
    assert collect_sorted_tuples(
        encoded_df.filter("round_trip"), "doc_id", "ids"
    ) == reference_token_ids(rows, model_path)
    assert not encoded_df.filter("n_chunks > 1").isEmpty()
    decoded = collect_sorted_tuples(
        decode_pieces(encoded_df, model_path), "doc_id", "text"
    )
    assert decoded == sort_rows((doc_id, text or "") for doc_id, text in rows)


@pytest.mark.parametrize("chunk_bytes", [48, 300])
def test_unigram_model_finds_viterbi_path_across_chunks(spark, tmp_path, chunk_bytes):
    rng = random.Random(0)
    model_path = tmp_path / "made_up.model"
    pieces = [
        "".join(letters)
        for size in range(1, 5)
        for letters in product("abé", repeat=size)
    ]
    model_path.write_bytes(
        build_model_bytes(
            {piece: -rng.uniform(1, 9) for piece in [*pieces, "▁", "▁a", "▁ba"]}
        )
    )
    rows = [
        (n, "".join(rng.choices("abé z", [90, 90, 90, 1, 1], k=30 * n)))
        for n in range(12)
    ]
    encoded_df = encode_pieces(
        make_documents_df(spark, rows),
        str(model_path),
        chunk_bytes=chunk_bytes,
        fan_in=3,
    )
    assert collect_sorted_tuples(encoded_df, "doc_id", "ids") == reference_token_ids(
        rows, str(model_path)
    )


@pytest.mark.parametrize("bpe", [False, True])
def test_consecutive_unknown_characters_encode_to_one_id_without_byte_fallback(
    spark, tmp_path, bpe
):
    rng = random.Random(0)
    model_path = tmp_path / "made_up.model"
    pieces = [
        "".join(letters)
        for size in range(1, 4)
        for letters in product("abé", repeat=size)
    ]
    scores = {piece: -rng.uniform(1, 9) for piece in [*pieces, "▁", "▁a"]}
    model_path.write_bytes(build_model_bytes(scores, bpe, fallback=False))
    rows = [(n, "".join(rng.choices("abé z漢", k=12 * n)) + "z") for n in range(12)]
    rows += [(20, "a" + "漢" * 200 + "b"), (21, "ab é"), (22, None)]
    encoded_df = encode_pieces(
        make_documents_df(spark, rows), str(model_path), chunk_bytes=64
    ).cache()
    assert collect_sorted_tuples(encoded_df, "doc_id", "ids") == reference_token_ids(
        rows, str(model_path)
    )
    assert collect_sorted_tuples(encoded_df.filter("round_trip"), "doc_id") == [
        (21,),
        (22,),
    ]


def test_flags_lossy_encoding_and_decodes_edge_case_ids(spark):
    model_path = resolve_tokenizer_path(MODEL)
    assert (
        not encode_pieces(make_documents_df(spark, [(1, "a▁b")]), model_path)
        .first()
        .round_trip
    )
    assert encode_pieces(make_documents_df(spark, []), model_path).isEmpty()
    rows = [
        (1, None),
        (2, []),
        (3, [1, 264, None, -5, 99_999, 264, 2]),
        (4, [3 + 0xC3]),
    ]
    decoded_df = decode_pieces(
        table(spark, rows, "doc_id bigint, ids array<int>"), model_path
    )
    assert collect_sorted_tuples(decoded_df, "doc_id", "text") == [
        (1, ""),
        (2, ""),
        (3, "a a"),
        (4, "\ufffd"),
    ]


def test_max_plus_scan_finds_highest_scoring_path(spark):
    sizes = [1, 3, 2, 4, 3, 2, 3, 1]
    matrices = [
        np.random.default_rng(n).normal(size=sizes[n : n + 2]) for n in range(7)
    ]

    def score_path(path: tuple) -> float:
        return sum(matrix[i, j] for matrix, i, j in zip(matrices, path, path[1:]))

    best_path = max(product(*map(range, sizes)), key=score_path)
    rows = [(None, 2 * n, matrix.tolist()) for n, matrix in enumerate(matrices)]
    chunks_df = table(
        spark, rows, "sequence bigint, chunk bigint, matrix array<array<double>>"
    )
    actual = collect_sorted_tuples(
        max_plus.compute_boundary_states(chunks_df, fan_in=3), "chunk", "entry", "exit"
    )
    assert actual == sort_rows((2 * n, *best_path[n : n + 2]) for n in range(7))
    assert reduce(semiring.product, matrices).item() == pytest.approx(
        score_path(best_path)
    )
