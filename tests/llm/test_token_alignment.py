"""Token alignment against brute force, with the public tokenizers that TOKENIZER_DIR names."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightdeck.llm import token_alignment
from flightdeck.llm.byte_bpe import ByteBpe


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    return token_alignment.Tokenizers.read(f"{folder}/byte_bpe_50k", f"{folder}/piece_bpe_32k.model")


# Texts made up for the test.
TEXTS = [
    "The quick brown fox, isn't it?", "The quick brown fox, isn't it?", None, "", " ", "a", "Straße größer 漢字 🙂\n\tend", "a ▁ b",
    "x <0x0A> <|endoftext|> </s> y", "1234567 89,01", "=" * 3000 + "ab", " " * 70 + "late", "\x00 null byte",
]


def test_merge_pieces_share_the_work_and_find_every_shared_end():
    draw = np.random.default_rng(3)
    for size in (0, 1, 7, 500):
        a, b = (np.unique(draw.integers(0, 900, size)) for _ in range(2))
        i, j = token_alignment.merge_cuts(a, b, 9)
        assert np.ptp(np.diff(i + j)) <= 3 if size == 500 else True
        for piece_ends in (1, 5, 10_000):
            in_a, in_b = token_alignment.shared_ends(a, b, piece_ends)
            assert a[in_a].tolist() == b[in_b].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


def _expected(tokenizers, texts):
    """Groups of each text by walking both token lists, then links and their counts by listing them all."""
    from tokenizers import Tokenizer

    a_encoder, pieces = Tokenizer.from_str(tokenizers.tokenizer_json), tokenizers.pieces()
    a_encoder.encode_special_tokens = True
    a_bytes = {i: token for token, i in tokenizers.ranks.items()}
    b_bytes = lambda i: bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
    all_groups = []
    for text in texts:
        a = a_encoder.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        groups = []
        if text and b"".join(map(b_bytes, b)) == f" {text}".encode():
            at_a = at_b = 0
            left, right = [], []
            while a or b:
                if at_a <= at_b:
                    left.append(a.pop(0))
                    at_a += len(a_bytes[left[-1]])
                else:
                    right.append(b.pop(0))
                    at_b += len(b_bytes(right[-1]))
                if at_a == at_b:
                    groups.append((left, right))
                    left, right = [], []
        all_groups.append(groups)
    links = [[(x, y) for left, right in groups for x in left for y in right] for groups in all_groups]
    counts = Counter(pair for pairs in links for pair in set(pairs))
    highest = defaultdict(int)
    for (x, _), n in counts.items():
        highest[x] = max(highest[x], n)
    for groups, pairs in zip(all_groups, links):
        spelled = ";".join(f"{','.join(map(str, left))}|{','.join(map(str, right))}" for left, right in groups)
        yield (
            sum(len(left) for left, _ in groups), sum(len(right) for _, right in groups), len(groups), len(pairs),
            sum(counts[p] == highest[p[0]] for p in pairs), sum(counts[p] for p in pairs),
            hashlib.sha256(spelled.encode()).hexdigest() if groups else "",
        )


@pytest.mark.parametrize("many_links", [0, 4096])
def test_figures_match_brute_force(spark, tokenizers, monkeypatch, many_links):
    monkeypatch.setattr(token_alignment, "MANY_LINKS", many_links)
    monkeypatch.setattr(token_alignment, "BLOCK_TOKENS", 40)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumns({"block": F.lit(1), "pairs": F.lit("x")})
    got = {r.doc_id: tuple(r)[1:] for r in token_alignment.alignment_figures(docs.repartition(2), tokenizers).collect()}
    assert got == dict(enumerate(_expected(tokenizers, TEXTS)))
    assert token_alignment.alignment_figures(docs.limit(0), tokenizers).count() == 0
    unnamed = docs.withColumn("doc_id", F.lit(None).cast("long"))
    assert sorted(tuple(r)[1:5] for r in token_alignment.alignment_figures(unnamed, tokenizers).collect()) == sorted(v[:4] for v in got.values())


def test_aligned_tokens_spell_the_text(spark, tokenizers):
    docs = spark.createDataFrame([(1, "Straße, twice"), (2, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in token_alignment.aligned_tokens(docs, tokenizers).collect()}
    names = {i: token for token, i in tokenizers.ranks.items()}
    assert b"".join(names[i] for i in rows[1].a_ids) == " Straße, twice".encode()
    assert sum(rows[1].a_sizes) == len(rows[1].a_ids) and sum(rows[1].b_sizes) == len(rows[1].b_ids)
    assert len(rows[1].a_sizes) == len(rows[1].b_sizes) and rows[2].a_ids == []


def test_a_million_spaces_get_the_tokenizer_files_ids(tokenizers):
    encoder = ByteBpe(tokenizers.ranks, tokenizers.tokenizer_json)
    ids = encoder.ids("a" + " " * 1_200_000 + "b")
    names = {i: token for token, i in tokenizers.ranks.items()}
    assert b"".join(names[i] for i in ids.tolist()) == b"a" + b" " * 1_200_000 + b"b"
    assert encoder.ids("a" + " " * 300 + "b").tolist() == encoder._tokenizer().encode("a" + " " * 300 + "b").ids
