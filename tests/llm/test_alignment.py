"""Aligned tokens against a plain search over all pairs, on small made-up texts."""

from __future__ import annotations

import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tidecast.llm import alignment
from tidecast.llm.alignment import add_link_totals, align_tokens
from tidecast.llm.byte_bpe import load_encoding

TEXTS = [
    "The quick brown fox, and the rest.", "Straße und Übergänge: ñandú 日本語 🙂", "  two  blanks\n\n\tand tabs ", "x",
    "<|endoftext|> and </s> are plain here", "a▁b has the sign for blanks", "", None, "The quick brown fox, and the rest.",
    "ab1" * 3000, " " * 3000, "\r\n\x00 odd", "The The The the",
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def brute_force(texts, files):
    slow, model = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    slow.encode_special_tokens = True
    raw_a = load_encoding(files[0]).decode_single_token_bytes

    def raw_b(i):
        piece = model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()

    def spans(ids, raw):
        out, at = [], 0
        for i in ids:
            out.append((i, at, at + len(raw(i))))
            at = out[-1][2]
        return out

    documents, total = [], Counter()
    for text in texts:
        a = spans(slow.encode(" " + text, add_special_tokens=False).ids, raw_a) if text else []
        b = spans(model.encode(text), raw_b) if text else []
        if any(b"".join(raw(i) for i, _, _ in x) != (" " + (text or "")).encode() for x, raw in ((a, raw_a), (b, raw_b))):
            a = b = []
        links, first = [], 0
        for i, s, e in a:
            while first < len(b) and b[first][2] <= s:
                first += 1
            links += [(i, j) for j, t, f in b[first : first + e - s] if t < e and s < f]
        total.update(links)
        ends, start, groups = sorted({e for _, _, e in a} & {e for _, _, e in b}), 0, []
        for end in ends:
            groups.append("|".join(",".join(str(i) for i, s, _ in x if start <= s < end) for x in (a, b)))
            start = end
        documents.append((len(a), len(b), len(ends), links, ";".join(groups)))
    best = {}
    for (_, j), n in total.items():
        best[j] = max(best.get(j, 0), n)
    return [
        (n_a, n_b, n, len(links), sum(total[p] == best[p[1]] for p in links), sum(total[p] for p in links), groups)
        for n_a, n_b, n, links, groups in documents
    ]


@pytest.mark.parametrize("limit", [alignment.STEP_CHARS, 40])
def test_alignment_equals_plain_search(spark, files, monkeypatch, limit):
    monkeypatch.setattr(alignment, "STEP_CHARS", limit)
    monkeypatch.setattr(alignment, "STRETCH_CHARS", 2 * limit)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, pairs string")
    found = add_link_totals(align_tokens(docs, *files)).orderBy("id").collect()
    got = [(r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) for r in found]
    assert [r.id for r in found] == list(range(len(TEXTS)))
    assert got == brute_force(TEXTS, files)


def test_empty_table(spark, files):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert add_link_totals(align_tokens(docs, *files)).count() == 0


def test_very_long_runs(spark, files):
    docs = spark.createDataFrame([(1, " " * 1_100_000), (2, "A9" * 500_000)], "doc_id long, text string")
    found = add_link_totals(align_tokens(docs, *files)).orderBy("id").collect()
    assert all(r.n_a > 0 and r.n_groups > 0 for r in found)
