"""Token alignment against a plain comparison of byte ranges, and encoders against their own libraries."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from rivulet.llm import token_alignment, vocabularies

FOLDER = os.environ.get("TOKENIZER_DIR", "")
A, B = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"
pytestmark = pytest.mark.skipif(not os.path.exists(A), reason="TOKENIZER_DIR names no tokenizer files")

# Invented texts, some with odd characters.
TEXTS = [
    "The unbelievable cat's whiskers, isn't it?", "Größe und Übermut 12345", "漢字かな交じり文。", "a  b   c \n\n\t d ", " leading", "trailing  ",
    "<|endoftext|> <s> </s> <unk> <0x41>", "▁ odd ▁mark", "emoji 👩‍👩‍👧 ok", " non breaking　space", "x" * 500, "é ﬁ \x00 \x7f", " ", "\r\n",
]


def spans(ids, tokens):
    end = 0
    for i in ids:
        yield i, end, end + len(tokens[i])
        end += len(tokens[i])


def expected(texts):
    one, two = Tokenizer.from_file(A), sentencepiece.SentencePieceProcessor(model_file=B)
    one.encode_special_tokens = True
    names_a, names_b = vocabularies.byte_level(A).tokens, vocabularies.pieces(B).tokens
    found, counts = [], Counter()
    for text in texts:
        a = one.encode(" " + text, add_special_tokens=False).ids if text else []
        b = two.encode(text) if text else []
        whole = b"".join(names_a[i] for i in a) == b"".join(names_b[i] for i in b) == (" " + (text or "")).encode()
        a, b = (list(spans(x, names)) if whole else [] for x, names in ((a, names_a), (b, names_b)))
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        counts.update(links)
        groups, start = [], 0
        for end in sorted({e for *_, e in a} & {e for *_, e in b}):
            groups.append("|".join(",".join(str(i) for i, s, e in x if start <= s and e <= end) for x in (a, b)))
            start = end
        found.append((len(a), len(b), len(groups), links, ";".join(groups)))
    most = Counter()
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    return [(n_a, n_b, n, len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), groups)
            for n_a, n_b, n, links, groups in found]


def measured(spark, texts):
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, n_a string").repartition(4)
    blocks = token_alignment.token_blocks(docs, A, B)
    texts = token_alignment.aligned_texts(blocks, A, B).join(token_alignment.counted_texts(blocks, A, B), "text_id")
    rows = token_alignment.with_measures(docs, texts).collect()
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    assert all(r.n_a == "own" for r in rows)
    return [tuple(r._tokens[n] for n in names) if r._tokens else (0, 0, 0, 0, 0, 0, "") for r in sorted(rows)]


def test_measures_equal_a_comparison_of_ranges(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK", 300)
    monkeypatch.setattr(token_alignment, "PAIRS", 50)  # several passes
    monkeypatch.setattr(token_alignment, "COMMON", 10)
    rng = random.Random(4)
    words = [w for t in TEXTS for w in t.split(" ")]
    texts = [*TEXTS, None, "", *[" ".join(rng.choices(words[:40], k=rng.randrange(1, 12))) for _ in range(60)]]
    texts += [TEXTS[0]] * 40 + [None, ""] * 5 + texts[:30]
    assert measured(spark, texts) == expected(texts)


def test_empty_tables_and_texts_without_tokens(spark):
    assert measured(spark, []) == []
    assert measured(spark, [None, ""]) == [(0, 0, 0, 0, 0, 0, "")] * 2


def test_long_texts_are_cut_where_no_token_runs():
    rng = random.Random(5)
    letters = "ab é漢1'_-  \n ́"
    one, two = Tokenizer.from_file(A), sentencepiece.SentencePieceProcessor(model_file=B)
    for _ in range(300):
        text = "".join(rng.choices(letters, k=rng.randrange(1, 120)))
        cut = list(vocabularies.parts(text, 5))
        assert " ".join(cut) == text
        assert [i for part in cut for i in one.encode(" " + part, add_special_tokens=False).ids] == one.encode(" " + text, add_special_tokens=False).ids
        assert [i for part in cut for i in two.encode(part)] == two.encode(text)
