"""Token encoding, token alignment and lexical search against libraries and brute force, on made-up texts."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter
from itertools import accumulate, pairwise

import pytest
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from sensorkit.llm import byte_bpe, lexical_search, token_alignment
from sensorkit.llm.byte_bpe import SPLIT_PATTERN, byte_pairs, decoder, encoder, read_file
from sensorkit.llm.lexical_search import search
from sensorkit.llm.token_alignment import align_tokens, aligner

FOLDER = os.environ["TOKENIZER_DIR"]
# Further columns named like the operators' own ones must not disturb them.
DOCS = "doc_id long, text string, ids string, row string, found string, n_best string, size string, item string"


def documents(spark, texts):
    return spark.createDataFrame([(i, text, *["own"] * 6) for i, text in enumerate(texts)], DOCS)


def odd_texts():
    rng = random.Random(5)
    marks = [*"aaabbcdeéñü   \n\t.,'s1290中😀́​\x1c\x85\xa0", "the ", "ing ", "<|endoftext|>", "</s>", "▁"]
    texts = ["".join(rng.choice(marks) for _ in range(rng.randrange(50))) for _ in range(300)]
    return [None, "", " ", "\n", "a" * 3000, "ab " * 4000, "".join(rng.choices("etaoins", k=5000)), *texts, *texts[:9]]


def test_tokens_equal_those_of_the_library(spark):
    ranks = read_file(os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken"))
    library = Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=byte_pairs(ranks).ranks, special_tokens={})
    docs = documents(spark, odd_texts()).withColumn("ids", encoder(ranks)("text"))
    rows = docs.withColumn("bytes", decoder(ranks)("ids")).collect()
    assert len(rows) == len(odd_texts())
    for row in rows:
        assert row.ids == library.encode_ordinary(row.text or "")
        assert bytes(row.bytes).decode() == (row.text or "")


def test_short_pieces_are_merged_together(monkeypatch):
    ranks = read_file(os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken"))
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    pairs = byte_bpe.BytePairs(ranks, SPLIT_PATTERN)
    library = Encoding("test", pat_str=pattern, mergeable_ranks=pairs.ranks, special_tokens={})
    alone = []
    monkeypatch.setattr(pairs, "merged", lambda piece: alone.append(piece) or byte_bpe.BytePairs.merged(pairs, piece))
    monkeypatch.setattr(byte_bpe, "REMEMBERED", 100)  # pieces are forgotten between the calls
    monkeypatch.setattr(byte_bpe, "CELLS", 256)  # several tables for each width
    rng = random.Random(3)
    words = ["".join(rng.choices("aaeeinorstéñ", k=size)) for size in range(1, 130) for _ in range(3)]
    for texts in ([" ".join(words), "", "it's we'll 'tis I'd've"], [], ["", ""], words, odd_texts()[3:]):
        ids, counts = pairs.encode(texts)
        wanted = [library.encode_ordinary(text) for text in texts]
        assert (ids.tolist(), counts.tolist()) == ([i for own in wanted for i in own], [*map(len, wanted)])
    assert alone and min(map(len, alone)) > 64


def expected_alignment(text, a, b, own):
    """Tokens, groups and links of a text by comparing all ends; None without tokens."""
    sides = [[], []] if not text else [a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)]
    spelt = [[table[i] for i in ids] for ids, table in zip(sides, (own.a_bytes, own.b_bytes))]
    if not text or any(b"".join(parts) != (" " + text).encode() for parts in spelt):
        return None
    ends = [list(accumulate(map(len, parts))) for parts in spelt]
    groups = ["|".join(",".join(str(i) for i, end in zip(ids, own_ends) if start < end <= stop)
                       for ids, own_ends in zip(sides, ends))
              for start, stop in pairwise([0, *sorted(set(ends[0]) & set(ends[1]))])]
    spans = [list(zip(ids, [0, *own_ends], own_ends)) for ids, own_ends in zip(sides, ends)]
    links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
    return sides, groups, links


@pytest.mark.parametrize("pairs_per_slice", [4_000_000, 300])
def test_alignment_equals_brute_force(spark, monkeypatch, pairs_per_slice):
    monkeypatch.setattr(token_alignment, "SLICE", pairs_per_slice)
    files = [read_file(os.path.join(FOLDER, name)) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    a, b = Tokenizer.from_str(files[0].decode()), SentencePieceProcessor(model_proto=files[1])
    a.encode_special_tokens = True
    texts = [t for t in odd_texts() if len(t or "") < 1000]
    wanted = [expected_alignment(text, a, b, aligner(*files)) for text in texts]
    docs_of = Counter(pair for found in wanted if found for pair in set(found[2]))
    most = Counter()
    for (i, _), count in docs_of.items():
        most[i] = max(most[i], count)
    rows = sorted(align_tokens(documents(spark, texts), *files).collect(), key=lambda r: r.row.doc_id)
    assert len(rows) == len(texts)
    for row, found in zip(rows, wanted):
        (ids_a, ids_b), groups, links = found or ([[], []], [], [])
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (len(ids_a), len(ids_b), len(groups), len(links))
        assert row.groups == (";".join(groups) if found else None)
        assert row.n_best == sum(docs_of[link] == most[link[0]] for link in links)
        assert row.count_sum == sum(docs_of[link] for link in links)


def expected_ranking(docs, items, top):
    """Every document's score for every item, by the formula."""
    words = lambda text: [w.translate({c: c + 32 for c in range(65, 91)})
                          for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
    held = [(doc_id, Counter(words(text))) for doc_id, text in docs]
    count, total = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    rows = []
    for item_id, text in items:
        found = []
        for doc_id, terms in held:
            score = 0
            for word in set(words(text)) & set(terms):
                weight = math.floor(1000 * math.log((2 * count + 2) / (2 * sum(word in c for _, c in held) + 1)))
                length = 50 + 50 * sum(terms.values()) * count // total
                score += weight * (10**9 * terms[word] // (1000 * terms[word] + 20 * length))
            if score > 0:
                found.append((-score, doc_id is None, doc_id))
        rows += [(item_id, rank, doc_id, -score)
                 for rank, (score, _, doc_id) in enumerate(sorted(found, key=lambda r: (r[0], r[1], r[2] or 0))[:top], 1)]
    return rows


@pytest.mark.parametrize("weights", [1 << 23, 500])
def test_search_equals_brute_force(spark, monkeypatch, weights):
    monkeypatch.setattr(lexical_search, "WEIGHTS", weights)  # the small one takes the items in several blocks
    monkeypatch.setattr(lexical_search, "DOCUMENTS", 16)
    monkeypatch.setattr(lexical_search, "TERMS", 7)
    rng = random.Random(8)
    word = lambda: rng.choice(["Ab", "ab", "é", "É", "7", "x_y", "中文", "rare"]) + str(rng.randrange(12))
    texts = [" ".join(word() for _ in range(rng.randrange(1, 60))) for _ in range(120)]
    docs = [*enumerate(texts), *((200 + i, texts[0]) for i in range(30)), (None, texts[0]), (7, texts[3]), (300, None), (301, "?!")]
    items = [(i, " ".join(word() for _ in range(12))) for i in range(9)] + [(20, None), (21, "..."), (22, "nowhere")]
    frame = lambda rows, names: spark.createDataFrame(rows, names).repartition(3)
    got = search(frame(docs, "doc_id long, text string"), frame([*items, items[0]], "item_id long, text string"), top=10)
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == expected_ranking(docs, items, 10)


def test_empty_tables(spark):
    none = documents(spark, ["x"]).where("false")
    items = spark.createDataFrame([(1, "x")], "item_id long, text string")
    files = [read_file(os.path.join(FOLDER, name)) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    assert search(none, items).count() == search(documents(spark, ["x"]), items.where("false")).count() == 0
    assert align_tokens(none, *files).count() == 0
