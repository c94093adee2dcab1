"""Training-data operators on small made-up rows: plain cases against brute force, and odd rows."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from sensorkit.llm.decontaminate import contaminated
from sensorkit.llm.exact_dedup import exact_duplicates
from sensorkit.llm.language_id import identify_language, train_language_model
from sensorkit.llm.line_dedup import remove_repeated_lines
from sensorkit.llm.mixing import mix_sources, mixed_documents
from sensorkit.llm.near_dedup import REGISTERS, _Bags, _links, near_duplicates, similarities
from sensorkit.llm.pseudo_likelihood import PRIOR, _classes, score_texts, train_masked_model
from sensorkit.llm.toxicity import fit, score_toxicity, train_toxicity_model

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
# Further columns named like the operators' own ones must not disturb them.
CLASHING = DOCS + ", node long, content string, kept string, score string, found string, size long, plan string"


def documents(spark, rows, schema=DOCS):
    width = schema.count(",") + 1
    return spark.createDataFrame([(*r, *[None] * (width - len(r))) for r in rows], schema)


def prose(seed, words=120, vocabulary=800):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(words)]


def edited(words, places):
    return " ".join("changed" if i in places else w for i, w in enumerate(words))


@pytest.mark.parametrize("rows_per_task", [None, 1])
def test_exact_duplicates(spark, rows_per_task):
    rows = [(1, "a b"), (2, "ab"), (3, "a  b"), (4, "AB"), (5, None), (6, ""), (7, " \t\n"), (None, "a b"), (8, "x"), (8, "x")]
    found = exact_duplicates(documents(spark, rows, CLASHING), rows_per_task=rows_per_task).select(
        "row.doc_id", "row.text", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert len(found) == len(rows)
    by_text = {}
    for r in found:
        by_text.setdefault(r.text_sha256, []).append(r)
    assert sorted((g[0].keep_id, g[0].group_size, sum(r.kept for r in g)) for g in by_text.values()) == [
        (3, 4, 1), (4, 1, 1), (7, 3, 1), (8, 2, 1)]


def test_mix_meets_every_target(spark):
    rng = random.Random(3)
    rows = [(i, " ".join("w" * rng.randrange(40)), None, rng.choice(["a", "b", "c", "d", None])) for i in range(300)]
    rows += [(None, None, None, "a"), (7, "x y", None, "a"), (7, "x y", None, "a")]
    docs = documents(spark, rows, CLASHING)
    plan = mix_sources(docs).toPandas()
    words = Counter()
    for _, text, _, source in rows:
        words[source] += len((text or "").split())
    order = sorted(words, key=lambda s: (s is None, s or ""))
    weight = dict(zip(order, itertools.cycle([5, 2, 1])))
    target, left, free = {}, 1.5 * sum(words.values()), set(order)
    while full := [s for s in free if left * weight[s] / sum(weight[f] for f in free) > 2 * words[s]]:
        for s in full:
            target[s] = 2 * words[s]
        free -= set(full)
        left -= sum(2 * words[s] for s in full)
    target |= {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
    for source, rows_of in plan.groupby(plan["source"].fillna("null")):
        source = None if source == "null" else source
        assert rows_of["target"].iloc[0] == pytest.approx(target[source])
        assert rows_of["taken"].sum() == int(target[source] + 1e-9)
        assert (rows_of["taken"] <= 2 * rows_of["size"]).all()
    mixed = mixed_documents(docs.where("doc_id <> 7"), mix_sources(docs)).toPandas()
    expected = plan[plan["doc_id"].notna() & (plan["doc_id"] != 7)]["taken"].sum()
    assert mixed["text"].str.split().str.len().sum() == expected


def probability_jaccard(a, b):
    bag = lambda t: Counter(tuple(t[i:i + 5]) for i in range(max(1, len(t) - 4))) if t else Counter()
    x, y = bag(a.split()), bag(b.split())
    return sum(1 / sum(max(x[e] / x[d], y[e] / y[d]) for e in {*x, *y}) for d in {*x} & {*y})


def test_similarity_is_probability_jaccard():
    base = prose(1) * 2
    left = [" ".join(base), "a b", "", "one two three", " ".join(base)]
    right = [edited(base, {5, 80}), "a b", "", "one two four", " ".join(base[:150])]
    expected = [probability_jaccard(a, b) for a, b in zip(left, right)]
    assert similarities(left, right) == pytest.approx(expected)
    bags = _Bags(left + right)
    bounds = np.concatenate([bags.bounds(i, np.array([i + len(left)])) for i in range(len(left))])
    assert (bounds >= np.array(expected) - 1e-9).all() and bounds[:4] == pytest.approx(expected[:4])


@pytest.mark.parametrize("slice_rows", [2000, 3])
def test_near_duplicates_equal_all_pairs(spark, slice_rows):
    rng, texts = random.Random(5), ["", " ", "a b", "a b", None]
    for seed in range(12):
        base = prose(seed)
        texts += [edited(base, set(rng.sample(range(120), k))) for k in (0, 0, 1, 2, 3, 6, 30)]
    group = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        a, b = texts[i] or "", texts[j] or ""
        if a == b or probability_jaccard(a, b) >= 0.8:
            old, new = sorted((group[i], group[j]), reverse=True)
            group = [new if g == old else g for g in group]
    found = near_duplicates(documents(spark, list(enumerate(texts)), CLASHING), slice_rows=slice_rows).toPandas()
    assert found.sort_values("doc_id")["class_id"].tolist() == group
    assert found["kept"].sum() == len(set(group))


@pytest.mark.parametrize("count, edits, seed", [(150, (2, 3, 3, 4), 1), (400, (2, 3, 4, 4), 3)])
def test_links_behind_pairs_that_only_looked_closer(spark, count, edits, seed):
    """A family in which most pairs lie just below the threshold, so that estimates mislead."""
    rng, base = random.Random(seed), prose(seed)
    texts = [edited(base, set(rng.sample(range(120), rng.choice(edits)))).replace("changed", f"c{i}")
             for i in range(count)]
    group = list(range(len(texts)))
    for i in range(count - 1):
        for j in i + 1 + np.flatnonzero(similarities([texts[i]] * (count - i - 1), texts[i + 1:]) >= 0.8):
            old, new = sorted((group[i], group[j]), reverse=True)
            group = [new if g == old else g for g in group]
    found = near_duplicates(documents(spark, list(enumerate(texts)))).toPandas()
    assert found.sort_values("doc_id")["class_id"].tolist() == group


def test_all_pairs_of_a_bucket_are_checked():
    """The only link of a text is to the one that looks least similar, behind ten that look closer."""
    base = prose(1, 100, 10**6)
    texts = [edited(base, {10, 30, 50}).replace("changed", f"c{i}") for i in range(11)] + [" ".join(base)]
    linked = edited(base, {10}).replace("changed", "d")
    signature = np.zeros((13, REGISTERS), np.uint8)
    signature[11, :10] = 1
    frame = pd.DataFrame({"node": range(13), "class": range(13), "own": 0, "bucket": 7, "low": 0, "high": 0,
                          "signature": [s.tobytes() for s in signature], "buckets": [np.array([7])] * 13,
                          "text": [*texts, linked]})
    for rows in (frame, frame[::-1]):
        found = _links(rows, np.array([0, 13]), 0.65, 0.8)
        assert found.to_numpy().tolist() == [[11, 12]]


def test_language_id(spark):
    rng = random.Random(2)
    speak = lambda parts: " ".join("".join(rng.choices(parts, k=3)) for _ in range(rng.randrange(3, 60)))
    parts = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "er", "ung"]}
    rows = [(i, speak(parts[lang]), lang) for i in range(200) for lang in parts]
    model = train_language_model(documents(spark, rows))
    odd = [(1, speak(parts["aa"]).upper()), (2, speak(parts["bb"]) * 500), (3, None), (4, "12 !"), (5, "")]
    found = {r.row.doc_id: r for r in identify_language(documents(spark, odd, CLASHING), model).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 4, 5)] == ["aa", "bb", "und", "und", "und"]
    assert [found[i].accepted for i in (1, 2, 3, 4, 5)] == [True, True, False, False, False]
    unlearnt = identify_language(documents(spark, odd), train_language_model(documents(spark, []))).collect()
    assert {r.lang_pred for r in unlearnt} == {"und"} and sum(r.accepted for r in unlearnt) == 2


def test_toxicity_finds_the_sentence(spark):
    # "grumb-" stands for an offending word stem; the texts are made up.
    rng = random.Random(4)
    text = lambda bad, n=8: ". ".join(" ".join(prose(rng.random(), 9, 60)) + (" grumble" if bad and i == 3 else "") for i in range(n))
    texts = [text(i % 4 == 0) for i in range(400)]
    labels = np.array([float(i % 4 == 0) for i in range(400)])
    model = fit(texts, labels, 150)
    odd = [(1, text(False)), (2, text(True)), (3, text(False, 3000)), (4, None), (5, ""), (6, "A grumbling one. Fine.")]
    found = {r.row.doc_id: r for r in score_toxicity(documents(spark, odd, CLASHING), model).collect()}
    assert [found[i].score >= 0.5 for i in range(1, 7)] == [False, True, False, False, False, True]
    assert "grumble" in found[2].worst_sentence and found[6].worst_sentence == "a grumbling one."
    none = train_toxicity_model(documents(spark, odd), spark.createDataFrame([], "doc_id long, toxic int"))
    assert score_toxicity(documents(spark, []), none).count() == 0


def test_decontamination_sees_changed_values(spark):
    # Made-up questions; the documents repeat them with other numbers, names and units.
    item = "A farmer called Anna sells 12 eggs for 3 dollars and then 12 more eggs to her friend Peter before noon."
    filler = " ".join(prose(9))
    docs = [(1, f"{filler} {item} {filler}"), (2, f"{filler}. {item.replace('12', '50').replace('Anna', 'Maria')}"),
            (3, f"{filler}. {item.replace('12', '50', 1)}"),  # 14 words in a row are literal
            (7, f"{filler}. {item.replace('12', '50', 1).replace('Peter', 'Paul')}"), (4, filler), (5, None), (6, ""), (6, "12 3 12 3 12 3 12 3 12")]
    bench = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (4, " ".join(prose(10)))], "item_id long, text string")
    found = contaminated(documents(spark, docs, CLASHING), bench).orderBy("doc_id").collect()
    assert [(r.doc_id, r.item_id, r.changed) for r in found] == [(1, 1, 0), (2, 1, 2), (3, 1, 0)]
    assert contaminated(documents(spark, docs), bench.limit(0)).count() == 0


def test_shared_lines_go_wherever_they_stand(spark):
    shared = [f"shared line {i}" for i in range(30)]
    docs = [(i, "\n".join([f"own {i} {k}" for k in range(i)] + shared + [f"end {i}"])) for i in range(1, 6)]
    docs += [(10, None), (11, ""), (12, "\n\n\n"), (13, "\n\n\n"), (14, "alone\nwith two lines")]
    found = {r.doc_id: r for r in remove_repeated_lines(documents(spark, docs, CLASHING)).collect()}
    assert found[1].text == docs[0][1]
    for i in range(2, 6):
        left = found[i].text.split("\n")
        assert found[i].removed_lines >= 20 and len(left) == found[i].lines - found[i].removed_lines
        assert [x for x in left if x.startswith(("own", "end"))] == [f"own {i} {k}" for k in range(i)] + [f"end {i}"]
    assert [found[i].text for i in range(10, 15)] == [t for _, t in docs[5:]]


def test_a_long_line_is_a_passage_by_itself(spark):
    long, short = " ".join(prose(1, 50)), " ".join(prose(2, 49))
    docs = [(1, long), (2, f"own\n{long}\nlines"), (3, long), (4, short), (5, f"{short}\nmore")]
    found = {r.doc_id: (r.text, r.removed_lines) for r in remove_repeated_lines(documents(spark, docs)).collect()}
    assert found == {1: (long, 0), 2: ("own\nlines", 1), 3: ("", 1), 4: (short, 0), 5: (f"{short}\nmore", 0)}


def test_runs_of_fifty_words_go_whatever_surrounds_them(spark):
    rng, docs, own = random.Random(8), [], {}
    for i in range(60):
        sizes = rng.choice([(35, 1, 27, 24), (20, 20, 10), (40, 40, 5), (5, 40, 40), (49, 1), (9,) * 6])
        shared = [" ".join(prose(100 * i + k, n, 10**6)) for k, n in enumerate(sizes)]
        for copy in (0, 1):
            around = [[f"{side} {i} {copy} {k}" for k in range(rng.randrange(5))] for side in ("before", "after")]
            blank = [""] * copy  # one more blank line in the copy
            docs.append((len(docs), "\n".join([*around[0], shared[0], *blank, *shared[1:], *around[1]])))
            own[docs[-1][0]] = "\n".join(around[0] + around[1]) if copy else docs[-1][1]
    docs.append((len(docs), "\n".join(["the same five words again"] * 40)))
    own[docs[-1][0]] = "\n".join(["the same five words again"] * 10)
    found = {r.doc_id: r.text for r in remove_repeated_lines(documents(spark, docs)).collect()}
    assert found == own


def test_likelier_texts_score_higher(spark):
    sentence = "the cat sat on the mat and the dog ran to the door".split()
    rng = random.Random(1)
    docs = [(i, " ".join(sentence * rng.randrange(5, 20))) for i in range(400)]
    model = train_masked_model(documents(spark, docs), words=20)
    shuffled = rng.sample(sentence * 5, len(sentence) * 5)
    odd = [(1, " ".join(sentence * 5)), (2, " ".join(shuffled)), (3, None), (4, ""), (5, "word " * 50_000)]
    found = {r.doc_id: r for r in score_texts(documents(spark, odd, CLASHING), model).collect()}
    assert found[1].log_likelihood > found[2].log_likelihood
    assert [found[i].tokens for i in range(1, 6)] == [65, 65, 0, 0, 50_000]
    assert found[3].mean_log_likelihood is None and found[4].log_likelihood == 0
    assert score_texts(documents(spark, []), train_masked_model(documents(spark, []))).count() == 0


def test_every_word_of_the_corpus_has_its_own_likelihood(spark):
    # Made-up texts; of three words with the same ending one is common, one rare and one not in the corpus.
    docs = [(i, "the cat and " + ("common" if i % 10 else "cannon")) for i in range(100)]
    model = train_masked_model(documents(spark, docs), words=3)
    odd = [(k, f"the cat and {word}") for k, word in enumerate(("common", "cannon", "lemon"))]
    found = {r.doc_id: r.log_likelihood for r in score_texts(documents(spark, odd + odd[:1]), model).collect()}
    assert model.counts.count() == 5
    assert found[0] - found[1] == pytest.approx(np.log(90 / 10), abs=1e-4)
    assert found[1] - found[2] == pytest.approx(np.log(10 / 1), abs=1e-4)


def test_less_frequent_words_are_predicted_from_the_word_before(spark):
    # Made-up texts; "common" and "cannon" share an ending and are equally frequent.
    docs = [(i, ("old common " if i % 2 else "big cannon ") + "the and") for i in range(200)]
    model = train_masked_model(documents(spark, docs), words=2)
    words = ("common", "cannon", "lemon")
    odd = [(3 * i + k, f"{before} {word} the and") for i, before in enumerate(("old", "big", "the"))
           for k, word in enumerate(words)]
    found = {r.doc_id: r.log_likelihood for r in score_texts(documents(spark, odd), model).collect()}
    assert found[0] - found[1] > 1 and found[4] - found[3] > 1
    assert found[6] == pytest.approx(found[7], abs=1e-4)
    # After each word, the shares of a class add up to one; the last is that of all unknown words.
    classes = {(r.ending, r.before): r for r in _classes(model.counts.where("times = 100")).collect()}
    counts = {r.word: r for r in model.counts.where("times = 100").collect()}
    for (ending, before), r in classes.items():
        weights = [c.times * ((c.after.get(before, 0) * r.odds + PRIOR) / (c.times + PRIOR) if r.odds else 1)
                   for c in counts.values() if c.ending == ending]
        assert sum(weights) + 1 == pytest.approx(np.exp(r.total))


def test_only_words_that_tasks_do_not_hold_are_joined(spark):
    # Made-up texts, some of them equal, with null and repeated ids.
    texts = [" ".join(prose(i % 50, 40, 300)) for i in range(120)] + ["", None, "unheard of"]
    docs = [(i % 60 or None, text) for i, text in enumerate(texts)]
    model = train_masked_model(documents(spark, docs), words=5)
    found = [sorted(score_texts(documents(spark, docs), model, held=held).collect(), key=str) for held in (1, 200, 10**6)]
    assert len(found[0]) == len(docs)
    for rows in found[1:]:
        assert [(r.doc_id, r.tokens) for r in rows] == [(r.doc_id, r.tokens) for r in found[0]]
        assert [r.log_likelihood for r in rows] == pytest.approx([r.log_likelihood for r in found[0]])


def test_short_and_arithmetic_items_match_literally(spark):
    items = [(1, "What is two plus two?"), (2, "7 + 15 = 22, 8 + 15 = 23, 9 + 15 = 24"), (3, "the end"), (4, None)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = [items[0][1], "He asked: what is two plus two? Nobody knew.", "What is two plus three?", f"So {items[1][1]} holds.",
             "7 + 15 = 22, 8 + 15 = 29, 9 + 15 = 21", "the end", None, " ".join(["word"] * 50_000) + " What is two plus two"]
    found = contaminated(documents(spark, list(enumerate(texts))), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 1), (1, 1), (3, 2), (7, 1)]
