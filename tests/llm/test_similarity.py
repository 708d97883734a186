"""Similar documents, repeated passages, top-k search and sharding against plain Python."""

import random

import numpy as np

from feedloom.llm import bit_sliced, line_dedup, sharding, similar_sets


def near_copies(seed=3):
    """Texts made up for these tests: groups of edited copies, short, empty and null texts."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdef") for _ in range(4))
    texts = [None, "", " \n ", "One two", "one TWO", "one two three"]
    common = " ".join(word() for _ in range(30))
    for _ in range(6):
        base = [word() for _ in range(rng.randint(20, 80))]
        for edits in range(12):
            copy = list(base)
            for _ in range(edits // 2):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy) + (" " + common if rng.random() < 0.3 else ""))
    return texts


def components(texts):
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and 100 * len(x & y) >= 75 * len(x | y) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(sets[i]), group[i]) for i in range(len(texts))}


def test_groups_equal_brute_force(spark):
    texts = near_copies()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_sets.similar_groups(docs).collect()}
    assert got == components(texts)


def test_texts_within_longer_ones_are_linked_beside_a_common_passage(spark):
    # Texts made up for this test: unrelated ones that share a passage, then pairs of a text with the
    # passage and the same text with a few more words.
    rng = random.Random(8)
    words = lambda n: " ".join("".join(rng.choice("abcdef") for _ in range(6)) for _ in range(n))
    passage = words(16)
    texts = [f"{passage} {words(30)}" for _ in range(60)]
    for _ in range(60):
        inner = f"{passage} {words(8)}"
        texts += [inner, f"{inner} {words(5)}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_sets.similar_groups(docs).collect()}
    assert got == components(texts)


def test_edited_copies_are_compared_with_the_text_they_come_from(spark, monkeypatch):
    # Texts made up for this test: copies too different from each other to be linked, then their common source.
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdef") for _ in range(6))
    source = [word() for _ in range(150)]
    texts = []
    for _ in range(80):
        copy = list(source)
        for at in range(rng.randrange(30), 150, 38):
            copy[at] = word()
        texts.append(" ".join(copy))
    texts.append(" ".join(source))
    pairs, sharing = [], similar_sets._sharing
    monkeypatch.setattr(similar_sets, "_sharing", lambda lists: pairs.append(sharing(lists).count()) or sharing(lists))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_sets.similar_groups(docs).collect()}
    assert got == components(texts)
    assert pairs[0] <= len(texts)


def test_groups_of_an_empty_table(spark):
    assert similar_sets.similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_later_passages_go_and_first_ones_stay(spark):
    # Texts made up for this test.
    passage = "first line here\nsecond line here\nthird line here\n"
    long_line = " ".join(f"w{i}" for i in range(60))
    texts = {1: "start\n" + passage + "end", 2: passage + "other end", 3: "intro\n" + long_line, 4: long_line + "\nafter", 5: None, 6: "", 7: "a\nb"}
    docs = spark.createDataFrame([(k, v, "x") for k, v in texts.items()], "doc_id long, text string, removed_lines string")
    got = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.drop_repeated_passages(docs).collect()}
    assert got == {1: (texts[1], 0), 2: ("other end", 3), 3: (texts[3], 0), 4: ("after", 4), 5: (None, 0), 6: ("", 0), 7: ("a\nb", 0)}


def test_passages_inside_long_lines_go_at_any_offset(spark):
    # Texts made up for this test: one passage of 60 words after 0 to 17 other words of a line.
    passage = [f"w{i}" for i in range(60)]
    texts = [" ".join([f"a{k}x{i}" for i in range(k)] + passage + [f"b{k}x{i}" for i in range(20)]) for k in range(18)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text.split() for r in line_dedup.drop_repeated_passages(docs).collect()}
    assert got[0] == texts[0].split()
    for k in range(1, 18):
        left = set(got[k])
        assert len(left & set(passage)) < 30 and left >= set(texts[k].split()[:max(0, k - 3)])


def test_lines_join_to_the_text(spark):
    texts = [" a b\n\n c\t\n", "\n\n", "x" * 50 + " y " * 40, "é\r\nb "]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    assert ["".join(r[0]) for r in rows.select(line_dedup.lines_of("text")).collect()] == texts


def test_top_matches_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(0, 0.2, (300, 9)).round(2)
    vectors[50:60] = vectors[7]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [float("nan")] * 9), (902, [None] * 9)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in bit_sliced.top_matches(table, table.where("vec_id % 50 = 0"), k=5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole, want = np.floor(vectors * 256).astype(int), {}
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        want[q] = sorted(((i, s) for i, s in enumerate(scores.tolist()) if i != q), key=lambda x: (-x[1], x[0]))[:5]
    assert got == want


def test_shards_have_exact_sizes_and_gapless_slots(spark):
    docs = spark.createDataFrame([(None if i % 9 == 0 else i, "t", 5) for i in range(1003)], "doc_id long, text string, shard int").repartition(7)
    rows = sharding.shuffle_into_shards(docs, 16, seed=2).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(len(s) for s in slots.values()) == [62] * 5 + [63] * 11
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_matrix_has_the_given_sums_and_the_right_mean():
    drawn = np.array([sharding.communication_matrix([30, 50, 20], [40, 60], seed) for seed in range(400)])
    assert (drawn.sum(2) == [30, 50, 20]).all() and (drawn.sum(1) == [40, 60]).all()
    assert np.allclose(drawn.mean(0), [[12, 18], [20, 30], [8, 12]], atol=0.6)


def test_sets_with_few_common_index_entries_are_not_compared(spark):
    # Of 100 shingles, similar sets share 86 at least, so 12 of the first 26; 8 of them are looked for.
    rows = [(i, 1, 100, 100 - i, 1) for i in range(26)]
    rows += [(i if i < 8 else 100 + i, 2, 100, 100 - i, 2) for i in range(26)]
    rows += [(i if i < 7 else 200 + i, 3, 100, 100 - i, 3) for i in range(26)]
    lists = spark.createDataFrame(rows, "shingle long, row long, n int, rest int, group long")
    assert [(r.a, r.b) for r in similar_sets._sharing(lists.where("row != 3")).collect()] == [(1, 2)]
    assert similar_sets._sharing(lists.where("row != 2")).isEmpty()
