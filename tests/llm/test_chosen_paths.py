import random
import re

import numpy as np
import pytest

from txwatch.llm import chosen_paths

SCHEMA = "doc_id long, text string, size string"  # `size` is an extra column whose name the operator uses too


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return frozenset(tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1))) if words else frozenset()


def components(rows):
    """Brute force: the least id that links of similar texts lead to, for each row."""
    sets = [shingles(text) for _, text, _ in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _, _) in enumerate(rows):
        own = least.setdefault(find(i), doc_id)
        least[find(i)] = min(own, doc_id)
    return {doc_id: (len(sets[i]), least[find(i)]) for i, (doc_id, _, _) in enumerate(rows)}


def made_up_documents():
    """Texts in groups of near copies, with a crowd of them, odd texts and ties."""
    pick = random.Random(8)
    words = [f"w{i}" for i in range(400)]

    def edited(text, times):
        text = text.split()
        for _ in range(times):
            text[pick.randrange(len(text))] = pick.choice(words)
        return " ".join(text)

    texts = [" ".join(pick.choices(words, k=pick.randint(3, 150))) for _ in range(60)]
    texts += [edited(texts[i % 20], pick.randint(0, 5)) for i in range(120)]
    crowd = " ".join(pick.choices(words, k=150))
    texts += [edited(crowd, pick.randint(0, 4)) for _ in range(250)]
    texts += [None, "", " \t ", "one", "One", "two words", "two  words", texts[0].upper(), " ".join(words * 60)]
    return [(5 * i + 7, text, "x") for i, text in enumerate(texts)]


@pytest.mark.parametrize("block", [1_000, 40])
def test_components_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(chosen_paths, "BLOCK_SETS", block)  # small blocks split the crowd
    monkeypatch.setattr(chosen_paths, "LEAF_SETS", 50)
    rows = made_up_documents()
    out = chosen_paths.near_copy_components(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in out} == components(rows)
    assert len(out) == len(rows) and all(r.kept == (r.doc_id == r.component_id) for r in out)


def test_null_and_repeated_ids_and_empty_tables(spark):
    text = "a text that two documents without an id share"
    rows = [(None, text, "x"), (None, text, "x"), (3, "quite another text of one document", "x")] * 2
    out = chosen_paths.near_copy_components(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(out) == 6 and all(r.kept and r.component_id == r.doc_id for r in out)
    assert chosen_paths.near_copy_components(spark.createDataFrame([], SCHEMA)).count() == 0


def test_links_of_known_components_are_not_sought_again():
    sets = [np.array(s, "uint64") for s in ([1, 2, 3], [7, 8, 9], [7, 8, 9, 10], [20], [1, 2, 3])]
    assert chosen_paths.spanning_links(sets, 75).tolist() == [0, 1, 1, 3, 0]
    joined = np.array([True, True, False, False, False])
    assert chosen_paths.spanning_links(sets, 75, joined).tolist() == [0, 0, 0, 3, 0]
